"""Cleans a corpus and encodes it for training, stage by stage.

Each stage works on all documents that the one before it kept, and its result
is written before the next one starts.  Run it with ``run(spark, tables_dir)``;
``tables_dir`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.contamination import find_passages
from touchcredit.llm.piece_spans import encode_pieces
from touchcredit.llm.queries import TOXIC_FROM, is_contaminated, learned_toxicity, tokenizer_file
from touchcredit.llm.secret_scan import find_secrets, redact
from touchcredit.llm.similar import link_similar
from touchcredit.llm.staging import Staging
from touchcredit.llm.toxicity import toxicity_score
from touchcredit.session import bound_text_batches


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all else in ``row``, where operators that add columns can't replace it."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _together(found: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, ``new`` ones in place of those of that name."""
    new = {"text": F.col("text")} | new
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose toxicity score is below the limit."""
    bound_text_batches(spark)
    model = learned_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), model) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones.

    Documents are similar if their sets of runs of five words agree to 80 %.
    Of rows with the same id and text one stays.  Rows without an id stay.
    """
    groups = link_similar(docs, size=5, percent=80)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").withColumn("_hash", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_hash"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    found = find_passages(_apart(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _together(found.where(~is_contaminated()), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps every document and replaces the credentials in it."""
    found = find_secrets(_apart(docs)).withColumn("text", redact(F.col("text"), F.col("secrets")))
    return _together(found, docs, n_chars=F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds each document's token ids (``ids``) and the bytes of its text that they stand for (``starts``, ``ends``).

    These replace columns of the same names.
    """
    docs = docs.drop("ids", "starts", "ends")
    pieces = encode_pieces(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select(F.struct("*").alias("row"), pieces.alias("pieces")).select("row.*", "pieces.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result over the whole ``documents`` table."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staging.keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
