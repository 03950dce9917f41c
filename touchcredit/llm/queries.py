"""The operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.contamination import find_passages
from touchcredit.llm.filter_audit import filter_orders, repeats_earlier
from touchcredit.llm.piece_spans import decode_pieces, encode_pieces
from touchcredit.llm.quality import judge_quality
from touchcredit.llm.secret_scan import RULES, find_secrets, span_list
from touchcredit.llm.sharding import read_shards, write_shards
from touchcredit.llm.similar import link_similar
from touchcredit.llm.staging import Staging
from touchcredit.llm.term_matrix import row_totals, term_matrix
from touchcredit.llm.token_codes import document_starts, read_token_shards, write_token_shards
from touchcredit.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from touchcredit.llm.whitening import fit_whitening, of_usual_length, on_grid, whitened

TOXIC_FROM = 0.3
BASE_SECRETS = ("assign", "access", "hex")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of toxicity from all texts and labels but those of the held-out quarter."""
    return train_toxicity(docs.where(~_held_out()), labels.where(~_held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = learned_toxicity(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts, hard failures and the verdict of the voting rules for every document."""
    judged = judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judged.select("doc_id", *[f"facts.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "good_probability")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("good_probability") >= 0.5)))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the benchmark items found."""
    found = find_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def is_contaminated():
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the token files."""
    path = Staging(spark, "tokens")
    write_token_shards(_table(spark, tables_dir, "documents"), files := path.path("shards"), tokenizer_file("byte_bpe_50k.json").decode(), end_id=2)
    documents = path.keep(read_token_shards(spark, files), "documents")
    return document_starts(documents).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document: counts and places."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_SECRETS))
    count = lambda i: F.size(F.filter("secrets", lambda s: s["order"] == i)).cast("long")
    assert tuple(r.kind for r in RULES[:len(BASE_SECRETS)]) == BASE_SECRETS
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(BASE_SECRETS)],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of nearly equal documents that each document belongs to."""
    return link_similar(_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    pieces = _table(spark, tables_dir, "documents").select("doc_id", encode_pieces(F.col("text"), model)["ids"].alias("ids"))
    pieces = Staging(spark, "pieces").keep(pieces, "ids")  # a task that encodes and decodes needs two Python workers at once
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                         F.sha2(decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each.

    Embeddings that are null or empty, hold an entry that is no number, or
    have another length than most are left out.
    """
    vectors = of_usual_length(_table(spark, tables_dir, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("x")), "x")
    model = fit_whitening(vectors)
    found = vectors.select("vec_id", whitened(F.col("x"), model).alias("w")).select("vec_id", "w.deviation", F.posexplode("w.values").alias("k", "whitened"))
    explained = F.array(*map(F.lit, model.explained())).cast("array<double>")
    return found.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("k")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language in every order.

    A: fewer than 200 words.  B: under half of the words are distinct.  C: more
    than 3 % capital letters.  D: markup characters.  E: a copy of an earlier text.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text", F.unhex(F.md5(text)).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)).alias("capitals"), text.rlike("[#$%&*|]").alias("markup"))
    facts = Staging(spark, "audit").keep(row_totals(term_matrix(docs)).select("document.*", "n_words", "n_distinct"), "facts")
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    facts = repeats_earlier(facts, "doc_id", "digest", "copy").join(labels, "doc_id", "left")
    filters = {"A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"), "C": F.col("capitals"), "D": F.col("markup"), "E": F.col("copy")}
    return filter_orders(facts, F.col("lang"), filters, F.col("quality") == 1, F.col("toxic") == 1)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shuffled shards of equal length, with digests of what was read back from them."""
    docs, path = _table(spark, tables_dir, "documents"), Staging(spark, "shards").path("documents")
    size = lambda text: F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    write_shards(docs, path, size(F.col("text")), shards=16)
    text = F.col("record.text")
    return read_shards(docs, path).select(
        "record.doc_id", size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
