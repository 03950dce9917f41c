"""Sparse document-term matrix over one dictionary of all words of a corpus.

Each task cuts its texts into words and makes compressed sparse rows of blocks
of documents, with numbers for the words of that block alone.  Only the words
of a block, each once, are then sent to the dictionary, which is built in parts
by a hash of the word; every part numbers its words in the order it meets them.
The numbers go back to the blocks and replace the local ones.  So the dictionary
may be larger than any memory, and texts are never moved.

Words are maximal runs of characters other than ASCII white space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.llm.staging import Staging

BLOCK_BYTES = 8 << 20
PART_WORDS = 500_000


@dataclass(frozen=True)
class TermMatrix:
    """``blocks`` of rows, and the ``dictionary``: a ``term`` number from 0 without gaps for each ``word``.

    A block has ``documents``, where each document's entries start in the
    other two lists (``starts``, with the end as last), the ``terms`` and their
    ``counts``.  Terms don't repeat in a document.
    """

    blocks: DataFrame
    dictionary: DataFrame


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """``starts``, ``terms`` and ``counts`` of ``texts``, and the words that the terms number."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words, row = split.flatten(), np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    there = pc.greater(pc.binary_length(words), 0)  # white space at an end leaves an empty word
    coded = words.filter(there).dictionary_encode()
    width = max(1, len(coded.dictionary))
    cells, counts = np.unique(row[there.to_numpy(zero_copy_only=False)] * width + coded.indices.to_numpy(), return_counts=True)
    return np.searchsorted(cells, np.arange(len(texts) + 1) * width), cells % width, counts, coded.dictionary


def _one_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _objects(words: pa.Array) -> np.ndarray:
    return words.to_numpy(zero_copy_only=False)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``BLOCK_BYTES`` of text."""
    block = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for piece in (p for batch in batches if len(batch) for p in _pieces(batch)):
        starts, terms, counts, words = count_terms(piece["text"])
        hashes = np.fromiter(map(crc32, _objects(words.cast("binary"))), np.int64, len(words))
        order = np.argsort(hashes, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        lists = {"documents": pa.concat_arrays([piece["document"]]), "starts": starts.astype(np.int32), "terms": place[terms],
                 "counts": counts.astype(np.int32), "hashes": hashes[order], "words": words.take(pa.array(order))}
        yield pa.RecordBatch.from_pydict({"block": pa.array([number]), **{k: _one_list(v) for k, v in lists.items()}})
        number += 1


def _dictionary_parts(blocks: DataFrame, parts: int) -> DataFrame:
    """The numbers that each part of the dictionary gives to the words of each block, and the words new to it."""
    bounds = np.array([-(-p * (1 << 32) // parts) for p in range(parts + 1)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashes, words in zip(batch["block"], batch["hashes"], batch["words"]):
                cuts = np.searchsorted(hashes.values.to_numpy(), bounds).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"part": np.arange(parts, dtype=np.int32), "block": np.full(parts, block.as_py()),
                                                  "words": pa.ListArray.from_arrays(pa.array(cuts), words.values)})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, known = None, {}
        for batch in batches:
            terms, firsts, new = [], [], []
            for part, words in zip(batch["part"].to_pylist(), batch["words"]):
                if part != now:
                    now, known = part, {}
                first, words = len(known), _objects(words.values)
                terms.append([known.setdefault(w, len(known)) for w in words])
                firsts.append(first)
                new.append([w for w, t in zip(words, terms[-1]) if t >= first])
            yield pa.RecordBatch.from_pydict({"part": batch["part"], "block": batch["block"], "terms": pa.array(terms, pa.list_(pa.int32())),
                                              "first": pa.array(firsts, pa.int32()), "new": pa.array(new, pa.list_(pa.string()))})

    dealt = blocks.select("block", "hashes", "words").mapInArrow(deal, "part int, block long, words array<string>")
    return (dealt.where(F.size("words") > 0).repartition("part").sortWithinPartitions("part")
            .mapInArrow(number, "part int, block long, terms array<int>, first int, new array<string>"))


def term_matrix(texts: DataFrame, text: str = "text") -> TermMatrix:
    """The matrix of all rows of ``texts``.  Its documents hold the other columns of ``texts``.

    Texts that are null or without words have no entries.  Both intermediate
    tables are written, so the numbers don't change when a task runs again.
    """
    staging = Staging(texts.sparkSession, "terms")
    own = F.struct(*[F.col(c) for c in texts.columns if c != text]).alias("document")
    rows = texts.select(own, F.col(text).alias("text"))
    documents = T.StructField("documents", T.ArrayType(rows.schema["document"].dataType))
    counted = T.StructType.fromDDL("block long, starts array<int>, terms array<long>, counts array<int>, hashes array<long>, words array<string>")
    local = staging.keep(rows.mapInArrow(_count_blocks, T.StructType([counted["block"], documents, *counted.fields[1:]])), "local", rows_at_once=1)
    parts = math.ceil((local.agg(F.sum(F.size("words"))).first()[0] or 1) / PART_WORDS)
    numbered = staging.keep(_dictionary_parts(local, parts), "numbered")
    sizes = dict(numbered.groupBy("part").agg(F.max(F.col("first") + F.size("new"))).collect())
    starts = np.cumsum([0, *(sizes.get(p, 0) for p in range(parts))])

    def renumber(block: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("part")
        known = [starts[p] + t.values.to_numpy() for p, t in zip(own["part"].to_pylist(), own["terms"])]
        terms = np.concatenate([np.zeros(0, np.int64), *known])[block["terms"].combine_chunks().flatten().to_numpy()]
        return block.set_column(block.schema.get_field_index("terms"), "terms", _one_list(terms))

    blocks = local.drop("hashes", "words")
    blocks = blocks.groupBy("block").cogroup(numbered.select("block", "part", "terms").groupBy("block")).applyInArrow(renumber, blocks.schema)
    start = F.get(F.array(*[F.lit(int(s)) for s in starts]), F.col("part"))
    dictionary = numbered.select((start + F.col("first")).alias("start"), F.posexplode("new").alias("i", "word"))
    return TermMatrix(blocks, dictionary.select("word", (F.col("start") + F.col("i")).alias("term")))


def row_totals(matrix: TermMatrix) -> DataFrame:
    """Each document with ``n_words``, the sum of its row, and ``n_distinct``, the number of its entries."""
    documents = matrix.blocks.schema["documents"].dataType.elementType

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, counts in zip(batch["documents"], batch["starts"], batch["counts"]):
                starts = starts.values.to_numpy()
                sums = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])[starts]
                yield pa.RecordBatch.from_pydict({"document": rows.values, "n_words": np.diff(sums), "n_distinct": np.diff(starts).astype(np.int64)})

    schema = T.StructType([T.StructField("document", documents), T.StructField("n_words", T.LongType()), T.StructField("n_distinct", T.LongType())])
    return matrix.blocks.select("documents", "starts", "counts").mapInArrow(add, schema)
