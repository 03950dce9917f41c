"""Token ids in files that give any single token without decoding others.

An id is cut into chunks of ``CHUNK`` bits, lowest first.  Level k holds the
k-th chunk of every id that has one, in order, and a bitmap that says which of
them continue on the next level.  The number of set bits before a place is that
id's place on the next level; a rank directory keeps it for every 512th bit.
Small ids take one byte, and one lookup per level finds any id.

A shard file holds documents in order: header, document ids, the end of each
document, then the levels.  ``write_token_shards`` makes the shards in document
order over all files; ``read_token_shards`` reads them back.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.llm.word_memo import WordMemo

MAGIC = b"TOKCODE1"
CHUNK = 8
BLOCK_BITS = 512
SHARD_IDS = 4_000_000
# The Unicode characters of property White_Space other than space and line feed.
OTHER_SPACE = re.compile(r"[\t\x0b-\r\x85\xa0  -     　]")


def pack_codes(ids: np.ndarray) -> bytes:
    """The levels of ``ids`` (unsigned 32-bit)."""
    out = []
    rest = ids.astype(np.uint32)
    while len(rest):
        more = rest >= 1 << CHUNK
        bits = np.packbits(more, bitorder="little").tobytes()
        ends = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(ends)[:-1]]).astype("<u4")
        out.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes() + bits + ranks.tobytes())
        rest = rest[more] >> np.uint32(CHUNK)
    return struct.pack("<Q", len(out)) + b"".join(out)


class TokenShard:
    """A shard's bytes: ``shard[i]`` is its i-th token id, ``ids()`` all of them."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token shard")
        self.order, n_docs, self.n_ids = struct.unpack_from("<QQQ", data, 8)
        at = 32
        self.doc_ids, at = np.frombuffer(data, "<i8", n_docs, at), at + 8 * n_docs
        self.has_id, at = np.frombuffer(data, np.bool_, n_docs, at), at + n_docs
        self.ends, at = np.frombuffer(data, "<u8", n_docs, at), at + 8 * n_docs
        (n_levels,) = struct.unpack_from("<Q", data, at)
        at += 8
        self.levels = []
        for _ in range(n_levels):
            (n,) = struct.unpack_from("<Q", data, at)
            chunks, at = np.frombuffer(data, np.uint8, n, at + 8), at + 8 + n
            bits, at = np.frombuffer(data, np.uint8, -(-n // 8), at), at + -(-n // 8)
            ranks = np.frombuffer(data, "<u4", -(-n // BLOCK_BITS), at)
            at += 4 * len(ranks)
            self.levels.append((chunks, bits, ranks))

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n_ids:
            raise IndexError(i)
        value = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (CHUNK * k)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK_BITS
            before = np.unpackbits(bits[block * BLOCK_BITS // 8:(i >> 3) + 1], bitorder="little")
            i = int(ranks[block]) + int(before[:i - block * BLOCK_BITS].sum())
        return value

    def ids(self) -> np.ndarray:
        rest = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            value = chunks.astype(np.uint32)
            value[more] |= rest << np.uint32(CHUNK)
            rest = value
        return rest


def pack_shard(order: int, doc_ids: list[int | None], docs: list[np.ndarray]) -> bytes:
    """A shard file of these documents; ``order`` is its place among all shards."""
    ends = np.cumsum([len(d) for d in docs], dtype="<u8")
    ids = np.concatenate(docs)
    keys = np.array([0 if k is None else k for k in doc_ids], "<i8")
    known = np.array([k is not None for k in doc_ids])
    return (MAGIC + struct.pack("<QQQ", order, len(docs), len(ids)) + keys.tobytes() + known.tobytes()
            + ends.tobytes() + pack_codes(ids))


class ByteLevelEncoder:
    """Token ids of whole texts, exactly as the ``tokenizers`` library gives them.

    Its byte-level splitting never joins a word with the white space after it,
    so words can be encoded apart and remembered.  Texts with uncommon white
    space or with an added token's string go to the library whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.added = [x["content"] for x in spec.get("added_tokens", [])]
        self.by_word = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
                        and not spec.get("normalizer"))
        self.words = WordMemo(self._encode_each)
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])

    def _encode_each(self, words: list[str]) -> list[bytes]:
        # Encoded as one text, then cut where each word's bytes end.
        text = (" " + " ".join(words)).replace(" \n", "\n")
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        sizes = np.fromiter(map(len, map(str.encode, words)), np.int64, len(words))
        sizes += ~np.fromiter(map(str.startswith, words, repeat("\n")), bool, len(words))  # the space before
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes)) + 1
        data = ids.tobytes()
        return [data[4 * a:4 * b] for a, b in zip([0, *cuts[:-1]], cuts)]

    def _is_plain(self, text: str) -> bool:
        return (self.by_word and text[:1] not in ("", " ", "\n") and text[-1] not in " \n" and "  " not in text
                and " \n" not in text and "\n " not in text and "\n\n" not in text
                and not any(x in text for x in self.added) and not OTHER_SPACE.search(text))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        plain = [i for i, t in enumerate(texts) if self._is_plain(t)]
        words = [texts[i].replace("\n", " \n").split(" ") for i in plain]
        first = self.tokenizer.encode_batch([w[0] for w in words], add_special_tokens=False)
        later = self.words.join([w[1:] for w in words])
        out: list = [None] * len(texts)
        for i, a, b in zip(plain, first, later):
            out[i] = np.concatenate([np.array(a.ids, "<u4"), np.frombuffer(b, "<u4")])
        for i, text in enumerate(texts):
            if out[i] is None:
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return out


_encoders: dict[int, ByteLevelEncoder] = {}


def _encoder(tokenizer_json: str) -> ByteLevelEncoder:
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = ByteLevelEncoder(tokenizer_json)
    return _encoders[key]


def write_token_shards(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id",
                       text: str = "text") -> None:
    """Writes the ids of every text, each followed by ``end_id``, in ascending order of ``key``.

    A null text counts as empty.  Rows without a key come first; rows with
    equal keys stand side by side, ordered by their text.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        keys, ids, size, n = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            data = pack_shard((part << 32) + n, keys, ids)
            return pa.RecordBatch.from_pydict({"value": pa.array([data], pa.binary())})

        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                keys += some.column(0).to_pylist()
                new = [np.append(x, np.uint32(end_id)) for x in encode([t or "" for t in some.column(1).to_pylist()])]
                ids += new
                size += sum(map(len, new))
                if size >= SHARD_IDS:
                    yield shard()
                    keys, ids, size, n = [], [], 0, n + 1
        if keys:
            yield shard()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie", "text").select("key", "text")
    (rows.mapInArrow(shards, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``shard`` (ascending with the documents), ``place`` in it, ``doc_id``,
    ``local_start`` (ids before it in the shard), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                shard = TokenShard(data.as_buffer())
                raw = memoryview(shard.ids().astype("<u4").tobytes())
                ends = shard.ends.astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(np.full(len(ends), shard.order, np.int64)), "place": pa.array(np.arange(len(ends))),
                    "doc_id": pa.array(shard.doc_ids, mask=~shard.has_id), "local_start": pa.array(starts),
                    "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())})

    schema = T.StructType([T.StructField(x, T.LongType()) for x in
                           ("shard", "place", "doc_id", "local_start", "n_tokens", "ids_crc32")])
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(documents, schema)


def document_starts(documents: DataFrame) -> DataFrame:
    """Adds ``start``, the ids of all documents before each one, to rows of ``read_token_shards``.

    The running sum goes over one row per shard of millions of ids.
    """
    from pyspark.sql import Window

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = documents.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    return documents.join(shards, "shard").withColumn("start", F.col("shard_start") + F.col("local_start"))
