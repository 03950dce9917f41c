"""SentencePiece encoding in which every piece knows the source bytes it stands for.

The model's compiled character map rewrites a text before it is cut into
pieces: at each position the longest known prefix is replaced.  The normaliser
here applies the same map and keeps, for each byte it puts out, where that byte
came from.  Pieces cover the normalised text without gaps, so their lengths
lead back to spans of the original text.
"""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchcredit.llm.word_memo import WordMemo

SPACE_MARK = "▁"


def _fields(data: bytes) -> list[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    out, at = [], 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            out.append((tag >> 3, number()))
        else:
            size = number() if tag & 7 == 2 else 8 if tag & 7 == 1 else 4
            out.append((tag >> 3, data[at:at + size]))
            at += size
    return out


class CharacterMap:
    """Longest-prefix replacement by a compiled map: a double-array trie over
    UTF-8 bytes whose values point to zero-ended replacements."""

    def __init__(self, compiled: bytes = b""):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest key that starts at ``at``, and its replacement."""
        found = None
        unit = self.units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[end]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The new text, and for each of its bytes the start and end of its source."""
        if not self.units:
            places = np.arange(len(text))
            return text, places, places + 1
        out, starts, ends, at = bytearray(), [], [], 0
        while at < len(text):
            found = self.longest(text, at)
            if found:
                size, new = found
                starts += [at] * len(new)
                ends += [at + size] * len(new)
            else:
                size = 1 if text[at] < 0xC0 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
                new = text[at:at + size]
                starts += range(at, at + len(new))
                ends += range(at + 1, at + 1 + len(new))
            out += new
            at += size
        return bytes(out), np.array(starts, np.int64), np.array(ends, np.int64)


class PieceEncoder:
    """Ids as the ``sentencepiece`` library gives them, with source spans.

    Needs a model with byte fallback, in which no piece is unknown.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        fields = _fields(model)
        norm = dict(next((_fields(v) for k, v in fields if k == 3), []))
        pieces = [dict(_fields(v)) for k, v in fields if k == 1]
        if not any(p.get(3) == 6 for p in pieces):
            raise ValueError("the model has no byte fallback")
        self.map = CharacterMap(norm.get(2, b""))
        self.prefix, self.squeeze = norm.get(3, 1), norm.get(4, 1)
        names = [p[1].decode() for p in pieces]
        self.lengths = np.array([0 if p.get(3) == 3 else 1 if p.get(3) == 6 else len(n.replace(SPACE_MARK, " ").encode())
                                 for p, n in zip(pieces, names)], np.int64)
        # Words can be encoded apart if no piece reaches from a word into the space after it, or past a line end.
        self.by_word = (self.prefix and not self.squeeze and not self.map.units
                        and not any(SPACE_MARK in n.lstrip(SPACE_MARK) or "\n" in n for n in names))
        self.mark = self.library.piece_to_id(SPACE_MARK)
        self.words = WordMemo(lambda words: [np.array(x, "<i4").tobytes() for x in self.library.encode(words, num_threads=1)])
        self.lines = WordMemo(self._line_starts)

    def _line_starts(self, words: list[str]) -> list[bytes]:
        # The library puts a space mark before each text; nothing joins it with a line end.
        return [np.array(x[1:], "<i4").tobytes() for x in self.library.encode(words, num_threads=1)]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        out: list = [None] * len(texts)
        plain = [i for i, t in enumerate(texts) if self.by_word and t and t[0] != " " and t[-1] != " " and "  " not in t]
        for i, ids in zip(plain, self.words.join([texts[i].split(" ") for i in plain])):
            out[i] = np.frombuffer(ids, "<i4")
        rest = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(rest, self.library.encode([texts[i] for i in rest], num_threads=1)):
            out[i] = np.array(ids, "<i4")
        return out

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) source byte of each piece; an added space mark has none."""
        source = text.encode()
        norm, starts, ends = self.map.apply(source)
        mark = SPACE_MARK.encode()
        if mark in norm:  # in the source too, it reads as one space
            marks = np.array([m.start() for m in re.finditer(mark, norm)])
            ends[marks] = ends[marks + 2]
            rest = np.concatenate([marks + 1, marks + 2])
            starts, ends, norm = np.delete(starts, rest), np.delete(ends, rest), norm.replace(mark, b" ")
        if self.squeeze:
            a = np.frombuffer(norm, np.uint8) == 32
            kept = ~(a & np.concatenate([[True], a[:-1]]))
            if len(kept) and kept.any() and a[np.flatnonzero(kept)[-1]]:
                kept[np.flatnonzero(kept)[-1]] = False
            starts, ends = starts[kept], ends[kept]
        if self.prefix and len(starts):
            starts, ends = np.insert(starts, 0, starts[0]), np.insert(ends, 0, starts[0])
        last = np.cumsum(self.lengths[ids])
        first = last - self.lengths[ids]
        if len(last) and last[-1] != len(starts):
            raise ValueError("pieces and normalised text differ in length")
        size = len(source)
        starts, ends = np.append(starts, size), np.append(ends, size)
        return starts[first], np.where(last > first, ends[np.maximum(last - 1, 0)], starts[first])


_encoders: dict[int, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_pieces(text: Column, model: bytes, end: bool = True) -> Column:
    """Struct of ``ids`` and of ``starts`` and ``ends``, the source bytes of each piece.

    ``end`` adds the model's end id, whose span is empty.  A null text counts
    as empty.  ``model`` is the content of a model file.
    """

    @F.arrow_udf("struct<ids: array<int>, starts: array<int>, ends: array<int>>")
    def encode(column: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        stop = np.array([encoder.library.eos_id()] if end else [], "<i4")
        parts: list[list[np.ndarray]] = [[], [], []]
        for at in range(0, len(column), 256):
            texts = [t or "" for t in column.slice(at, 256).to_pylist()]
            for text, ids in zip(texts, encoder.ids(texts)):
                ids = np.concatenate([ids, stop])
                for part, values in zip(parts, (ids, *encoder.spans(text, ids))):
                    part.append(values.astype(np.int32))
        offsets = pa.array(np.cumsum([0, *map(len, parts[0])]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(p) if p else [], pa.int32())) for p in parts]
        return pa.StructArray.from_arrays(lists, names=["ids", "starts", "ends"])

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; null for null."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        library = _encoder(model).library
        texts: list[str | None] = []
        for at in range(0, len(column), 256):  # ids take ten times the memory as Python numbers
            texts += [None if x is None else library.decode(x) for x in column.slice(at, 256).to_pylist()]
        return pa.array(texts, pa.string())

    return decode(ids)
