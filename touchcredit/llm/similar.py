"""Joins documents whose sets of word shingles are nearly equal, by their sizes.

Two sets of sizes a and b with a Jaccard similarity of at least
``PERCENT`` / 100 share at least (a + b) * PERCENT / (100 + PERCENT) shingles.

*Light* sets list all their subsets of the sizes that a partner could share;
two similar sets have one of them in common.  That is exact but explodes with
the size.  *Heavy* sets go through inverted lists instead: the hash range is cut
into a few more parts than similar sets can have differences, so some parts must hold
the same shingles, and each list names the sets with one content of one part.
Sets with more empty parts than that, which chance makes rare, are also listed
by the smallest shingles of which similar sets must share one.  The boundary is
where subsets begin to cost more than lists; sets just below it take both ways.

A passage that many texts quote fills long lists.  Similar heavy sets share several
lists, though, so each set leaves as many of its longest lists as it can spare: the
shortest list that two similar sets share keeps both.  Sets left in no list have no partner.

A list names candidates, not pairs, and lists with the same sets count as one.
Each list has a hub, its set with the most in common with others: of the near
copies of a text that is the text itself.  Each set is first compared with the
hub of most of its lists, which joins large groups of near copies at once;
afterwards only sets of one list that still belong to different groups are
compared.  Every comparison is over the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.components import connected_components
from touchcredit.llm.staging import Staging
from touchcredit.llm.words import distinct, mix, shingles, word_hashes

SIZE = 4
PERCENT = 85
LIST_COST = 4  # rows that one row in a list is worth, as its set must still be compared
SMALL_TABLE = 2_000_000
SKETCH = 16  # numbers of 64 bits in the sketch of a set
STAR_ROUNDS = 2
AT_ONCE = 200  # texts whose keys a worker holds


def shingle_set(data: bytes | None, size: int = SIZE) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A-Z read as a-z."""
    return distinct(shingles(word_hashes(data or b"")[0], size))


def shared_sizes(n: int, percent: int = PERCENT) -> list[int]:
    """Numbers of shingles that a set of ``n`` may have to share with a similar set."""
    partners = range(max(1, -(-n * percent // 100)), n * 100 // percent + 1)
    return sorted({-(-(n + m) * percent // (100 + percent)) for m in partners})


def size_class(n: int) -> tuple[int, int]:
    """Lower and upper bound of the sizes that are cut into as many parts as ``n``."""
    low, high = 1, 1
    while n > high:
        low, high = high + 1, max(high + 1, high * 3 // 2)
    return low, high


def part_count(low: int, high: int, percent: int = PERCENT) -> tuple[int, int]:
    """Parts for sets of ``low`` to ``high``, and how many of them similar sets agree on.

    More agree than the smallest such set is likely to leave empty.
    """
    differ = 2 * high * (100 - percent) // (100 + percent)
    empty = (differ + 1) * exp(-low * percent / 100 / (differ + 1))
    agree = 1 + ceil(empty + 3 * sqrt(empty))
    return differ + agree, agree


def light_boundary(percent: int = PERCENT) -> int:
    """Largest size whose subsets cost no more than its lists."""
    n = 1
    while sum(comb(n + 1, c) for c in shared_sizes(n + 1, percent)) <= LIST_COST * part_count(*size_class(n + 1), percent)[0]:
        n += 1
    return n


def signatures(own: np.ndarray, light: int, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set; any two similar sets have one in common."""
    return spare_signatures(own, light, percent)[0]


def spare_signatures(own: np.ndarray, light: int, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set, and for each key a number k.

    Of its keys with the same k, a set can do without the k that most sets
    have: it still has a key in common with any similar set that does the same.
    """
    n, keys, spare = len(own), [], []
    values = mix(own)
    if n <= light:
        for c in shared_sizes(n, percent):
            left = np.array([values[list(out)].sum() for out in combinations(range(n), n - c)], np.uint64)
            keys.append(mix(values.sum() - left + np.uint64(c)))
            spare.append(0)
    bounds = size_class(n)
    classes = [bounds] if n * 100 >= percent * (light + 1) else []
    if n * 100 // percent > max(bounds[1], light):
        classes.append(size_class(bounds[1] + 1))
    for low, high in classes:
        parts, agree = part_count(low, high, percent)
        part = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        tag = np.uint64(high << 32)
        empty = parts - len(first)
        keys.append(mix(np.add.reduceat(values, first) + mix(part[first] + tag)))
        spare.append(max(0, agree - empty - 1))  # at least agree - empty parts of both sets hold the same shingles
        if empty >= agree:
            keys.append(mix(values[:n - -(-n * percent // 100) + 1] + tag))
            spare.append(0)
    return (np.concatenate(keys), np.repeat(np.array(spare, np.int32), [*map(len, keys)])) if keys else (own[:0], np.zeros(0, np.int32))


def _name(own: np.ndarray) -> int:
    """A signed 64-bit name of a set."""
    return int(mix(own + np.uint64(1)).sum().view(np.int64))


def _describe(size: int):
    """Size, name and sketch of each document's set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                some = batch.slice(at, AT_ONCE)
                counts, names, sketches = [], [], []
                for data in some.column(1):
                    own = shingle_set(data.as_py(), size)
                    counts.append(len(own))
                    names.append(_name(own))
                    odd = np.bincount((own & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
                    sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(range(0, SKETCH * len(names) + 1, SKETCH), pa.int32()), pa.array(np.concatenate(sketches))),
                ], names=["doc", "n", "same", "sketch"])
    return describe


def _list_keys(light: int, size: int, percent: int):
    """A row for each list that a set is in; once for all its copies in one task."""
    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                keys, spare, names = [], [], []
                for data in batch.column(0).slice(at, AT_ONCE):
                    own = shingle_set(data.as_py(), size)
                    name = _name(own)
                    if len(own) and name not in seen:
                        seen.add(name)
                        found = spare_signatures(own, light, percent)
                        keys.append(found[0].view(np.int64))
                        spare.append(found[1])
                        names.append(name)
                if keys:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.repeat(np.array(names, np.int64), [*map(len, keys)])),
                                                      pa.array(np.concatenate(spare))], names=["key", "same", "spare"])
    return list_keys


def _may_match(percent: int) -> Column:
    """False where sizes or sketches rule out that sets ``a`` and ``b`` are similar.

    A sketch has the parity of the shingles in each of its bits, so two sets
    differ in at least as many shingles as their sketches in bits.
    """
    bits = sum((F.bit_count(F.col(f"a_s{i}").bitwiseXOR(F.col(f"b_s{i}"))) for i in range(SKETCH)), F.lit(0))
    return ((F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent)
            & (bits * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)))


def _side(sets: DataFrame, side: str) -> DataFrame:
    """The sets on one side of a pair."""
    return sets.select(F.col("same").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in sets.columns if c != "same"])


class SetJoin:
    """Finds the links between the documents of one table.

    Copies of a text have one set, which is listed and compared once for all of them.
    """

    def __init__(self, docs: DataFrame, key: str, text: str, size: int, percent: int):
        self.staging = Staging(docs.sparkSession, "similar")
        self.size, self.percent = size, percent
        self.docs = docs.select(F.col(key).cast("long").alias("doc"), F.encode(F.col(text), "utf-8").alias("data"))
        self.rows = self.staging.keep(self.docs.mapInArrow(_describe(size), "doc long, n long, same long, sketch array<long>"), "rows")
        own = self.rows.where("n > 0 AND doc IS NOT NULL")
        # ``doc`` is the smallest document with the set.
        self.sets = self.staging.keep(own.groupBy("same", "n", *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH)])
                                      .agg(F.min("doc").alias("doc"), F.max("doc").alias("last")), "sets")

    def copies(self) -> DataFrame:
        """Links each document to the smallest one with the same set."""
        several = self.sets.where("doc < last").select("same", F.col("doc").alias("a"))
        return self.rows.where("n > 0").select("same", F.col("doc").alias("b")).join(several, "same").where("a <> b").select("a", "b")

    def lists(self) -> DataFrame:
        """``key``, ``same``, ``hub`` and ``times`` (how often it was found) for each list of several sets."""
        rows = self.docs.where("doc IS NOT NULL").select("data").mapInArrow(_list_keys(light_boundary(self.percent), self.size, self.percent),
                                                                           "key long, same long, spare int")
        by = Window.partitionBy("key").orderBy("same")
        whole = by.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        rows = rows.select("*", F.first("same").over(whole).alias("first"), F.last("same").over(whole).alias("last"),
                           F.count(F.lit(1)).over(whole).alias("length"), F.lag("same").over(by).alias("before"))
        rows = rows.where("first < last AND (before IS NULL OR before < same)").select("key", "same", "spare", "length")
        longest = Window.partitionBy("same", "spare").orderBy(F.desc("length"), "key")
        rows = rows.withColumn("common", F.sum("length").over(Window.partitionBy("same"))).withColumn("place", F.row_number().over(longest))
        members = Window.partitionBy("key")
        rows = rows.where("place > spare").select(
            "same", F.bit_xor(F.xxhash64("same")).over(members).alias("key"), F.count(F.lit(1)).over(members).alias("length"),
            F.max(F.struct("common", "same")).over(members)["same"].alias("hub"))
        return self.staging.keep(rows.where("length > 1").groupBy("key", "same", "hub").agg(F.count(F.lit(1)).alias("times")), "lists")

    def candidates(self, pairs: DataFrame) -> DataFrame:
        """The pairs of sets (``a``, ``b``) that may be similar, with their smallest documents ``a_doc`` and ``b_doc``."""
        pairs = pairs.join(_side(self.sets, "a"), "a").join(_side(self.sets, "b"), "b").where(_may_match(self.percent))
        return self.staging.keep(pairs.select("a", "b", "a_doc", "b_doc").distinct(), "pairs")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Those of the candidates whose whole sets are similar."""
        needed = pairs.select(F.col("a").alias("same"), F.col("a_doc").alias("doc")).union(pairs.select("b", "b_doc")).distinct()
        needed = self.staging.keep(needed, "needed")
        n_needed = needed.count()
        if not n_needed:
            return pairs
        if n_needed <= SMALL_TABLE:  # 16 bytes a row
            needed = F.broadcast(needed)
        size, percent = self.size, self.percent

        def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The sets themselves, without those of other texts under the same id."""
            for batch in batches:
                for at in range(0, len(batch), AT_ONCE):
                    some = batch.slice(at, AT_ONCE)
                    found = [(name.as_py(), shingle_set(data.as_py(), size)) for name, data in zip(some.column(0), some.column(1))]
                    found = [(name, own.tobytes()) for name, own in found if _name(own) == name]
                    yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())],
                                                     names=["same", "grams"])

        @F.arrow_udf("boolean")
        def near(a: pa.Array, b: pa.Array) -> pa.Array:
            out = []
            for x, y in zip(a, b):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * both >= percent * (len(x) + len(y) - both) > 0)
            return pa.array(out, pa.bool_())

        sets = self.staging.keep(self.docs.join(needed, "doc").select("same", "data").mapInArrow(grams, "same long, grams binary"), "grams")
        pairs = (pairs.join(sets.withColumnsRenamed({"same": "a", "grams": "a_grams"}), "a")
                 .join(sets.withColumnsRenamed({"same": "b", "grams": "b_grams"}), "b"))
        return self.staging.keep(pairs.where(near("a_grams", "b_grams")).select("a", "b", "a_doc", "b_doc").distinct(), "similar")

    def groups(self, links: DataFrame) -> DataFrame:
        """``node`` and ``component`` of the sets with links."""
        return self.staging.keep(connected_components(links.select("a", "b"), self.staging), "groups")

    def linking(self, pairs: DataFrame, links: DataFrame) -> DataFrame:
        """``links`` and similar ones of the candidates, enough to join all sets that these join.

        Near copies form many pairs.  So each set first meets only the smallest
        of its partners, and pairs that this has brought together are dropped.
        """
        for _ in range(STAR_ROUNDS):
            stars = pairs.groupBy("b").agg(F.min(F.struct("a", "a_doc", "b_doc")).alias("pair")).select("pair.a", "b", "pair.a_doc", "pair.b_doc")
            stars = self.staging.keep(stars, "stars")
            links = links.union(self.similar(stars))
            groups = self.groups(links)
            part = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_part"))
            pairs = pairs.join(stars, ["a", "b"], "left_anti").join(part("a"), "a", "left").join(part("b"), "b", "left")
            apart = F.coalesce("a_part", "a") != F.coalesce("b_part", "b")
            pairs = self.staging.keep(pairs.where(apart).select("a", "b", "a_doc", "b_doc"), "apart")
            if pairs.isEmpty():
                return links
        return links.union(self.similar(pairs))

    def components(self) -> DataFrame:
        """``node`` and ``component`` of all documents with links."""
        lists = self.lists()
        # Of the hubs of its lists, each set first meets the one with which it shares most lists.
        shared = lists.where("hub <> same").groupBy("same", "hub").agg(F.sum("times").alias("n"))
        stars = shared.groupBy("same").agg(F.max(F.struct("n", "hub"))["hub"].alias("a")).select("a", F.col("same").alias("b"))
        links = self.similar(self.candidates(stars))
        groups = self.groups(links)
        rows = self.staging.keep(lists.select("key", "same").join(groups, lists["same"] == groups["node"], "left")
                                 .select("key", "same", F.coalesce("component", "same").alias("part")), "parted")
        # In each list one group, the largest by count, meets the others but not itself.
        sizes = rows.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
        main = (sizes.groupBy("key").agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.count(F.lit(1)).alias("parts"))
                .where("parts > 1").select("key", "main"))
        open_lists = rows.join(main, "key").join(self.sets, "same").select("key", "same", "part", "main", "n", *[f"s{i}" for i in range(SKETCH)])
        open_lists = self.staging.keep(open_lists, "open")
        side = lambda s: _side(open_lists, s)
        # The join itself weeds out pairs, so that a long list never becomes as many rows as it has pairs.
        rest = (side("a").join(side("b").where("b_part <> b_main").withColumnRenamed("b_key", "a_key"), "a_key")
                .where(_may_match(self.percent) & F.expr("a_part <> b_part AND (a_part = a_main OR a < b)")))
        rest = self.candidates(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        links = self.linking(rest, links).select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b"))
        return connected_components(links.union(self.copies()), self.staging)


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) for each row.

    A text of fewer than ``size`` words is one shingle.  Texts that are null or
    have no words have none and stay alone.  Rows that share an id count as one
    document with the links of all; rows without an id have no component.
    """
    join = SetJoin(docs, key, text, size, percent)
    found = join.staging.keep(join.components(), "components")
    return (join.rows.join(found, join.rows["doc"] == found["node"], "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")))
