"""Finds credentials in documents through an inverted index of trigrams.

From each rule's pattern follows which three-letter sequences a match must
have: a choice of sets, of which one must be there in full.  The index lists,
for each of these trigrams, the documents that have it.  Intersecting the lists
leaves few documents for the patterns themselves.  A rule without such trigrams
is tried on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` is tried from left to right without overlaps; a match counts if
    its group ``group`` (0: all of it) has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# In order of precedence where spans start together.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def _strings(parsed) -> list[tuple[list[str], str]]:
    """Ways to match a parsed pattern: complete literal runs, and the run still open at the end."""
    ways: list[tuple[list[str], str]] = [([], "")]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            ways = [(runs, last + chr(value)) for runs, last in ways]
        elif name == "BRANCH" or name == "SUBPATTERN":
            inner = [w for x in value[1] for w in _strings(x)] if name == "BRANCH" else _strings(value[-1])
            # Where a branch begins, its first run carries on the one before it.
            ways = [(runs + [last + (more + [end])[0]] + more[1:], end) if more else (runs, last + end)
                    for runs, last in ways for more, end in inner]
        elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1 and all(str(o) == "LITERAL" for o, _ in value[2]):
            ways = ways + [(runs, last + "".join(chr(v) for _, v in value[2])) for runs, last in ways]
        else:
            ways = [(runs + [last], "") for runs, last in ways]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match has all of at least one set.  Empty: no condition."""
    sets = []
    for runs, last in _strings(_parser.parse(pattern)):
        found = frozenset(r[i:i + 3].lower() for r in [*runs, last] for i in range(len(r) - 2))
        if not found:
            return []
        sets.append(found)
    return list(dict.fromkeys(sets))


def candidates(docs: DataFrame, key: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``_key``, ``_hash`` (of the text) and ``_kinds``, the indexed rules that may match."""
    terms = [(t, rule.kind, n, len(terms)) for rule in rules for n, terms in enumerate(trigram_query(rule.pattern)) for t in terms]
    needed = sorted({t[0] for t in terms})
    lowered = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"), F.lower(F.col(text)).alias("low"))
    present = F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in needed])
    postings = lowered.select("_key", "_hash", F.explode(F.array_compact(present)).alias("trigram")).distinct()
    query = docs.sparkSession.createDataFrame(terms, "trigram string, kind string, choice int, size int")
    return (postings.join(query, "trigram").groupBy("_key", "_hash", "kind", "choice", "size").agg(F.count(F.lit(1)).alias("n"))
            .where("n = size").groupBy("_key", "_hash").agg(F.collect_set("kind").alias("_kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches, from the lengths of the matches and of the text between them."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    between = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def add(state: Column, match: Column) -> Column:
        begin = state["end"] + F.length(match["gap"])
        end = begin + F.length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(match["part"]) >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("end"), kept.alias("spans"))

    matches = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("whole"), part.alias("part"))
    return F.when(F.size(whole) > 0, F.aggregate(matches, start, add, lambda s: s["spans"])).otherwise(start["spans"])


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``secrets`` to each document: structs of ``start``, ``order``, ``end`` and ``kind``, by start.

    Places count code points, ends are exclusive, ``order`` is the rule's place
    among the rules.  Null texts have none.  Rows that repeat a document get the
    same result.  A column ``secrets`` in ``docs`` is replaced.
    """
    maybe = candidates(docs, key, text, rules)
    out = docs.drop("secrets").withColumn("_hash", F.xxhash64(text))
    out = out.join(maybe, out[key].eqNullSafe(maybe["_key"]) & (out["_hash"] == maybe["_hash"]), "left").drop("_key", "_hash")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col(text), rule, order)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("_kinds", rule.kind), spans).otherwise(none)
        found.append(F.coalesce(spans, none))
    return out.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_kinds")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, by: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by ``by``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], before, F.lit(by))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    changed = F.aggregate(spans, start, cut, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
