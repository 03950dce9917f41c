"""Document quality from rules that vote or abstain.

No single rule decides.  Each rule votes good (1), bad (0) or abstains (null).
How often a rule is right is estimated from the votes alone: expectation-
maximisation alternates between the probability that a text is good, given the
rules' accuracies, and the accuracies, given those probabilities.  Texts with
equal votes are alike to the model, so it runs over the counts of vote
patterns: at most 3 to the number of rules, however many documents there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.llm.words import SPACES, distinct, shingles, word_hashes

SYMBOLS = b"#*$%&|<>"
FACTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct",
         "n_upper", "n_lower", "n_marks", "n_signs"]


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SPACE, _SYMBOL, _MARK = _table(SPACES), _table(SYMBOLS), _table(b"!?")
_SIGN = _table(bytes(c for c in range(33, 127) if not chr(c).isalpha()))


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words inside any run of ``size`` words that the text has at least twice."""
    if len(words) <= size:
        return 0
    runs = shingles(words, size)
    _, place, counts = np.unique(runs, return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    hit = np.flatnonzero(counts[place] > 1)
    np.add.at(edge, hit, 1)
    np.add.at(edge, hit + size, -1)
    return int((np.cumsum(edge) > 0).sum())


def _facts(data: bytes | None) -> tuple[int, ...]:
    data = data or b""
    a = np.frombuffer(data, np.uint8)
    words = word_hashes(data, fold=False)[0]
    lines = [x for x in data.split(b"\n") if x.strip(SPACES)]
    kinds = np.bincount(a, minlength=256)
    chars = len(a) - int(kinds[128:192].sum())
    return (len(words), chars - int(kinds[_SPACE].sum()), int(kinds[_SYMBOL].sum()), len(lines),
            len(lines) - len(set(lines)), repeated_words(words), len(distinct(words)),
            int(kinds[65:91].sum()), int(kinds[97:123].sum()), int(kinds[_MARK].sum()), int(kinds[_SIGN].sum()))


@F.pandas_udf(T.StructType([T.StructField(x, T.LongType()) for x in FACTS]))
def _text_facts(data: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_facts(x) for x in data], columns=FACTS)


def text_facts(text: Column) -> Column:
    """Counts that the rules judge; a null text counts as empty."""
    return _text_facts(F.encode(text, "utf-8"))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), None).when(bad, 0).when(good, 1).cast("int")


def rule_votes(facts: str = "facts") -> dict[str, Column]:
    """The rules, by name.  Between its two bounds a rule abstains."""
    f = lambda name: F.col(f"{facts}.{name}").cast("double")
    per_word = lambda name: F.try_divide(f(name), f("n_words"))
    length, symbols, marks = per_word("word_chars"), per_word("n_symbols"), per_word("n_marks")
    upper = F.try_divide(f("n_upper"), f("n_upper") + f("n_lower"))
    signs = F.try_divide(f("n_signs"), f("word_chars"))
    lines, repeats = F.try_divide(f("n_dup_lines"), f("n_lines")), per_word("n_repeat_words")
    variety = F.when(f("n_words") >= 50, per_word("n_distinct"))
    return {
        "word_length": _vote(length, length.between(3, 11), (length < 2) | (length > 16)),
        "symbols": _vote(symbols, symbols < 0.1, symbols > 0.3),
        "signs": _vote(signs, signs < 0.07, signs > 0.15),
        "capitals": _vote(upper, upper < 0.2, upper > 0.5),
        "exclamations": _vote(marks, marks < 0.1, marks > 0.5),
        "repeated_lines": _vote(lines, lines < 0.1, lines > 0.5),
        "repeated_words": _vote(repeats, repeats < 0.05, repeats > 0.2),
        "variety": _vote(variety, variety > 0.3, variety < 0.15),
    }


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Share of good texts and each rule's accuracies on (good, bad) texts.

    ``votes``: a row for each pattern, with nan where a rule abstains;
    ``counts``: texts with the pattern.  Rules know different faults, so few
    agree on a bad text, and the votes alone could make one fault the only one.
    The estimate therefore leans on what rules are written for: they seldom
    fault a good text (1 in 100) and see some bad ones (3 in 10).  These beliefs
    weigh as much as twice and a twentieth of all texts.
    """
    good, bad = votes == 1, votes == 0
    chance = np.where(bad.any(axis=1), 0.1, 0.95)
    share, right, total = 0.9, np.full((votes.shape[1], 2), 0.8), counts.sum()
    for _ in range(rounds):
        on_good, on_bad = counts * chance, counts * (1 - chance)
        share = float(np.clip(on_good.sum() / total, 0.5, 0.99))
        right[:, 0] = (on_good @ good + 0.99 * total * 2) / (on_good @ (good | bad) + total * 2)
        right[:, 1] = (on_bad @ bad + 0.3 * total / 20) / (on_bad @ (good | bad) + total / 20)
        new = posterior(votes, share, right)
        if np.abs(new - chance).max() < 1e-9:
            break
        chance = new
    return share, right


def posterior(votes: np.ndarray, share: float, right: np.ndarray) -> np.ndarray:
    """Probability that a text with these votes is good."""
    good, bad = votes == 1, votes == 0
    odds = np.log(share / (1 - share)) + good @ np.log(right[:, 0] / (1 - right[:, 1])) + bad @ np.log((1 - right[:, 0]) / right[:, 1])
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``facts`` (counts), ``votes`` and ``good_probability`` to each row.

    A text without words gets only abstentions, so the share of good texts is
    its probability.  Columns of these names in ``docs`` are replaced.
    """
    rules = rule_votes()
    judged = (docs.withColumn("facts", text_facts(F.col(text)))
              .withColumn("votes", F.struct(*[v.alias(k) for k, v in rules.items()])))
    patterns = judged.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).select("votes.*", "n").toPandas()
    if not len(patterns):
        return judged.withColumn("good_probability", F.lit(None).cast("double"))
    share, right = estimate_accuracies(patterns[list(rules)].to_numpy("float64"), patterns["n"].to_numpy("float64"))
    odds = F.lit(float(np.log(share / (1 - share))))
    for name, (on_good, on_bad) in zip(rules, right):
        vote = F.col(f"votes.{name}")
        odds += (F.when(vote == 1, float(np.log(on_good / (1 - on_bad))))
                 .when(vote == 0, float(np.log((1 - on_good) / on_bad))).otherwise(0.0))
    return judged.withColumn("good_probability", 1 / (1 + F.exp(-odds)))
