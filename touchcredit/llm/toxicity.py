"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Clean examples are never needed.  Unlabelled text is a mixture that holds a
known share of toxic text (the class prior), so the risk on clean text is the
risk on the mixture less the prior's part of it.  That difference cannot be
negative; where a step makes it so, the model is fitting single documents and
the step is taken back (non-negative positive-unlabelled learning).

A text is described by which words and word beginnings it has, whatever its
length.  A null or empty text has none and gets the model's base score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.words import distinct, word_hashes

BITS = 20
HEADS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    features: np.ndarray
    weights: np.ndarray


def text_features(data: bytes | None) -> np.ndarray:
    """Sorted distinct feature numbers of a text."""
    found = np.concatenate(word_hashes(data or b"", heads=HEADS))
    return distinct((found >> np.uint64(64 - BITS)).astype(np.int32))


def fit_non_negative(toxic: list[np.ndarray], mixed: list[np.ndarray], prior: float, min_toxic: int = 3,
                     min_share: float = 0.01, min_lift: float = 3.0, steps: int = 300, rate: float = 0.05,
                     shrink: float = 1e-4) -> ToxicityModel:
    """Logistic model minimising ``prior * R+(toxic) + max(0, R-(mixed) - prior * R-(toxic))``.

    ``toxic`` and ``mixed`` hold the features of each text.  A feature counts
    if at least ``min_toxic`` and ``min_share`` of the toxic texts have it,
    ``min_lift`` times as often as mixed ones: the rest tells single texts
    apart, not toxic from clean.  Without toxic texts every score is the prior.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    base = float(np.log(prior / (1 - prior)))
    if not toxic or not mixed:
        return ToxicityModel(base, np.zeros(0, np.int64), np.zeros(0))
    counts, others = (np.bincount(np.concatenate(x), minlength=1 << BITS) for x in (toxic, mixed))
    kept = np.flatnonzero((counts >= max(min_toxic, min_share * len(toxic)))
                          & (counts / len(toxic) >= min_lift * others / len(mixed)))
    if not len(kept):
        return ToxicityModel(base, np.zeros(0, np.int64), np.zeros(0))
    place = np.full(1 << BITS, -1)
    place[kept] = np.arange(len(kept))
    texts = [place[t] for t in toxic + mixed]
    texts = [t[t >= 0] for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    column = np.concatenate(texts)
    n_toxic, n_mixed = len(toxic), len(mixed)
    w, bias = np.zeros(len(kept)), base
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(row, w[column], len(texts))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = -np.log1p(-np.minimum(p, 1 - 1e-12))
        clean_risk = as_clean[n_toxic:].mean() - prior * as_clean[:n_toxic].mean()
        on_clean = np.concatenate([-prior * p[:n_toxic] / n_toxic, p[n_toxic:] / n_mixed])
        if clean_risk >= 0:
            g = on_clean
            g[:n_toxic] += prior * (p[:n_toxic] - 1) / n_toxic
        else:
            g = -on_clean
        grad = np.append(np.bincount(column, g[row], len(kept)) + shrink * w, g.sum())
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad ** 2
        change = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - change[:-1], bias - change[-1]
    return ToxicityModel(float(bias), kept, w)


def _draw(texts: DataFrame, key: str, text: str, seed: int) -> Column:
    """A number from 0 to 1 for each row: repeatable, and different for copies of a text."""
    return F.pmod(F.xxhash64(texts[key], texts[text], F.lit(seed)), F.lit(1_000_000)) / 1e6


def training_sample(texts: DataFrame, labels: DataFrame, text: str, toxic: str, key: str, toxic_share: float, mixed_share: float) -> DataFrame:
    """``data`` of the drawn rows, and whether they serve as ``confirmed`` toxic and as ``unlabelled`` text.

    The draw is made on keys and hashes.  Only the texts of drawn rows are
    fetched, by a broadcast of the draw, which the shares keep small.
    """
    place = F.xxhash64(texts[key], texts[text])
    rows = texts.select(texts[key].alias("key"), place.alias("place"), _draw(texts, key, text, 1).alias("a"), _draw(texts, key, text, 2).alias("b"))
    drawn = (rows.join(labels.select(F.col(key).alias("key"), F.col(toxic).alias("toxic")), "key", "left")
             .select("place", F.expr("coalesce(toxic = 1, false)").alias("toxic"), "a", "b")
             .select("place", (F.col("toxic") & (F.col("a") < toxic_share)).alias("confirmed"), (F.col("b") < mixed_share).alias("unlabelled"))
             .where("confirmed OR unlabelled").groupBy("place").agg(F.bool_or("confirmed").alias("confirmed"), F.bool_or("unlabelled").alias("unlabelled")))
    return (texts.select(place.alias("place"), F.encode(texts[text], "utf-8").alias("data"))
            .join(F.broadcast(drawn), "place").select("data", "confirmed", "unlabelled"))


def train_toxicity(texts: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", max_toxic: int = 3000,
                   max_mixed: int = 6000, key: str = "doc_id") -> ToxicityModel:
    """Trains on ``texts`` and on ``labels`` for their keys, where column ``toxic`` is 1 for confirmed toxic texts.

    All rows serve as unlabelled text.  The prior is the share of 1 among the
    rows with a label.  Training reads about ``max_toxic`` and ``max_mixed``
    texts at most, drawn by a hash of ``key`` and text, in one task.
    """
    counts = (texts.select(key).join(labels.select(key, toxic), key, "left")
              .agg(F.count_if(F.col(toxic) == 1).alias("toxic"), F.count(toxic).alias("labelled"), F.count(F.lit(1)).alias("n")).first())
    if not counts["toxic"]:
        return ToxicityModel(float(np.log(1e-4)), np.zeros(0, np.int64), np.zeros(0))
    prior = counts["toxic"] / counts["labelled"]
    picked = training_sample(texts, labels, text, toxic, key, max_toxic / counts["toxic"], max_mixed / counts["n"])

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        features = [text_features(x) for x in rows["data"]]
        model = fit_non_negative([f for f, c in zip(features, rows["confirmed"]) if c],
                                 [f for f, u in zip(features, rows["unlabelled"]) if u], prior)
        return pd.DataFrame({"feature": np.append(model.features, -1), "weight": np.append(model.weights, model.bias)})

    found = (picked.groupBy(F.lit(0).alias("model"))
             .applyInPandas(train, "feature long, weight double").toPandas())
    own = found[found["feature"] >= 0]
    return ToxicityModel(float(found["weight"][found["feature"] < 0].iloc[0]), own["feature"].to_numpy(), own["weight"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic."""

    @F.pandas_udf("double")
    def score(data: pd.Series) -> pd.Series:
        table = np.zeros(1 << BITS)
        table[model.features] = model.weights

        def one(x: bytes | None) -> float:
            found = np.concatenate(word_hashes(x or b"", heads=HEADS)) >> np.uint64(64 - BITS)
            found = distinct(found[table[found] != 0])
            return float(1 / (1 + np.exp(-np.clip(model.bias + table[found].sum(), -30, 30))))

        return data.map(one, na_action=None).astype("float64")

    return score(F.encode(text, "utf-8"))
