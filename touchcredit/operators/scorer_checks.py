"""Checks of the scorer against the requests it was sent and against its own earlier answers.

Payloads and bodies are read with explicit schemas.  A payload that is missing
or no valid JSON holds no journeys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.requests import ELEMENT_FIELDS
from touchcredit.operators.scoring import batch_outcomes, credit_rows, parse_scorer_responses, run_outcomes
from touchcredit.sources.schemas import REQUEST_PAYLOAD


def sent_elements(requests: DataFrame) -> DataFrame:
    """The journey rows in each payload, with their place ``position`` in it and the request's ``batch_id``, ``run_id`` and ``sent_at``."""
    readable = requests.where(F.try_parse_json("payload").isNotNull())
    elements = F.from_json("payload", REQUEST_PAYLOAD)["customer_journeys"]
    return (readable.select("batch_id", "run_id", "sent_at", F.posexplode(elements).alias("position", "element"))
            .select("batch_id", "run_id", "sent_at", "position", "element.*"))


def unscored_elements(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Journey rows to send again: ``batch_id``, ``position`` and the fields as recorded.

    A journey is due if no successful run scored it.  Its rows come from the
    newest request that holds it, so they are never mixed from several.
    """
    outcomes = batch_outcomes(responses)
    good = run_outcomes(responses, outcomes).where("succeeded").select("run_id")
    scored = credit_rows(outcomes).join(good, "run_id", "left_semi").select("conversion_id").distinct()
    due = sent_elements(requests).where("conversion_id IS NOT NULL").join(scored, "conversion_id", "left_anti")
    newest = due.groupBy("conversion_id").agg(F.max(F.struct("sent_at", "batch_id"))["batch_id"].alias("batch_id"))
    return due.join(newest, ["conversion_id", "batch_id"], "left_semi").select("batch_id", "position", *ELEMENT_FIELDS)


def rebuilt_requests(elements: DataFrame) -> DataFrame:
    """One request document for each ``batch_id``, with its elements in their recorded order."""
    rows = F.sort_array(F.collect_list(F.struct("position", F.struct(*ELEMENT_FIELDS).alias("row"))))
    document = F.struct(F.transform(rows, lambda r: r["row"]).alias("customer_journeys"))
    return elements.groupBy("batch_id").agg(F.to_json(document).alias("payload"))


def sent_vs_scored(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Journeys of answered batches whose scored sessions aren't exactly those sent."""
    outcomes = batch_outcomes(responses).where("outcome = 'ok'")
    readable = requests.where(F.try_parse_json("payload").isNotNull()).select("batch_id", "run_id")
    sent = sent_elements(requests).join(outcomes.select("batch_id"), "batch_id", "left_semi")
    scored = credit_rows(outcomes).join(readable.select("batch_id"), "batch_id", "left_semi")
    key = ["batch_id", "conversion_id", "session_id"]
    both = (sent.select(*key, F.lit(1).alias("sent"), F.lit(0).alias("scored"))
            .unionByName(scored.select(*key, F.lit(0).alias("sent"), F.lit(1).alias("scored"))).dropna(subset=key))
    pairs = both.groupBy(*key).agg(F.max("sent").alias("sent"), F.max("scored").alias("scored"))
    journeys = pairs.groupBy("batch_id", "conversion_id").agg(
        F.sum("sent").alias("sent"), F.sum("scored").alias("scored"),
        F.count_if(F.col("sent") > F.col("scored")).alias("missing"), F.count_if(F.col("sent") < F.col("scored")).alias("unsent"))
    return (journeys.where("missing > 0 OR unsent > 0").join(readable, "batch_id")
            .select("batch_id", "conversion_id", "run_id", "sent", "scored", "missing", "unsent"))


def credit_drift(responses: DataFrame, rechecks: DataFrame) -> DataFrame:
    """How far the shares of orders that several runs scored moved from run to run.

    The move between two runs is half the summed difference of the sessions'
    shares, a session that a run leaves out having none.  It is worked out
    session by session: each share is compared with the session's share in the
    run before, and a run without the session takes a row of its own.
    """
    rows = (parse_scorer_responses(responses).select("run_id", "conversion_id", "session_id", "ihc")
            .unionByName(rechecks.select("run_id", "conversion_id", "session_id", "ihc"))
            .dropna(subset=["conversion_id", "session_id"]))
    times = (responses.select("run_id", F.col("requested_at").alias("at")).unionByName(rechecks.select("run_id", F.col("scored_at").alias("at")))
             .groupBy("run_id").agg(F.min("at").alias("at")))
    shares = rows.groupBy("conversion_id", "run_id", "session_id").agg(F.sum(F.coalesce("ihc", F.lit(0.0))).alias("share"))
    own_runs = shares.select("conversion_id", "run_id").distinct().join(times, "run_id")
    order = Window.partitionBy("conversion_id")
    own_runs = (own_runs.withColumn("step", F.row_number().over(order.orderBy("at", "run_id")))
                .withColumn("runs", F.count(F.lit(1)).over(order)).where("runs > 1"))
    placed = shares.join(own_runs.select("conversion_id", "run_id", "step", "runs"), ["conversion_id", "run_id"])
    # Each session once per run of its order: a run that left the session out has share 0.
    sessions = placed.groupBy("conversion_id", "session_id", "runs").agg(F.map_from_entries(F.collect_list(F.struct("step", "share"))).alias("by_step"))
    share = lambda step: F.coalesce(F.try_element_at("by_step", step), F.lit(0.0))
    steps = sessions.select("conversion_id", "runs", (F.size("by_step") == F.col("runs")).alias("in_all"),
                            F.abs(share(F.col("runs").cast("int")) - share(F.lit(1))).alias("net"),
                            F.explode(F.sequence(F.lit(2), F.col("runs").cast("int"))).alias("step"), "by_step")
    moves = steps.groupBy("conversion_id", "runs", "step").agg(
        (F.sum(F.abs(share(F.col("step")) - share(F.col("step") - 1))) / 2).alias("move"), (F.sum("net") / 2).alias("net_move"),
        F.bool_and("in_all").alias("same_sessions"))
    return moves.groupBy("conversion_id", "runs").agg(
        F.max("move").alias("max_move"), F.first("net_move").alias("net_move"), F.bool_and("same_sessions").alias("same_sessions"))
