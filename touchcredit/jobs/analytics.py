"""Journey, report and data-quality analyses over the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import accounts
from touchcredit.operators import approximate as A
from touchcredit.operators import journey_analytics as JA
from touchcredit.operators import quality as Q
from touchcredit.operators.journeys import JourneyInputs
from touchcredit.operators.markov import markov_credit
from touchcredit.operators.reporting import channel_report, top_channel_days_by_roas as _top_roas, totals_by
from touchcredit.plans.staging import CurrentTables, stage
from touchcredit.session import apply_job_conf, new_workspace
from touchcredit.sources.raw import RawTables


def _context(spark: SparkSession, tables_dir: str):
    apply_job_conf(spark)
    raw = RawTables.read(spark, tables_dir)
    cur = CurrentTables.lazy(raw)
    return raw, cur


def _journeys(spark: SparkSession, tables_dir: str):
    """Current tables written once to a fresh run folder, and the journey inputs over them.

    Journey jobs read the current sessions and orders several times (hot
    visitor detection, per-journey facts, journey rows); writing them once
    replaces three de-duplication shuffles by one and cuts the lineage.
    """
    apply_job_conf(spark)
    raw = RawTables.read(spark, tables_dir)
    cur = CurrentTables.staged(spark, raw, new_workspace(spark, "current"))
    return raw, cur, JourneyInputs.prepare(cur.sessions, cur.conversions)


def last_touch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel-day orders and revenue credited wholly to each order's last touch."""
    _, cur, inputs = _journeys(spark, tables_dir)
    return JA.last_touch_report(inputs, cur.sessions)


def session_equal_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: equal-split credit and revenue earned over all later orders."""
    return JA.session_equal_credit(_journeys(spark, tables_dir)[2])


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, cur = _context(spark, tables_dir)
    return channel_report(cur.sessions, cur.costs, raw.attribution, cur.conversions)


def channel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report totals per channel over all days, with CPO and ROAS."""
    return totals_by(_report(spark, tables_dir), ["channel_name"])


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report totals per day over all channels, with CPO and ROAS."""
    return totals_by(_report(spark, tables_dir), ["date"])


def top_channel_days_by_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 channel-days with the highest return on ad spend."""
    return _top_roas(_report(spark, tables_dir), 20)


def unattributed_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with no journey, and why."""
    _, cur, inputs = _journeys(spark, tables_dir)
    return JA.unattributed_conversions(cur.conversions, cur.sessions, inputs).drop("conv_date")


def unattributed_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day: orders and revenue no session can be credited with."""
    _, cur, inputs = _journeys(spark, tables_dir)
    return JA.unattributed_revenue_by_day(JA.unattributed_conversions(cur.conversions, cur.sessions, inputs))


def uncredited_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and day: spend on sessions that belong to no journey."""
    _, cur, inputs = _journeys(spark, tables_dir)
    return JA.uncredited_spend(cur.sessions, cur.costs, inputs)


def journey_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of journeys per journey size."""
    return JA.journey_length_distribution(_journeys(spark, tables_dir)[2])


def channel_path_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys and revenue per ordered channel path."""
    return JA.channel_path_frequencies(_journeys(spark, tables_dir)[2])


def time_to_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per journey: size and seconds from its first and last session to the order."""
    return JA.time_to_conversion(_journeys(spark, tables_dir)[2])


def shared_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions held by more than one journey."""
    return JA.shared_sessions(_journeys(spark, tables_dir)[2])


def last_touch_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys whose latest second holds several sessions."""
    return JA.last_touch_ties(_journeys(spark, tables_dir)[2])


def approx_users_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors per channel and day."""
    return A.approx_users_by_channel_day(_context(spark, tables_dir)[1].sessions)


def approx_journey_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of journey size."""
    return A.approx_journey_length_quantiles(_journeys(spark, tables_dir)[2])


def approx_converting_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors with a journey, per order day."""
    return A.approx_converting_users(_journeys(spark, tables_dir)[2])


def approx_revenue_quantiles_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of last-touch order revenue per channel."""
    _, cur, inputs = _journeys(spark, tables_dir)
    return A.approx_revenue_quantiles_by_channel(inputs, cur.sessions)


def late_cost_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose cost was restated, with first and current cost."""
    raw, _ = _context(spark, tables_dir)
    return Q.late_cost_restatements(raw.session_costs)


def late_arriving_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and day: sessions first loaded over a day after they happened."""
    raw, cur = _context(spark, tables_dir)
    return Q.late_arriving_sessions(raw.session_sources, cur.sessions, cur.costs)


def report_as_of_load_time(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The channel-day report from the raw records loaded by ``as_of`` (UTC).

    ``None`` means now: every record loaded so far, which is the current report.
    """
    apply_job_conf(spark)
    from touchcredit.functions.instants import parse_bound
    raw = RawTables.read(spark, tables_dir)
    cur = CurrentTables.lazy(raw, parse_bound(as_of))
    return channel_report(cur.sessions, cur.costs, raw.attribution, cur.conversions)


def channel_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel spellings differing only in case or white space."""
    return Q.channel_name_variants(_context(spark, tables_dir)[1].sessions)


def top_users_by_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 visitors with the most current sessions."""
    _, cur = _context(spark, tables_dir)
    return Q.top_users_by_sessions(cur.sessions, cur.conversions, 100)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records that cannot take part, one row per failed rule.

    The quarantine table is published, and so are the passing records of both
    tables, for jobs that want only clean input.
    """
    _, cur = _context(spark, tables_dir)
    root = new_workspace(spark, "quarantine")
    bad = stage(spark, root, "quarantine", lambda: Q.quarantine_rules(cur.sessions, cur.conversions))
    for source, key, df in (("session_sources", "session_id", cur.sessions),
                            ("conversions", "conv_id", cur.conversions)):
        ids = bad.where(F.col("source") == source).select(F.col("record_id").alias(key))
        stage(spark, root, f"passing_{source}", lambda df=df, ids=ids, key=key: df.join(ids, key, "left_anti"))
    return bad


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key and not-null violations of the raw and stored tables."""
    raw, _ = _context(spark, tables_dir)
    return Q.constraint_violations({
        "session_sources": raw.session_sources, "conversions": raw.conversions,
        "session_costs": raw.session_costs, "attribution_customer_journey": raw.attribution})


def orphan_cost_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cost records for sessions not in the current session table."""
    _, cur = _context(spark, tables_dir)
    return Q.orphan_cost_rows(cur.costs, cur.sessions)


def orphan_credit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored credit rows whose session or order is missing."""
    raw, cur = _context(spark, tables_dir)
    return Q.orphan_credit_rows(raw.attribution, cur.sessions, cur.conversions)


def attribution_diff(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Which stored orders an equal-split run over ``[start, end)`` would add, change or keep."""
    from touchcredit.operators.credit import attribution_diff as _diff
    from touchcredit.operators.journeys import equal_credit
    raw, cur, inputs = _journeys(spark, tables_dir)
    if start is not None or end is not None:
        inputs = JourneyInputs.prepare(cur.sessions, cur.conversions, start, end)
    # The new credit feeds four aggregations and joins: compute it once.
    new = stage(spark, new_workspace(spark, "diff"), "new_credit", lambda: equal_credit(inputs))
    return _diff(raw.attribution, new)


def report_change_by_run(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Per channel and day: the report from the stored credit and after an equal-split run.

    Shows what a run over ``[start, end)`` would change in the
    published report before it replaces it; nothing is written.
    """
    from touchcredit.operators.credit import as_stored, replace_attribution
    from touchcredit.operators.journeys import equal_credit
    from touchcredit.operators.reporting import report_change
    raw, cur, inputs = _journeys(spark, tables_dir)
    if start is not None or end is not None:
        inputs = JourneyInputs.prepare(cur.sessions, cur.conversions, start, end)
    merged = replace_attribution(raw.attribution, as_stored(equal_credit(inputs)))
    before = channel_report(cur.sessions, cur.costs, raw.attribution, cur.conversions)
    after = channel_report(cur.sessions, cur.costs, merged, cur.conversions)
    return report_change(before, after)


def markov_channel_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders shared out by what would be lost without each channel, judged by visitors' paths."""
    _, cur = _context(spark, tables_dir)
    return markov_credit(cur.sessions, cur.conversions, new_workspace(spark, "markov"))


def acquisition_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and revenue of visitors by the channel that won them and the month."""
    _, cur = _context(spark, tables_dir)
    return accounts.acquisition_cohorts(cur.sessions, cur.conversions, cur.costs)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order revenue by day: what the report credits, and what it misses or overstates, by cause."""
    apply_job_conf(spark)
    raw = RawTables.read(spark, tables_dir)
    cur = CurrentTables.staged(spark, raw, new_workspace(spark, "current"))
    return accounts.revenue_reconciliation(cur.sessions, cur.conversions, raw.attribution)


def duplicate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions recorded under several ids, which take credit and spend more than once."""
    _, cur = _context(spark, tables_dir)
    return accounts.duplicate_sessions(cur.sessions, cur.costs)
