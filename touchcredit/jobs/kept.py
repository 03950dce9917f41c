"""Reports on a store that lasts between calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.plans.kept_store import KeptStore, advance_report, export_release
from touchcredit.plans.refresh import refresh_report
from touchcredit.plans.runs import InvalidAttribution
from touchcredit.plans.staging import CurrentTables
from touchcredit.session import apply_job_conf, new_workspace
from touchcredit.sources import schemas
from touchcredit.sources.raw import RawTables


def scored_report_on_kept_store(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                                report_dir: str | None = None) -> DataFrame:
    """The report of a store that holds equal credit, replaced by the scorer's where its runs succeeded.

    A new store gets the equal credit first.  Should the scorer's shares leave
    an order that doesn't sum to 1, the store and its report stay as they were.
    Each release's report is a CSV file in ``report_dir``.
    """
    apply_job_conf(spark)
    raw = RawTables.read(spark, tables_dir, with_responses=True)
    store_root = store_root or new_workspace(spark, "store")
    report_dir = report_dir or f"{store_root}/exports"
    store, current = KeptStore(spark, store_root), CurrentTables.staged(spark, raw, new_workspace(spark, "current"))
    if store.current() is None:
        advance_report(spark, raw, store_root, report_dir, current)
    try:
        return advance_report(spark, raw, store_root, report_dir, current)
    except InvalidAttribution:
        return export_release(spark, store.current(), report_dir)


def incremental_report_refresh(spark: SparkSession, tables_dir: str, since: str = "2026-05-25 00:00:00",
                               store_root: str | None = None) -> DataFrame:
    """Report rows that the records loaded after ``since`` (UTC) add, remove or change.

    A new store first gets the report as of ``since``.  One that holds a report
    is brought up to date from where it stands.
    """
    apply_job_conf(spark)
    raw = RawTables.read(spark, tables_dir)
    store = KeptStore(spark, store_root or new_workspace(spark, "store"), schemas.PLACED_ATTRIBUTION)
    return refresh_report(spark, raw, store, spark.sql("SELECT CAST(:since AS TIMESTAMP)", args={"since": since}).first()[0])
