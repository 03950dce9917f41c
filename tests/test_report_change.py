"""The report change of a run equals the reports before and after that run."""

from pyspark.sql import functions as F

from frames import assert_same_rows, duck
from touchcredit.jobs import analytics
from touchcredit.jobs.reference_sql import ATTRIBUTION_RUN_SQL, REFRESH_CHANNEL_REPORTING_SQL


def test_before_and_after_match_the_reports(spark, sf001):
    change = analytics.report_change_by_run(spark, sf001)
    before = change.select("channel_name", "date", F.col("cost_before").alias("cost"),
                           F.col("ihc_before").alias("ihc"), F.col("ihc_revenue_before").alias("ihc_revenue"))
    after = change.select("channel_name", "date", F.col("cost_after").alias("cost"),
                          F.col("ihc_after").alias("ihc"), F.col("ihc_revenue_after").alias("ihc_revenue"))
    assert_same_rows(before, duck(sf001, REFRESH_CHANNEL_REPORTING_SQL), ["channel_name", "date"])
    expected_after = duck(sf001, ATTRIBUTION_RUN_SQL)[["channel_name", "date", "cost", "ihc", "ihc_revenue"]]
    assert_same_rows(after, expected_after, ["channel_name", "date"])
    deltas = change.where(F.abs(F.col("ihc_change") - (F.col("ihc_after") - F.col("ihc_before"))) > 1e-12)
    assert deltas.count() == 0
