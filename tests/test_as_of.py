"""The report as of a load time, against its DuckDB statement with the same cut-off."""

from frames import assert_same_rows, duck
from touchcredit.jobs import analytics
from touchcredit.jobs.reference_sql import report_as_of_sql


def test_report_as_of_cutoff(spark, data_root):
    import os
    for sub in ("sf0.001", "odd"):
        tables = os.path.join(data_root, sub)
        if not os.path.isdir(tables):
            continue
        got = analytics.report_as_of_load_time(spark, tables, "2026-04-15 12:00:00")
        assert_same_rows(got, duck(tables, report_as_of_sql("2026-04-15 12:00:00")), ["channel_name", "date"])
