"""A store that lasts between calls, where credit and report always change together.

Both are written in full and checked first.  One row, the release, then names
the two versions that belong together; readers go through it.  A call that is
stopped or rejected before that leaves everything as it was, and the next call
carries on from the last release.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.operators import scoring as S
from touchcredit.operators.credit import as_stored
from touchcredit.operators.journeys import JourneyInputs, equal_credit
from touchcredit.operators.reporting import channel_report, export_rows
from touchcredit.plans.runs import check_credit
from touchcredit.plans.staging import CurrentTables
from touchcredit.session import new_workspace
from touchcredit.sources import schemas
from touchcredit.sources.export import write_single_csv
from touchcredit.sources.raw import RawTables
from touchcredit.sources.store import VersionedTable, path_exists

RELEASE = T.StructType([
    T.StructField("credit", T.LongType()),
    T.StructField("report", T.LongType()),
    T.StructField("loaded_until", T.TimestampType()),
])


@dataclass(frozen=True)
class Release:
    number: int
    credit: DataFrame
    report: DataFrame
    loaded_until: object  # records loaded up to here are in it; None if that isn't tracked


class KeptStore:
    """Releases of credit and report below the folder ``root``; credit is read with the columns of ``credit_schema``."""

    def __init__(self, spark: SparkSession, root: str, credit_schema: T.StructType = schemas.ATTRIBUTION):
        self.credit = VersionedTable(spark, f"{root}/credit", credit_schema)
        self.report = VersionedTable(spark, f"{root}/report")
        self.releases = VersionedTable(spark, f"{root}/releases", RELEASE)
        self.spark = spark

    def current(self) -> Release | None:
        """The last release, or None in a new store."""
        number = self.releases.current_version()
        if number is None:
            return None
        row = self.releases.read(number).first()
        return Release(number, self.credit.read(row["credit"]), self.report.read(row["report"]), row["loaded_until"])

    def release(self, credit: DataFrame, build_report: Callable[[DataFrame], DataFrame], loaded_until=None) -> Release:
        """Writes ``credit`` and the report built from it, and makes both current at once.

        Raises ``InvalidAttribution``, and changes nothing, if an order's shares don't sum to 1.
        """
        version = self.credit.write(credit, publish=False)
        check_credit(self.credit.read(version))
        report = self.report.write(build_report(self.credit.read(version)), publish=False)
        self.releases.write(self.spark.createDataFrame([(version, report, loaded_until)], RELEASE))
        return self.current()


def export_release(spark: SparkSession, release: Release, folder: str) -> DataFrame:
    """The release's report with its ratios, also as a CSV file of its own in ``folder``."""
    report = export_rows(release.report)
    path = f"{folder.rstrip('/')}/channel_reporting-{release.number:06d}.csv"
    if not path_exists(spark, path):
        write_single_csv(spark, report, path, ["date", "channel_name"])
    return report


def advance_report(spark: SparkSession, raw: RawTables, store_root: str, report_dir: str, current: CurrentTables | None = None) -> DataFrame:
    """One step of a store: equal credit for every journey if it is new, else the credit of all recorded scoring runs.

    Successful runs are applied to the stored credit in the order they started,
    and failed ones skipped, so that another step with the same runs changes
    nothing.  The report appears in ``report_dir`` and is returned.  Steps on
    the same records can share their ``current`` tables.
    """
    store, current = KeptStore(spark, store_root), current or CurrentTables.staged(spark, raw, new_workspace(spark, "current"))
    last = store.current()
    if last is None:
        credit = as_stored(equal_credit(JourneyInputs.prepare(current.sessions, current.conversions)))
    else:
        credit = S.replay_runs(last.credit, raw.scorer_responses)
    release = store.release(credit, lambda written: channel_report(current.sessions, current.costs, written, current.conversions))
    return export_release(spark, release, report_dir)
