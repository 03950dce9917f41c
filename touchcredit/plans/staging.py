"""Current tables and stage outputs written to shared storage.

A run writes the current sessions, orders and costs once and reads them back,
which cuts the lineage (a lost executor never forces a rescan and re-shuffle
of the raw tables) and lets every later step reuse one de-duplication.  A
stage whose output is already published in the run folder is reused, so a
restarted run resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.sources.current import current_conversions, current_costs, current_sessions
from touchcredit.sources.raw import RawTables
from touchcredit.sources.store import VersionedTable


def stage(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """Published output ``root/name``; built by ``build()`` and written if absent."""
    table = VersionedTable(spark, f"{root}/{name}")
    if table.current_version() is None:
        table.write(build())
    return table.read()


class CurrentTables:
    """Current sessions, orders and costs; each either lazy or staged on first use."""

    def __init__(self, sessions, conversions, costs):
        # Each argument is a DataFrame or a zero-argument function returning one.
        self._parts = {"sessions": sessions, "conversions": conversions, "costs": costs}

    def _get(self, name: str) -> DataFrame:
        part = self._parts[name]
        if callable(part):
            part = self._parts[name] = part()
        return part

    @property
    def sessions(self) -> DataFrame:
        return self._get("sessions")

    @property
    def conversions(self) -> DataFrame:
        return self._get("conversions")

    @property
    def costs(self) -> DataFrame:
        return self._get("costs")

    @classmethod
    def lazy(cls, raw: RawTables, as_of=None) -> "CurrentTables":
        return cls(current_sessions(raw.session_sources, as_of),
                   current_conversions(raw.conversions, as_of),
                   current_costs(raw.session_costs, as_of))

    @classmethod
    def staged(cls, spark: SparkSession, raw: RawTables, root: str, as_of=None,
               stage_costs: bool = False) -> "CurrentTables":
        """Sessions and orders are written to ``root`` the first time a step reads them.

        They feed several joins of a run; costs feed one aggregation and stay
        lazy unless ``stage_costs``.
        """
        costs = (lambda: stage(spark, root, "current_costs", lambda: current_costs(raw.session_costs, as_of))) \
            if stage_costs else current_costs(raw.session_costs, as_of)
        return cls(lambda: stage(spark, root, "current_sessions", lambda: current_sessions(raw.session_sources, as_of)),
                   lambda: stage(spark, root, "current_conversions", lambda: current_conversions(raw.conversions, as_of)),
                   costs)
