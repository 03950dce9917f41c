"""Readers for the raw tables, always with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchcredit.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the named tables of ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(tables_dir, name))


@dataclass
class RawTables:
    """The raw inputs of one attribution workload, as lazy DataFrames."""

    session_sources: DataFrame
    conversions: DataFrame
    session_costs: DataFrame
    attribution: DataFrame
    scorer_responses: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str, with_responses: bool = False) -> "RawTables":
        return cls(
            session_sources=read_table(spark, tables_dir, "session_sources"),
            conversions=read_table(spark, tables_dir, "conversions"),
            session_costs=read_table(spark, tables_dir, "session_costs"),
            attribution=read_table(spark, tables_dir, "attribution_customer_journey"),
            scorer_responses=(read_table(spark, tables_dir, "scorer_responses")
                              if with_responses else None),
        )
