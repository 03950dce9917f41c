"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchcredit.session import bound_text_batches, new_workspace


class Staging:
    """Writes tables below one fresh folder and reads them back, which cuts their lineage."""

    def __init__(self, spark, name: str):
        self.spark, self.root, self.n = spark, new_workspace(spark, name), 0
        bound_text_batches(spark)

    def path(self, name: str) -> str:
        self.n += 1
        return f"{self.root}/{self.n:03d}-{name}"

    def keep(self, df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
        """``df`` as written.  Rows of many megabytes need ``rows_at_once``: a task holds a whole row group of a file."""
        path = self.path(name)
        options = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
