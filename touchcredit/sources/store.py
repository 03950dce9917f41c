"""Versioned tables on shared storage: publish a table only once it is whole.

Parquet has no DELETE, and overwriting a folder that the same plan reads
destroys the input before it is read.  A table is therefore a folder of
numbered versions; each write goes to a new version folder, and a version is
current once it carries the ``_PUBLISHED`` marker, created after Spark's job
commit (``_SUCCESS``) and after any check the writer runs on the written files.
A run stopped half-way, or a version that failed its check, has no marker and
readers never see it; the next run simply writes the following number.  One
writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v-"
_MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem of ``path``: lists, marks and renames on HDFS, object stores or local disk."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


class VersionedTable:
    """A table stored as ``root/v-000001``, ``root/v-000002``, ..."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None,
                 seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seed = seed  # what the table holds before its first published version
        self._undone: set[int] = set()

    def _versions(self) -> list[tuple[int, bool]]:
        fs, jpath = _fs(self.spark, self.root)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), _MARKER)
                found.append((int(name[len(_PREFIX):]), bool(fs.exists(marker))))
        return sorted(found)

    def current_version(self) -> int | None:
        done = [v for v, ok in self._versions() if ok and v not in self._undone]
        return done[-1] if done else None

    def go_back(self, version: int | None) -> None:
        """Read this table as of ``version`` (None: as it was before any) until it is written again."""
        self._undone = {v for v, _ in self._versions() if v > (version or 0)}

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:06d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The current (or a given) published version; the seed before any."""
        version = self.current_version() if version is None else version
        if version is None:
            if self.seed is not None:
                return self.seed
            if self.schema is None:
                raise FileNotFoundError(f"{self.root} has no published version")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(version))

    def write(self, df: DataFrame, publish: bool = True, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number.

        Numbers already taken by unfinished attempts are skipped, so a rerun
        never writes into a folder a stopped run left behind.  With
        ``publish=False`` the version stays invisible until :meth:`publish`.
        """
        taken = [v for v, _ in self._versions()]
        version = (max(taken) if taken else 0) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        if publish:
            self.publish(version)
        return version

    def publish(self, version: int) -> None:
        """Make a completely written version the current one."""
        fs, jpath = _fs(self.spark, f"{self.version_path(version)}/_SUCCESS")
        if not fs.exists(jpath):
            raise RuntimeError(f"version {version} of {self.root} was not committed")
        fs.create(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{self.version_path(version)}/{_MARKER}"), False).close()
