"""Named tables in a warehouse folder: append tables and snapshot tables.

* **Append tables** are the folders Structured Streaming's Parquet sink
  writes (optionally partitioned, e.g. by the quarantine flag). The sink's
  ``_spark_metadata`` log makes every micro-batch land exactly once, and a
  batch read of the folder sees only committed files.
* **Snapshot tables** hold small tables that are rewritten rather than
  appended, and change targets, where each version holds one load's rows. A
  version is a ``version=<n>`` folder, committed by Spark's ``_SUCCESS``
  marker. Readers take the highest committed version, or for a change target
  all of them (``read_all``); writing a version that is
  already committed is a no-op, so a retried micro-batch changes nothing.
  Each attempt writes a fresh folder, so a retry never deletes what a failed
  attempt left, and old versions are kept.

Tables are read by path with their declared schema, which keeps a boolean
partition column boolean (reading by path alone would infer it as text).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_DIR = "version="
VERSION_DIGITS = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


class SnapshotTable:
    """A table rewritten as whole versions; see the module notes.

    Layout: ``<path>/version=<n>/attempt=<id>/``. Every write goes to a new
    attempt folder (nothing is ever overwritten or deleted); the version's
    committed attempt is the one holding ``_SUCCESS``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _version_dir(self, version: int) -> str:
        return f"{self.path}/{VERSION_DIR}{version:0{VERSION_DIGITS}d}"

    def _versions_present(self) -> list[int]:
        fs, hpath = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
        return sorted(int(n[len(VERSION_DIR):]) for n in names if n.startswith(VERSION_DIR))

    def committed_path(self, version: int) -> str | None:
        """Folder of the committed attempt of ``version``, or None."""
        fs, hpath = _fs(self.spark, self._version_dir(version))
        if not fs.exists(hpath):
            return None
        for st in sorted(fs.listStatus(hpath), key=lambda st: st.getPath().getName()):
            folder = f"{self._version_dir(version)}/{st.getPath().getName()}"
            if st.isDirectory() and path_exists(self.spark, f"{folder}/_SUCCESS"):
                return folder
        return None

    def committed_versions(self) -> list[int]:
        return [v for v in self._versions_present() if self.committed_path(v) is not None]

    def latest_version(self) -> int | None:
        for v in reversed(self._versions_present()):
            if self.committed_path(v) is not None:
                return v
        return None

    def is_committed(self, version: int) -> bool:
        return self.committed_path(version) is not None

    def _reader(self):
        return self.spark.read.schema(self.schema) if self.schema is not None else self.spark.read

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            if self.schema is None:
                raise ValueError(f"table {self.path} has no committed version")
            return self.spark.createDataFrame([], self.schema)
        return self._reader().parquet(self.committed_path(version))

    def read_versions(self, versions: list[int]) -> DataFrame:
        """The union of several committed versions (e.g. the loads of a change log)."""
        paths = [p for p in (self.committed_path(v) for v in versions) if p is not None]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self._reader().parquet(*paths)

    def read_all(self) -> DataFrame:
        """The rows of every committed version: all loads of a change target."""
        return self.read_versions(self.committed_versions())

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> bool:
        """Write ``df`` as ``version`` unless that version is already committed.

        Returns True when it wrote. Each attempt writes a fresh folder, so a
        retry after a failed attempt never touches what that attempt left.
        """
        if self.is_committed(version):
            return False
        attempt = f"{self._version_dir(version)}/attempt={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt)
        return True

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def create_empty(self, schema: T.StructType) -> None:
        """Declare the table before its first load: version 0, no rows."""
        self.schema = schema
        if self.latest_version() is None:
            self.write(self.spark.createDataFrame([], schema), 0)


class Warehouse:
    """The folder a pipeline writes its named tables and checkpoints to.

    ``root`` must be reachable by every executor (on a cluster, a folder
    below ``spark.checkpoint.dir`` or another shared location).
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "hospital"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def table_path(self, name: str) -> str:
        return f"{self.root}/{self.database}/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{self.database}/{name}"

    def metrics_path(self, name: str) -> str:
        return f"{self.root}/_metrics/{self.database}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.table_path(name))

    def read_append(self, name: str, schema: T.StructType) -> DataFrame:
        """Batch read of an append table (committed files only)."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.table_path(name))

    def stream_append(self, name: str, schema: T.StructType) -> DataFrame:
        """Streaming read of an append table: files committed since the last run."""
        return self.spark.readStream.schema(schema).parquet(self.table_path(name))

    def snapshot(self, name: str, schema: T.StructType | None = None) -> SnapshotTable:
        return SnapshotTable(self.spark, self.table_path(name), schema)
