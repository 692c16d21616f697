"""The stored tables: Parquet datasets under one root folder.

Fact tables are partitioned by ``date`` so a daily load appends one partition
and every per-day read (key checks, validation, anomaly reports) prunes to the
partitions it needs. All reads use the declared schema.

Replacing a table never deletes anything: the new contents are written to a
fresh version folder (``<root>/<name>/v<id>``) and, once the write has
committed, the version is recorded in the append-only log ``<root>/_tables``.
Readers follow the newest recorded version, so they never see a half-written
table, and an interrupted replace leaves the previous version in force.
Earlier versions stay on storage until an operator removes them.

Writes go through Spark's file commit protocol: a failed write job leaves no
visible files, so a retry of the same step either appends everything or
nothing. Appends assume one writer per table at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources import schemas

CORE_TABLES = ("locations", "members", "daily_flash", "daily_actuals")
DATE_PARTITIONED = {"daily_flash", "daily_actuals"}
VERSION_LOG = "_tables"


def new_run_id() -> str:
    """A fresh identifier for the folders one run writes."""
    return uuid.uuid4().hex[:12]


def by_date_layout(df: DataFrame) -> DataFrame:
    """Rows ordered in ranges of ``(date, location_id)`` for a date-partitioned write."""
    keys = ["date", "location_id"] if "location_id" in df.columns else ["date"]
    return df.repartitionByRange(*keys)


class TableStore:
    """Named Parquet tables under ``root``.

    A store object reads the version log once and then tracks the
    replacements made through it; create a new one to see replacements made
    by other processes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, str] | None = None
        self._pending: list[tuple[str, str]] = []

    def _current_versions(self) -> dict[str, str]:
        if self._versions is None:
            try:
                log = self.spark.read.parquet(f"{self.root}/{VERSION_LOG}")
                newest = log.groupBy("name").agg(F.max_by("version", "written_at").alias("version"))
                self._versions = {r["name"]: r["version"] for r in newest.collect()}
            except AnalysisException:
                self._versions = {}
        return self._versions

    def path(self, name: str) -> str:
        """The folder holding the current contents of ``name``."""
        version = self._current_versions().get(name)
        return f"{self.root}/{name}/{version}" if version else f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType | None:
        return schemas.FEEDS.get(name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a stored table with its declared schema (or the given one)."""
        schema = schema or self.schema(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def exists(self, name: str) -> bool:
        if name in self._current_versions():
            return True
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def _writer(self, df: DataFrame, name: str, mode: str, by_date: bool | None):
        if by_date if by_date is not None else name in DATE_PARTITIONED:
            # Range-partition on (date, location_id) first: each task then holds
            # a contiguous slice of days, so a day lands in one or a few files
            # instead of one file per task, and a large day still spreads over
            # several tasks.
            return by_date_layout(df).write.mode(mode).partitionBy("date")
        return df.write.mode(mode)

    def replace(self, df: DataFrame, name: str, by_date: bool | None = None,
                partition_by: str | None = None, publish: bool = True) -> None:
        """Replace the whole table with a new version (fact tables are partitioned by ``date``).

        With ``publish=False`` the new version is visible through this store
        object only, until :meth:`publish` records it; several tables replaced
        this way switch over together.
        """
        version = f"v{new_run_id()}"
        writer = (df.write.mode("errorifexists").partitionBy(partition_by) if partition_by
                  else self._writer(df, name, "errorifexists", by_date))
        writer.parquet(f"{self.root}/{name}/{version}")
        self._current_versions()[name] = version
        self._pending.append((name, version))
        if publish:
            self.publish()

    def publish(self) -> None:
        """Record every version written since the last publish, in one append to the log."""
        if not self._pending:
            return
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        entries = self.spark.createDataFrame([(n, v, stamp) for n, v in self._pending],
                                             "name string, version string, written_at timestamp")
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/{VERSION_LOG}")
        self._pending = []

    def create(self, df: DataFrame, name: str) -> None:
        """Write a table under a name used only once (staging and run folders)."""
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")

    def append(self, df: DataFrame, name: str, by_date: bool | None = None) -> None:
        """Append rows (new files only; existing files are never touched)."""
        self._writer(df, name, "append", by_date).parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Rewrite only the ``date`` partitions present in ``df`` (dynamic partition overwrite)."""
        (by_date_layout(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(self.path(name)))
