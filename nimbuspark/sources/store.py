"""Stored warehouse tables, replaced a build at a time.

A load writes every table of a build into its own folder,
``<root>/data/<table>/<build_id>``, and only then publishes the build by
writing a small manifest, ``<root>/manifests/<build_id>``, naming its tables
and their row counts.  Readers take each table from the newest published
build that contains it.  Publishing replaces all tables of a build in one
step; tables a build does not contain keep their last published version.
A load that stops part way publishes nothing, so the previous tables stay
visible, and running it again produces a complete new build.

Nothing is deleted: superseded builds stay on storage until an operator's
retention job removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nimbuspark.session import join_path

MANIFEST_SCHEMA = "build_id string, table_name string, row_count bigint, position int"


class TableStore:
    """A folder of warehouse tables with build-at-a-time replacement."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin_build(self) -> "Build":
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return Build(self, f"{stamp}-{uuid.uuid4().hex[:8]}")

    def table_path(self, name: str, build_id: str) -> str:
        return join_path(self.root, "data", name, build_id)

    def manifests(self) -> DataFrame:
        """All published manifests; empty when nothing was published yet."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(join_path(self.root, "manifests", "*"))
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def current(self) -> DataFrame:
        """The published version of each table: build id and row count."""
        return (self.manifests()
                .groupBy("table_name")
                .agg(F.max_by(F.struct("build_id", "row_count", "position"), "build_id").alias("v"))
                .select("table_name", "v.build_id", "v.row_count", "v.position"))

    def superseded(self) -> DataFrame:
        """Published table versions that a newer build has replaced:
        ``table_name, build_id, path``, for an operator's retention job (the
        library itself deletes nothing)."""
        current = self.current().select("table_name", F.col("build_id").alias("current_build"))
        older = (self.manifests().select("table_name", "build_id")
                 .join(current, "table_name").where(F.col("build_id") < F.col("current_build")))
        path = F.concat_ws("/", F.lit(self.root), F.lit("data"), "table_name", "build_id")
        return older.select("table_name", "build_id", path.alias("path"))

    def read(self, name: str) -> DataFrame:
        """Read the published version of table ``name``."""
        found = self.read_all([name])
        if not found:
            raise LookupError(f"table {name} has not been published in {self.root}")
        return found[name]

    def read_all(self, names: list[str]) -> dict[str, DataFrame]:
        """The published versions of those of ``names`` that have one, all
        taken from the manifests at one moment."""
        found = self.current().where(F.col("table_name").isin(*names)).select("table_name", "build_id").collect()
        return {name: self.spark.read.parquet(self.table_path(name, build_id)) for name, build_id in found}


class Build:
    """Tables written for one load; invisible to readers until published."""

    def __init__(self, store: TableStore, build_id: str):
        self.store = store
        self.build_id = build_id
        self.counts: dict[str, int] = {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as table ``name`` of this build and return it read back.

        The row count is observed while writing (in the write's final stage,
        whose task results Spark applies once even when tasks are retried),
        so counting costs no extra job.  Reading back cuts the lineage, so
        later steps start from the stored rows instead of recomputing them.
        """
        path = self.store.table_path(name, self.build_id)
        observed = Observation(f"rows_{name}")
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.counts[name] = int(observed.get["rows"])
        # A partitioned write of no rows leaves no file to take the schema from.
        return self.store.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: dict[str, DataFrame], parallel: int = 4,
                  partition_by: list[str] | None = None) -> dict[str, DataFrame]:
        """Write independent tables, up to ``parallel`` write jobs at a time,
        and return them read back (in the order given)."""
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(self.write, name, df, partition_by) for name, df in tables.items()}
            stored = {name: f.result() for name, f in futures.items()}
        self.counts = {**{n: self.counts[n] for n in self.counts if n not in tables},
                       **{n: self.counts[n] for n in tables}}
        return stored

    def rows(self, name: str) -> int:
        """Row count of a table written in this build."""
        return self.counts[name]

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(self.store.table_path(name, self.build_id))

    def path(self, name: str) -> str:
        return self.store.table_path(name, self.build_id)

    def publish(self) -> DataFrame:
        """Make every table of this build the current one, in one step, and
        return ``(table_name, row_count)`` of the published tables."""
        rows = [(self.build_id, name, count, i) for i, (name, count) in enumerate(self.counts.items())]
        manifest = self.store.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("overwrite").json(
            join_path(self.store.root, "manifests", self.build_id))
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        """``(table_name, row_count)`` of this build's stored tables."""
        rows = [(name, count) for name, count in self.counts.items()]
        return self.store.spark.createDataFrame(rows, "table_name string, row_count bigint")
