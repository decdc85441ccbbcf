"""The raw weather feed: seven reading tables plus location snapshots.

Each table is a Parquet dataset named after the table inside one folder
(``<feed_dir>/<name>.parquet``).  Scans are lazy, so filters and column
selections made later reach the Parquet reader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuspark.schemas import FEED_TABLES, REQUIRED_COLUMNS
from nimbuspark.session import join_path


def scan_source(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Lazily scan one feed table."""
    return spark.read.parquet(join_path(feed_dir, f"{name}.parquet"))


class Feed:
    """Lazy handles on the feed tables of one folder."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_source(self.spark, self.feed_dir, name)
        return self._cache[name]

    __getitem__ = table

    def check(self, names=FEED_TABLES) -> None:
        """Fail before loading when a required column is missing or mistyped."""
        for name in names:
            check_required_columns(self.table(name), name)


class SourceSchemaError(ValueError):
    pass


def check_required_columns(df: DataFrame, name: str) -> None:
    """Check that ``df`` carries the columns a load reads, with their types."""
    have = dict(df.dtypes)
    problems = []
    for column, dtype in REQUIRED_COLUMNS[name].items():
        if column not in have:
            problems.append(f"missing column {column}")
        elif have[column] != dtype:
            problems.append(f"column {column} is {have[column]}, expected {dtype}")
    if problems:
        raise SourceSchemaError(f"{name}: " + "; ".join(problems))


def describe_sources(spark: SparkSession, feed: Feed, names=FEED_TABLES) -> DataFrame:
    """One row per column of each table: name, 1-based position and type.

    Only schemas are read (Parquet footers); row data play no part.
    """
    rows = [
        (name, field.name, position, field.dataType.simpleString())
        for name in names
        for position, field in enumerate(feed.table(name).schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matching them by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def literal_rows(spark: SparkSession, column: str, values: list[str]) -> DataFrame:
    """A one-column table of constant text values."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(column))
