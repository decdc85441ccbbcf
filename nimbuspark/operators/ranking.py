"""Keep one row per group, chosen by a stated order.

The feed has no keys, so several rows often compete for one slot: repeated
issues of a forecast, repeated or conflicting measurements, several city
spellings.  The kept row is made deterministic by breaking every tie on the
row's remaining columns in feed order, ascending, NULLs last (text compares
as binary).

The plan is ``row_number() OVER (PARTITION BY keys ORDER BY ...) = 1``.
Spark turns a top-1 filter over ``row_number`` into a group limit that runs
before the shuffle as well as after it, so each map task sends at most one
row per key: a hot key does not pile all its rows into one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbuspark.session import checkpoint_root


def tie_break_order(df: DataFrame, used: list[str]) -> list[Column]:
    """All columns of ``df`` not in ``used``, ascending with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in used]


def tie_value(value: Column) -> Column:
    """A computed double as it enters an order: without its last digits, in
    which equal values differ by how they were summed."""
    return F.round(value, 10)


def keep_first(df: DataFrame, keys: list[str], order: list[Column],
               order_columns: list[str] | None = None, rank_column: str = "rn",
               keep_rank: bool = True) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``, ties broken
    by the remaining columns (see module doc).

    ``order_columns`` names the columns ``order`` is built from, so they are
    not repeated as tie-breakers.  The output has every input column, plus
    ``rank_column`` (always 1) when ``keep_rank``.
    """
    used = list(keys) + list(order_columns or [])
    window = Window.partitionBy(*keys).orderBy(*order, *tie_break_order(df, used))
    ranked = df.withColumn(rank_column, F.row_number().over(window)).where(F.col(rank_column) == 1)
    return ranked if keep_rank else ranked.drop(rank_column)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... in ``order`` (which must be total),
    without moving all rows into one partition.

    A global sort range-partitions the rows, so partition ``p`` holds a
    contiguous run of the order.  The sorted rows are checkpointed (to the
    shared checkpoint folder) so that both uses below see the same
    partitions.  Each row is numbered within its partition, and the sizes of
    the preceding partitions (one small row per partition, broadcast) give
    the offset.
    """
    part = "_part"
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)
    local = sorted_df.withColumn("_local", F.row_number().over(
        Window.partitionBy(part).orderBy(*order)))
    sizes = sorted_df.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        part, (F.sum("_size").over(Window.orderBy(part)) - F.col("_size")).alias("_offset"))
    return (local.join(F.broadcast(offsets), part)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop(part, "_local", "_offset"))
