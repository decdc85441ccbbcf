"""Change of a value from the previous row of its series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_from_previous(df: DataFrame, value: str, series: list[str], order: list[Column],
                         name: str) -> DataFrame:
    """Add ``name`` = ``value`` minus the previous row's ``value`` in the same
    series under ``order``.

    The previous row is the previous *row*, not the previous day or hour:
    gaps are crossed, never filled.  The first row of a series, and any
    difference with a NULL operand, gives NULL.  Each series is one window
    partition, so the work spreads over series.
    """
    window = Window.partitionBy(*series).orderBy(*order)
    return df.withColumn(name, F.col(value) - F.lag(value).over(window))
