"""Joins of large reading tables to small location and dimension tables.

A dimension is broadcast only after its row count has been checked against a
limit; beyond the limit the join stays a shuffle join (which adaptive
execution may still turn into a broadcast once it has measured the sides).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuspark.schemas import LOCATION

# Rows below which a dimension is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                    known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``row_limit`` rows.

    ``known_rows`` is the row count when the caller already knows it (for a
    table it just stored); otherwise the rows are counted, which is cheap
    for the stored or small tables this is used on.  Only the count reaches
    the driver, never the rows.
    """
    rows = known_rows if known_rows is not None else df.count()
    if rows <= row_limit:
        return F.broadcast(df)
    return df


def location_keys(locations: DataFrame, known_rows: int | None = None) -> DataFrame:
    """The ``(postal_code, country)`` keys of a location table, marked for
    broadcast when their checked count allows."""
    return sized_broadcast(locations.select(*LOCATION), known_rows=known_rows)


def restrict_to_locations(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep readings whose ``(postal_code, country)`` is one of ``keys``
    (see :func:`location_keys`).

    A semi join: the location table adds no columns and cannot duplicate
    readings.  NULL keys never match.  The reading's columns keep their
    order.
    """
    return df.join(keys, on=LOCATION, how="left_semi").select(*df.columns)
