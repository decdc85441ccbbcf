"""Extend a stored warehouse by a further load window.

A load reads only its own window of the feed.  The staged readings of earlier
windows are kept in the warehouse, and each is merged with the new ones by the
rule that stages readings, so a forecast issued later can replace an earlier
one.  Dimensions keep their members and keys and gain new ones; the facts are
made from the merged readings, because a new reading also changes the
temperature difference of the row after it.  The staged readings hold one
location per country, so this stays small however large the feed is.

The warehouse after loading windows one by one equals the one that a single
load of the whole period gives.  Loading a window again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuspark.plans.dimensions import DIMENSIONS, build_dimensions
from nimbuspark.plans.loads import write_facts, write_staging
from nimbuspark.plans.reports import STAR_READINGS, STAR_TABLES
from nimbuspark.plans.scd import scd0_append, scd1_merge
from nimbuspark.plans.staging import LoadSettings, merge_staged
from nimbuspark.sources.feed import Feed, union_all
from nimbuspark.sources.store import TableStore

# What tells the rows of a table apart, whatever their surrogate keys.  The key
# of a fact row is made from its country, city, data type and full valid time.
NATURAL_KEYS = {
    "dim_location": ["country", "postal_code"], "dim_date": ["date"], "dim_time": ["time_utc"],
    "dim_data_type": ["data_type"], "dim_granularity": ["granularity"],
    "fact_weather_day": ["fact_weather_day_id"], "fact_weather_hour": ["fact_weather_hour_id"],
}

MONTHS = [(dt.date(2025, 10, 1), dt.date(2025, 11, 1)), (dt.date(2025, 11, 1), dt.date(2025, 12, 1)),
          (dt.date(2025, 12, 1), dt.date(2026, 1, 1))]


def extend_dimension(name: str, stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """``stored`` with the new members of ``incoming``.  Locations take over
    a changed city name; members of all other dimensions never change."""
    if name == "dim_location":
        return scd1_merge(stored, incoming).drop("action")
    return scd0_append(stored, incoming, NATURAL_KEYS[name][0]).drop("is_new")


def change_counts(name: str, before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: rows of ``after``, those that ``before`` lacks, and those
    that had another value there (surrogate keys aside)."""
    keys = NATURAL_KEYS[name]
    if before is None:
        before = after.limit(0)
    values = [c for c in after.columns if c not in keys and not c.endswith("_id")]
    content = F.struct(F.lit(0), *values)
    old = before.select(*[F.col(k).alias(f"old_{k}") for k in keys], content.alias("old_content"))
    same = [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys]
    both = after.select(*keys, content.alias("content")).join(old, same, "left")
    known = F.col("old_content").isNotNull()
    return both.select(known.alias("known"), (known & ~F.col("content").eqNullSafe(F.col("old_content"))).alias("changed")).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(~F.col("known")).alias("added_count"),
        F.count_if("changed").alias("updated_count"))


def extend_warehouse(spark: SparkSession, feed: Feed, store: TableStore, period: tuple[dt.date, dt.date],
                     settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Load ``period`` of the feed into the warehouse published in ``store``
    and publish the result, which a stopped load never does.  Returns what
    changed, one row per table (also stored as table ``load_changes``)."""
    window = LoadSettings(period, settings.excluded, settings.daily_forecast_issue, settings.hourly_forecast_issue)
    before = store.read_all(STAR_READINGS + STAR_TABLES)
    arrivals = store.begin_build()  # never published: only this load reads them
    staged = write_staging(arrivals, feed, window, STAR_READINGS)
    build = store.begin_build()
    merged = build.write_all({name: merge_staged(name, before[name], staged[name], window) if name in before else staged[name]
                              for name in STAR_READINGS})
    dims = build_dimensions(spark, {**staged, **merged})
    dims = build.write_all({name: extend_dimension(name, before[name], dims[name]) if name in before else dims[name]
                            for name in DIMENSIONS})
    star = write_facts(build, merged, dims)
    changes = union_all([change_counts(name, before.get(name), star[name]) for name in STAR_TABLES])
    changes = build.write("load_changes", changes.select(F.lit(period[0]).alias("load_month"), "*"))
    build.publish()
    return changes
