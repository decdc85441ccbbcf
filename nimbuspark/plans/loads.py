"""Warehouse loads: staging tables, dimensions and facts written to a
:class:`~nimbuspark.sources.store.TableStore`.

Each job takes the feed folder and an optional target folder (by default the
session's warehouse directory, see :func:`nimbuspark.session.warehouse_root`).
Tables are written, read back and only then used by the next step, so every
stage starts from stored rows (the lineage is cut at each table, and a lost
executor costs at most the stage it was running).  A load that stops part
way publishes nothing; running it again builds all its tables anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuspark.plans.dimensions import build_dimension, build_dimensions, dim_time_all_hours
from nimbuspark.plans.facts import (
    daily_fact_rows,
    fact_weather_day_table,
    fact_weather_day_view,
    fact_weather_hour_table,
    fact_weather_hour_view,
    hourly_fact_rows,
)
from nimbuspark.plans.staging import DEFAULTS, STAGING_TABLES, LoadSettings, build_staging, postal_codes_staging
from nimbuspark.schemas import FEED_TABLES
from nimbuspark.session import warehouse_root
from nimbuspark.sources.feed import Feed, union_all
from nimbuspark.sources.store import Build, TableStore


def _store(spark: SparkSession, target: str | None) -> TableStore:
    return TableStore(spark, target or warehouse_root(spark))


def write_staging(build: Build, feed: Feed, settings: LoadSettings = DEFAULTS,
                  readings: list[str] = STAGING_TABLES[1:]) -> dict[str, DataFrame]:
    """Write the staged locations and the reading stagings named into
    ``build`` (by default all seven tables).

    The reading stagings are restricted with the *stored* location table.
    """
    locations = build.write("postal_codes_staging",
                            postal_codes_staging(feed["postal_codes"], settings.excluded))
    plans = build_staging(feed, settings, locations=locations,
                          location_rows=build.rows("postal_codes_staging"))
    return {"postal_codes_staging": locations, **build.write_all({name: plans[name] for name in readings})}


def write_star(build: Build, spark: SparkSession, staging: dict[str, DataFrame]
               ) -> dict[str, DataFrame]:
    """Write the five dimensions, then the two facts keyed to the stored
    dimensions."""
    return write_facts(build, staging, build.write_all(build_dimensions(spark, staging)))


def write_facts(build: Build, staging: dict[str, DataFrame], dims: dict[str, DataFrame]
                ) -> dict[str, DataFrame]:
    """Write the two facts keyed to the dimensions ``dims`` stored in
    ``build``; return dimensions and facts."""
    dim_rows = {name: build.rows(name) for name in dims}
    day_rows = daily_fact_rows(staging["forecast_history_day_staging"], staging["history_day_staging"])
    hour_rows = hourly_fact_rows(staging["history_hour_staging"], staging["forecast_history_hour_staging"],
                                 dims["dim_date"], dim_rows["dim_date"])
    facts = build.write_all({
        "fact_weather_day": fact_weather_day_table(day_rows, dims, dim_rows),
        "fact_weather_hour": fact_weather_hour_table(hour_rows, dims, dim_rows),
    })
    return {**dims, **facts}


def staging_load(spark: SparkSession, feed_dir: str, target: str | None = None,
                 settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Load and publish the seven staging tables; return their row counts."""
    feed = Feed(spark, feed_dir)
    feed.check(FEED_TABLES)
    build = _store(spark, target).begin_build()
    write_staging(build, feed, settings)
    return build.publish()


def star_schema_load(spark: SparkSession, feed_dir: str, target: str | None = None,
                     settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Build the five dimensions and two facts from freshly loaded staging
    tables; publish them and return the star tables' row counts."""
    feed = Feed(spark, feed_dir)
    feed.check(FEED_TABLES)
    store = _store(spark, target)
    staging_build = store.begin_build()
    staging = write_staging(staging_build, feed, settings)
    staging_build.publish()
    build = store.begin_build()
    write_star(build, spark, staging)
    return build.publish()


def warehouse_full_load(spark: SparkSession, feed_dir: str, target: str | None = None,
                        settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Rebuild all fourteen tables from the feed as one build.

    Source columns and types are checked first.  The new build replaces the
    previous one only when all fourteen tables are stored; a run stopped part
    way leaves the previous build visible, and running again yields the same
    tables and counts.
    """
    feed = Feed(spark, feed_dir)
    feed.check(FEED_TABLES)
    build = _store(spark, target).begin_build()
    staging = write_staging(build, feed, settings)
    write_star(build, spark, staging)
    return build.publish()


def staging_row_counts(spark: SparkSession, feed_dir: str,
                       settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Row counts of the seven staging tables, computed without storing."""
    plans = build_staging(Feed(spark, feed_dir), settings)
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                      for name, df in plans.items()])


def store_tables(spark: SparkSession, target: str | None, tables: dict[str, DataFrame]
                 ) -> dict[str, DataFrame]:
    """Write ``tables`` as one published build and return them read back."""
    build = _store(spark, target).begin_build()
    stored = {name: build.write(name, df) for name, df in tables.items()}
    build.publish()
    return stored


def staged_table(spark: SparkSession, feed_dir: str, name: str, target: str | None = None,
                 settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Build one staging table, store it as a table and return the stored rows."""
    plans = build_staging(Feed(spark, feed_dir), settings)
    return store_tables(spark, target, {name: plans[name]})[name]


def dimension_table(spark: SparkSession, feed_dir: str, name: str, target: str | None = None,
                    settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Build one dimension from the staging plans, store it and return it."""
    staging = build_staging(Feed(spark, feed_dir), settings)
    return store_tables(spark, target, {name: build_dimension(spark, staging, name)})[name]


# Staging tables and dimensions each fact is built from.
FACT_INPUTS = {
    "fact_weather_day": (["history_day_staging", "forecast_history_day_staging"],
                         ["dim_location", "dim_date", "dim_data_type", "dim_granularity"]),
    "fact_weather_hour": (["history_day_staging", "forecast_history_day_staging", "history_hour_staging",
                           "forecast_history_hour_staging"],
                          ["dim_location", "dim_date", "dim_time", "dim_data_type", "dim_granularity"]),
}


def fact_table(spark: SparkSession, feed_dir: str, name: str, target: str | None = None,
               settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Build one fact with the staging tables and dimensions it needs, store
    them, and return the stored fact joined back to its dimensions.

    The staging tables are stored first, so the raw feed is scanned once
    even though both the dimensions and the fact read them.
    """
    staging_names, dim_names = FACT_INPUTS[name]
    feed = Feed(spark, feed_dir)
    build = _store(spark, target).begin_build()
    locations = build.write("postal_codes_staging",
                            postal_codes_staging(feed["postal_codes"], settings.excluded))
    plans = build_staging(feed, settings, locations=locations,
                          location_rows=build.rows("postal_codes_staging"))
    staging = {"postal_codes_staging": locations,
               **build.write_all({n: plans[n] for n in staging_names})}
    dims = build.write_all({n: build_dimension(spark, staging, n) for n in dim_names})
    dim_rows = {n: build.rows(n) for n in dims}
    if name == "fact_weather_day":
        rows = daily_fact_rows(staging["forecast_history_day_staging"], staging["history_day_staging"])
        stored = build.write(name, fact_weather_day_table(rows, dims, dim_rows))
        view = fact_weather_day_view
    else:
        rows = hourly_fact_rows(staging["history_hour_staging"], staging["forecast_history_hour_staging"],
                                dims["dim_date"], dim_rows["dim_date"])
        stored = build.write(name, fact_weather_hour_table(rows, dims, dim_rows))
        view = fact_weather_hour_view
    build.publish()
    return view(stored, dims, dim_rows)


def all_hours_time_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The 24-row time-of-day dimension (every whole hour), after checking
    that the hourly tables it serves are readable."""
    feed = Feed(spark, feed_dir)
    feed.check(["history_hour", "forecast_history_hour"])
    return dim_time_all_hours(spark)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the loads.
# ---------------------------------------------------------------------------

def _counts_sql(tables: dict[str, str]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})"
                               for name, sql in tables.items())


def _load_sql():
    from nimbuspark.plans import dimensions, facts, staging
    star = {
        "dim_location": dimensions.DIM_LOCATION_SQL,
        "dim_date": dimensions.DIM_DATE_SQL,
        "dim_time": dimensions.DIM_TIME_SQL,
        "dim_data_type": dimensions.DIM_DATA_TYPE_SQL,
        "dim_granularity": dimensions.DIM_GRANULARITY_SQL,
        "fact_weather_day": facts.FACT_WEATHER_DAY_SQL,
        "fact_weather_hour": facts.FACT_WEATHER_HOUR_SQL,
    }
    return _counts_sql(staging.STAGING_SQL), _counts_sql(star), _counts_sql({**staging.STAGING_SQL, **star})


STAGING_ROW_COUNTS_SQL, STAR_SCHEMA_LOAD_SQL, WAREHOUSE_FULL_LOAD_SQL = _load_sql()
