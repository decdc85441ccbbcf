"""Reports made from the stored warehouse.

The stored facts hold dimension keys.  :func:`open_daily_fact` and
:func:`open_hourly_fact` join them back to their dimensions, which gives the
columns that the analyses read, so an analysis written for the facts of a load
in progress also runs on a warehouse stored long ago.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuspark.operators.lookups import sized_broadcast
from nimbuspark.plans import accuracy, indices
from nimbuspark.plans.facts import named_fact
from nimbuspark.sources.feed import union_all
from nimbuspark.sources.store import Build, TableStore

#: Staging tables that the star schema is built from.
STAR_READINGS = ["history_day_staging", "forecast_history_day_staging", "history_hour_staging",
                 "forecast_history_hour_staging"]
STAR_TABLES = ["dim_location", "dim_date", "dim_time", "dim_data_type", "dim_granularity", "fact_weather_day",
               "fact_weather_hour"]

# Columns that tell the rows of a report apart; all others are its figures.
REPORT_KEYS = {"country": "string", "postal_code": "string", "date": "date", "hour": "int", "is_wet": "boolean"}


def stored_star(store: TableStore) -> dict[str, DataFrame]:
    """The published star schema of a warehouse folder."""
    star = store.read_all(STAR_TABLES)
    if missing := set(STAR_TABLES) - set(star):
        raise LookupError(f"{store.root} has no published {', '.join(sorted(missing))}")
    return star


def open_daily_fact(star: dict[str, DataFrame], dim_rows: dict[str, int] | None = None) -> DataFrame:
    """The stored daily fact with natural keys and its ``date``."""
    dates = sized_broadcast(star["dim_date"].select("date_id", "date"), known_rows=(dim_rows or {}).get("dim_date"))
    return named_fact(star["fact_weather_day"], star, dim_rows).join(dates, "date_id")


def open_hourly_fact(star: dict[str, DataFrame], dim_rows: dict[str, int] | None = None) -> DataFrame:
    """The stored hourly fact with natural keys, its ``date`` and
    ``time_valid_utc`` (in whole seconds, as the time dimension has it)."""
    rows = dim_rows or {}
    dates = sized_broadcast(star["dim_date"].select("date_id", "date"), known_rows=rows.get("dim_date"))
    times = sized_broadcast(star["dim_time"].select("time_id", "hour", "minute", "second"), known_rows=rows.get("dim_time"))
    opened = named_fact(star["fact_weather_hour"], star, dim_rows).join(dates, "date_id").join(times, "time_id")
    clock = F.make_timestamp_ntz(F.year("date"), F.month("date"), F.day("date"), F.col("hour"), F.col("minute"),
                                 F.col("second"))
    return opened.withColumn("time_valid_utc", clock).drop("hour", "minute", "second")


def report_plans(star: dict[str, DataFrame], dim_rows: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Every report of the weather write-up, made from the star schema."""
    daily = open_daily_fact(star, dim_rows)
    pairs = accuracy.temperature_pairs(daily)
    return {
        "productivity_index": indices.country_index(daily, "productivity"),
        "transport_safety_index": indices.country_index(daily, "transport_safety"),
        "footfall_index": indices.country_index(daily, "footfall"),
        "country_hour_profile": indices.country_hour_profile(
            open_hourly_fact(star, dim_rows), indices.top_countries(daily, "productivity", 4)),
        "forecast_vs_actual_daily": accuracy.forecast_vs_actual(pairs),
        "error_by_precipitation_location": accuracy.error_by_precipitation_location(pairs),
        "error_by_precipitation": accuracy.error_by_precipitation(pairs),
        "forecast_bias": accuracy.forecast_bias(pairs),
    }


def figures(name: str, report: DataFrame) -> DataFrame:
    """A report as one row per figure: its name, key values, the column's
    name as ``metric`` and the ``value`` as a number."""
    keys = [(F.col(k) if k in report.columns else F.lit(None)).cast(kind).alias(k) for k, kind in REPORT_KEYS.items()]
    metrics = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                        for c in report.columns if c not in REPORT_KEYS])
    return report.select(F.lit(name).alias("report"), *keys, F.inline(metrics))


def write_reports(build: Build, star: dict[str, DataFrame], dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Store every report made from ``star`` as a table of ``build``; return
    all their figures in one table."""
    stored = build.write_all(report_plans(star, dim_rows))
    return union_all([figures(name, report) for name, report in stored.items()])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the reports computed from the feed.
# ---------------------------------------------------------------------------

REPORT_SQL = {
    "productivity_index": (indices.PRODUCTIVITY_INDEX_SQL, ["country"]),
    "transport_safety_index": (indices.TRANSPORT_SAFETY_INDEX_SQL, ["country"]),
    "footfall_index": (indices.FOOTFALL_INDEX_SQL, ["country"]),
    "country_hour_profile": (indices.COUNTRY_HOUR_PROFILE_SQL, ["country", "hour"]),
    "forecast_vs_actual_daily": (accuracy.FORECAST_VS_ACTUAL_DAILY_SQL, ["date"]),
    "error_by_precipitation_location": (accuracy.ERROR_BY_PRECIPITATION_LOCATION_SQL, ["country", "postal_code", "is_wet"]),
    "error_by_precipitation": (accuracy.ERROR_BY_PRECIPITATION_SQL, ["is_wet"]),
    "forecast_bias": (accuracy.FORECAST_BIAS_SQL, []),
}


def _figures_sql(name: str, sql: str, keys: list[str]) -> str:
    listed = ", ".join(k if k in keys else f"CAST(NULL AS {kind}) AS {k}" for k, kind in REPORT_KEYS.items())
    rest = f"* EXCLUDE ({', '.join(keys)})" if keys else "*"
    return f"""
SELECT '{name}' AS report, {listed}, metric, value
FROM (SELECT {"".join(k + ", " for k in keys)}CAST(COLUMNS({rest}) AS DOUBLE) FROM ({sql}))
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS({rest})))
"""


WAREHOUSE_REPORTS_SQL = "\nUNION ALL ".join(_figures_sql(name, *sql) for name, sql in REPORT_SQL.items())
