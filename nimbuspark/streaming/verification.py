"""Verify hourly forecasts while forecasts and measurements stream in.

Both feed tables are read as one stream.  For each location and valid hour the
state holds the distinct forecasts and measurements seen so far, so either may
run ahead or come late, repeats count once however far apart they arrive, and
no watermark drops a row.  After each batch, the hours that it touched get new
figures in the stored table; the figures per country and day are their sums.

Temperatures are counted in whole tenths of a degree (the precision of the
feed), so the sums are exact and do not depend on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuspark.schemas import LOCATION
from nimbuspark.streaming.upserts import (
    current_rows, read_feed_stream, run_to_end, start_upsert, stream_paths, table_glob,
)

HOUR = [*LOCATION, "time_valid_utc"]


def readings(rows: DataFrame, forecasts: bool) -> DataFrame:
    """Usable rows of one feed table in the columns that both share."""
    issued = F.col("time_init_utc") if forecasts else F.lit(None).cast("timestamp_ntz")
    rows = rows.select(*HOUR, issued.alias("issued"), (F.col("temperature_air_2m_f") * 10).cast("bigint").alias("tenths"))
    rows = rows.dropna(subset=[*HOUR, "tenths"])
    return rows.where(F.col("issued") <= F.col("time_valid_utc")) if forecasts else rows


def hourly_errors(forecasts: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per location and valid hour with a pair: number of pairs of a distinct
    forecast and a distinct measurement, and the sums of their errors and
    absolute errors (tenths of a degree).  Works on streams and tables."""
    both = readings(forecasts, True).unionByName(readings(measurements, False))
    issued = F.col("issued")
    seen = both.groupBy(*HOUR).agg(
        F.collect_set(F.when(issued.isNotNull(), F.struct(issued, "tenths"))).alias("forecasts"),
        F.collect_set(F.when(issued.isNull(), F.col("tenths"))).alias("measured"))

    def total(items: Column, value) -> Column:
        return F.aggregate(items, F.lit(0).cast("bigint"), lambda so_far, item: so_far + value(item))

    errors = total(F.col("forecasts"), lambda f: total(F.col("measured"), lambda m: f["tenths"] - m))
    distances = total(F.col("forecasts"), lambda f: total(F.col("measured"), lambda m: F.abs(f["tenths"] - m)))
    pairs = (F.size("forecasts") * F.size("measured")).cast("bigint")
    return seen.where(pairs > 0).select(*HOUR, pairs.alias("pairs"), errors.alias("errors"), distances.alias("distances"))


def daily_verification(hours: DataFrame) -> DataFrame:
    """Pairs, mean error and mean absolute error per country and UTC date."""
    n = F.sum("pairs")
    return hours.groupBy("country", F.col("time_valid_utc").cast("date").alias("date_utc")).agg(
        n.alias("pair_count"), (F.sum("errors") / n / 10).alias("mean_error"), (F.sum("distances") / n / 10).alias("mean_abs_error"))


def stream_forecast_verification(spark: SparkSession, feed_dir: str, target: str | None = None,
                                 checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                                 every: str | None = None) -> DataFrame:
    """Pair hourly forecasts and measurements as both stream in; return the
    stored error figures per country and day.  With ``every`` the stream keeps
    running until it is stopped."""
    table, ck = stream_paths(spark, "forecast_verification", table_glob(feed_dir, "*_hour"), target, checkpoint)
    hours = hourly_errors(*[read_feed_stream(spark, feed_dir, name, max_files_per_trigger)
                            for name in ("forecast_history_hour", "history_hour")])
    run_to_end(start_upsert(hours, HOUR, table, ck, every))
    return daily_verification(current_rows(spark, table, HOUR, hours.schema))


# Reference SQL (DuckDB dialect) of the final figures, computed in batch.
STREAM_FORECAST_VERIFICATION_SQL = """
SELECT country, CAST(time_valid_utc AS DATE) AS date_utc, COUNT(*) AS pair_count, AVG(CAST(f - m AS DOUBLE)) AS mean_error,
       AVG(abs(CAST(f - m AS DOUBLE))) AS mean_abs_error
FROM (SELECT DISTINCT postal_code, country, time_valid_utc, time_init_utc, temperature_air_2m_f AS f
      FROM forecast_history_hour WHERE time_init_utc <= time_valid_utc)
JOIN (SELECT DISTINCT postal_code, country, time_valid_utc, temperature_air_2m_f AS m FROM history_hour)
  USING (postal_code, country, time_valid_utc)
WHERE f IS NOT NULL AND m IS NOT NULL GROUP BY ALL
"""
