"""Forecast accuracy on the star schema: daily temperature forecasts against
measurements, per date, per location, on wet and dry days, and overall.

A *pair* is a location and date that has both a forecast and a measured air
temperature in the daily fact.  Several fact rows of one kind arise only
from city spellings, so each side is the mean over its rows.  The error is
forecast minus measurement: negative means forecasts run cold.  A pair is
wet when measured precipitation is above zero, dry when it is zero, and
neither when it is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuspark.plans.facts import daily_fact_rows
from nimbuspark.plans.staging import DEFAULTS, LoadSettings, build_staging
from nimbuspark.sources.feed import Feed


def mean(c) -> Column:
    """Mean of the non-NULL values, summed exactly and divided in double
    precision; NULL when there is none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def daily_fact(spark: SparkSession, feed_dir: str, settings: LoadSettings = DEFAULTS) -> DataFrame:
    """The daily fact rows (natural keys) of a load of ``feed_dir``."""
    staging = build_staging(Feed(spark, feed_dir), settings)
    return daily_fact_rows(staging["forecast_history_day_staging"], staging["history_day_staging"])


def temperature_pairs(fact: DataFrame) -> DataFrame:
    """One row per location and date with both a forecast and a measured
    temperature: F, M, error, abs_error, is_wet (NULL when unknown)."""
    is_forecast = F.col("data_type") == "forecast"
    is_measured = F.col("data_type") == "measurement"
    t = F.col("temperature_air_f")
    per_day = fact.groupBy("country", "postal_code", "date").agg(
        mean(F.when(is_forecast, t)).alias("F"),
        mean(F.when(is_measured, t)).alias("M"),
        mean(F.when(is_measured, F.col("precipitation_in"))).alias("P"))
    return (per_day.where(F.col("F").isNotNull() & F.col("M").isNotNull())
            .select("country", "postal_code", "date", "F", "M",
                    (F.col("F") - F.col("M")).alias("error"),
                    F.abs(F.col("F") - F.col("M")).alias("abs_error"),
                    (F.col("P") > 0).alias("is_wet")))


def _error_stats() -> list[Column]:
    return [F.count(F.lit(1)).alias("pair_count"), F.avg("error").alias("mean_error"),
            F.avg("abs_error").alias("mean_abs_error")]


def forecast_vs_actual(pairs: DataFrame) -> DataFrame:
    """Per date: pair count, mean forecast and measured temperature, mean
    error and mean absolute error over locations."""
    return pairs.groupBy("date").agg(
        F.count(F.lit(1)).alias("pair_count"), F.avg("F").alias("forecast_temperature_f"),
        F.avg("M").alias("measured_temperature_f"), F.avg("error").alias("mean_error"),
        F.avg("abs_error").alias("mean_abs_error"))


def error_by_precipitation_location(pairs: DataFrame) -> DataFrame:
    """Per location and wetness: days, mean error, mean absolute error."""
    return (pairs.where(F.col("is_wet").isNotNull())
            .groupBy("country", "postal_code", "is_wet").agg(*_error_stats()))


def error_by_precipitation(pairs: DataFrame) -> DataFrame:
    """Per wetness over all locations, averaged over pairs."""
    return pairs.where(F.col("is_wet").isNotNull()).groupBy("is_wet").agg(*_error_stats())


def forecast_bias(pairs: DataFrame) -> DataFrame:
    """One row: pair count, mean signed error (the bias) and mean absolute
    error.  With no pair the count is 0 and the means are NULL."""
    return pairs.agg(F.count(F.lit(1)).alias("pair_count"), F.avg("error").alias("bias"),
                     F.avg("abs_error").alias("mean_abs_error"))



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the plans.
# ---------------------------------------------------------------------------

def _pairs_sql() -> str:
    from nimbuspark.plans.facts import DAILY_FACT_ROWS_SQL
    return f"""
WITH per_day AS (
  SELECT country, postal_code, d,
    CAST(SUM(CASE WHEN data_type = 'forecast' THEN temperature_air_f END) AS DOUBLE)
      / NULLIF(COUNT(CASE WHEN data_type = 'forecast' THEN temperature_air_f END), 0) AS f,
    CAST(SUM(CASE WHEN data_type = 'measurement' THEN temperature_air_f END) AS DOUBLE)
      / NULLIF(COUNT(CASE WHEN data_type = 'measurement' THEN temperature_air_f END), 0) AS m,
    CAST(SUM(CASE WHEN data_type = 'measurement' THEN precipitation_in END) AS DOUBLE)
      / NULLIF(COUNT(CASE WHEN data_type = 'measurement' THEN precipitation_in END), 0) AS p
  FROM ({DAILY_FACT_ROWS_SQL}) GROUP BY country, postal_code, d
)
SELECT country, postal_code, d, f, m, f - m AS error, abs(f - m) AS abs_error, p > 0 AS is_wet
FROM per_day WHERE f IS NOT NULL AND m IS NOT NULL
"""


PAIRS_SQL = _pairs_sql()

FORECAST_BIAS_SQL = f"""
SELECT COUNT(*) AS pair_count, AVG(error) AS bias, AVG(abs_error) AS mean_abs_error
FROM ({PAIRS_SQL})
"""

FORECAST_VS_ACTUAL_DAILY_SQL = f"""
SELECT d AS date, COUNT(*) AS pair_count, AVG(f) AS forecast_temperature_f,
       AVG(m) AS measured_temperature_f, AVG(error) AS mean_error, AVG(abs_error) AS mean_abs_error
FROM ({PAIRS_SQL}) GROUP BY d
"""

ERROR_BY_PRECIPITATION_SQL = f"""
SELECT is_wet, COUNT(*) AS pair_count, AVG(error) AS mean_error, AVG(abs_error) AS mean_abs_error
FROM ({PAIRS_SQL}) WHERE is_wet IS NOT NULL GROUP BY is_wet
"""

ERROR_BY_PRECIPITATION_LOCATION_SQL = f"""
SELECT country, postal_code, is_wet, COUNT(*) AS pair_count, AVG(error) AS mean_error,
       AVG(abs_error) AS mean_abs_error
FROM ({PAIRS_SQL}) WHERE is_wet IS NOT NULL GROUP BY country, postal_code, is_wet
"""
