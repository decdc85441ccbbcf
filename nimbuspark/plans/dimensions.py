"""The five dimensions of the star schema.

Keys are deterministic (md5 of the natural key, see
:func:`nimbuspark.functions.surrogate_key`), so a rebuilt dimension keeps the
keys its facts point at.  ``dim_date`` and ``dim_time`` hold only the dates
and times of day present in the staged readings; gaps are not filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuspark.functions.keys import am_pm, date_key, date_parts, surrogate_key, time_key, time_of_day
from nimbuspark.sources.feed import literal_rows

DATA_TYPES = ["forecast", "measurement"]
GRANULARITIES = ["day", "hour"]


def dim_location(locations: DataFrame) -> DataFrame:
    """A key for each staged location (one per allowed country)."""
    return locations.select(
        surrogate_key("location", "country", "postal_code").alias("location_id"),
        "postal_code", "city_name", "country")


def date_rows(dates: DataFrame, column: str = "date") -> DataFrame:
    """Calendar attributes of each row's date."""
    return dates.select(date_key(column).alias("date_id"), F.col(column).alias("date"),
                        *date_parts(column))


def dim_date(history_day_staging: DataFrame, forecast_history_day_staging: DataFrame) -> DataFrame:
    """The distinct valid dates of the daily measurement and past daily
    forecast stagings.  A NULL date gives one all-NULL row, which joins to
    nothing."""
    dates = (history_day_staging.select(F.col("date_valid_std").alias("date"))
             .union(forecast_history_day_staging.select(F.col("date_valid_std").alias("date")))
             .distinct())
    return date_rows(dates)


def time_rows(times: DataFrame, column: str) -> DataFrame:
    """Clock attributes of each row's UTC time of day, in whole seconds."""
    ts = F.col(column)
    return times.select(time_key(ts).alias("time_id"), time_of_day(ts).alias("time_utc"),
                        F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
                        F.second(ts).alias("second"), am_pm(F.hour(ts)).alias("am_pm"))


def dim_time(history_hour_staging: DataFrame, forecast_history_hour_staging: DataFrame) -> DataFrame:
    """The distinct UTC times of day of the hourly measurement and past hourly
    forecast stagings (NULL times left out)."""
    times = (history_hour_staging.select("time_valid_utc")
             .union(forecast_history_hour_staging.select("time_valid_utc"))
             .where(F.col("time_valid_utc").isNotNull()))
    return time_rows(times, "time_valid_utc").distinct()


def dim_time_all_hours(spark: SparkSession) -> DataFrame:
    """Every whole hour of the day, 00:00:00 to 23:00:00, whether or not it
    occurs in the data."""
    hours = spark.range(24).select(
        F.make_timestamp_ntz(F.lit(2000), F.lit(1), F.lit(1), F.col("id").cast("int"), F.lit(0),
                             F.lit(0)).alias("t"))
    return time_rows(hours, "t")


def _label_dimension(spark: SparkSession, name: str, labels: list[str]) -> DataFrame:
    return literal_rows(spark, name, labels).select(
        surrogate_key(name, name).alias(f"{name}_id"), name)


def dim_data_type(spark: SparkSession) -> DataFrame:
    """Two members telling forecasts from measurements."""
    return _label_dimension(spark, "data_type", DATA_TYPES)


def dim_granularity(spark: SparkSession) -> DataFrame:
    """Two members telling daily from hourly readings."""
    return _label_dimension(spark, "granularity", GRANULARITIES)


def build_dimension(spark: SparkSession, staging, name: str) -> DataFrame:
    """One dimension as a lazy plan over the staging tables."""
    if name == "dim_location":
        return dim_location(staging["postal_codes_staging"])
    if name == "dim_date":
        return dim_date(staging["history_day_staging"], staging["forecast_history_day_staging"])
    if name == "dim_time":
        return dim_time(staging["history_hour_staging"], staging["forecast_history_hour_staging"])
    if name == "dim_data_type":
        return dim_data_type(spark)
    if name == "dim_granularity":
        return dim_granularity(spark)
    raise KeyError(name)


DIMENSIONS = ["dim_location", "dim_date", "dim_time", "dim_data_type", "dim_granularity"]


def build_dimensions(spark: SparkSession, staging) -> dict[str, DataFrame]:
    """All five dimensions as lazy plans over the staging tables."""
    return {name: build_dimension(spark, staging, name) for name in DIMENSIONS}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the plans.
# ---------------------------------------------------------------------------

def key_sql(namespace: str, *columns: str) -> str:
    """SQL of :func:`nimbuspark.functions.surrogate_key`."""
    parts = [f"'{namespace}'"] + [
        f"CASE WHEN {c} IS NULL THEN 'N' ELSE CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' "
        f"|| CAST({c} AS VARCHAR) END" for c in columns]
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def _staging_sql(name: str) -> str:
    from nimbuspark.plans.staging import STAGING_SQL
    return STAGING_SQL[name]


DIM_LOCATION_SQL = f"""
SELECT {key_sql('location', 'country', 'postal_code')} AS location_id, postal_code, city_name, country
FROM ({_staging_sql('postal_codes_staging')})
"""

DATE_ROWS_SQL = """
SELECT strftime(d, '%Y%m%d') AS date_id, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(quarter(d) AS INTEGER) AS quarter
"""

DIM_DATE_SQL = f"""
{DATE_ROWS_SQL}
FROM (SELECT date_valid_std AS d FROM ({_staging_sql('history_day_staging')})
      UNION SELECT date_valid_std FROM ({_staging_sql('forecast_history_day_staging')}))
"""

TIME_ROWS_SQL = """
SELECT strftime(t, '%H%M%S') AS time_id, strftime(t, '%H:%M:%S') AS time_utc,
       CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
       CAST(second(t) AS INTEGER) AS second, CASE WHEN hour(t) < 12 THEN 'am' ELSE 'pm' END AS am_pm
"""

DIM_TIME_SQL = f"""
SELECT DISTINCT * FROM ({TIME_ROWS_SQL}
FROM (SELECT time_valid_utc AS t FROM ({_staging_sql('history_hour_staging')})
      UNION ALL SELECT time_valid_utc FROM ({_staging_sql('forecast_history_hour_staging')}))
WHERE t IS NOT NULL)
"""

DIM_TIME_ALL_HOURS_SQL = f"""
{TIME_ROWS_SQL}
FROM (SELECT TIMESTAMP '2000-01-01 00:00:00' + INTERVAL (h) HOUR AS t FROM range(24) r(h))
"""

DIM_DATA_TYPE_SQL = f"""
SELECT {key_sql('data_type', 'data_type')} AS data_type_id, data_type
FROM (VALUES ('forecast'), ('measurement')) v(data_type)
"""

DIM_GRANULARITY_SQL = f"""
SELECT {key_sql('granularity', 'granularity')} AS granularity_id, granularity
FROM (VALUES ('day'), ('hour')) v(granularity)
"""
