"""The daily and hourly facts of the star schema.

Forecasts and measurements are stacked as rows and told apart by
``data_type``; a measurement has no issue time.  Each fact row keeps the
reading's own city spelling, because the feed partitions readings by the
city name they carry.

Three layers:

* ``*_fact_rows`` build the rows with natural keys (country, postal code,
  city, date and time, data type) and the temperature change.  Analyses read
  these directly.
* ``*_fact_table`` resolve the dimension keys by joining the dimensions
  (broadcast after a size check), giving the stored layout.
* ``*_fact_view`` join a stored fact back to its dimensions, giving the
  natural-key layout that users query.

The temperature change is the previous *row*'s difference within a series:
a location and data type for days; a location, data type and UTC date for
hours (so it restarts at UTC midnight).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuspark.functions.keys import date_key, surrogate_key, time_key, time_of_day
from nimbuspark.operators.change import change_from_previous
from nimbuspark.operators.lookups import sized_broadcast
from nimbuspark.schemas import DAILY_FACT_MEASURES, HOURLY_FACT_MEASURES, LOCATION

DAILY_MEASURE_NAMES = list(DAILY_FACT_MEASURES.values())
HOURLY_MEASURE_NAMES = list(HOURLY_FACT_MEASURES.values())


def _tagged(df: DataFrame, data_type: str, columns: list[str], measures: dict[str, str]) -> DataFrame:
    issued = F.col("time_init_utc") if data_type == "forecast" else F.lit(None).cast("timestamp_ntz")
    return df.select(*columns, issued.alias("time_init_utc"), F.lit(data_type).alias("data_type"),
                     *[F.col(src).alias(dst) for src, dst in measures.items()])


def daily_fact_rows(forecast_history_day_staging: DataFrame,
                    history_day_staging: DataFrame) -> DataFrame:
    """Daily fact rows with natural keys, the valid ``date`` and the change."""
    place = ["country", "postal_code", "city_name", F.col("date_valid_std").alias("date")]
    stacked = (_tagged(forecast_history_day_staging, "forecast", place, DAILY_FACT_MEASURES)
               .unionByName(_tagged(history_day_staging, "measurement", place, DAILY_FACT_MEASURES))
               .where(F.col("date").isNotNull()))
    with_change = change_from_previous(
        stacked, "temperature_air_f", LOCATION + ["data_type"],
        [F.col("date").asc(), F.col("city_name").asc_nulls_last()], "day_temperature_change")
    return with_change.select(
        surrogate_key("fact_weather_day", "country", "postal_code", "city_name", "data_type",
                      "date").alias("fact_weather_day_id"),
        "country", "postal_code", "city_name", date_key("date").alias("date_id"), "date",
        "data_type", "time_init_utc", *DAILY_MEASURE_NAMES, "day_temperature_change")


def hourly_fact_rows(history_hour_staging: DataFrame, forecast_history_hour_staging: DataFrame,
                     dim_date: DataFrame, date_rows: int | None = None) -> DataFrame:
    """Hourly fact rows with natural keys and the change.

    Only rows whose UTC date is in ``dim_date`` are kept; that dimension is
    built from the *daily* stagings, so hours of a date without daily
    readings are dropped.
    """
    place = ["country", "postal_code", "city_name", "time_valid_utc", "time_valid_lcl"]
    stacked = (_tagged(history_hour_staging, "measurement", place, HOURLY_FACT_MEASURES)
               .unionByName(_tagged(forecast_history_hour_staging, "forecast", place,
                                    HOURLY_FACT_MEASURES))
               .where(F.col("time_valid_utc").isNotNull())
               .withColumn("date", F.col("time_valid_utc").cast("date")))
    known_dates = dim_date.select("date").where(F.col("date").isNotNull())
    if date_rows is not None:  # otherwise adaptive execution measures the dates when it gets there
        known_dates = sized_broadcast(known_dates, known_rows=date_rows)
    kept = stacked.join(known_dates, "date", "left_semi")
    with_change = change_from_previous(
        kept, "temperature_air_f", LOCATION + ["data_type", "date"],
        [F.col("time_valid_utc").asc(), F.col("city_name").asc_nulls_last()],
        "hour_temperature_change")
    return with_change.select(
        surrogate_key("fact_weather_hour", "country", "postal_code", "city_name", "data_type",
                      "time_valid_utc").alias("fact_weather_hour_id"),
        "country", "postal_code", "city_name", date_key("date").alias("date_id"),
        time_key("time_valid_utc").alias("time_id"), "data_type", "time_valid_utc", "time_valid_lcl",
        "time_init_utc", *HOURLY_MEASURE_NAMES, "hour_temperature_change")


def _dim(dims: dict[str, DataFrame], name: str, dim_rows: dict[str, int] | None, *columns) -> DataFrame:
    """A dimension (optionally narrowed to ``columns``), marked for broadcast
    after a size check; ``dim_rows`` gives counts already known."""
    df = dims[name].select(*columns) if columns else dims[name]
    return sized_broadcast(df, known_rows=(dim_rows or {}).get(name))


def _label_dim(dims: dict[str, DataFrame], name: str) -> DataFrame:
    # The label dimensions hold two literal rows each: bounded by construction.
    return F.broadcast(dims[name])


def _resolve(rows: DataFrame, dims: dict[str, DataFrame], granularity: str,
             dim_rows: dict[str, int] | None) -> DataFrame:
    location = _dim(dims, "dim_location", dim_rows, "location_id", *LOCATION)
    data_type = _label_dim(dims, "dim_data_type")
    grain = _label_dim(dims, "dim_granularity")
    # Every row of a fact has the same granularity: join on that label.
    return (rows.join(location, LOCATION)
            .join(data_type, "data_type")
            .withColumn("granularity", F.lit(granularity))
            .join(grain, "granularity"))


def fact_weather_day_table(rows: DataFrame, dims: dict[str, DataFrame],
                           dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Stored layout of the daily fact: dimension keys, the reading's city
    spelling, issue time, nine measures and the change."""
    dates = _dim(dims, "dim_date", dim_rows, "date_id", F.col("date").alias("_date"))
    resolved = _resolve(rows.drop("date_id"), dims, "day", dim_rows).join(dates, F.col("date") == F.col("_date"))
    return resolved.select("fact_weather_day_id", "location_id", "city_name", "date_id",
                           "data_type_id", "granularity_id", "time_init_utc", *DAILY_MEASURE_NAMES,
                           "day_temperature_change")


def fact_weather_hour_table(rows: DataFrame, dims: dict[str, DataFrame],
                            dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Stored layout of the hourly fact: dimension keys, the reading's city
    spelling, local time, issue time, nine measures and the change."""
    dates = _dim(dims, "dim_date", dim_rows, F.col("date_id").alias("_date_id"))
    times = _dim(dims, "dim_time", dim_rows, F.col("time_id").alias("_time_id"), "time_utc")
    resolved = (_resolve(rows, dims, "hour", dim_rows)
                .join(dates, F.col("date_id") == F.col("_date_id"))
                .join(times, time_of_day("time_valid_utc") == F.col("time_utc")))
    return resolved.select("fact_weather_hour_id", "location_id", "city_name", "data_type_id",
                           "granularity_id", "date_id", F.col("_time_id").alias("time_id"),
                           "time_valid_lcl", "time_init_utc", *HOURLY_MEASURE_NAMES,
                           "hour_temperature_change")


def named_fact(stored: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int] | None = None) -> DataFrame:
    """A stored fact with the location and data type of its keys."""
    location = _dim(dims, "dim_location", dim_rows, "location_id", *LOCATION)
    return stored.join(location, "location_id").join(_label_dim(dims, "dim_data_type"), "data_type_id")


#: The daily fact as readers see it.
FACT_WEATHER_DAY_COLUMNS = ["fact_weather_day_id", "country", "postal_code", "city_name", "date_id", "data_type",
                            "time_init_utc", *DAILY_MEASURE_NAMES, "day_temperature_change"]


def fact_weather_day_view(stored: DataFrame, dims: dict[str, DataFrame],
                          dim_rows: dict[str, int] | None = None) -> DataFrame:
    """The stored daily fact with natural keys in place of location and data
    type ids."""
    return named_fact(stored, dims, dim_rows).select(FACT_WEATHER_DAY_COLUMNS)


def fact_weather_hour_view(stored: DataFrame, dims: dict[str, DataFrame],
                           dim_rows: dict[str, int] | None = None) -> DataFrame:
    """The stored hourly fact with natural keys in place of location and data
    type ids."""
    return named_fact(stored, dims, dim_rows).select(
        "fact_weather_hour_id", "country", "postal_code", "city_name", "date_id", "time_id",
        "data_type", "time_valid_lcl", "time_init_utc", *HOURLY_MEASURE_NAMES,
        "hour_temperature_change")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the plans.
# ---------------------------------------------------------------------------

def _sql():
    from nimbuspark.plans.dimensions import DIM_DATE_SQL, key_sql
    from nimbuspark.plans.staging import STAGING_SQL
    return STAGING_SQL, DIM_DATE_SQL, key_sql


def _daily_rows_sql() -> str:
    staging, _, key_sql = _sql()
    measures = ", ".join(f"{src} AS {dst}" for src, dst in DAILY_FACT_MEASURES.items())
    return f"""
SELECT {key_sql('fact_weather_day', 'country', 'postal_code', 'city_name', 'data_type', 'd')}
         AS fact_weather_day_id,
       country, postal_code, city_name, strftime(d, '%Y%m%d') AS date_id, d, data_type,
       time_init_utc, {", ".join(DAILY_MEASURE_NAMES)},
       temperature_air_f - lag(temperature_air_f) OVER (
         PARTITION BY postal_code, country, data_type ORDER BY d, city_name NULLS LAST)
         AS day_temperature_change
FROM (
  SELECT country, postal_code, city_name, date_valid_std AS d, time_init_utc,
         'forecast' AS data_type, {measures}
  FROM ({staging['forecast_history_day_staging']})
  UNION ALL
  SELECT country, postal_code, city_name, date_valid_std, CAST(NULL AS TIMESTAMP),
         'measurement', {measures}
  FROM ({staging['history_day_staging']})
) WHERE d IS NOT NULL
"""


def _hourly_rows_sql() -> str:
    staging, dim_date_sql, key_sql = _sql()
    measures = ", ".join(f"{src} AS {dst}" for src, dst in HOURLY_FACT_MEASURES.items())
    return f"""
SELECT {key_sql('fact_weather_hour', 'country', 'postal_code', 'city_name', 'data_type',
                'time_valid_utc')} AS fact_weather_hour_id,
       country, postal_code, city_name, strftime(time_valid_utc, '%Y%m%d') AS date_id,
       strftime(time_valid_utc, '%H%M%S') AS time_id, data_type, time_valid_utc, time_valid_lcl,
       time_init_utc, {", ".join(HOURLY_MEASURE_NAMES)},
       temperature_air_f - lag(temperature_air_f) OVER (
         PARTITION BY postal_code, country, data_type, CAST(time_valid_utc AS DATE)
         ORDER BY time_valid_utc, city_name NULLS LAST) AS hour_temperature_change
FROM (
  SELECT country, postal_code, city_name, time_valid_utc, time_valid_lcl,
         CAST(NULL AS TIMESTAMP) AS time_init_utc, 'measurement' AS data_type, {measures}
  FROM ({staging['history_hour_staging']})
  UNION ALL
  SELECT country, postal_code, city_name, time_valid_utc, time_valid_lcl, time_init_utc,
         'forecast', {measures}
  FROM ({staging['forecast_history_hour_staging']})
) WHERE time_valid_utc IS NOT NULL
  AND CAST(time_valid_utc AS DATE) IN (SELECT date FROM ({dim_date_sql}) WHERE date IS NOT NULL)
"""


DAILY_FACT_ROWS_SQL = _daily_rows_sql()
HOURLY_FACT_ROWS_SQL = _hourly_rows_sql()

FACT_WEATHER_DAY_SQL = f"""
SELECT fact_weather_day_id, country, postal_code, city_name, date_id, data_type, time_init_utc,
       {", ".join(DAILY_MEASURE_NAMES)}, day_temperature_change
FROM ({DAILY_FACT_ROWS_SQL})
"""

FACT_WEATHER_HOUR_SQL = f"""
SELECT fact_weather_hour_id, country, postal_code, city_name, date_id, time_id, data_type,
       time_valid_lcl, time_init_utc, {", ".join(HOURLY_MEASURE_NAMES)}, hour_temperature_change
FROM ({HOURLY_FACT_ROWS_SQL})
"""


def intraday_change_local_midnight(history_hour_staging: DataFrame) -> DataFrame:
    """Hour-to-hour temperature change of staged hourly measurements, with
    series restarting at *local* midnight (date of ``time_valid_lcl``)
    instead of UTC midnight."""
    rows = (history_hour_staging
            .where(F.col("time_valid_utc").isNotNull() & F.col("time_valid_lcl").isNotNull())
            .withColumn("local_date", F.col("time_valid_lcl").cast("date")))
    changed = change_from_previous(rows, "temperature_air_2m_f",
                                   [*LOCATION, "city_name", "local_date"], [F.col("time_valid_utc")],
                                   "temperature_change")
    return changed.select("postal_code", "country", "city_name", "time_valid_utc", "local_date",
                          "temperature_air_2m_f", "temperature_change")


def _intraday_sql() -> str:
    staging, _, _ = _sql()
    return f"""
SELECT postal_code, country, city_name, time_valid_utc, CAST(time_valid_lcl AS DATE) AS local_date,
       temperature_air_2m_f,
       temperature_air_2m_f - lag(temperature_air_2m_f) OVER (
         PARTITION BY postal_code, country, city_name, CAST(time_valid_lcl AS DATE)
         ORDER BY time_valid_utc) AS temperature_change
FROM ({staging['history_hour_staging']})
WHERE time_valid_utc IS NOT NULL AND time_valid_lcl IS NOT NULL
"""


INTRADAY_CHANGE_LOCAL_MIDNIGHT_SQL = _intraday_sql()
