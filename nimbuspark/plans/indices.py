"""Weather-impact indices per country, from daily measurements.

Each measurement row of the daily fact scores ``100 - penalty`` clamped to
0..100; a country's index is the mean score of its rows.  Rows with a NULL
input of the formula are left out (a NULL must not clamp to a perfect score).
The weights are fixed, uncalibrated defaults:

* productivity: ``0.8*|T-70| + 0.3*|H-50| + max(V-10, 0)``
* transport safety: ``min(50*P, 40) + max(V-15, 0) + 0.05*C
  + 25*[T <= 32 and (P > 0 or S > 0)]``
* footfall: ``0.6*|T-72| + 0.15*C + min(40*P, 30) + 15*[T < 32 or T > 95]``

with T air temperature (°F), H humidity (%), V wind speed (mph), C cloud
cover (%), P precipitation and S snowfall (inches).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbuspark.operators.ranking import tie_value


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def _productivity() -> Column:
    t, h, v = _d("temperature_air_f"), _d("humidity_pct"), _d("wind_speed_mph")
    return 0.8 * F.abs(t - 70) + 0.3 * F.abs(h - 50) + F.greatest(v - 10, F.lit(0.0))


def _transport_safety() -> Column:
    t, v, c = _d("temperature_air_f"), _d("wind_speed_mph"), _d("cloud_cover_pct")
    p, s = _d("precipitation_in"), _d("snowfall_in")
    icing = _flag((t <= 32) & ((p > 0) | (s > 0)))
    return F.least(50 * p, F.lit(40.0)) + F.greatest(v - 15, F.lit(0.0)) + 0.05 * c + 25 * icing


def _footfall() -> Column:
    t, c, p = _d("temperature_air_f"), _d("cloud_cover_pct"), _d("precipitation_in")
    extreme = _flag((t < 32) | (t > 95))
    return 0.6 * F.abs(t - 72) + 0.15 * c + F.least(40 * p, F.lit(30.0)) + 15 * extreme


# Penalty of each index and the fact columns it reads (rows with any of them
# NULL are not scored).
PENALTIES = {
    "productivity": (_productivity, ["temperature_air_f", "humidity_pct", "wind_speed_mph"]),
    "transport_safety": (_transport_safety, ["temperature_air_f", "wind_speed_mph", "cloud_cover_pct",
                                             "precipitation_in", "snowfall_in"]),
    "footfall": (_footfall, ["temperature_air_f", "cloud_cover_pct", "precipitation_in"]),
}


def scored_rows(fact: DataFrame, index: str) -> DataFrame:
    """Measurement rows of the daily fact with every input of ``index``
    known, and their ``score``."""
    penalty, inputs = PENALTIES[index]
    rows = fact.where(F.col("data_type") == "measurement")
    for c in inputs:
        rows = rows.where(F.col(c).isNotNull())
    score = F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100.0 - penalty()))
    return rows.withColumn("score", score)


def _per_country(fact: DataFrame, index: str) -> DataFrame:
    return scored_rows(fact, index).groupBy("country").agg(
        F.avg("score").alias("index"), F.count(F.lit(1)).alias("day_count"))


def _best_first() -> list[Column]:
    return [tie_value(F.col("index")).desc(), F.col("country").asc_nulls_last()]


def country_index(fact: DataFrame, index: str) -> DataFrame:
    """``rank, country, index, day_count``: countries by mean score, best
    first, ties by country.

    The ranking window runs after the aggregation, over one row per country
    (two-letter country codes: a few hundred rows however large the feed).
    """
    ranked = _per_country(fact, index).withColumn(
        "rank", F.row_number().over(Window.orderBy(*_best_first())))
    return ranked.select("rank", "country", "index", "day_count")


def country_index_by_month(fact: DataFrame, index: str) -> DataFrame:
    """As :func:`country_index`, separately for each year and month; the
    rank restarts every month (one small window partition per month)."""
    per_month = (scored_rows(fact, index)
                 .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "country")
                 .agg(F.avg("score").alias("index"), F.count(F.lit(1)).alias("day_count")))
    window = Window.partitionBy("year", "month").orderBy(*_best_first())
    return per_month.withColumn("rank", F.row_number().over(window)).select(
        "year", "month", "country", "index", "day_count", "rank")


def top_countries(fact: DataFrame, index: str, k: int) -> DataFrame:
    """The ``k`` best countries of ``index`` (a top-k report: ``k`` rows at
    most, taken per partition and merged)."""
    return _per_country(fact, index).orderBy(*_best_first()).limit(k).select("country")


def country_hour_profile(hourly_fact: DataFrame, countries: DataFrame, local: bool = False
                         ) -> DataFrame:
    """Mean temperature and humidity of hourly measurements per country and
    hour of day: the UTC hour, or the local wall-clock hour when ``local``."""
    rows = hourly_fact.where(F.col("data_type") == "measurement")
    if local:
        rows = rows.where(F.col("time_valid_lcl").isNotNull())
        hour = F.hour("time_valid_lcl")
    else:
        hour = F.hour("time_valid_utc")
    rows = rows.join(F.broadcast(countries), "country", "left_semi")
    return rows.groupBy("country", hour.alias("hour")).agg(
        F.avg(F.col("temperature_air_f").cast("double")).alias("mean_temperature_f"),
        F.avg(F.col("humidity_pct").cast("double")).alias("mean_humidity_pct"),
        F.count(F.lit(1)).alias("reading_count"))


# Index values per country as published with the charts of the weather
# write-up (Q4 2025), in the order its text gives them.  Countries it does
# not mention are absent.
PUBLISHED_INDICES = [
    ("productivity", "EG", 87), ("productivity", "AU", 85), ("productivity", "SE", 64),
    ("productivity", "PL", 67),
    ("transport_safety", "EG", 98), ("transport_safety", "IT", 94), ("transport_safety", "AU", 94),
    ("transport_safety", "SE", 88), ("transport_safety", "PL", 88),
    ("footfall", "EG", 90), ("footfall", "AU", 91), ("footfall", "FR", 78), ("footfall", "IT", 75),
    ("footfall", "SE", 63), ("footfall", "PL", 63),
]


def all_country_indices(fact: DataFrame) -> DataFrame:
    """The three indices per country in one aggregation pass: ``index_name,
    country, rank, index, day_count``.  Each row is scored for every index
    whose inputs it has; ranks restart per index (one small window
    partition per index, one row per country)."""
    rows = fact.where(F.col("data_type") == "measurement")
    scores = []
    for name, (penalty, inputs) in PENALTIES.items():
        known = F.lit(True)
        for c in inputs:
            known = known & F.col(c).isNotNull()
        score = F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100.0 - penalty()))
        scores.append(F.when(known, score).alias(name))
    scored = rows.select("country", *scores)
    per_country = scored.groupBy("country").agg(*[
        F.struct(F.avg(name).alias("index"), F.count(name).alias("day_count")).alias(name)
        for name in PENALTIES])
    long = per_country.unpivot(["country"], list(PENALTIES), "index_name", "v").select(
        "index_name", "country", F.col("v.index").alias("index"), F.col("v.day_count").alias("day_count"))
    long = long.where(F.col("day_count") > 0)
    window = Window.partitionBy("index_name").orderBy(*_best_first())
    return long.withColumn("rank", F.row_number().over(window))


def indices_against_published(fact: DataFrame) -> DataFrame:
    """Our three indices per country next to the values published with the
    write-up (which gives no formulas), and their difference.  Countries on
    either side appear; the published table is fifteen literal rows."""
    spark = fact.sparkSession
    published = spark.createDataFrame(PUBLISHED_INDICES, "index_name string, country string, published_index int")
    both = all_country_indices(fact).join(F.broadcast(published), ["index_name", "country"], "full_outer")
    return both.select("index_name", "country", "rank", "index", "day_count", "published_index",
                       (F.col("index") - F.col("published_index")).alias("difference"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the plans.
# ---------------------------------------------------------------------------

_T = "CAST(temperature_air_f AS DOUBLE)"
_H = "CAST(humidity_pct AS DOUBLE)"
_V = "CAST(wind_speed_mph AS DOUBLE)"
_C = "CAST(cloud_cover_pct AS DOUBLE)"
_P = "CAST(precipitation_in AS DOUBLE)"
_S = "CAST(snowfall_in AS DOUBLE)"

PENALTY_SQL = {
    "productivity": (f"0.8 * abs({_T} - 70) + 0.3 * abs({_H} - 50) + greatest({_V} - 10, 0)",
                     "temperature_air_f IS NOT NULL AND humidity_pct IS NOT NULL "
                     "AND wind_speed_mph IS NOT NULL"),
    "transport_safety": (f"least(50 * {_P}, 40) + greatest({_V} - 15, 0) + 0.05 * {_C} + "
                         f"25 * (CASE WHEN {_T} <= 32 AND ({_P} > 0 OR {_S} > 0) THEN 1 ELSE 0 END)",
                         "temperature_air_f IS NOT NULL AND wind_speed_mph IS NOT NULL AND "
                         "cloud_cover_pct IS NOT NULL AND precipitation_in IS NOT NULL AND "
                         "snowfall_in IS NOT NULL"),
    "footfall": (f"0.6 * abs({_T} - 72) + 0.15 * {_C} + least(40 * {_P}, 30) + "
                 f"15 * (CASE WHEN {_T} < 32 OR {_T} > 95 THEN 1 ELSE 0 END)",
                 "temperature_air_f IS NOT NULL AND cloud_cover_pct IS NOT NULL AND "
                 "precipitation_in IS NOT NULL"),
}


def _scored_sql(index: str) -> str:
    from nimbuspark.plans.facts import DAILY_FACT_ROWS_SQL
    penalty, known = PENALTY_SQL[index]
    return f"""
SELECT *, least(100.0, greatest(0.0, 100.0 - ({penalty}))) AS score
FROM ({DAILY_FACT_ROWS_SQL}) WHERE data_type = 'measurement' AND {known}
"""


def country_index_sql(index: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY round(idx, 10) DESC, country) AS INTEGER) AS rank, country,
       idx AS "index", day_count
FROM (SELECT country, AVG(score) AS idx, COUNT(*) AS day_count FROM ({_scored_sql(index)})
      GROUP BY country)
"""


PRODUCTIVITY_INDEX_SQL = country_index_sql("productivity")
TRANSPORT_SAFETY_INDEX_SQL = country_index_sql("transport_safety")
FOOTFALL_INDEX_SQL = country_index_sql("footfall")

PRODUCTIVITY_INDEX_BY_MONTH_SQL = f"""
SELECT year, month, country, idx AS "index", day_count,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY round(idx, 10) DESC, country) AS INTEGER) AS rank
FROM (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, country,
             AVG(score) AS idx, COUNT(*) AS day_count
      FROM ({_scored_sql('productivity')}) GROUP BY ALL)
"""


def country_hour_profile_sql(local: bool) -> str:
    from nimbuspark.plans.facts import HOURLY_FACT_ROWS_SQL
    hour = "hour(time_valid_lcl)" if local else "hour(time_valid_utc)"
    extra = "AND time_valid_lcl IS NOT NULL" if local else ""
    return f"""
SELECT country, CAST({hour} AS INTEGER) AS hour,
       AVG(CAST(temperature_air_f AS DOUBLE)) AS mean_temperature_f,
       AVG(CAST(humidity_pct AS DOUBLE)) AS mean_humidity_pct, COUNT(*) AS reading_count
FROM ({HOURLY_FACT_ROWS_SQL})
WHERE data_type = 'measurement' {extra}
  AND country IN (SELECT country FROM ({PRODUCTIVITY_INDEX_SQL}) WHERE rank <= 4)
GROUP BY ALL
"""


COUNTRY_HOUR_PROFILE_SQL = country_hour_profile_sql(False)
COUNTRY_HOUR_PROFILE_LOCAL_SQL = country_hour_profile_sql(True)


def _published_sql() -> str:
    values = ", ".join(f"('{n}', '{c}', {v})" for n, c, v in PUBLISHED_INDICES)
    computed = "\nUNION ALL ".join(
        f"SELECT '{name}' AS index_name, country, rank, \"index\", day_count FROM ({country_index_sql(name)})"
        for name in PENALTIES)
    return f"""
WITH ours AS ({computed}),
published(index_name, country, published_index) AS (VALUES {values})
SELECT coalesce(o.index_name, p.index_name) AS index_name, coalesce(o.country, p.country) AS country,
       o.rank, o."index", o.day_count, p.published_index, o."index" - p.published_index AS difference
FROM ours o FULL OUTER JOIN published p ON o.index_name = p.index_name AND o.country = p.country
"""


PRODUCTIVITY_INDEX_AS_PUBLISHED_SQL = _published_sql()
