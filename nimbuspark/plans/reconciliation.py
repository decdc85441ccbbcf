"""Account for every raw reading: which rule of the load dropped it.

Each row of a reading table gets the first fate that applies:

* ``excluded_country``: its country is one that the load leaves out;
* ``other_location``: it is not at a staged location;
* ``outside_period``: the time that its staging filters on is unknown or
  outside the period;
* ``superseded``: its staging keeps another row of its group (an exact repeat
  is superseded by the one kept);
* ``staged_only``: staged, but in no fact;
* ``loaded``: in a fact.

The first three are decided row by row in one scan of the table.  How many of
the others were staged and loaded is counted in the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbuspark.operators.lookups import sized_broadcast
from nimbuspark.plans.staging import DEFAULTS, LoadSettings, in_load_period
from nimbuspark.schemas import LOCATION, READING_TABLES
from nimbuspark.sources.feed import union_all
from nimbuspark.sources.store import Build

# The time that a staging table filters on, where it has a period.
PERIOD_COLUMNS = {"forecast_history_day": "time_init_utc", "history_day": "date_valid_std",
                  "history_hour": "time_valid_utc", "forecast_history_hour": "time_init_utc"}
# The fact and data type that a staging table is loaded into.
LOADED_INTO = {"forecast_history_day": ("fact_weather_day", "forecast"), "history_day": ("fact_weather_day", "measurement"),
               "history_hour": ("fact_weather_hour", "measurement"), "forecast_history_hour": ("fact_weather_hour", "forecast")}


def early_fate(name: str, readings: DataFrame, settings: LoadSettings) -> Column:
    """The fate of a row that never reaches its staging group, else NULL;
    ``staged_location`` tells whether it is at a staged location."""
    fate = (F.when(F.col("country").isin(*settings.excluded), "excluded_country")
            .when(F.col("staged_location").isNull(), "other_location"))
    if name in PERIOD_COLUMNS:
        inside = in_load_period(readings, PERIOD_COLUMNS[name], settings.period)
        fate = fate.when(~F.coalesce(inside, F.lit(False)), "outside_period")
    return fate


def row_fates(feed, build: Build, settings: LoadSettings = DEFAULTS) -> DataFrame:
    """``table_name``, ``fate`` and ``row_count`` for the load stored in
    ``build`` (all staging tables, dimensions and facts)."""
    places = build.read("postal_codes_staging").select(*LOCATION, F.lit(True).alias("staged_location"))
    places = sized_broadcast(places, known_rows=build.rows("postal_codes_staging"))
    loaded = {}
    for fact in ("fact_weather_day", "fact_weather_hour"):
        kinds = build.read(fact).join(F.broadcast(build.read("dim_data_type")), "data_type_id")
        loaded |= {(fact, kind): n for kind, n in kinds.groupBy("data_type").count().collect()}

    def fates(name: str) -> DataFrame:
        counts = feed[name].join(places, LOCATION, "left").groupBy(early_fate(name, feed[name], settings).alias("fate")).agg(
            F.count(F.lit(1)).alias("n"))
        staged = build.rows(f"{name}_staging")
        in_fact = loaded.get(LOADED_INTO.get(name), 0)
        late = {"superseded": F.col("n") - staged, "staged_only": F.lit(staged - in_fact), "loaded": F.lit(in_fact)}

        def entry(fate: Column, n: Column) -> Column:
            return F.struct(fate.alias("fate"), n.cast("bigint").alias("row_count"))

        split = F.when(F.col("fate").isNull(), F.array(*[entry(F.lit(f), n) for f, n in late.items()])).otherwise(
            F.array(entry(F.col("fate"), F.col("n"))))
        return counts.select(F.lit(name).alias("table_name"), F.inline(split)).where(F.col("row_count") > 0)

    return union_all([fates(name) for name in READING_TABLES])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the counts.
# ---------------------------------------------------------------------------

def _fates_sql(name: str) -> str:
    from nimbuspark.plans.facts import DAILY_FACT_ROWS_SQL, HOURLY_FACT_ROWS_SQL
    from nimbuspark.plans.staging import STAGING_SQL
    period = PERIOD_COLUMNS.get(name)
    outside = f"""WHEN {period} IS NULL OR {period} < DATE '{DEFAULTS.period[0]}' OR {period} >= DATE '{DEFAULTS.period[1]}'
                  THEN 'outside_period'""" if period else ""
    fact, kind = LOADED_INTO.get(name, (None, None))
    rows = {"fact_weather_day": DAILY_FACT_ROWS_SQL, "fact_weather_hour": HOURLY_FACT_ROWS_SQL}.get(fact)
    loaded = f"(SELECT COUNT(*) FROM ({rows}) WHERE data_type = '{kind}')" if fact else "0"
    excluded = ", ".join(f"'{c}'" for c in DEFAULTS.excluded)
    return f"""
SELECT '{name}' AS table_name, fate, n AS row_count FROM (
  WITH f AS (SELECT CASE WHEN country IN ({excluded}) THEN 'excluded_country'
                         WHEN (postal_code, country) NOT IN (SELECT (postal_code, country) FROM ({STAGING_SQL['postal_codes_staging']}))
                              OR postal_code IS NULL OR country IS NULL THEN 'other_location'
                         {outside} ELSE 'kept' END AS fate FROM {name}),
  c AS (SELECT (SELECT COUNT(*) FROM f WHERE fate = 'kept') AS kept,
               (SELECT COUNT(*) FROM ({STAGING_SQL[name + '_staging']})) AS staged, {loaded} AS loaded)
  SELECT fate, COUNT(*) AS n FROM f WHERE fate <> 'kept' GROUP BY fate
  UNION ALL SELECT 'superseded', kept - staged FROM c
  UNION ALL SELECT 'staged_only', staged - loaded FROM c
  UNION ALL SELECT 'loaded', loaded FROM c) WHERE n > 0
"""


LOAD_RECONCILIATION_SQL = "\nUNION ALL ".join(_fates_sql(name) for name in READING_TABLES)
