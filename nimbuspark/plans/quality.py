"""Checks of the raw feed before it is loaded: schemas, NULLs, repeated and
conflicting rows, rows that cannot be loaded, and location naming problems.

The feed has no primary key, so each table's *natural key* is its location
``(postal_code, country)`` plus the valid time for readings and the issue
time for forecasts.  Text always compares exactly.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nimbuspark.operators.lookups import sized_broadcast
from nimbuspark.schemas import DAILY_TABLES, FORECAST_TABLES, LOCATION, VALID_TIME
from nimbuspark.sources.feed import union_all


def natural_key(name: str) -> list[str]:
    """The natural key of feed table ``name``."""
    key = list(LOCATION)
    if name in VALID_TIME:
        key.append(VALID_TIME[name])
    if name in FORECAST_TABLES:
        key.append("time_init_utc")
    return key


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """``table_name, column_name, row_count, null_count`` for every column,
    from one scan of the table."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
    long = counts.unpivot(["__rows"], df.columns, "column_name", "null_count")
    return long.select(F.lit(name).alias("table_name"), "column_name",
                       F.col("__rows").alias("row_count"), "null_count")


def duplicate_profile(name: str, df: DataFrame) -> DataFrame:
    """Repeated rows and conflicting natural keys of one table.

    Distinct whole rows are counted with their multiplicity first (reduced
    map-side), then grouped by the natural key.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = whole.groupBy(*natural_key(name)).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"))
    return per_key.agg(
        F.sum("n").alias("row_count"), F.sum("d").alias("distinct_rows"),
        F.count(F.lit(1)).alias("key_groups"), F.count(F.when(F.col("d") >= 2, 1)).alias("conflicting_groups"),
    ).select(F.lit(name).alias("table_name"),
             F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
             F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
             (F.coalesce("row_count", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0)))
             .cast("bigint").alias("repeated_rows"),
             "key_groups", "conflicting_groups")


def quarantine_reason(name: str, known_flag: str = "_known") -> F.Column:
    """The first reason a reading row cannot be loaded, or ``clean``."""
    valid = VALID_TIME[name]
    reason = (F.when(F.col("postal_code").isNull() | F.col("country").isNull(), "missing_location")
              .when(F.col(known_flag).isNull(), "unknown_location")
              .when(F.col(valid).isNull(), "missing_valid_time"))
    if name in FORECAST_TABLES:
        issued_after = (F.col("time_init_utc").cast("date") > F.col(valid) if name in DAILY_TABLES
                        else F.col("time_init_utc") > F.col(valid))
        reason = (reason.when(F.col("time_init_utc").isNull(), "missing_issue_time")
                  .when(issued_after, "issued_after_valid"))
    return reason.otherwise("clean")


def known_locations(postal_codes: DataFrame) -> DataFrame:
    """The distinct ``(postal_code, country)`` of the location list."""
    return postal_codes.select(*LOCATION).where(
        F.col("postal_code").isNotNull() & F.col("country").isNotNull()).distinct()


def validate_rows(name: str, df: DataFrame, known: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Each row of reading table ``name`` with its ``reason`` column.

    ``known`` (see :func:`known_locations`) is joined, broadcast when small
    enough, with a marker column; its rows are distinct, so no reading is
    duplicated.
    """
    marked = df.join(sized_broadcast(known.withColumn("_known", F.lit(True)), known_rows=known_rows), LOCATION, "left")
    return marked.withColumn("reason", quarantine_reason(name)).select(*df.columns, "reason")


@F.pandas_udf(StringType())
def city_normal_form(names: pd.Series) -> pd.Series:
    """NFC normal form, outer white space removed, lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def city_name_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Locations whose city name is spelled in two or more ways across the
    location list and the readings.

    Spellings are reduced to one row per location and spelling (with their
    row counts) before the normal form is computed, so the Python step sees
    each distinct spelling once per partition, not each reading.
    """
    spellings = union_all([
        df.select(*LOCATION, "city_name").where(
            F.col("postal_code").isNotNull() & F.col("country").isNotNull()
            & F.col("city_name").isNotNull())
        for df in tables.values()])
    per_spelling = spellings.groupBy(*LOCATION, "city_name").agg(F.count(F.lit(1)).alias("n"))
    normal = per_spelling.withColumn("normal", city_normal_form("city_name"))
    per_location = normal.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("spelling_count"), F.countDistinct("normal").alias("name_count"),
        F.sum("n").alias("row_count"))
    return per_location.where(F.col("spelling_count") >= 2).select(
        "postal_code", "country", "spelling_count", "name_count", "row_count")


def shared_postal_codes(postal_codes: DataFrame) -> DataFrame:
    """Postal codes used in two or more countries, with the sorted country
    list.  Pairs are made distinct first, so each list is bounded by the
    number of countries."""
    pairs = postal_codes.select(*LOCATION).where(
        F.col("postal_code").isNotNull() & F.col("country").isNotNull()).distinct()
    grouped = pairs.groupBy("postal_code").agg(F.count(F.lit(1)).alias("country_count"),
                                               F.sort_array(F.collect_list("country")).alias("countries"))
    return grouped.where(F.col("country_count") >= 2)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the plans.
# ---------------------------------------------------------------------------

def _profile_tables():
    from nimbuspark.schemas import FEED_COLUMNS, FEED_TABLES, LOCATION_SNAPSHOT
    return FEED_COLUMNS, FEED_TABLES + [LOCATION_SNAPSHOT]


def _null_profile_sql() -> str:
    columns, tables = _profile_tables()
    parts = []
    for t in tables:
        for c in columns[t]:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
                         f"COUNT(*) - COUNT({c}) AS null_count FROM {t}")
    return "\nUNION ALL ".join(parts)


def _duplicate_profile_sql() -> str:
    columns, tables = _profile_tables()
    parts = []
    for t in tables:
        key = ", ".join(natural_key(t))
        parts.append(f"""
SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {key} FROM {t})) AS key_groups,
       (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {t}) GROUP BY ALL
                               HAVING COUNT(*) >= 2)) AS conflicting_groups""")
    return "\nUNION ALL ".join(parts)


def _row_validation_sql() -> str:
    from nimbuspark.schemas import READING_TABLES
    parts = []
    for t in READING_TABLES:
        valid = VALID_TIME[t]
        issue = ""
        if t in FORECAST_TABLES:
            after = (f"CAST(time_init_utc AS DATE) > {valid}" if t in DAILY_TABLES
                     else f"time_init_utc > {valid}")
            issue = (f"WHEN time_init_utc IS NULL THEN 'missing_issue_time' "
                     f"WHEN {after} THEN 'issued_after_valid' ")
        parts.append(f"""
SELECT '{t}' AS table_name, reason, COUNT(*) AS row_count FROM (
  SELECT CASE WHEN postal_code IS NULL OR country IS NULL THEN 'missing_location'
              WHEN NOT EXISTS (SELECT 1 FROM postal_codes p WHERE p.postal_code = r.postal_code
                                 AND p.country = r.country) THEN 'unknown_location'
              WHEN {valid} IS NULL THEN 'missing_valid_time'
              {issue}ELSE 'clean' END AS reason
  FROM {t} r) GROUP BY reason""")
    return "\nUNION ALL ".join(parts)


SOURCE_NULL_PROFILE_SQL = _null_profile_sql()
SOURCE_DUPLICATE_PROFILE_SQL = _duplicate_profile_sql()
SOURCE_ROW_VALIDATION_SQL = _row_validation_sql()

CITY_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT postal_code, country, city_name FROM postal_codes
  UNION ALL SELECT postal_code, country, city_name FROM forecast_day
  UNION ALL SELECT postal_code, country, city_name FROM forecast_history_day
  UNION ALL SELECT postal_code, country, city_name FROM history_day
  UNION ALL SELECT postal_code, country, city_name FROM history_hour
  UNION ALL SELECT postal_code, country, city_name FROM forecast_hour
  UNION ALL SELECT postal_code, country, city_name FROM forecast_history_hour
)
SELECT postal_code, country, COUNT(DISTINCT city_name) AS spelling_count,
       COUNT(DISTINCT lower(trim(nfc_normalize(city_name), ' ' || chr(9) || chr(10) || chr(13))))
         AS name_count,
       COUNT(*) AS row_count
FROM s WHERE postal_code IS NOT NULL AND country IS NOT NULL AND city_name IS NOT NULL
GROUP BY postal_code, country HAVING COUNT(DISTINCT city_name) >= 2
"""

SHARED_POSTAL_CODES_SQL = """
SELECT postal_code, COUNT(DISTINCT country) AS country_count, list_sort(list(DISTINCT country)) AS countries
FROM postal_codes WHERE postal_code IS NOT NULL AND country IS NOT NULL
GROUP BY postal_code HAVING COUNT(DISTINCT country) >= 2
"""

POSTAL_CODES_DISTINCT_SQL = "SELECT DISTINCT postal_code, city_name, country FROM postal_codes"
