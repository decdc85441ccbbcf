"""Slowly changing dimensions.

* Type 1 (``dim_location``): a later snapshot of the location list
  overwrites city names, adds new locations, and keeps the keys of existing
  ones.
* Type 0 (``dim_date``): members are only ever added; existing rows never
  change.
* A series of dated location lists is merged one by one as type 1, keeping
  when each location was first and last listed and how often it was renamed.

All are joins on the natural key: a full outer join with presence flags for
type 1 (a change to NULL must count as a change, so no ``coalesce``), and an
anti join for type 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuspark.functions.keys import surrogate_key
from nimbuspark.schemas import LOCATION
from nimbuspark.sources.store import TableStore


def location_snapshot(postal_codes: DataFrame) -> DataFrame:
    """One row per location of a location list (country present); where the
    list has several city names for a location the lowest wins, NULL last."""
    return (postal_codes.where(F.col("country").isNotNull())
            .groupBy(*LOCATION).agg(F.min("city_name").alias("city_name")))


def new_location_key() -> F.Column:
    return surrogate_key("location", "country", "postal_code")


def location_dimension(snapshot: DataFrame) -> DataFrame:
    """A keyed location dimension from a snapshot."""
    return snapshot.select(new_location_key().alias("location_id"), "postal_code", "city_name",
                           "country")


def scd1_merge(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` (postal_code, country, city_name) into ``current``
    (location_id, postal_code, city_name, country) as type 1.

    Returns every location of either side with ``action``: ``updated`` when
    the city name changed (NULL-safe), ``inserted`` for new locations,
    ``unchanged`` otherwise.  Existing members keep their ``location_id``.
    """
    cur = current.select("location_id", F.col("postal_code").alias("cur_pc"),
                         F.col("country").alias("cur_country"), F.col("city_name").alias("cur_city"),
                         F.lit(True).alias("in_cur"))
    inc = incoming.select(F.col("postal_code").alias("inc_pc"), F.col("country").alias("inc_country"),
                          F.col("city_name").alias("inc_city"), F.lit(True).alias("in_inc"))
    # A NULL postal code is a location too: match it NULL-safely.
    same = F.col("cur_pc").eqNullSafe(F.col("inc_pc")) & (F.col("cur_country") == F.col("inc_country"))
    both = cur.join(inc, same, "full_outer")
    in_cur, in_inc = F.col("in_cur").isNotNull(), F.col("in_inc").isNotNull()
    action = (F.when(in_cur & in_inc & ~F.col("cur_city").eqNullSafe(F.col("inc_city")), "updated")
              .when(~in_cur, "inserted").otherwise("unchanged"))
    merged = both.select(
        "location_id", "in_cur",
        F.when(in_cur, F.col("cur_pc")).otherwise(F.col("inc_pc")).alias("postal_code"),
        F.when(in_inc, F.col("inc_city")).otherwise(F.col("cur_city")).alias("city_name"),
        F.when(in_cur, F.col("cur_country")).otherwise(F.col("inc_country")).alias("country"),
        action.alias("action"))
    return merged.select(
        F.when(F.col("in_cur").isNotNull(), F.col("location_id")).otherwise(new_location_key())
        .alias("location_id"), "postal_code", "city_name", "country", "action")


def scd0_append(current: DataFrame, incoming: DataFrame, key: str = "date") -> DataFrame:
    """All rows of ``current`` unchanged, plus the rows of ``incoming`` whose
    ``key`` is absent from ``current`` (NULL matches NULL); adds ``is_new``."""
    cur_keys = current.select(F.col(key).alias("_k")).distinct()
    fresh = incoming.join(cur_keys, F.col(key).eqNullSafe(F.col("_k")), "left_anti")
    return (current.withColumn("is_new", F.lit(False))
            .unionByName(fresh.withColumn("is_new", F.lit(True))))


LISTED_LOCATION_COLUMNS = """location_id string, postal_code string, country string, city_name string,
    first_seen date, last_seen date, rename_count bigint, renamed_on date"""


def dated_locations(snapshots: DataFrame) -> DataFrame:
    """One row per list date and location; of several city names the lowest
    counts, NULL last.  Rows without a date or location are left out."""
    known = F.col("snapshot_date").isNotNull() & F.col("postal_code").isNotNull() & F.col("country").isNotNull()
    return snapshots.where(known).groupBy("snapshot_date", *LOCATION).agg(F.min("city_name").alias("city_name"))


def merge_listed_locations(stored: DataFrame, listed: DataFrame, date: dt.date) -> DataFrame:
    """The location dimension ``stored`` after the list of ``date``
    (:func:`dated_locations`, one date).

    Locations keep their keys, and those missing from the list stay as they
    are.  A list that is older than what is known of a location, or the same
    list again, changes nothing about it.
    """
    listed = listed.select(*LOCATION, F.col("city_name").alias("listed_name"), F.lit(True).alias("listed"))
    both = stored.withColumn("known", F.lit(True)).join(listed, LOCATION, "full_outer")
    known, day = F.col("known").isNotNull(), F.lit(date)
    counts = F.col("listed").isNotNull() & (~known | (F.col("last_seen") <= day))
    renamed = counts & known & ~F.col("city_name").eqNullSafe(F.col("listed_name"))
    return both.select(
        F.when(known, F.col("location_id")).otherwise(new_location_key()).alias("location_id"), *LOCATION,
        F.when(counts, F.col("listed_name")).otherwise(F.col("city_name")).alias("city_name"),
        F.coalesce("first_seen", day).alias("first_seen"),
        F.when(counts, day).otherwise(F.col("last_seen")).alias("last_seen"),
        (F.coalesce("rename_count", F.lit(0)) + renamed.cast("bigint")).alias("rename_count"),
        F.when(renamed, day).otherwise(F.col("renamed_on")).alias("renamed_on"))


def apply_location_lists(store: TableStore, snapshots: DataFrame, table: str = "listed_locations") -> DataFrame:
    """Merge dated location lists into the dimension stored as ``table``, in
    date order, publishing it after each; return the stored dimension.

    Each list is one merge, so the loop is as long as there are dates, not
    locations.
    """
    lists = store.begin_build().write(f"{table}_lists", dated_locations(snapshots), partition_by=["snapshot_date"])
    spark = store.spark
    stored = store.read_all([table]).get(table, spark.createDataFrame([], LISTED_LOCATION_COLUMNS))
    for (date,) in lists.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
        build = store.begin_build()
        stored = build.write(table, merge_listed_locations(stored, lists.where(F.col("snapshot_date") == date), date))
        build.publish()
    return stored


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the plans.
# ---------------------------------------------------------------------------

def _location_merge_sql() -> str:
    from nimbuspark.plans.dimensions import key_sql
    return f"""
WITH cur AS (SELECT postal_code, country, MIN(city_name) AS city_name FROM postal_codes
             WHERE country IS NOT NULL GROUP BY ALL),
inc AS (SELECT postal_code, country, MIN(city_name) AS city_name FROM postal_codes_refresh
        WHERE country IS NOT NULL GROUP BY ALL)
SELECT {key_sql('location', 'country', 'postal_code')} AS location_id, postal_code, city_name, country,
       action
FROM (
  SELECT coalesce(c.postal_code, i.postal_code) AS postal_code, coalesce(c.country, i.country) AS country,
         CASE WHEN i.country IS NOT NULL THEN i.city_name ELSE c.city_name END AS city_name,
         CASE WHEN c.country IS NULL THEN 'inserted'
              WHEN i.country IS NOT NULL AND c.city_name IS DISTINCT FROM i.city_name THEN 'updated'
              ELSE 'unchanged' END AS action
  FROM cur c FULL OUTER JOIN inc i
    ON c.postal_code IS NOT DISTINCT FROM i.postal_code AND c.country = i.country)
"""


def _date_append_sql() -> str:
    from nimbuspark.plans.dimensions import DATE_ROWS_SQL, DIM_DATE_SQL
    from nimbuspark.plans.staging import reading_staging_sql
    later = (dt.date(2025, 12, 1), dt.date(2026, 2, 1))
    hd = reading_staging_sql("history_day", "date_valid_std", "", "date_valid_std", later)
    fhd = reading_staging_sql("forecast_history_day", "date_valid_std", "time_init_utc ASC NULLS LAST",
                              "time_init_utc", later)
    return f"""
WITH cur AS ({DIM_DATE_SQL}),
inc AS ({DATE_ROWS_SQL} FROM (SELECT date_valid_std AS d FROM ({hd})
                              UNION SELECT date_valid_std FROM ({fhd})))
SELECT *, false AS is_new FROM cur
UNION ALL
SELECT *, true FROM inc WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.date IS NOT DISTINCT FROM inc.date)
"""


LOCATION_SCD1_MERGE_SQL = _location_merge_sql()
DIM_DATE_SCD0_APPEND_SQL = _date_append_sql()

LOCATION_SNAPSHOTS_MERGE_SQL = """
WITH listed AS (
  SELECT snapshot_date AS d, postal_code, country, MIN(city_name) AS city_name FROM postal_codes_snapshots
  WHERE snapshot_date IS NOT NULL AND postal_code IS NOT NULL AND country IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT *, lag(d) OVER w IS NOT NULL AND lag(city_name) OVER w IS DISTINCT FROM city_name AS renamed
  FROM listed WINDOW w AS (PARTITION BY postal_code, country ORDER BY d)
)
SELECT postal_code, country, arg_max_null(city_name, d) AS city_name, MIN(d) AS first_seen, MAX(d) AS last_seen,
       COUNT(*) FILTER (renamed) AS rename_count, MAX(d) FILTER (renamed) AS renamed_on
FROM steps GROUP BY postal_code, country
"""
