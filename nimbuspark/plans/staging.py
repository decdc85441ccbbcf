"""Staging: trim the raw feed to one location per country and one reading
per slot.

* ``postal_codes_staging`` keeps, for every allowed country, its lowest
  postal code (text order, so leading zeros count).
* The six reading stagings keep readings at those locations (exact text
  match on ``(postal_code, country)``), filter them to the load period where
  the table has one, and keep one row per ``(city_name, country, valid
  time)``: the earliest or latest issue for forecasts, any measurement for
  measurements, with ties broken on the remaining columns.  Output rows are
  the feed rows unchanged plus ``rn`` (always 1).

Forecasts are filtered on their *issue* time and measurements on their
*valid* time, and the period filter runs before ranking, so "earliest" means
earliest within the period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbuspark.operators.lookups import location_keys, restrict_to_locations
from nimbuspark.operators.ranking import keep_first
from nimbuspark.schemas import FEED_COLUMNS, READING_TABLES

# Countries the load leaves out.
DEFAULT_EXCLUDED = ("GB", "BR", "CA", "JP", "US", "ZA", "IN", "JE", "DE", "MC")
# Load period, half open: [start, end).
DEFAULT_PERIOD = (dt.date(2025, 10, 1), dt.date(2026, 1, 1))


@dataclass(frozen=True)
class LoadSettings:
    """Parameters of a load."""

    period: tuple[dt.date, dt.date] = DEFAULT_PERIOD
    excluded: tuple[str, ...] = DEFAULT_EXCLUDED
    # Which issue of a past forecast a staging keeps.
    daily_forecast_issue: str = "earliest"
    hourly_forecast_issue: str = "latest"


DEFAULTS = LoadSettings()


def _as_timestamp_ntz(d: dt.date) -> Column:
    return F.lit(d.isoformat() + " 00:00:00").cast("timestamp_ntz")


def in_load_period(df: DataFrame, column: str, period: tuple[dt.date, dt.date]) -> Column:
    """Whether a date or ``TIMESTAMP_NTZ`` column lies in the half-open period.

    Bounds are typed like the column so the comparison is pushed to the
    Parquet scan.
    """
    start, end = period
    dtype = dict(df.dtypes)[column]
    if dtype == "date":
        lo, hi = F.lit(start), F.lit(end)
    else:
        lo, hi = _as_timestamp_ntz(start), _as_timestamp_ntz(end)
    return (F.col(column) >= lo) & (F.col(column) < hi)


def filter_period(df: DataFrame, column: str, period: tuple[dt.date, dt.date]) -> DataFrame:
    """The rows whose ``column`` lies in the half-open period."""
    return df.where(in_load_period(df, column, period))


def postal_codes_staging(postal_codes: DataFrame, excluded=DEFAULT_EXCLUDED) -> DataFrame:
    """One location per allowed country: the lowest postal code (NULLs last),
    then the lowest city name (NULLs last).  Excluded and NULL countries are
    dropped."""
    allowed = postal_codes.where(F.col("country").isNotNull() & ~F.col("country").isin(*excluded))
    first = keep_first(allowed.select("postal_code", "city_name", "country"), ["country"],
                       [F.col("postal_code").asc_nulls_last(), F.col("city_name").asc_nulls_last()],
                       ["postal_code", "city_name"], keep_rank=False)
    return first


def _issue_order(direction: str) -> list[Column]:
    issued = F.col("time_init_utc")
    if direction == "earliest":
        return [issued.asc_nulls_last()]
    if direction == "latest":
        return [issued.desc_nulls_last()]
    raise ValueError(f"issue direction must be 'earliest' or 'latest', not {direction!r}")


def stage_forecast(df: DataFrame, keys: DataFrame, valid: str, direction: str,
                   period: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Forecasts at the staged locations (``keys``, see
    :func:`~nimbuspark.operators.lookups.location_keys`), one issue per city,
    country and valid time; ``period`` (on the issue time) is applied before
    ranking."""
    if period is not None:
        df = filter_period(df, "time_init_utc", period)
    df = restrict_to_locations(df, keys)
    return keep_first(df, ["city_name", "country", valid], _issue_order(direction),
                      ["time_init_utc"])


def stage_measurement(df: DataFrame, keys: DataFrame, valid: str,
                      period: tuple[dt.date, dt.date]) -> DataFrame:
    """Measurements at the staged locations (``keys``) in ``period`` (on the
    valid time), one per city, country and valid time."""
    df = restrict_to_locations(filter_period(df, valid, period), keys)
    return keep_first(df, ["city_name", "country", valid], [])


def forecast_day_staging(forecast_day: DataFrame, locations: DataFrame) -> DataFrame:
    """Current daily forecasts: earliest issue per valid date, no period."""
    return stage_forecast(forecast_day, location_keys(locations), "date_valid_std", "earliest", None)


def forecast_hour_staging(forecast_hour: DataFrame, locations: DataFrame) -> DataFrame:
    """Current hourly forecasts: earliest issue per valid hour, no period."""
    return stage_forecast(forecast_hour, location_keys(locations), "time_valid_utc", "earliest", None)


def forecast_history_day_staging(forecast_history_day: DataFrame, locations: DataFrame,
                                 settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Past daily forecasts issued in the period: earliest issue per valid date."""
    return stage_forecast(forecast_history_day, location_keys(locations), "date_valid_std",
                          settings.daily_forecast_issue, settings.period)


def forecast_history_hour_staging(forecast_history_hour: DataFrame, locations: DataFrame,
                                  settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Past hourly forecasts issued in the period: latest issue per valid hour."""
    return stage_forecast(forecast_history_hour, location_keys(locations), "time_valid_utc",
                          settings.hourly_forecast_issue, settings.period)


def history_day_staging(history_day: DataFrame, locations: DataFrame,
                        settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Daily measurements valid in the period: one per date."""
    return stage_measurement(history_day, location_keys(locations), "date_valid_std", settings.period)


def history_hour_staging(history_hour: DataFrame, locations: DataFrame,
                         settings: LoadSettings = DEFAULTS) -> DataFrame:
    """Hourly measurements valid in the period: one per UTC hour."""
    return stage_measurement(history_hour, location_keys(locations), "time_valid_utc", settings.period)


def merge_staged(name: str, stored: DataFrame, later: DataFrame, settings: LoadSettings = DEFAULTS) -> DataFrame:
    """The past-reading staging table ``name`` after a further load window:
    one row per city, country and valid time of both, chosen by the rule that
    staged each.  The first of the firsts is the first of all, so the result
    is what staging both windows at once would give."""
    valid = "date_valid_std" if name.endswith("_day_staging") else "time_valid_utc"
    both = stored.unionByName(later).drop("rn")
    if name.startswith("history_"):
        return keep_first(both, ["city_name", "country", valid], [])
    issue = settings.daily_forecast_issue if valid == "date_valid_std" else settings.hourly_forecast_issue
    return keep_first(both, ["city_name", "country", valid], _issue_order(issue), ["time_init_utc"])


STAGING_TABLES = [
    "postal_codes_staging",
    "forecast_day_staging",
    "forecast_history_day_staging",
    "history_day_staging",
    "history_hour_staging",
    "forecast_hour_staging",
    "forecast_history_hour_staging",
]


class StagingPlans(Mapping):
    """The seven staging tables as lazy plans over a feed, each built on
    first use (building a plan costs driver-side analysis even before it
    runs, so jobs that need two tables should not pay for seven)."""

    def __init__(self, feed, settings: LoadSettings, locations: DataFrame | None,
                 location_rows: int | None):
        self.feed = feed
        self.settings = settings
        self._locations = locations
        self._location_rows = location_rows
        self._keys: DataFrame | None = None
        self._plans: dict[str, DataFrame] = {}

    def __iter__(self):
        return iter(STAGING_TABLES)

    def __len__(self):
        return len(STAGING_TABLES)

    def _location_table(self) -> DataFrame:
        if self._locations is None:
            self._locations = postal_codes_staging(self.feed["postal_codes"], self.settings.excluded)
        return self._locations

    def keys(self) -> DataFrame:
        """Location keys for the semi joins; the broadcast decision is made once."""
        if self._keys is None:
            self._keys = location_keys(self._location_table(), self._location_rows)
        return self._keys

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._build(name)
        return self._plans[name]

    def _build(self, name: str) -> DataFrame:
        s, period = self.settings, self.settings.period
        if name == "postal_codes_staging":
            return self._location_table()
        # The location restriction implies this filter, but only written out
        # does it reach the scan when the locations are a stored table.
        table = name.removesuffix("_staging")
        if table not in READING_TABLES:
            raise KeyError(name)
        readings = self.feed[table].where(~F.col("country").isin(*s.excluded))
        if name == "forecast_day_staging":
            return stage_forecast(readings, self.keys(), "date_valid_std", "earliest", None)
        if name == "forecast_history_day_staging":
            return stage_forecast(readings, self.keys(), "date_valid_std",
                                  s.daily_forecast_issue, period)
        if name == "history_day_staging":
            return stage_measurement(readings, self.keys(), "date_valid_std", period)
        if name == "history_hour_staging":
            return stage_measurement(readings, self.keys(), "time_valid_utc", period)
        if name == "forecast_hour_staging":
            return stage_forecast(readings, self.keys(), "time_valid_utc", "earliest", None)
        if name == "forecast_history_hour_staging":
            return stage_forecast(readings, self.keys(), "time_valid_utc",
                                  s.hourly_forecast_issue, period)
        raise KeyError(name)


def build_staging(feed, settings: LoadSettings = DEFAULTS, locations: DataFrame | None = None,
                  location_rows: int | None = None) -> StagingPlans:
    """All seven staging tables as lazy plans over ``feed`` (a mapping from
    feed table name to DataFrame).

    ``locations`` is the (stored) ``postal_codes_staging`` to restrict
    readings to, with its row count when known; by default it is computed
    from the feed.
    """
    return StagingPlans(feed, settings, locations, location_rows)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, feed tables as views under their own names).
# Written independently of the DataFrame plans above, to test them.
# ---------------------------------------------------------------------------

def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


POSTAL_CODES_STAGING_SQL = f"""
SELECT postal_code, city_name, country FROM (
  SELECT postal_code, city_name, country,
         row_number() OVER (PARTITION BY country
                            ORDER BY postal_code ASC NULLS LAST, city_name ASC NULLS LAST) AS rn
  FROM postal_codes
  WHERE country IS NOT NULL AND country NOT IN ({_sql_list(DEFAULT_EXCLUDED)})
) WHERE rn = 1
"""


def reading_staging_sql(table: str, valid: str, primary: str, period_column: str | None,
                        period=DEFAULT_PERIOD) -> str:
    """Reference SQL of one reading staging table."""
    used = {"city_name", "country", valid}
    order = [primary] if primary else []
    if primary:
        used.add("time_init_utc")
    order += [f"{c} ASC NULLS LAST" for c in FEED_COLUMNS[table] if c not in used]
    where = ""
    if period_column:
        where = (f"AND f.{period_column} >= TIMESTAMP '{period[0]} 00:00:00' "
                 f"AND f.{period_column} < TIMESTAMP '{period[1]} 00:00:00'")
    cols = ", ".join(FEED_COLUMNS[table])
    return f"""
WITH loc AS ({POSTAL_CODES_STAGING_SQL})
SELECT {cols}, CAST(rn AS INTEGER) AS rn FROM (
  SELECT f.*, row_number() OVER (PARTITION BY f.city_name, f.country, f.{valid}
                                 ORDER BY {", ".join(order)}) AS rn
  FROM {table} f
  WHERE EXISTS (SELECT 1 FROM loc WHERE loc.postal_code = f.postal_code AND loc.country = f.country)
  {where}
) WHERE rn = 1
"""


STAGING_SQL = {
    "postal_codes_staging": POSTAL_CODES_STAGING_SQL,
    "forecast_day_staging": reading_staging_sql(
        "forecast_day", "date_valid_std", "time_init_utc ASC NULLS LAST", None),
    "forecast_history_day_staging": reading_staging_sql(
        "forecast_history_day", "date_valid_std", "time_init_utc ASC NULLS LAST", "time_init_utc"),
    "history_day_staging": reading_staging_sql(
        "history_day", "date_valid_std", "", "date_valid_std"),
    "history_hour_staging": reading_staging_sql(
        "history_hour", "time_valid_utc", "", "time_valid_utc"),
    "forecast_hour_staging": reading_staging_sql(
        "forecast_hour", "time_valid_utc", "time_init_utc ASC NULLS LAST", None),
    "forecast_history_hour_staging": reading_staging_sql(
        "forecast_history_hour", "time_valid_utc", "time_init_utc DESC NULLS LAST", "time_init_utc"),
}
FORECAST_HISTORY_DAY_LATEST_ISSUE_SQL = reading_staging_sql(
    "forecast_history_day", "date_valid_std", "time_init_utc DESC NULLS LAST", "time_init_utc")
