"""Runnable jobs: each takes a session and the folder of the feed tables and
returns a DataFrame (lazy unless the job stores tables).

Jobs that store tables take an optional ``target`` folder, by default the
session's warehouse directory (see :func:`nimbuspark.session.warehouse_root`).
Defaults are those of the warehouse load: the period [2025-10-01,
2026-01-01) and ten excluded countries.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from nimbuspark.plans import (
    accuracy, approximate, facts, feed_analysis, forecast_learning, incremental, indices, loads, quality, reconciliation,
    reports, scd,
)
from nimbuspark.plans.dimensions import build_dimension, dim_date as _dim_date
from nimbuspark.plans.facts import hourly_fact_rows
from nimbuspark.plans.staging import LoadSettings, build_staging
from nimbuspark.schemas import FEED_TABLES, LOCATION_SNAPSHOT, READING_TABLES
from nimbuspark.sources.feed import Feed, describe_sources, union_all
from nimbuspark.sources.store import TableStore
from nimbuspark.session import join_path, warehouse_root
from nimbuspark.streaming.verification import stream_forecast_verification

# --- loads -----------------------------------------------------------------

warehouse_full_load = loads.warehouse_full_load
staging_load = loads.staging_load
star_schema_load = loads.star_schema_load
staging_row_counts = loads.staging_row_counts


def postal_codes_staging(spark, feed_dir, target=None):
    """The lowest postal code of every allowed country, stored."""
    return loads.staged_table(spark, feed_dir, "postal_codes_staging", target)


def forecast_day_staging(spark, feed_dir, target=None):
    """Earliest current daily forecast per staged location and date, stored."""
    return loads.staged_table(spark, feed_dir, "forecast_day_staging", target)


def forecast_history_day_staging(spark, feed_dir, target=None):
    """Earliest past daily forecast issued in the period, stored."""
    return loads.staged_table(spark, feed_dir, "forecast_history_day_staging", target)


def history_day_staging(spark, feed_dir, target=None):
    """One daily measurement per staged location and date in the period, stored."""
    return loads.staged_table(spark, feed_dir, "history_day_staging", target)


def history_hour_staging(spark, feed_dir, target=None):
    """One hourly measurement per staged location and UTC hour in the period, stored."""
    return loads.staged_table(spark, feed_dir, "history_hour_staging", target)


def forecast_hour_staging(spark, feed_dir, target=None):
    """Earliest current hourly forecast per staged location and hour, stored."""
    return loads.staged_table(spark, feed_dir, "forecast_hour_staging", target)


def forecast_history_hour_staging(spark, feed_dir, target=None):
    """Latest past hourly forecast issued in the period, stored."""
    return loads.staged_table(spark, feed_dir, "forecast_history_hour_staging", target)


def forecast_history_day_latest_issue(spark, feed_dir):
    """Past daily forecasts staged with the latest instead of the earliest issue."""
    settings = LoadSettings(daily_forecast_issue="latest")
    return build_staging(Feed(spark, feed_dir), settings)["forecast_history_day_staging"]


def postal_codes_distinct(spark, feed_dir):
    """The location list without repeated rows."""
    return Feed(spark, feed_dir)["postal_codes"].select("postal_code", "city_name", "country").distinct()


# --- star schema -----------------------------------------------------------

def dim_location(spark, feed_dir, target=None):
    """Location dimension: a key for each staged location, stored."""
    return loads.dimension_table(spark, feed_dir, "dim_location", target)


def dim_date(spark, feed_dir, target=None):
    """Date dimension from the staged daily readings, stored."""
    return loads.dimension_table(spark, feed_dir, "dim_date", target)


def dim_time(spark, feed_dir, target=None):
    """UTC time-of-day dimension from the staged hourly readings, stored."""
    return loads.dimension_table(spark, feed_dir, "dim_time", target)


def dim_data_type(spark, feed_dir, target=None):
    """The two-member forecast/measurement dimension, stored."""
    return loads.dimension_table(spark, feed_dir, "dim_data_type", target)


def dim_granularity(spark, feed_dir, target=None):
    """The two-member day/hour dimension, stored."""
    return loads.dimension_table(spark, feed_dir, "dim_granularity", target)


dim_time_all_hours = loads.all_hours_time_dimension


def fact_weather_day(spark, feed_dir, target=None):
    """Daily fact, stored with dimension keys; returned with natural keys."""
    return loads.fact_table(spark, feed_dir, "fact_weather_day", target)


def fact_weather_hour(spark, feed_dir, target=None):
    """Hourly fact, stored with dimension keys; returned with natural keys."""
    return loads.fact_table(spark, feed_dir, "fact_weather_hour", target)


def fact_weather_day_preview(spark, feed_dir, n: int = 10):
    """Ten rows of the daily fact; stores nothing."""
    rows = accuracy.daily_fact(spark, feed_dir).where(F.col("date").isNotNull())
    return rows.select(facts.FACT_WEATHER_DAY_COLUMNS).limit(n)


def intraday_change_local_midnight(spark, feed_dir):
    """Hour-to-hour temperature change of staged hourly measurements,
    restarting at local midnight."""
    return facts.intraday_change_local_midnight(build_staging(Feed(spark, feed_dir))["history_hour_staging"])


def warehouse_reports(spark, feed_dir, target=None):
    """Load the star schema, make every report of the write-up from the
    stored tables, and return all their figures; each report is stored too."""
    build = TableStore(spark, target or warehouse_root(spark)).begin_build()
    star = loads.write_star(build, spark, loads.write_staging(build, Feed(spark, feed_dir), readings=reports.STAR_READINGS))
    figures = reports.write_reports(build, star, build.counts)
    build.publish()
    return figures


def _store_of_its_own(spark, target, name):
    """The warehouse folder ``target``, or a new and empty one."""
    return TableStore(spark, target or join_path(warehouse_root(spark), name, uuid.uuid4().hex))


def warehouse_incremental_load(spark, feed_dir, target=None, months=incremental.MONTHS):
    """Extend a stored warehouse month by month and return what each load
    changed.  Without ``target`` it starts empty; with it, it extends what
    is stored there."""
    store, feed = _store_of_its_own(spark, target, "incremental"), Feed(spark, feed_dir)
    return union_all([incremental.extend_warehouse(spark, feed, store, month) for month in months])


def load_reconciliation(spark, feed_dir, target=None):
    """Load the warehouse and count, for every reading table, how many rows
    each rule of the load dropped on the way to the facts."""
    feed = Feed(spark, feed_dir)
    build = TableStore(spark, target or warehouse_root(spark)).begin_build()
    loads.write_star(build, spark, loads.write_staging(build, feed))
    build.write("load_reconciliation", reconciliation.row_fates(feed, build))
    build.publish()
    return build.read("load_reconciliation")


# --- accuracy and indices on the star schema --------------------------------

def _pairs(spark, feed_dir):
    return accuracy.temperature_pairs(accuracy.daily_fact(spark, feed_dir))


def forecast_bias(spark, feed_dir):
    """Overall mean signed and absolute error of daily temperature forecasts."""
    return accuracy.forecast_bias(_pairs(spark, feed_dir))


def forecast_vs_actual_daily(spark, feed_dir):
    """Per date: mean forecast and measured temperature and their errors."""
    return accuracy.forecast_vs_actual(_pairs(spark, feed_dir))


def error_by_precipitation(spark, feed_dir):
    """Forecast error on wet against dry days over all staged locations."""
    return accuracy.error_by_precipitation(_pairs(spark, feed_dir))


def error_by_precipitation_location(spark, feed_dir):
    """Forecast error and day counts per location on wet and dry days."""
    return accuracy.error_by_precipitation_location(_pairs(spark, feed_dir))


def productivity_index(spark, feed_dir):
    """Countries ranked by the work-productivity index."""
    return indices.country_index(accuracy.daily_fact(spark, feed_dir), "productivity")


def transport_safety_index(spark, feed_dir):
    """Countries ranked by the transport-safety index."""
    return indices.country_index(accuracy.daily_fact(spark, feed_dir), "transport_safety")


def footfall_index(spark, feed_dir):
    """Countries ranked by the retail-footfall index."""
    return indices.country_index(accuracy.daily_fact(spark, feed_dir), "footfall")


def productivity_index_as_published(spark, feed_dir):
    """The productivity, transport-safety and footfall indices per country
    beside the values the weather write-up published for them."""
    return indices.indices_against_published(accuracy.daily_fact(spark, feed_dir))


def productivity_index_by_month(spark, feed_dir):
    """Countries ranked by the productivity index within each month."""
    return indices.country_index_by_month(accuracy.daily_fact(spark, feed_dir), "productivity")


def _hourly_fact(staging):
    dates = _dim_date(staging["history_day_staging"], staging["forecast_history_day_staging"])
    return hourly_fact_rows(staging["history_hour_staging"], staging["forecast_history_hour_staging"],
                            dates)


def country_hour_profile(spark, feed_dir, k: int = 4):
    """Mean hourly temperature and humidity by UTC hour for the k best productivity countries."""
    staging = build_staging(Feed(spark, feed_dir))
    daily = facts.daily_fact_rows(staging["forecast_history_day_staging"], staging["history_day_staging"])
    top = indices.top_countries(daily, "productivity", k)
    return indices.country_hour_profile(_hourly_fact(staging), top)


def country_hour_profile_local(spark, feed_dir, k: int = 4):
    """As country_hour_profile, by local hour of day."""
    staging = build_staging(Feed(spark, feed_dir))
    daily = facts.daily_fact_rows(staging["forecast_history_day_staging"], staging["history_day_staging"])
    top = indices.top_countries(daily, "productivity", k)
    return indices.country_hour_profile(_hourly_fact(staging), top, local=True)


# --- whole-feed analyses ----------------------------------------------------

def _t(spark, feed_dir, name):
    return Feed(spark, feed_dir)[name]


def _measured(spark, feed_dir):
    """Measured daily values of every location and date (lazy)."""
    return feed_analysis.measured_daily(_t(spark, feed_dir, "history_day"), CLIMATE_MEASURES)


# Daily measures the climate reports read.
CLIMATE_MEASURES = ("avg_temperature_air_2m_f", "tot_precipitation_in", "tot_snowfall_in")


def daily_climate_reports(spark, feed_dir, target=None):
    """Settle the measured daily values of the whole feed once, store them,
    and derive every daily climate report from the stored table: the
    wettest locations, wet/dry/snow day counts, icing risk, temperature
    extremes, country climate, and day-over-day changes with their largest
    swings.  Returns the row count of each stored table."""
    feed = Feed(spark, feed_dir)
    build = TableStore(spark, target or warehouse_root(spark)).begin_build()
    measured = build.write("measured_daily", feed_analysis.measured_daily(feed["history_day"], CLIMATE_MEASURES))
    stored = build.write_all({
        "top_k_wettest_locations": feed_analysis.top_k_wettest_locations(measured),
        "wet_day_counts_by_location": feed_analysis.wet_day_counts_by_location(measured),
        "freeze_rain_risk_days": feed_analysis.freeze_rain_risk_days(measured),
        "extreme_temperature_days": feed_analysis.extreme_temperature_days(measured),
        "country_daily_climate": feed_analysis.country_daily_climate(measured),
        "daily_temperature_change_all_locations": feed_analysis.daily_temperature_change(measured),
    })
    build.write("temperature_change_extremes",
                feed_analysis.temperature_change_extremes(stored["daily_temperature_change_all_locations"]))
    return build.publish()


def forecast_error_daily_all_locations(spark, feed_dir):
    """Earliest daily forecast against the measurement, every location and date."""
    return feed_analysis.earliest_forecast_errors(_t(spark, feed_dir, "forecast_history_day"),
                                                  _t(spark, feed_dir, "history_day"))


def forecast_error_by_lead_days(spark, feed_dir):
    """Daily forecast accuracy by lead time in days, all locations."""
    return feed_analysis.forecast_error_by_lead_days(feed_analysis.forecast_measurement_pairs(
        _t(spark, feed_dir, "forecast_history_day"), _t(spark, feed_dir, "history_day")))


def forecast_error_by_country_month(spark, feed_dir):
    """Daily forecast bias and absolute error per country and month."""
    return feed_analysis.forecast_error_by_country_month(feed_analysis.forecast_measurement_pairs(
        _t(spark, feed_dir, "forecast_history_day"), _t(spark, feed_dir, "history_day")))


def hourly_forecast_error_by_lead_hours(spark, feed_dir):
    """Hourly forecast accuracy by lead time in hours, all locations."""
    return feed_analysis.hourly_forecast_error_by_lead_hours(
        _t(spark, feed_dir, "forecast_history_hour"), _t(spark, feed_dir, "history_hour"))


def hourly_forecast_bias_by_local_hour(spark, feed_dir):
    """Hourly forecast error by local hour of the valid time (diurnal bias)."""
    return feed_analysis.hourly_forecast_bias_by_local_hour(
        _t(spark, feed_dir, "forecast_history_hour"), _t(spark, feed_dir, "history_hour"))


def forecast_error_by_country_lead_days(spark, feed_dir):
    """Daily forecast accuracy per country and lead day."""
    return feed_analysis.forecast_error_by_country_lead_days(feed_analysis.forecast_measurement_pairs(
        _t(spark, feed_dir, "forecast_history_day"), _t(spark, feed_dir, "history_day")))


def feels_like_gap_by_country_month(spark, feed_dir):
    """Mean gap between feels-like and air temperature per country and month."""
    return feed_analysis.feels_like_gap_by_country_month(feed_analysis.measured_daily(
        _t(spark, feed_dir, "history_day"), (feed_analysis.TEMP, feed_analysis.FEELS)))


def forecast_precipitation_hit_rate(spark, feed_dir):
    """How often daily forecasts got wet against dry right, per lead day."""
    return feed_analysis.forecast_precipitation_hit_rate(_t(spark, feed_dir, "forecast_history_day"),
                                                         _t(spark, feed_dir, "history_day"))


def forecast_revision_spread(spark, feed_dir):
    """How much each daily forecast moved between its first and last issue."""
    return feed_analysis.forecast_revision_spread(_t(spark, feed_dir, "forecast_history_day"))


def location_forecast_skill(spark, feed_dir):
    """Every location ranked by the mean absolute error of its earliest forecasts."""
    return feed_analysis.location_forecast_skill(forecast_error_daily_all_locations(spark, feed_dir))


def forecast_temperature_correction_fit(spark, feed_dir, target=None):
    """Fit per-country linear corrections of the earliest daily forecast,
    store the coefficients, and return them with the error before and after."""
    fit = feed_analysis.forecast_temperature_correction(forecast_error_daily_all_locations(spark, feed_dir))
    store = TableStore(spark, target or warehouse_root(spark))
    build = store.begin_build()
    stored = build.write("forecast_temperature_correction", fit)
    build.publish()
    return stored


def _stored_pairs(spark, feed_dir, target):
    """Daily forecasts with their measurements, stored and published once for
    the steps that read them more than once."""
    return loads.store_tables(spark, target, {"daily_forecast_pairs": feed_analysis.forecast_measurement_pairs(
        _t(spark, feed_dir, "forecast_history_day"), _t(spark, feed_dir, "history_day"))})["daily_forecast_pairs"]


def corrected_current_forecast(spark, feed_dir, target=None):
    """Newest current daily forecasts less the mean error of past ones, with
    the error to expect."""
    return forecast_learning.corrected_forecasts(_t(spark, feed_dir, "forecast_day"), _stored_pairs(spark, feed_dir, target))


def forecast_correction_backtest(spark, feed_dir, target=None):
    """Whether corrections learned in earlier months make forecasts better."""
    return forecast_learning.correction_backtest(_stored_pairs(spark, feed_dir, target))


def forecast_error_drivers(spark, feed_dir):
    """Least-squares fit of the daily forecast error by lead time and weather."""
    rows = forecast_learning.factor_rows(_t(spark, feed_dir, "forecast_history_day"), _t(spark, feed_dir, "history_day"))
    return forecast_learning.least_squares(rows, "abs_error", list(forecast_learning.FACTORS))


def completed_daily_series(spark, feed_dir):
    """An unbroken daily temperature series for every measured location."""
    return forecast_learning.completed_daily_series(_t(spark, feed_dir, "history_day"),
                                                    _t(spark, feed_dir, "forecast_history_day"))


def top_k_wettest_locations(spark, feed_dir, k: int = 10):
    """The k locations with the most measured precipitation in the period."""
    return feed_analysis.top_k_wettest_locations(_measured(spark, feed_dir), k)


def wet_day_counts_by_location(spark, feed_dir):
    """Wet, dry and snowy measured days per location in the period."""
    return feed_analysis.wet_day_counts_by_location(_measured(spark, feed_dir))


def freeze_rain_risk_days(spark, feed_dir):
    """Per country and day, the locations at risk of icing."""
    return feed_analysis.freeze_rain_risk_days(_measured(spark, feed_dir))


def extreme_temperature_days(spark, feed_dir):
    """Per country, location-days below freezing or above 95 F in the period."""
    return feed_analysis.extreme_temperature_days(_measured(spark, feed_dir))


def measurement_coverage_gaps(spark, feed_dir):
    """Completeness of each location's daily series and its longest gap."""
    return feed_analysis.measurement_coverage_gaps(_t(spark, feed_dir, "history_day"))


def location_daily_summary_from_hourly(spark, feed_dir):
    """Daily figures per location and UTC date from hourly measurements."""
    return feed_analysis.hourly_daily_summary(_t(spark, feed_dir, "history_hour"))


def diurnal_temperature_range_by_country(spark, feed_dir):
    """How much hourly temperature swings within a day, per country."""
    return feed_analysis.diurnal_temperature_range_by_country(_t(spark, feed_dir, "history_hour"))


def daily_hourly_temperature_consistency(spark, feed_dir):
    """Daily measured temperature against the mean of the hourly ones."""
    return feed_analysis.daily_hourly_temperature_consistency(
        _t(spark, feed_dir, "history_day"), _t(spark, feed_dir, "history_hour"))


def country_daily_climate(spark, feed_dir):
    """Per country and day: reporting locations, mean temperature and precipitation."""
    return feed_analysis.country_daily_climate(_measured(spark, feed_dir))


def daily_temperature_change_all_locations(spark, feed_dir):
    """Day-over-day change of measured temperature, every location."""
    return feed_analysis.daily_temperature_change(_measured(spark, feed_dir))


def temperature_change_extremes(spark, feed_dir):
    """Each location's largest day-over-day temperature swing."""
    return feed_analysis.temperature_change_extremes(
        daily_temperature_change_all_locations(spark, feed_dir))


def current_forecast_horizon(spark, feed_dir):
    """Each location's newest current daily forecast issue and its reach."""
    return feed_analysis.current_forecast_horizon(_t(spark, feed_dir, "forecast_day"))


def current_vs_past_forecasts(spark, feed_dir):
    """How the newest current daily forecast differs from the earliest past
    forecast of the same location and date, per country."""
    return feed_analysis.current_vs_past_forecasts(_t(spark, feed_dir, "forecast_day"),
                                                   _t(spark, feed_dir, "forecast_history_day"))


def current_forecast_latest_hour(spark, feed_dir):
    """The newest current hourly forecast per location and valid hour."""
    return feed_analysis.current_forecast_latest_hour(_t(spark, feed_dir, "forecast_hour"))


def hourly_conflicting_readings(spark, feed_dir):
    """Location-hours whose hourly measurements disagree."""
    return feed_analysis.hourly_conflicting_readings(_t(spark, feed_dir, "history_hour"))


# --- feed quality -----------------------------------------------------------

def source_schema_describe(spark, feed_dir):
    """Columns and types of each feed table, from the Parquet schemas."""
    return describe_sources(spark, Feed(spark, feed_dir), FEED_TABLES)


def source_null_profile(spark, feed_dir):
    """NULL counts of every column of every feed table, with row counts."""
    feed = Feed(spark, feed_dir)
    return union_all([quality.null_profile(n, feed[n]) for n in FEED_TABLES + [LOCATION_SNAPSHOT]])


def source_duplicate_profile(spark, feed_dir):
    """Repeated rows and conflicting natural keys of each feed table."""
    feed = Feed(spark, feed_dir)
    return union_all([quality.duplicate_profile(n, feed[n]) for n in FEED_TABLES + [LOCATION_SNAPSHOT]])


def source_row_validation(spark, feed_dir, target=None):
    """Split each reading table into clean and quarantined rows and count
    rows per table and reason.

    Each table is written once, partitioned by ``reason``: the
    ``reason=clean`` partition holds the loadable rows unchanged, the other
    partitions the quarantined rows; every row also carries its table name.
    Counts come from the stored tables.
    """
    feed = Feed(spark, feed_dir)
    build = TableStore(spark, target or warehouse_root(spark)).begin_build()
    known = build.write("known_locations", quality.known_locations(feed["postal_codes"]))
    checked = {f"{name}_checked": quality.validate_rows(name, feed[name], known, build.rows("known_locations"))
               .withColumn("table_name", F.lit(name)) for name in READING_TABLES}
    stored = build.write_all(checked, partition_by=["reason"])
    build.publish()
    return union_all([df.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("row_count")) for df in stored.values()])


def city_name_variants(spark, feed_dir):
    """Locations whose city name is spelled several ways across the feed."""
    feed = Feed(spark, feed_dir)
    return quality.city_name_variants({n: feed[n] for n in ["postal_codes", *READING_TABLES]})


def shared_postal_codes(spark, feed_dir):
    """Postal codes used in more than one country."""
    return quality.shared_postal_codes(_t(spark, feed_dir, "postal_codes"))


# --- dimension maintenance ------------------------------------------------------

def location_scd1_merge(spark, feed_dir, target=None):
    """Keep the location dimension as type 1: merge the later snapshot into
    the current dimension and publish the result, once."""
    feed = Feed(spark, feed_dir)
    build = TableStore(spark, target or warehouse_root(spark)).begin_build()
    current = build.write("location_dimension_before",
                          scd.location_dimension(scd.location_snapshot(feed["postal_codes"])))
    merged = scd.scd1_merge(current, scd.location_snapshot(feed[LOCATION_SNAPSHOT]))
    stored = build.write("location_dimension_merge", merged)
    build.write("location_dimension", stored.drop("action"))
    build.publish()
    return stored


def location_snapshots_merge(spark, feed_dir, target=None):
    """Merge dated location lists into a stored dimension one by one, with
    each location's first and last listing and its renamings.  Without
    ``target`` the dimension starts empty."""
    lists = Feed(spark, feed_dir)["postal_codes_snapshots"]
    return scd.apply_location_lists(_store_of_its_own(spark, target, "listed-locations"), lists)


def dim_date_scd0_append(spark, feed_dir, target=None,
                         later_period=(dt.date(2025, 12, 1), dt.date(2026, 2, 1))):
    """Extend the stored date dimension as type 0 with the dates of a later
    load window."""
    feed = Feed(spark, feed_dir)
    build = TableStore(spark, target or warehouse_root(spark)).begin_build()
    current = build.write("dim_date_before", build_dimension(spark, build_staging(feed), "dim_date"))
    later = build_staging(feed, LoadSettings(period=later_period))
    incoming = _dim_date(later["history_day_staging"], later["forecast_history_day_staging"])
    extended = scd.scd0_append(current, incoming)
    stored = build.write("dim_date_extended", extended)
    build.write("dim_date", stored.drop("is_new"))
    build.publish()
    return stored


# --- approximate aggregates ------------------------------------------------------

def approx_forecast_error_quantiles(spark, feed_dir):
    """Approximate 10th, 50th and 90th error percentiles per lead day."""
    return approximate.approx_error_quantiles(feed_analysis.forecast_measurement_pairs(
        _t(spark, feed_dir, "forecast_history_day"), _t(spark, feed_dir, "history_day")))


def approx_distinct_locations_by_country(spark, feed_dir):
    """Approximate distinct postal codes per country in the hourly forecasts."""
    return approximate.approx_distinct_locations_by_country(_t(spark, feed_dir, "forecast_history_hour"))


def approx_hourly_temperature_median(spark, feed_dir):
    """Approximate median hourly temperature per country and UTC hour."""
    return approximate.approx_hourly_temperature_median(_t(spark, feed_dir, "history_hour"))


def forecast_accuracy_reports(spark, feed_dir, target=None):
    """Pair every daily and every hourly forecast with its measurement once,
    store the two pair tables, and derive every accuracy report from them:
    by lead time, by country and month, by country and lead day, error
    percentiles, the earliest forecast per location and date with the
    location ranking and per-country corrections, and the hourly reports by
    lead hour and local hour.  Returns the row count of each stored table."""
    feed = Feed(spark, feed_dir)
    build = TableStore(spark, target or warehouse_root(spark)).begin_build()
    pairs = build.write("daily_forecast_pairs", feed_analysis.forecast_measurement_pairs(
        feed["forecast_history_day"], feed["history_day"]))
    hourly = build.write("hourly_forecast_pairs", feed_analysis.hourly_forecast_pairs(
        feed["forecast_history_hour"], feed["history_hour"]))
    stored = build.write_all({
        "forecast_error_by_lead_days": feed_analysis.forecast_error_by_lead_days(pairs),
        "forecast_error_by_country_month": feed_analysis.forecast_error_by_country_month(pairs),
        "forecast_error_by_country_lead_days": feed_analysis.forecast_error_by_country_lead_days(pairs),
        "approx_forecast_error_quantiles": approximate.approx_error_quantiles(pairs),
        "forecast_error_daily_all_locations": feed_analysis.earliest_pair_errors(pairs),
        "hourly_forecast_error_by_lead_hours": feed_analysis.hourly_forecast_error_by_lead_hours_from_pairs(hourly),
        "hourly_forecast_bias_by_local_hour": feed_analysis.hourly_forecast_bias_by_local_hour_from_pairs(hourly),
    })
    errors = stored["forecast_error_daily_all_locations"]
    build.write_all({
        "location_forecast_skill": feed_analysis.location_forecast_skill(errors),
        "forecast_temperature_correction": feed_analysis.forecast_temperature_correction(errors),
    })
    return build.publish()
