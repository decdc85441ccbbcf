"""Analyses over the whole feed, every location, not only the staged one per
country.

The feed has no keys, so these first settle what was measured or forecast:

* A *measured value* of a location and date (or hour) is the mean of that
  column over the distinct whole rows for them with the value present: exact
  repeats count once, conflicting rows are averaged, and the city spelling
  plays no part.  Rows without a location are left out.
* A *forecast* is a distinct whole row with location, valid date, issue time
  and temperature present, issued no later than its valid date.

All of it is aggregation with map-side partial aggregation, so a location
holding a large share of the rows is reduced before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbuspark.functions.keys import epoch_micros, whole_hours_between
from nimbuspark.operators.ranking import global_rank, keep_first, tie_value
from nimbuspark.plans.accuracy import mean
from nimbuspark.plans.staging import DEFAULT_PERIOD, filter_period
from nimbuspark.schemas import DAILY_MEASURES, HOURLY_MEASURES, LOCATION

TEMP = "avg_temperature_air_2m_f"
PRECIP = "tot_precipitation_in"
SNOW = "tot_snowfall_in"
HOUR_TEMP = "temperature_air_2m_f"


def _located(df: DataFrame) -> DataFrame:
    return df.where(F.col("postal_code").isNotNull() & F.col("country").isNotNull())


def measured_daily(history_day: DataFrame, measures=tuple(DAILY_MEASURES)) -> DataFrame:
    """One row per location and date (NULL date included) with the measured
    value of each of ``measures`` (double; NULL when never present)."""
    distinct_rows = _located(history_day).distinct()
    return distinct_rows.groupBy(*LOCATION, "date_valid_std").agg(
        *[mean(m).alias(m) for m in measures])


def measured_hourly(history_hour: DataFrame, measures=tuple(HOURLY_MEASURES)) -> DataFrame:
    """One row per location and UTC hour (non-NULL) with the measured value
    of each of ``measures``."""
    distinct_rows = _located(history_hour).where(F.col("time_valid_utc").isNotNull()).distinct()
    return distinct_rows.groupBy(*LOCATION, "time_valid_utc").agg(
        *[mean(m).alias(m) for m in measures])


def _usable_forecasts(forecast_history_day: DataFrame) -> DataFrame:
    """Forecast rows with every field needed present and a lead of at least
    0 days."""
    return _located(forecast_history_day).where(
        F.col("date_valid_std").isNotNull() & F.col("time_init_utc").isNotNull()
        & F.col(TEMP).isNotNull() & (F.datediff("date_valid_std", F.col("time_init_utc").cast("date")) >= 0))


def daily_forecasts(forecast_history_day: DataFrame) -> DataFrame:
    """Distinct usable forecast rows, with their ``lead_days``."""
    return _usable_forecasts(forecast_history_day).distinct().withColumn(
        "lead_days", F.datediff("date_valid_std", F.col("time_init_utc").cast("date")))


def _measured_temperature(history_day: DataFrame) -> DataFrame:
    return (measured_daily(history_day, (TEMP,)).where(F.col(TEMP).isNotNull())
            .select(*LOCATION, "date_valid_std", F.col(TEMP).alias("measured")))


def forecast_measurement_pairs(forecast_history_day: DataFrame, history_day: DataFrame) -> DataFrame:
    """Every forecast whose location and date have a measured temperature:
    ``lead_days``, forecast, measured and ``error`` = forecast - measured."""
    measured = _measured_temperature(history_day)
    forecasts = daily_forecasts(forecast_history_day).select(
        *LOCATION, "date_valid_std", "time_init_utc", "lead_days",
        F.col(TEMP).cast("double").alias("forecast"))
    return (forecasts.join(measured, [*LOCATION, "date_valid_std"])
            .withColumn("error", F.col("forecast") - F.col("measured")))


def _accuracy(rmse: bool = False) -> list[Column]:
    stats = [F.count(F.lit(1)).alias("pair_count"), F.avg("error").alias("mean_error"),
             F.avg(F.abs("error")).alias("mean_abs_error")]
    if rmse:
        stats.append(F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    return stats


def forecast_error_by_lead_days(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.col("lead_days").cast("int").alias("lead_days")).agg(*_accuracy(rmse=True))


def forecast_error_by_country_month(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("country", F.year("date_valid_std").alias("year"),
                         F.month("date_valid_std").alias("month")).agg(*_accuracy())


def earliest_forecast_errors(forecast_history_day: DataFrame, history_day: DataFrame) -> DataFrame:
    """Per location and date: the earliest-issued forecast (ties: lowest
    temperature) against the measured temperature.

    Forecasts are reduced to one per location and date before the join, from
    the few columns needed.
    """
    first = _usable_forecasts(forecast_history_day).groupBy(*LOCATION, "date_valid_std").agg(
        F.min(F.struct("time_init_utc", F.col(TEMP).cast("double").alias("forecast"))).alias("f"))
    return _earliest_errors(first.join(_measured_temperature(history_day), [*LOCATION, "date_valid_std"]), F.col("measured"))


def earliest_pair_errors(pairs: DataFrame) -> DataFrame:
    """:func:`earliest_forecast_errors` from forecast-measurement pairs."""
    first = pairs.groupBy(*LOCATION, "date_valid_std").agg(
        F.min(F.struct("time_init_utc", "forecast", "measured")).alias("f"))
    return _earliest_errors(first, F.col("f.measured"))


def _earliest_errors(first: DataFrame, measured: Column) -> DataFrame:
    return first.select(
        *LOCATION, "date_valid_std", F.col("f.time_init_utc").alias("issued_at"),
        F.col("f.forecast").alias("forecast_temperature_f"), measured.alias("measured_temperature_f"),
        (F.col("f.forecast") - measured).alias("error"))


def location_forecast_skill(errors: DataFrame) -> DataFrame:
    """Every location ranked by mean absolute error of its earliest
    forecasts, best first (ties by country, postal code)."""
    per_location = errors.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("pair_count"), F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"))
    ranked = global_rank(per_location, [tie_value(F.col("mean_abs_error")).asc(), F.col("country").asc(),
                                        F.col("postal_code").asc()], "skill_rank")
    return ranked.select("postal_code", "country", "pair_count", "mean_error", "mean_abs_error",
                         F.col("skill_rank").cast("bigint"))


def forecast_temperature_correction(errors: DataFrame) -> DataFrame:
    """Per country, the least-squares line ``M = intercept + slope * F``
    over its earliest-forecast pairs, with the RMS error before and after.

    Uses Spark's numerically stable central moments, so one aggregation
    pass suffices: ``slope = cov(F, M) / var(F)``, and the residual mean
    square is ``var(M) - cov(F, M)^2 / var(F)``.
    """
    f, m = F.col("forecast_temperature_f"), F.col("measured_temperature_f")
    fit = errors.groupBy("country").agg(
        F.count(F.lit(1)).alias("pair_count"), F.avg(f).alias("mf"), F.avg(m).alias("mm"),
        F.var_pop(f).alias("vf"), F.var_pop(m).alias("vm"), F.covar_pop(f, m).alias("cfm"),
        F.sqrt(F.avg((f - m) * (f - m))).alias("rmse_before"))
    fit = fit.where((F.col("pair_count") >= 2) & (F.col("vf") > 0))
    slope = F.col("cfm") / F.col("vf")
    difference = F.col("vm") - F.col("cfm") * F.col("cfm") / F.col("vf")
    # Below this share of the variance the difference is rounding error.
    residual = F.when(difference > 1e-12 * F.col("vm"), difference).otherwise(0.0)
    return fit.select("country", "pair_count", (F.col("mm") - slope * F.col("mf")).alias("intercept"),
                      slope.alias("slope"), "rmse_before", F.least(F.sqrt(residual), "rmse_before").alias("rmse_after"))


def forecast_revision_spread(forecast_history_day: DataFrame) -> DataFrame:
    """Per location and valid date: how the forecast temperature moved
    between the first and the last issue."""
    t = F.col(TEMP)
    rows = daily_forecasts(forecast_history_day)
    spread = rows.groupBy(*LOCATION, "date_valid_std").agg(
        F.countDistinct("time_init_utc").alias("issue_count"),
        F.min(F.struct("time_init_utc", t.alias("t"))).alias("first"),
        F.max(F.struct("time_init_utc", (-t).alias("neg_t"))).alias("last"),
        F.min(t).alias("min_forecast_f"), F.max(t).alias("max_forecast_f"))
    return spread.select(
        "postal_code", "country", "date_valid_std", "issue_count",
        F.col("first.time_init_utc").alias("first_issue"), F.col("last.time_init_utc").alias("last_issue"),
        "min_forecast_f", "max_forecast_f",
        (F.col("max_forecast_f") - F.col("min_forecast_f")).alias("spread"),
        (-F.col("last.neg_t") - F.col("first.t")).alias("revision"))


def in_period(measured: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Measured values (see :func:`measured_daily`) of dates in ``period``;
    on a lazy plan the filter reaches the feed scan."""
    return filter_period(measured, "date_valid_std", period)


def top_k_wettest_locations(measured: DataFrame, k: int = 10, period=DEFAULT_PERIOD) -> DataFrame:
    """The ``k`` locations with the most measured precipitation in the
    period (a top-k report), from measured daily values."""
    m = in_period(measured, period).where(F.col(PRECIP).isNotNull())
    totals = m.groupBy(*LOCATION).agg(F.sum(PRECIP).alias("total_precipitation_in"),
                                      F.count(F.when(F.col(PRECIP) > 0, 1)).alias("wet_days"))
    order = [tie_value(F.col("total_precipitation_in")).desc(), F.col("country").asc(), F.col("postal_code").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "postal_code",
                      "country", "total_precipitation_in", "wet_days")


def wet_day_counts_by_location(measured: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Per location with measured precipitation in the period: measured,
    wet and dry days (by precipitation P), snowy days (snowfall above 0, on
    any date of the period) and total precipitation."""
    p, s = F.col(PRECIP), F.col(SNOW)
    m = in_period(measured, period)
    counts = m.groupBy("postal_code", "country").agg(
        F.count(p).alias("measured_days"), F.count(F.when(p > 0, 1)).alias("wet_days"),
        F.count(F.when(p == 0, 1)).alias("dry_days"), F.count(F.when(s > 0, 1)).alias("snow_days"),
        F.sum(p).alias("total_precipitation_in"))
    return counts.where(F.col("measured_days") > 0)


def freeze_rain_risk_days(measured: DataFrame) -> DataFrame:
    """Per country and date: locations with temperature, precipitation and
    snowfall measured, and those at risk of icing."""
    t, p, s = F.col(TEMP), F.col(PRECIP), F.col(SNOW)
    m = measured.where(
        t.isNotNull() & p.isNotNull() & s.isNotNull() & F.col("date_valid_std").isNotNull())
    return m.groupBy("country", "date_valid_std").agg(
        F.count(F.lit(1)).alias("measured_locations"),
        F.count(F.when((t <= 32) & ((p > 0) | (s > 0)), 1)).alias("risk_locations"))


def extreme_temperature_days(measured: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Per country: measured location-days in the period, and those below
    freezing or above 95 F."""
    t = F.col(TEMP)
    m = in_period(measured, period).where(t.isNotNull())
    return m.groupBy("country").agg(F.count(F.lit(1)).alias("location_days"),
                                    F.count(F.when(t < 32, 1)).alias("cold_days"),
                                    F.count(F.when(t > 95, 1)).alias("hot_days"))


def country_daily_climate(measured: DataFrame) -> DataFrame:
    """Per country and date with a measured temperature: locations with one,
    their mean temperature, and the mean precipitation of the locations that
    measured precipitation."""
    t, p = F.col(TEMP), F.col(PRECIP)
    m = measured.where(F.col("date_valid_std").isNotNull())
    per_day = m.groupBy("country", "date_valid_std").agg(
        F.count(t).alias("location_count"), F.avg(t).alias("mean_temperature_f"),
        F.avg(p).alias("mean_precipitation_in"))
    return per_day.where(F.col("location_count") > 0)


def measurement_coverage_gaps(history_day: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Per location: days present in the period, days missing, first and
    last date, and the longest run of missing days (including the runs
    before the first and after the last present date).  Each location's
    series has at most one row per day of the period."""
    start, end = period
    days = (end - start).days
    last_day = end - dt.timedelta(days=1)
    present = (filter_period(_located(history_day), "date_valid_std", period)
               .select(*LOCATION, "date_valid_std").distinct())
    prev = F.lag("date_valid_std").over(Window.partitionBy(*LOCATION).orderBy("date_valid_std"))
    gaps = present.withColumn(
        "gap_before", F.datediff("date_valid_std", F.coalesce(prev, F.date_sub(F.lit(start), 1))) - 1)
    per_location = gaps.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("days_present"), F.min("date_valid_std").alias("first_date"),
        F.max("date_valid_std").alias("last_date"), F.max("gap_before").alias("max_gap"))
    tail = F.datediff(F.lit(last_day), F.col("last_date"))
    return per_location.select(
        "postal_code", "country", "days_present",
        (F.lit(days) - F.col("days_present")).cast("bigint").alias("days_missing"),
        "first_date", "last_date",
        F.greatest(F.col("max_gap"), tail).cast("bigint").alias("longest_gap_days"))


def hourly_daily_summary(history_hour: DataFrame) -> DataFrame:
    """Per location and UTC date with an hourly temperature: hours, min, max
    and mean temperature, and the date's total hourly precipitation."""
    h = measured_hourly(history_hour, (HOUR_TEMP, "precipitation_in"))
    t = F.col(HOUR_TEMP)
    per_day = h.groupBy(*LOCATION, F.col("time_valid_utc").cast("date").alias("date_utc")).agg(
        F.count(t).alias("hour_count"), F.min(t).alias("min_temperature_f"),
        F.max(t).alias("max_temperature_f"), F.avg(t).alias("mean_temperature_f"),
        F.sum("precipitation_in").alias("total_precipitation_in"))
    return per_day.where(F.col("hour_count") > 0).select(
        "postal_code", "country", "date_utc", "hour_count", "min_temperature_f", "max_temperature_f",
        "mean_temperature_f", "total_precipitation_in")


def diurnal_temperature_range_by_country(history_hour: DataFrame) -> DataFrame:
    """Per country: location-days with an hourly temperature, how many of
    them have a single one, and over the others the mean and largest range
    (maximum minus minimum hourly temperature) within a UTC day: how much
    temperature swings during the day."""
    several = F.col("hour_count") > 1
    spread = F.when(several, F.col("max_temperature_f") - F.col("min_temperature_f"))
    return hourly_daily_summary(history_hour).groupBy("country").agg(
        F.count(F.lit(1)).alias("location_days"), F.count(F.when(~several, 1)).alias("single_reading_days"), F.avg(spread).alias("mean_range_f"),
        F.max(spread).alias("max_range_f"))


def daily_hourly_temperature_consistency(history_day: DataFrame, history_hour: DataFrame) -> DataFrame:
    daily = (measured_daily(history_day, (TEMP,)).where(F.col(TEMP).isNotNull())
             .select(*LOCATION, "date_valid_std", F.col(TEMP).alias("daily_temperature_f")))
    hourly = hourly_daily_summary(history_hour).select(
        *LOCATION, F.col("date_utc").alias("date_valid_std"),
        F.col("mean_temperature_f").alias("hourly_mean_temperature_f"), "hour_count")
    joined = daily.join(hourly, [*LOCATION, "date_valid_std"])
    return joined.select("postal_code", "country", "date_valid_std", "daily_temperature_f",
                         "hourly_mean_temperature_f", "hour_count",
                         (F.col("daily_temperature_f") - F.col("hourly_mean_temperature_f"))
                         .alias("difference"))


def daily_temperature_change(measured: DataFrame) -> DataFrame:
    """Per location, its dates with a measured temperature in order, with
    the change from the previous such date (gaps skipped, not filled).  A
    window partition is one location's series: at most one row per date."""
    m = (measured
         .where(F.col(TEMP).isNotNull() & F.col("date_valid_std").isNotNull())
         .select(*LOCATION, "date_valid_std", F.col(TEMP).alias("temperature_f")))
    w = Window.partitionBy(*LOCATION).orderBy("date_valid_std")
    prev_date = F.lag("date_valid_std").over(w)
    prev_t = F.lag("temperature_f").over(w)
    return m.select("postal_code", "country", "date_valid_std", "temperature_f",
                    prev_date.alias("previous_date"), (F.col("temperature_f") - prev_t).alias("change"),
                    F.datediff("date_valid_std", prev_date).alias("days_since_previous"))


def temperature_change_extremes(changes: DataFrame) -> DataFrame:
    """Per location, the largest absolute day-over-day change (ties to the
    earliest date)."""
    rows = changes.where(F.col("change").isNotNull())
    best = rows.groupBy(*LOCATION).agg(F.min(F.struct(
        (-tie_value(F.abs("change"))).alias("k"), "date_valid_std", "previous_date", "change",
        "days_since_previous")).alias("b"))
    return best.select("postal_code", "country", "b.date_valid_std", "b.previous_date", "b.change",
                       "b.days_since_previous")


def hourly_forecast_pairs(forecast_history_hour: DataFrame, history_hour: DataFrame) -> DataFrame:
    """Every distinct hourly forecast issued no later than its valid time
    whose location and hour have a measured temperature, with
    ``lead_hours``, the forecast's local time and ``error``."""
    measured = (measured_hourly(history_hour, (HOUR_TEMP,)).where(F.col(HOUR_TEMP).isNotNull())
                .select(*LOCATION, "time_valid_utc", F.col(HOUR_TEMP).alias("measured")))
    forecasts = (_located(forecast_history_hour)
                 .where(F.col("time_valid_utc").isNotNull() & F.col("time_init_utc").isNotNull()
                        & F.col(HOUR_TEMP).isNotNull())
                 .distinct()
                 .withColumn("lead_hours", whole_hours_between("time_init_utc", "time_valid_utc"))
                 .where(F.col("lead_hours") >= 0)
                 .select(*LOCATION, "time_valid_utc", "time_valid_lcl", "lead_hours",
                         F.col(HOUR_TEMP).cast("double").alias("forecast")))
    return forecasts.join(measured, [*LOCATION, "time_valid_utc"]).withColumn(
        "error", F.col("forecast") - F.col("measured"))


def hourly_forecast_error_by_lead_hours(forecast_history_hour: DataFrame, history_hour: DataFrame,
                                        max_lead_hours: int = 168) -> DataFrame:
    """Hourly forecast accuracy per lead time in whole hours, up to a week."""
    return hourly_forecast_error_by_lead_hours_from_pairs(
        hourly_forecast_pairs(forecast_history_hour, history_hour), max_lead_hours)


def hourly_forecast_error_by_lead_hours_from_pairs(pairs: DataFrame, max_lead_hours: int = 168) -> DataFrame:
    return pairs.where(F.col("lead_hours") <= max_lead_hours).groupBy(F.col("lead_hours").cast("int").alias("lead_hours")).agg(*_accuracy())


def hourly_forecast_bias_by_local_hour(forecast_history_hour: DataFrame, history_hour: DataFrame
                                       ) -> DataFrame:
    """Signed and absolute hourly forecast error by local hour of day of the
    valid time: a diurnal bias shows as a mean error that moves with the
    hour."""
    return hourly_forecast_bias_by_local_hour_from_pairs(hourly_forecast_pairs(forecast_history_hour, history_hour))


def hourly_forecast_bias_by_local_hour_from_pairs(pairs: DataFrame) -> DataFrame:
    rows = pairs.where(F.col("time_valid_lcl").isNotNull())
    return rows.groupBy(F.hour("time_valid_lcl").alias("local_hour")).agg(*_accuracy())


def forecast_error_by_country_lead_days(pairs: DataFrame) -> DataFrame:
    """Daily forecast accuracy per country and lead time in days: where
    forecasts degrade fastest with lead time."""
    return pairs.groupBy("country", F.col("lead_days").cast("int").alias("lead_days")).agg(*_accuracy())


FEELS = "avg_temperature_feelslike_2m_f"


def feels_like_gap_by_country_month(measured: DataFrame) -> DataFrame:
    """Per country, year and month: location-days with both a measured air
    and feels-like temperature, and the mean and mean absolute gap
    (feels-like minus air), from measured daily values."""
    t, fl = F.col(TEMP), F.col(FEELS)
    both = measured.where(t.isNotNull() & fl.isNotNull() & F.col("date_valid_std").isNotNull())
    return both.groupBy("country", F.year("date_valid_std").alias("year"),
                        F.month("date_valid_std").alias("month")).agg(
        F.count(F.lit(1)).alias("day_count"), F.avg(fl - t).alias("mean_gap_f"),
        F.avg(F.abs(fl - t)).alias("mean_abs_gap_f"))


def forecast_precipitation_hit_rate(forecast_history_day: DataFrame, history_day: DataFrame) -> DataFrame:
    """Per lead time in days: how often a daily forecast got wet (precipitation
    above 0) against dry right, over distinct forecasts issued no later than
    their valid date whose location and date have a measured precipitation."""
    measured = (measured_daily(history_day, (PRECIP,)).where(F.col(PRECIP).isNotNull())
                .select(*LOCATION, "date_valid_std", (F.col(PRECIP) > 0).alias("measured_wet")))
    rows = _located(forecast_history_day).where(
        F.col("date_valid_std").isNotNull() & F.col("time_init_utc").isNotNull()
        & F.col(PRECIP).isNotNull()).distinct()
    lead = F.datediff("date_valid_std", F.col("time_init_utc").cast("date"))
    forecasts = (rows.withColumn("lead_days", lead).where(F.col("lead_days") >= 0)
                 .select(*LOCATION, "date_valid_std", "lead_days", (F.col(PRECIP) > 0).alias("forecast_wet")))
    pairs = forecasts.join(measured, [*LOCATION, "date_valid_std"])
    fw, mw = F.col("forecast_wet"), F.col("measured_wet")
    per_lead = pairs.groupBy(F.col("lead_days").cast("int").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("pair_count"), F.count(F.when(fw == mw, 1)).alias("hits"),
        F.count(F.when(fw & ~mw, 1)).alias("false_alarms"), F.count(F.when(~fw & mw, 1)).alias("misses"))
    return per_lead.withColumn("hit_rate", F.col("hits") / F.col("pair_count"))


def current_forecast_horizon(forecast_day: DataFrame) -> DataFrame:
    """Per location: its newest current daily forecast issue and the valid
    dates that issue covers.

    Two aggregations and no join: first per location and issue (reduced
    map-side, so a location with many rows is not shuffled whole), then the
    newest issue of each location.
    """
    rows = _located(forecast_day).where(F.col("time_init_utc").isNotNull()
                                        & F.col("date_valid_std").isNotNull())
    per_issue = rows.groupBy(*LOCATION, "time_init_utc").agg(
        F.min("date_valid_std").alias("first_valid_date"), F.max("date_valid_std").alias("last_valid_date"),
        F.countDistinct("date_valid_std").alias("valid_days"))
    newest = per_issue.groupBy(*LOCATION).agg(F.max_by(
        F.struct("time_init_utc", "first_valid_date", "last_valid_date", "valid_days"), "time_init_utc"
    ).alias("n"))
    return newest.select("postal_code", "country", F.col("n.time_init_utc").alias("latest_issue"),
                         "n.first_valid_date", "n.last_valid_date", "n.valid_days")


def current_vs_past_forecasts(forecast_day: DataFrame, forecast_history_day: DataFrame) -> DataFrame:
    """Per country: location-dates forecast both by the newest current daily
    forecast and by the earliest past forecast, and how far apart their
    temperatures are (current minus past).  Each side is reduced to one row
    per location and date by aggregation (ties: lowest temperature) before
    the one-to-one join."""
    def one_per_day(df: DataFrame, newest: bool) -> DataFrame:
        rows = _located(df).where(F.col("date_valid_std").isNotNull() & F.col("time_init_utc").isNotNull()
                                  & F.col(TEMP).isNotNull())
        issued = F.col("time_init_utc")
        key = F.struct((-epoch_micros(issued) if newest else epoch_micros(issued)).alias("k"),
                       F.col(TEMP).alias("t"))
        return rows.groupBy(*LOCATION, "date_valid_std").agg(F.min(key)["t"].alias("t"))
    current = one_per_day(forecast_day, newest=True).withColumnRenamed("t", "current_f")
    past = one_per_day(forecast_history_day, newest=False).withColumnRenamed("t", "past_f")
    diff = (F.col("current_f") - F.col("past_f")).cast("double")
    return current.join(past, [*LOCATION, "date_valid_std"]).groupBy("country").agg(
        F.count(F.lit(1)).alias("pair_count"), F.avg(diff).alias("mean_difference_f"),
        F.avg(F.abs(diff)).alias("mean_abs_difference_f"))


def current_forecast_latest_hour(forecast_hour: DataFrame) -> DataFrame:
    """The newest current hourly forecast per location and valid hour, over
    all locations and city spellings."""
    rows = _located(forecast_hour).where(F.col("time_valid_utc").isNotNull()
                                         & F.col("time_init_utc").isNotNull())
    newest = keep_first(rows, [*LOCATION, "time_valid_utc"], [F.col("time_init_utc").desc()],
                        ["time_init_utc"], keep_rank=False)
    return newest.select(
        "postal_code", "country", "time_valid_utc", F.col("time_init_utc").alias("issued_at"),
        whole_hours_between("time_init_utc", "time_valid_utc").alias("lead_hours"), *HOURLY_MEASURES)


def hourly_conflicting_readings(history_hour: DataFrame) -> DataFrame:
    """Location-hours with two or more distinct temperatures (NULL is a
    value).  Built in three aggregation steps, each reducing map-side:
    distinct whole rows, then distinct temperatures, then the location-hour."""
    t = F.col(HOUR_TEMP)
    rows = _located(history_hour).where(F.col("time_valid_utc").isNotNull())
    whole = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    per_value = whole.groupBy(*LOCATION, "time_valid_utc", HOUR_TEMP).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"))
    per_hour = per_value.groupBy(*LOCATION, "time_valid_utc").agg(
        F.sum("n").alias("row_count"), F.sum("d").alias("distinct_rows"),
        F.count(F.lit(1)).alias("values"), F.min(t).alias("min_temperature_f"),
        F.max(t).alias("max_temperature_f"))
    return per_hour.where(F.col("values") >= 2).select(
        "postal_code", "country", "time_valid_utc", "row_count", "distinct_rows",
        "min_temperature_f", "max_temperature_f")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the plans.
# ---------------------------------------------------------------------------

def _mean_sql(c: str) -> str:
    return f"CAST(SUM({c}) AS DOUBLE) / NULLIF(COUNT({c}), 0)"


MEASURED_DAILY_SQL = f"""
SELECT postal_code, country, date_valid_std, {_mean_sql(TEMP)} AS t, {_mean_sql(PRECIP)} AS p,
       {_mean_sql(SNOW)} AS s
FROM (SELECT DISTINCT * FROM history_day WHERE postal_code IS NOT NULL AND country IS NOT NULL)
GROUP BY postal_code, country, date_valid_std
"""

MEASURED_IN_PERIOD_SQL = f"""
SELECT * FROM ({MEASURED_DAILY_SQL})
WHERE date_valid_std >= DATE '{DEFAULT_PERIOD[0]}' AND date_valid_std < DATE '{DEFAULT_PERIOD[1]}'
"""

FORECASTS_SQL = f"""
SELECT *, CAST(date_valid_std - CAST(time_init_utc AS DATE) AS INTEGER) AS lead_days
FROM (SELECT DISTINCT * FROM forecast_history_day
      WHERE postal_code IS NOT NULL AND country IS NOT NULL AND date_valid_std IS NOT NULL
        AND time_init_utc IS NOT NULL AND {TEMP} IS NOT NULL)
WHERE date_valid_std - CAST(time_init_utc AS DATE) >= 0
"""

PAIRS_SQL = f"""
SELECT f.postal_code, f.country, f.date_valid_std, f.time_init_utc, f.lead_days,
       CAST(f.{TEMP} AS DOUBLE) AS forecast, m.t AS measured, CAST(f.{TEMP} AS DOUBLE) - m.t AS error
FROM ({FORECASTS_SQL}) f
JOIN ({MEASURED_DAILY_SQL}) m
  ON f.postal_code = m.postal_code AND f.country = m.country AND f.date_valid_std = m.date_valid_std
WHERE m.t IS NOT NULL
"""

FORECAST_ERROR_BY_LEAD_DAYS_SQL = f"""
SELECT lead_days, COUNT(*) AS pair_count, AVG(error) AS mean_error, AVG(abs(error)) AS mean_abs_error,
       sqrt(AVG(error * error)) AS rmse
FROM ({PAIRS_SQL}) GROUP BY lead_days
"""

FORECAST_ERROR_BY_COUNTRY_MONTH_SQL = f"""
SELECT country, CAST(year(date_valid_std) AS INTEGER) AS year,
       CAST(month(date_valid_std) AS INTEGER) AS month, COUNT(*) AS pair_count,
       AVG(error) AS mean_error, AVG(abs(error)) AS mean_abs_error
FROM ({PAIRS_SQL}) GROUP BY ALL
"""

FORECAST_ERROR_DAILY_ALL_LOCATIONS_SQL = f"""
SELECT postal_code, country, date_valid_std, time_init_utc AS issued_at,
       forecast AS forecast_temperature_f, measured AS measured_temperature_f, error
FROM (SELECT *, row_number() OVER (PARTITION BY postal_code, country, date_valid_std
                                   ORDER BY time_init_utc, forecast) AS rn
      FROM ({PAIRS_SQL}))
WHERE rn = 1
"""

LOCATION_FORECAST_SKILL_SQL = f"""
SELECT postal_code, country, pair_count, mean_error, mean_abs_error,
       row_number() OVER (ORDER BY mean_abs_error, country, postal_code) AS skill_rank
FROM (SELECT postal_code, country, COUNT(*) AS pair_count, AVG(error) AS mean_error,
             AVG(abs(error)) AS mean_abs_error
      FROM ({FORECAST_ERROR_DAILY_ALL_LOCATIONS_SQL}) GROUP BY postal_code, country)
"""

FORECAST_REVISION_SPREAD_SQL = f"""
SELECT postal_code, country, date_valid_std, COUNT(DISTINCT time_init_utc) AS issue_count,
       MIN(time_init_utc) AS first_issue, MAX(time_init_utc) AS last_issue,
       MIN({TEMP}) AS min_forecast_f, MAX({TEMP}) AS max_forecast_f,
       MAX({TEMP}) - MIN({TEMP}) AS spread,
       arg_min({TEMP}, (-epoch_us(time_init_utc), {TEMP})) - arg_min({TEMP}, (epoch_us(time_init_utc), {TEMP}))
         AS revision
FROM ({FORECASTS_SQL}) GROUP BY postal_code, country, date_valid_std
"""

TOP_K_WETTEST_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, country, postal_code) AS INTEGER) AS rank,
       postal_code, country, total AS total_precipitation_in, wet_days
FROM (SELECT postal_code, country, SUM(p) AS total, COUNT(CASE WHEN p > 0 THEN 1 END) AS wet_days
      FROM ({MEASURED_IN_PERIOD_SQL}) WHERE p IS NOT NULL GROUP BY postal_code, country)
ORDER BY total DESC, country, postal_code LIMIT 10
"""

WET_DAY_COUNTS_BY_LOCATION_SQL = f"""
SELECT postal_code, country, COUNT(p) AS measured_days, COUNT(CASE WHEN p > 0 THEN 1 END) AS wet_days,
       COUNT(CASE WHEN p = 0 THEN 1 END) AS dry_days, COUNT(CASE WHEN s > 0 THEN 1 END) AS snow_days,
       SUM(p) AS total_precipitation_in
FROM ({MEASURED_IN_PERIOD_SQL}) GROUP BY postal_code, country HAVING COUNT(p) > 0
"""

FREEZE_RAIN_RISK_DAYS_SQL = f"""
SELECT country, date_valid_std, COUNT(*) AS measured_locations,
       COUNT(CASE WHEN t <= 32 AND (p > 0 OR s > 0) THEN 1 END) AS risk_locations
FROM ({MEASURED_DAILY_SQL})
WHERE t IS NOT NULL AND p IS NOT NULL AND s IS NOT NULL AND date_valid_std IS NOT NULL
GROUP BY country, date_valid_std
"""

EXTREME_TEMPERATURE_DAYS_SQL = f"""
SELECT country, COUNT(*) AS location_days, COUNT(CASE WHEN t < 32 THEN 1 END) AS cold_days,
       COUNT(CASE WHEN t > 95 THEN 1 END) AS hot_days
FROM ({MEASURED_IN_PERIOD_SQL}) WHERE t IS NOT NULL GROUP BY country
"""

COUNTRY_DAILY_CLIMATE_SQL = f"""
SELECT country, date_valid_std, COUNT(t) AS location_count, AVG(t) AS mean_temperature_f,
       AVG(p) AS mean_precipitation_in
FROM ({MEASURED_DAILY_SQL}) WHERE date_valid_std IS NOT NULL
GROUP BY country, date_valid_std HAVING COUNT(t) > 0
"""

MEASUREMENT_COVERAGE_GAPS_SQL = f"""
WITH present AS (
  SELECT DISTINCT postal_code, country, date_valid_std AS d FROM history_day
  WHERE postal_code IS NOT NULL AND country IS NOT NULL
    AND date_valid_std >= DATE '{DEFAULT_PERIOD[0]}' AND date_valid_std < DATE '{DEFAULT_PERIOD[1]}'
), gaps AS (
  SELECT *, d - coalesce(lag(d) OVER (PARTITION BY postal_code, country ORDER BY d),
                         DATE '{DEFAULT_PERIOD[0]}' - 1) - 1 AS gap FROM present
)
SELECT postal_code, country, COUNT(*) AS days_present,
       {(DEFAULT_PERIOD[1] - DEFAULT_PERIOD[0]).days} - COUNT(*) AS days_missing,
       MIN(d) AS first_date, MAX(d) AS last_date,
       CAST(greatest(MAX(gap), DATE '{DEFAULT_PERIOD[1]}' - 1 - MAX(d)) AS BIGINT) AS longest_gap_days
FROM gaps GROUP BY postal_code, country
"""

MEASURED_HOURLY_SQL = f"""
SELECT postal_code, country, time_valid_utc, {_mean_sql(HOUR_TEMP)} AS t,
       {_mean_sql('precipitation_in')} AS p
FROM (SELECT DISTINCT * FROM history_hour
      WHERE postal_code IS NOT NULL AND country IS NOT NULL AND time_valid_utc IS NOT NULL)
GROUP BY postal_code, country, time_valid_utc
"""

LOCATION_DAILY_SUMMARY_FROM_HOURLY_SQL = f"""
SELECT postal_code, country, CAST(time_valid_utc AS DATE) AS date_utc, COUNT(t) AS hour_count,
       MIN(t) AS min_temperature_f, MAX(t) AS max_temperature_f, AVG(t) AS mean_temperature_f,
       SUM(p) AS total_precipitation_in
FROM ({MEASURED_HOURLY_SQL}) GROUP BY ALL HAVING COUNT(t) > 0
"""

DAILY_HOURLY_TEMPERATURE_CONSISTENCY_SQL = f"""
SELECT d.postal_code, d.country, d.date_valid_std, d.t AS daily_temperature_f,
       h.mean_temperature_f AS hourly_mean_temperature_f, h.hour_count,
       d.t - h.mean_temperature_f AS difference
FROM ({MEASURED_DAILY_SQL}) d
JOIN ({LOCATION_DAILY_SUMMARY_FROM_HOURLY_SQL}) h
  ON d.postal_code = h.postal_code AND d.country = h.country AND d.date_valid_std = h.date_utc
WHERE d.t IS NOT NULL
"""

DAILY_TEMPERATURE_CHANGE_ALL_LOCATIONS_SQL = f"""
SELECT postal_code, country, date_valid_std, t AS temperature_f,
       lag(date_valid_std) OVER w AS previous_date, t - lag(t) OVER w AS change,
       CAST(date_valid_std - lag(date_valid_std) OVER w AS INTEGER) AS days_since_previous
FROM ({MEASURED_DAILY_SQL}) WHERE t IS NOT NULL AND date_valid_std IS NOT NULL
WINDOW w AS (PARTITION BY postal_code, country ORDER BY date_valid_std)
"""

TEMPERATURE_CHANGE_EXTREMES_SQL = f"""
SELECT postal_code, country, date_valid_std, previous_date, change, days_since_previous
FROM (SELECT *, row_number() OVER (PARTITION BY postal_code, country
                                   ORDER BY abs(change) DESC, date_valid_std) AS rn
      FROM ({DAILY_TEMPERATURE_CHANGE_ALL_LOCATIONS_SQL}) WHERE change IS NOT NULL)
WHERE rn = 1
"""

HOURLY_PAIRS_SQL = f"""
WITH f AS (
  SELECT *, CAST(floor((epoch_us(time_valid_utc) - epoch_us(time_init_utc)) / 3600000000.0) AS BIGINT)
         AS lead_hours
  FROM (SELECT DISTINCT * FROM forecast_history_hour
        WHERE postal_code IS NOT NULL AND country IS NOT NULL AND time_valid_utc IS NOT NULL
          AND time_init_utc IS NOT NULL AND {HOUR_TEMP} IS NOT NULL)
)
SELECT f.*, CAST(f.{HOUR_TEMP} AS DOUBLE) - m.t AS error
FROM f JOIN ({MEASURED_HOURLY_SQL}) m
  ON f.postal_code = m.postal_code AND f.country = m.country AND f.time_valid_utc = m.time_valid_utc
WHERE m.t IS NOT NULL AND f.lead_hours >= 0
"""

HOURLY_FORECAST_BIAS_BY_LOCAL_HOUR_SQL = f"""
SELECT CAST(hour(time_valid_lcl) AS INTEGER) AS local_hour, COUNT(*) AS pair_count,
       AVG(error) AS mean_error, AVG(abs(error)) AS mean_abs_error
FROM ({HOURLY_PAIRS_SQL}) WHERE time_valid_lcl IS NOT NULL GROUP BY ALL
"""

FORECAST_ERROR_BY_COUNTRY_LEAD_DAYS_SQL = f"""
SELECT country, lead_days, COUNT(*) AS pair_count, AVG(error) AS mean_error,
       AVG(abs(error)) AS mean_abs_error
FROM ({PAIRS_SQL}) GROUP BY country, lead_days
"""

HOURLY_FORECAST_ERROR_BY_LEAD_HOURS_SQL = f"""
WITH f AS (
  SELECT *, CAST(floor((epoch_us(time_valid_utc) - epoch_us(time_init_utc)) / 3600000000.0) AS BIGINT)
         AS lead_hours
  FROM (SELECT DISTINCT * FROM forecast_history_hour
        WHERE postal_code IS NOT NULL AND country IS NOT NULL AND time_valid_utc IS NOT NULL
          AND time_init_utc IS NOT NULL AND {HOUR_TEMP} IS NOT NULL)
)
SELECT CAST(f.lead_hours AS INTEGER) AS lead_hours, COUNT(*) AS pair_count,
       AVG(CAST(f.{HOUR_TEMP} AS DOUBLE) - m.t) AS mean_error,
       AVG(abs(CAST(f.{HOUR_TEMP} AS DOUBLE) - m.t)) AS mean_abs_error
FROM f JOIN ({MEASURED_HOURLY_SQL}) m
  ON f.postal_code = m.postal_code AND f.country = m.country AND f.time_valid_utc = m.time_valid_utc
WHERE m.t IS NOT NULL AND f.lead_hours BETWEEN 0 AND 168
GROUP BY f.lead_hours
"""

CURRENT_FORECAST_HORIZON_SQL = """
WITH r AS (SELECT * FROM forecast_day WHERE postal_code IS NOT NULL AND country IS NOT NULL
           AND time_init_utc IS NOT NULL AND date_valid_std IS NOT NULL),
l AS (SELECT postal_code, country, MAX(time_init_utc) AS latest_issue FROM r GROUP BY ALL)
SELECT l.postal_code, l.country, l.latest_issue, MIN(r.date_valid_std) AS first_valid_date,
       MAX(r.date_valid_std) AS last_valid_date, COUNT(DISTINCT r.date_valid_std) AS valid_days
FROM l JOIN r ON r.postal_code = l.postal_code AND r.country = l.country
             AND r.time_init_utc = l.latest_issue
GROUP BY ALL
"""

CURRENT_FORECAST_LATEST_HOUR_SQL = f"""
SELECT postal_code, country, time_valid_utc, time_init_utc AS issued_at,
       CAST(floor((epoch_us(time_valid_utc) - epoch_us(time_init_utc)) / 3600000000.0) AS BIGINT)
         AS lead_hours, {", ".join(HOURLY_MEASURES)}
FROM (SELECT *, row_number() OVER (
        PARTITION BY postal_code, country, time_valid_utc
        ORDER BY time_init_utc DESC, city_name ASC NULLS LAST, time_valid_lcl ASC NULLS LAST,
                 {", ".join(m + " ASC NULLS LAST" for m in HOURLY_MEASURES)}) AS rn
      FROM forecast_hour WHERE postal_code IS NOT NULL AND country IS NOT NULL
        AND time_valid_utc IS NOT NULL AND time_init_utc IS NOT NULL)
WHERE rn = 1
"""

HOURLY_CONFLICTING_READINGS_SQL = f"""
SELECT postal_code, country, time_valid_utc, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM history_hour x
          WHERE x.postal_code = h.postal_code AND x.country = h.country
            AND x.time_valid_utc = h.time_valid_utc)) AS distinct_rows,
       MIN({HOUR_TEMP}) AS min_temperature_f, MAX({HOUR_TEMP}) AS max_temperature_f
FROM history_hour h
WHERE postal_code IS NOT NULL AND country IS NOT NULL AND time_valid_utc IS NOT NULL
GROUP BY postal_code, country, time_valid_utc
HAVING COUNT(DISTINCT {HOUR_TEMP}) + MAX(CASE WHEN {HOUR_TEMP} IS NULL THEN 1 ELSE 0 END) >= 2
"""

FORECAST_TEMPERATURE_CORRECTION_FIT_SQL = f"""
WITH e AS ({FORECAST_ERROR_DAILY_ALL_LOCATIONS_SQL}),
fit AS (
  SELECT country, COUNT(*) AS pair_count,
         regr_intercept(measured_temperature_f, forecast_temperature_f) AS intercept,
         regr_slope(measured_temperature_f, forecast_temperature_f) AS slope
  FROM e GROUP BY country HAVING COUNT(*) >= 2 AND var_pop(forecast_temperature_f) > 0
)
SELECT fit.country, fit.pair_count, fit.intercept, fit.slope,
       sqrt(AVG((e.forecast_temperature_f - e.measured_temperature_f) ^ 2)) AS rmse_before,
       sqrt(AVG((fit.intercept + fit.slope * e.forecast_temperature_f - e.measured_temperature_f) ^ 2))
         AS rmse_after
FROM fit JOIN e ON e.country = fit.country
GROUP BY fit.country, fit.pair_count, fit.intercept, fit.slope
"""


def _daily_climate_reports_sql() -> str:
    tables = {
        "measured_daily": MEASURED_DAILY_SQL,
        "top_k_wettest_locations": TOP_K_WETTEST_LOCATIONS_SQL,
        "wet_day_counts_by_location": WET_DAY_COUNTS_BY_LOCATION_SQL,
        "freeze_rain_risk_days": FREEZE_RAIN_RISK_DAYS_SQL,
        "extreme_temperature_days": EXTREME_TEMPERATURE_DAYS_SQL,
        "country_daily_climate": COUNTRY_DAILY_CLIMATE_SQL,
        "daily_temperature_change_all_locations": DAILY_TEMPERATURE_CHANGE_ALL_LOCATIONS_SQL,
        "temperature_change_extremes": TEMPERATURE_CHANGE_EXTREMES_SQL,
    }
    return "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})"
                               for name, sql in tables.items())


DAILY_CLIMATE_REPORTS_SQL = _daily_climate_reports_sql()


def _forecast_accuracy_reports_sql() -> str:
    tables = {
        "daily_forecast_pairs": PAIRS_SQL,
        "hourly_forecast_pairs": HOURLY_PAIRS_SQL,
        "forecast_error_by_lead_days": FORECAST_ERROR_BY_LEAD_DAYS_SQL,
        "forecast_error_by_country_month": FORECAST_ERROR_BY_COUNTRY_MONTH_SQL,
        "forecast_error_by_country_lead_days": FORECAST_ERROR_BY_COUNTRY_LEAD_DAYS_SQL,
        "approx_forecast_error_quantiles": "SELECT DISTINCT lead_days FROM (" + PAIRS_SQL + ")",
        "forecast_error_daily_all_locations": FORECAST_ERROR_DAILY_ALL_LOCATIONS_SQL,
        "hourly_forecast_error_by_lead_hours": HOURLY_FORECAST_ERROR_BY_LEAD_HOURS_SQL,
        "hourly_forecast_bias_by_local_hour": HOURLY_FORECAST_BIAS_BY_LOCAL_HOUR_SQL,
        "location_forecast_skill": LOCATION_FORECAST_SKILL_SQL,
        "forecast_temperature_correction": FORECAST_TEMPERATURE_CORRECTION_FIT_SQL,
    }
    return "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})"
                               for name, sql in tables.items())


FORECAST_ACCURACY_REPORTS_SQL = _forecast_accuracy_reports_sql()


FEELS_LIKE_GAP_BY_COUNTRY_MONTH_SQL = f"""
SELECT country, CAST(year(date_valid_std) AS INTEGER) AS year, CAST(month(date_valid_std) AS INTEGER) AS month,
       COUNT(*) AS day_count, AVG(fl - t) AS mean_gap_f, AVG(abs(fl - t)) AS mean_abs_gap_f
FROM (SELECT postal_code, country, date_valid_std, {_mean_sql(TEMP)} AS t, {_mean_sql(FEELS)} AS fl
      FROM (SELECT DISTINCT * FROM history_day WHERE postal_code IS NOT NULL AND country IS NOT NULL)
      GROUP BY postal_code, country, date_valid_std)
WHERE t IS NOT NULL AND fl IS NOT NULL AND date_valid_std IS NOT NULL
GROUP BY ALL
"""

FORECAST_PRECIPITATION_HIT_RATE_SQL = f"""
WITH m AS (SELECT postal_code, country, date_valid_std, p > 0 AS measured_wet
           FROM ({MEASURED_DAILY_SQL}) WHERE p IS NOT NULL),
f AS (SELECT postal_code, country, date_valid_std,
             CAST(date_valid_std - CAST(time_init_utc AS DATE) AS INTEGER) AS lead_days,
             {PRECIP} > 0 AS forecast_wet
      FROM (SELECT DISTINCT * FROM forecast_history_day
            WHERE postal_code IS NOT NULL AND country IS NOT NULL AND date_valid_std IS NOT NULL
              AND time_init_utc IS NOT NULL AND {PRECIP} IS NOT NULL)
      WHERE date_valid_std - CAST(time_init_utc AS DATE) >= 0)
SELECT lead_days, COUNT(*) AS pair_count, COUNT(CASE WHEN forecast_wet = measured_wet THEN 1 END) AS hits,
       COUNT(CASE WHEN forecast_wet AND NOT measured_wet THEN 1 END) AS false_alarms,
       COUNT(CASE WHEN NOT forecast_wet AND measured_wet THEN 1 END) AS misses,
       COUNT(CASE WHEN forecast_wet = measured_wet THEN 1 END) / COUNT(*) AS hit_rate
FROM f JOIN m USING (postal_code, country, date_valid_std)
GROUP BY lead_days
"""


DIURNAL_TEMPERATURE_RANGE_BY_COUNTRY_SQL = f"""
SELECT country, COUNT(*) AS location_days, COUNT(*) FILTER (hour_count = 1) AS single_reading_days,
       AVG(max_temperature_f - min_temperature_f) FILTER (hour_count > 1) AS mean_range_f,
       MAX(max_temperature_f - min_temperature_f) FILTER (hour_count > 1) AS max_range_f
FROM ({LOCATION_DAILY_SUMMARY_FROM_HOURLY_SQL}) GROUP BY country
"""


CURRENT_VS_PAST_FORECASTS_SQL = f"""
WITH cur AS (
  SELECT postal_code, country, date_valid_std,
         arg_min({TEMP}, (-epoch_us(time_init_utc), {TEMP})) AS current_f
  FROM forecast_day
  WHERE postal_code IS NOT NULL AND country IS NOT NULL AND date_valid_std IS NOT NULL
    AND time_init_utc IS NOT NULL AND {TEMP} IS NOT NULL
  GROUP BY ALL),
past AS (
  SELECT postal_code, country, date_valid_std,
         arg_min({TEMP}, (epoch_us(time_init_utc), {TEMP})) AS past_f
  FROM forecast_history_day
  WHERE postal_code IS NOT NULL AND country IS NOT NULL AND date_valid_std IS NOT NULL
    AND time_init_utc IS NOT NULL AND {TEMP} IS NOT NULL
  GROUP BY ALL)
SELECT country, COUNT(*) AS pair_count,
       AVG(CAST(current_f - past_f AS DOUBLE)) AS mean_difference_f,
       AVG(abs(CAST(current_f - past_f AS DOUBLE))) AS mean_abs_difference_f
FROM cur JOIN past USING (postal_code, country, date_valid_std)
GROUP BY country
"""
