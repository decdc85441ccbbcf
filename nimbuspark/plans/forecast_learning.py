"""Learn from past forecast errors: correct current forecasts, test such
corrections on later months, find what drives the errors, and fill the days
that nobody measured.

All of it starts from the pairs of forecasts and measurements of
:mod:`nimbuspark.plans.feed_analysis`.  What is learned is small (a few figures
per country and lead time), so it is joined to the readings by equality and
never compared pair by pair.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbuspark.plans.feed_analysis import (
    PAIRS_SQL, TEMP, daily_forecasts, earliest_forecast_errors, in_period, measured_daily,
)
from nimbuspark.plans.staging import DEFAULT_PERIOD, filter_period
from nimbuspark.schemas import LOCATION

# --- correction of current forecasts -------------------------------------------


def lead_errors(pairs: DataFrame) -> DataFrame:
    """Per country, the errors of past forecasts by lead time: an array
    ``basis``, ascending by ``lead_days``, with the number of pairs, their mean
    error and its mean distance from theirs.

    ``pairs`` is read twice (a mean distance needs the mean first), so it
    should be a stored table.
    """
    means = pairs.groupBy("country", "lead_days").agg(F.avg("error").alias("mean_error"))
    spread = pairs.join(means, ["country", "lead_days"]).groupBy("country", "lead_days").agg(
        F.count(F.lit(1)).alias("pair_count"), F.first("mean_error").alias("mean_error"),
        F.avg(F.abs(F.col("error") - F.col("mean_error"))).alias("mean_distance"))
    basis = F.struct("lead_days", "pair_count", "mean_error", "mean_distance")
    return spread.groupBy("country").agg(F.sort_array(F.collect_list(basis)).alias("basis"))


def newest_daily_forecasts(forecast_day: DataFrame) -> DataFrame:
    """Per location and valid date the forecast issued last (ties: lowest
    temperature)."""
    newest = daily_forecasts(forecast_day).groupBy(*LOCATION, "date_valid_std").agg(
        F.max(F.struct("time_init_utc", (-F.col(TEMP)).alias("colder"), "lead_days")).alias("f"))
    return newest.select(*LOCATION, "date_valid_std", F.col("f.time_init_utc").alias("issued_at"),
                         F.col("f.lead_days").alias("lead_days"),
                         (-F.col("f.colder")).cast("double").alias("forecast_temperature_f"))


def corrected_forecasts(forecast_day: DataFrame, pairs: DataFrame) -> DataFrame:
    """The newest current forecast of every location and date less the mean
    error of its country's past forecasts at the greatest lead time not above
    its own.  A forecast without such a basis stays as it is."""
    known = newest_daily_forecasts(forecast_day).join(lead_errors(pairs), "country", "left")
    reached = F.filter("basis", lambda b: b["lead_days"] <= F.col("lead_days"))
    basis = F.try_element_at(reached, F.lit(-1))
    return known.withColumn("basis", basis).select(
        *LOCATION, "date_valid_std", "issued_at", F.col("lead_days").cast("int").alias("lead_days"), "forecast_temperature_f",
        F.col("basis.lead_days").cast("int").alias("basis_lead_days"),
        F.coalesce("basis.pair_count", F.lit(0)).cast("bigint").alias("past_pair_count"),
        (F.col("forecast_temperature_f") - F.coalesce("basis.mean_error", F.lit(0.0))).alias("corrected_temperature_f"),
        F.col("basis.mean_distance").alias("expected_abs_error"))


def correction_backtest(pairs: DataFrame) -> DataFrame:
    """Per country and month: mean absolute error of the forecasts as issued,
    and after taking off the mean error that forecasts of the same country and
    lead time had in all months before.

    The running means come from one row per country, lead time and month.
    ``pairs`` is read twice, so it should be a stored table.
    """
    dated = pairs.withColumn("month", F.trunc("date_valid_std", "month"))
    earlier = Window.partitionBy("country", "lead_days").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    learned = dated.groupBy("country", "lead_days", "month").agg(F.sum("error").alias("total"), F.count(F.lit(1)).alias("n"))
    learned = learned.select("country", "lead_days", "month", (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("correction"))
    corrected = dated.join(learned, ["country", "lead_days", "month"])
    after = F.col("error") - F.coalesce("correction", F.lit(0.0))
    return corrected.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("pair_count"), F.count("correction").alias("corrected_count"),
        F.avg(F.abs("error")).alias("mean_abs_error_before"), F.avg(F.abs(after)).alias("mean_abs_error_after"))


# --- what drives the errors -------------------------------------------------------

# Factors and the daily measure each is measured by (the lead time is the forecast's own).
FACTORS = {"lead_days": None, "precipitation_in": "tot_precipitation_in", "wind_speed_mph": "avg_wind_speed_10m_mph",
           "humidity_pct": "avg_humidity_relative_2m_pct", "cloud_cover_pct": "avg_cloud_cover_tot_pct"}
#: A direction in which the standardised factors vary less than this does not vary.
FLAT = 1e-9


def factor_rows(forecast_history_day: DataFrame, history_day: DataFrame) -> DataFrame:
    """One row per earliest forecast with a measurement: ``abs_error`` and
    every factor, as doubles; rows lacking a factor are left out."""
    measures = {c: name for name, c in FACTORS.items() if c}
    measured = measured_daily(history_day, tuple(measures)).withColumnsRenamed(measures)
    errors = earliest_forecast_errors(forecast_history_day, history_day)
    lead = F.datediff("date_valid_std", F.col("issued_at").cast("date")).alias("lead_days")
    rows = errors.select(*LOCATION, "date_valid_std", lead, F.abs("error").alias("abs_error"))
    rows = rows.join(measured, [*LOCATION, "date_valid_std"])
    return rows.select("abs_error", *[F.col(c).cast("double").alias(c) for c in FACTORS]).dropna()


def least_squares(rows: DataFrame, target: str, factors: list[str]) -> DataFrame:
    """The least-squares fit of ``target`` by ``factors`` with an intercept:
    one row per term with its ``coefficient`` and ``effect_per_sd``, and
    ``pair_count`` and ``r_squared`` of the fit.

    One aggregation gathers means and covariances, which are all that the
    solution needs; only that one row reaches the driver.  Without a unique
    solution, or with a constant target, all figures but the count are NULL.
    """
    columns = [*factors, target]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    found = rows.agg(
        F.count(F.lit(1)).alias("n"), F.struct(*[F.avg(c).alias(c) for c in columns]).alias("means"),
        F.array(*[F.min(c) != F.max(c) for c in columns]).alias("varies"),
        F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances")).first()
    terms = ["intercept", *factors]
    result = [(term, None, None, found["n"], None) for term in terms]
    if found["n"] and all(found["varies"]):
        cov = np.zeros((len(columns), len(columns)))
        for (a, b), value in zip(pairs, found["covariances"]):
            cov[columns.index(a), columns.index(b)] = cov[columns.index(b), columns.index(a)] = value
        sd = np.sqrt(np.diag(cov))
        scaled = cov / np.outer(sd, sd)  # correlations, so that units do not matter
        if np.linalg.eigvalsh(scaled[:-1, :-1])[0] > FLAT:
            effects = np.linalg.solve(scaled[:-1, :-1], scaled[:-1, -1])
            r_squared = float(np.clip(effects @ scaled[:-1, -1], 0, 1))
            slopes = effects * sd[-1] / sd[:-1]
            intercept = found["means"][target] - sum(s * found["means"][f] for s, f in zip(slopes.tolist(), factors))
            result = [("intercept", intercept, None, found["n"], r_squared)]
            result += [(f, s, s * d, found["n"], r_squared) for f, s, d in zip(factors, slopes.tolist(), sd.tolist())]
    return rows.sparkSession.createDataFrame(
        result, "term string, coefficient double, effect_per_sd double, pair_count bigint, r_squared double")


# --- unbroken series ---------------------------------------------------------------


def completed_daily_series(history_day: DataFrame, forecast_history_day: DataFrame,
                           period: tuple[dt.date, dt.date] = DEFAULT_PERIOD) -> DataFrame:
    """A temperature for every day of the period and every location that
    measured one in it, and its ``source``: measured; else the forecast issued
    last for the day; else the straight line between the nearest known days;
    else none.

    A location's series has one row per day of the period, so the windows stay
    small.
    """
    measured = in_period(measured_daily(history_day, (TEMP,)), period).where(F.col(TEMP).isNotNull()).select(
        *LOCATION, F.col("date_valid_std").alias("date"), F.struct(F.col(TEMP).alias("t")).alias("measured"))
    forecast = daily_forecasts(filter_period(forecast_history_day, "date_valid_std", period)).groupBy(
        *LOCATION, F.col("date_valid_std").alias("date")).agg(
        F.max(F.struct("time_init_utc", (-F.col(TEMP)).cast("double").alias("colder"))).alias("forecast"))
    days = F.explode(F.sequence(F.lit(period[0]), F.lit(period[1] - dt.timedelta(days=1)))).alias("date")
    spine = measured.select(*LOCATION).distinct().select(*LOCATION, days)
    keys = [*LOCATION, "date"]
    known = spine.join(measured, keys, "left").join(forecast, keys, "left").select(
        *keys, F.coalesce("measured.t", -F.col("forecast.colder")).alias("t"),
        F.when(F.col("measured").isNotNull(), "measured").when(F.col("forecast").isNotNull(), "forecast").alias("source"))
    series = Window.partitionBy(*LOCATION).orderBy("date")
    point = F.when(F.col("t").isNotNull(), F.struct("date", "t"))
    around = known.withColumns({
        "before": F.last(point, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1)),
        "after": F.first(point, ignorenulls=True).over(series.rowsBetween(1, Window.unboundedFollowing))})
    share = F.datediff("date", "before.date") / F.datediff("after.date", "before.date")
    line = F.col("before.t") + (F.col("after.t") - F.col("before.t")) * share
    between = F.when(line.isNotNull(), "interpolated").otherwise("none")
    return around.select(*keys, F.coalesce("t", line).alias("temperature_f"), F.coalesce("source", between).alias("source"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written independently to test the plans.
# ---------------------------------------------------------------------------

CORRECTED_CURRENT_FORECAST_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
basis AS (
  SELECT country, lead_days, COUNT(*) AS n, AVG(error) AS mean_error, AVG(abs(error - m)) AS distance
  FROM (SELECT *, AVG(error) OVER (PARTITION BY country, lead_days) AS m FROM pairs) GROUP BY country, lead_days
), now AS (
  SELECT postal_code, country, date_valid_std, time_init_utc, date_valid_std - CAST(time_init_utc AS DATE) AS lead_days,
         CAST({TEMP} AS DOUBLE) AS t,
         row_number() OVER (PARTITION BY postal_code, country, date_valid_std ORDER BY time_init_utc DESC, {TEMP}) AS rn
  FROM forecast_day
  WHERE postal_code IS NOT NULL AND country IS NOT NULL AND {TEMP} IS NOT NULL
    AND date_valid_std >= CAST(time_init_utc AS DATE)
)
SELECT n.postal_code, n.country, n.date_valid_std, n.time_init_utc AS issued_at, CAST(n.lead_days AS INTEGER) AS lead_days,
       n.t AS forecast_temperature_f, CAST(b.lead_days AS INTEGER) AS basis_lead_days, coalesce(b.n, 0) AS past_pair_count,
       n.t - coalesce(b.mean_error, 0) AS corrected_temperature_f, b.distance AS expected_abs_error
FROM (SELECT * FROM now WHERE rn = 1) n ASOF LEFT JOIN basis b ON n.country = b.country AND n.lead_days >= b.lead_days
"""

FORECAST_CORRECTION_BACKTEST_SQL = f"""
WITH pairs AS (SELECT *, date_trunc('month', date_valid_std)::DATE AS month FROM ({PAIRS_SQL})),
learned AS (
  SELECT m.country, m.lead_days, m.month, AVG(p.error) AS correction
  FROM (SELECT DISTINCT country, lead_days, month FROM pairs) m
  JOIN pairs p ON p.country = m.country AND p.lead_days = m.lead_days AND p.date_valid_std < m.month GROUP BY ALL
)
SELECT p.country, p.month, COUNT(*) AS pair_count, COUNT(l.correction) AS corrected_count,
       AVG(abs(p.error)) AS mean_abs_error_before, AVG(abs(p.error - coalesce(l.correction, 0))) AS mean_abs_error_after
FROM pairs p LEFT JOIN learned l ON p.country = l.country AND p.lead_days = l.lead_days AND p.month = l.month
GROUP BY p.country, p.month
"""


def _completed_series_sql() -> str:
    from nimbuspark.plans.feed_analysis import FORECASTS_SQL, MEASURED_DAILY_SQL
    return f"""
WITH m AS (SELECT postal_code, country, date_valid_std AS d, t FROM ({MEASURED_DAILY_SQL})
           WHERE t IS NOT NULL AND d BETWEEN DATE '{DEFAULT_PERIOD[0]}' AND DATE '{DEFAULT_PERIOD[1]}' - 1),
f AS (SELECT postal_code, country, date_valid_std AS d, CAST(arg_max({TEMP}, (epoch_us(time_init_utc), -{TEMP})) AS DOUBLE) AS t
      FROM ({FORECASTS_SQL}) GROUP BY ALL),
spine AS (SELECT postal_code, country, CAST(DATE '{DEFAULT_PERIOD[0]}' + CAST(i AS INTEGER) AS DATE) AS d
          FROM (SELECT DISTINCT postal_code, country FROM m), range(92) r(i)),
known AS (SELECT s.*, coalesce(m.t, f.t) AS t, CASE WHEN m.t IS NOT NULL THEN 'measured' WHEN f.t IS NOT NULL THEN 'forecast' END AS source
          FROM spine s LEFT JOIN m USING (postal_code, country, d) LEFT JOIN f USING (postal_code, country, d)),
points AS (SELECT * FROM known WHERE t IS NOT NULL),
around AS (SELECT k.*, b.d AS d0, b.t AS t0, a.d AS d1, a.t AS t1 FROM known k
           ASOF LEFT JOIN points b ON k.postal_code = b.postal_code AND k.country = b.country AND k.d >= b.d
           ASOF LEFT JOIN points a ON k.postal_code = a.postal_code AND k.country = a.country AND k.d <= a.d)
SELECT postal_code, country, d AS date, coalesce(t, t0 + (t1 - t0) * (d - d0) / (d1 - d0)) AS temperature_f,
       coalesce(source, CASE WHEN d0 IS NULL OR d1 IS NULL THEN 'none' ELSE 'interpolated' END) AS source
FROM around
"""


COMPLETED_DAILY_SERIES_SQL = _completed_series_sql()
