"""Rankings with equal values, and reports that must count every reading.
All readings are made up for the test."""

import contextlib
import datetime as dt
import io

from nimbuspark import jobs
from nimbuspark.plans import feed_analysis, staging
from nimbuspark.schemas import READING_TABLES
from tests.conftest import data_dir
from tests.test_hand_worked import ALFA, table

D, T = dt.date, dt.datetime
PLACE = "postal_code string, country string"


def test_equal_changes_go_to_the_earliest_date(spark):
    days = spark.createDataFrame(
        [("1", "PL", D(2025, 10, n), t) for n, t in ((1, 60.3), (2, 55.2), (3, 50.1))],
        f"{PLACE}, date_valid_std date, avg_temperature_air_2m_f double")
    best = feed_analysis.temperature_change_extremes(feed_analysis.daily_temperature_change(days)).collect()
    assert [r["date_valid_std"] for r in best] == [D(2025, 10, 2)]


def test_equal_errors_rank_by_country_and_postal_code(spark):
    errors = spark.createDataFrame([("2", "PL", 0.3), ("2", "PL", 0.0), ("1", "PL", 0.1), ("1", "PL", 0.2), ("9", "EG", 0.15)],
                                   f"{PLACE}, error double")
    ranked = feed_analysis.location_forecast_skill(errors).orderBy("skill_rank").collect()
    assert [(r["country"], r["postal_code"]) for r in ranked] == [("EG", "9"), ("PL", "1"), ("PL", "2")]


def test_equal_totals_rank_by_country_and_postal_code(spark):
    days = spark.createDataFrame(
        [("2", "PL", D(2025, 10, 1), 0.1), ("2", "PL", D(2025, 10, 2), 0.2), ("1", "PL", D(2025, 10, 1), 0.3)],
        f"{PLACE}, date_valid_std date, tot_precipitation_in double")
    top = feed_analysis.top_k_wettest_locations(days).orderBy("rank").collect()
    assert [r["postal_code"] for r in top] == ["1", "2"]


def test_a_perfect_line_leaves_no_error(spark):
    pairs = spark.createDataFrame([("PL", 1000 + n / 7, 3 + (1000 + n / 7) * 0.9) for n in range(50)],
                                  "country string, forecast_temperature_f double, measured_temperature_f double")
    row = feed_analysis.forecast_temperature_correction(pairs).first()
    assert row["rmse_after"] == 0 and row["rmse_before"] > 90


def test_long_leads_count_by_local_hour_but_not_by_lead_hour(spark):
    valid = T(2025, 11, 20, 12)
    measured = table(spark, "history_hour", [{**ALFA, "time_valid_utc": valid, "temperature_air_2m_f": 50}])
    forecasts = table(spark, "forecast_history_hour", [
        {**ALFA, "time_valid_utc": valid, "time_valid_lcl": T(2025, 11, 20, 13), "time_init_utc": valid - dt.timedelta(hours=h),
         "temperature_air_2m_f": 51} for h in (5, 200)])
    local = feed_analysis.hourly_forecast_bias_by_local_hour(forecasts, measured).collect()
    assert [(r["local_hour"], r["pair_count"]) for r in local] == [(13, 2)]
    by_lead = feed_analysis.hourly_forecast_error_by_lead_hours(forecasts, measured).collect()
    assert [(r["lead_hours"], r["pair_count"]) for r in by_lead] == [(5, 1)]


def test_days_with_one_reading_are_counted(spark):
    hours = table(spark, "history_hour", [
        {**ALFA, "time_valid_utc": T(2025, 11, day, hour), "temperature_air_2m_f": t}
        for day, hour, t in ((1, 1, 40), (1, 2, 47), (2, 1, 30))])
    row = feed_analysis.diurnal_temperature_range_by_country(hours).first()
    assert (row["location_days"], row["single_reading_days"], row["mean_range_f"], row["max_range_f"]) == (2, 1, 7, 7)


def test_of_forecasts_issued_together_the_coldest_counts(spark):
    day = {**ALFA, "date_valid_std": D(2025, 11, 3)}
    forecasts = table(spark, "forecast_history_day", [
        {**day, "time_init_utc": T(2025, 11, issued, 6), "avg_temperature_air_2m_f": t} for issued, t in ((1, 52), (1, 48), (2, 40), (4, 10))])
    measured = table(spark, "history_day", [{**day, "avg_temperature_air_2m_f": 50}])
    row = feed_analysis.earliest_forecast_errors(forecasts, measured).first()
    assert (row["issued_at"], row["forecast_temperature_f"], row["error"]) == (T(2025, 11, 1, 6), 48, -2)
    pairs = feed_analysis.forecast_measurement_pairs(forecasts, measured)
    assert feed_analysis.earliest_pair_errors(pairs).first() == row


def test_excluded_countries_are_filtered_in_the_scan(spark, tmp_path):
    feed = {name: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ["postal_codes", *READING_TABLES]}
    staging.postal_codes_staging(feed["postal_codes"]).write.parquet(str(tmp_path / "locations"))
    plans = staging.build_staging(feed, locations=spark.read.parquet(str(tmp_path / "locations")))
    for name in READING_TABLES:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            plans[f"{name}_staging"].explain("formatted")
        pushed = [line for line in out.getvalue().splitlines() if "PushedFilters" in line and "Not(In(country" in line.replace(" ", "")]
        assert pushed, name


def test_preview_stores_nothing(spark, monkeypatch):
    monkeypatch.setattr("nimbuspark.sources.store.Build.write", None)
    assert jobs.fact_weather_day_preview(spark, data_dir("sf0.01")).count() == 10
