"""Approximate aggregates are checked against exact answers computed by
DuckDB: distinct counts within 5%, percentiles within 1% of the rank."""

import bisect

import pytest

from nimbuspark import jobs
from nimbuspark.plans.feed_analysis import PAIRS_SQL
from tests.conftest import data_dir
from tests.sql_check import duck


def _within_rank(values, estimate, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, estimate - 1e-9) + 1
    hi = bisect.bisect_right(values, estimate + 1e-9)
    assert lo <= hi, f"{estimate} is not a value of the group"
    target = q * n
    closest = min(max(target, lo), hi)
    # Ranks are whole numbers, so a target such as 19.5 is at least half a
    # rank from every value; allow that on top of the 1% of the group.
    return abs(closest - target) <= tol * n + 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_quantiles_are_within_one_percent_of_rank(spark, folder):
    feed_dir = data_dir(folder)
    got = {r["lead_days"]: r for r in jobs.approx_forecast_error_quantiles(spark, feed_dir).collect()}
    groups = {}
    for lead, err in duck(feed_dir).execute(f"SELECT lead_days, error FROM ({PAIRS_SQL})").fetchall():
        groups.setdefault(lead, []).append(err)
    assert set(got) == set(groups)
    for lead, errors in groups.items():
        assert got[lead]["pair_count"] == len(errors)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _within_rank(errors, got[lead][name], q), (lead, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_median_is_within_one_percent_of_rank(spark, folder):
    feed_dir = data_dir(folder)
    got = {(r["country"], r["hour"]): r for r in jobs.approx_hourly_temperature_median(spark, feed_dir).collect()}
    groups = {}
    sql = ("SELECT country, hour(time_valid_utc), CAST(temperature_air_2m_f AS DOUBLE) FROM history_hour "
           "WHERE country IS NOT NULL AND time_valid_utc IS NOT NULL AND temperature_air_2m_f IS NOT NULL")
    for country, hour, t in duck(feed_dir).execute(sql).fetchall():
        groups.setdefault((country, hour), []).append(t)
    assert set(got) == set(groups)
    for key, temps in groups.items():
        assert got[key]["reading_count"] == len(temps)
        assert _within_rank(temps, got[key]["median_temperature_f"], 0.5), key


def test_distinct_locations_within_five_percent(spark):
    feed_dir = data_dir("sf0.01")
    got = {r["country"]: r for r in jobs.approx_distinct_locations_by_country(spark, feed_dir).collect()}
    exact = duck(feed_dir).execute(
        "SELECT country, COUNT(DISTINCT postal_code), COUNT(*) FROM forecast_history_hour "
        "WHERE postal_code IS NOT NULL AND country IS NOT NULL GROUP BY country").fetchall()
    assert set(got) == {c for c, _, _ in exact}
    for country, distinct, rows in exact:
        assert got[country]["row_count"] == rows
        assert abs(got[country]["approx_locations"] - distinct) <= 0.05 * distinct
