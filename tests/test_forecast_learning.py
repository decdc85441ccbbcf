"""What is learned from past forecast errors, on small made-up readings."""

import datetime as dt

import numpy as np
import pytest

from nimbuspark.plans import forecast_learning as learning
from nimbuspark.sources.feed import Feed
from tests.conftest import data_dir
from tests.test_hand_worked import ALFA, table

D, T = dt.date, dt.datetime
PAIRS = "country string, lead_days int, date_valid_std date, error double"


def test_backtest_learns_only_from_earlier_months(spark):
    rows = [("PL", 1, D(2025, 10, 3), -2.0), ("PL", 1, D(2025, 10, 9), -4.0), ("PL", 2, D(2025, 11, 1), 5.0),
            ("PL", 1, D(2025, 11, 2), -1.0), ("PL", 1, D(2025, 12, 2), 0.0), ("EG", 1, D(2025, 12, 2), 1.0)]
    got = {(r["country"], r["month"].month): tuple(r)[2:] for r in learning.correction_backtest(spark.createDataFrame(rows, PAIRS)).collect()}
    assert got == {("PL", 10): (2, 0, 3.0, 3.0), ("PL", 11): (2, 1, 3.0, 3.5),
                   ("PL", 12): (1, 1, 0.0, pytest.approx(7 / 3)), ("EG", 12): (1, 0, 1.0, 1.0)}
    shorter = learning.correction_backtest(spark.createDataFrame(rows[:4], PAIRS)).collect()
    assert {(r["country"], r["month"].month): tuple(r)[2:] for r in shorter} == {k: v for k, v in got.items() if k[1] < 12}


def test_current_forecast_takes_the_nearest_shorter_lead(spark):
    pairs = spark.createDataFrame([("PL", 1, None, -1.0), ("PL", 1, None, -3.0), ("PL", 4, None, 2.0)], PAIRS)

    def forecast(lead, t, **more):
        return {**ALFA, "date_valid_std": D(2026, 1, 10 + lead), "time_init_utc": T(2026, 1, 10, 6), "avg_temperature_air_2m_f": t, **more}

    current = table(spark, "forecast_day", [
        forecast(0, 30.0), forecast(3, 31.0), forecast(3, 30.5), forecast(3, 9.0, time_init_utc=T(2026, 1, 9)), forecast(9, 40.0),
        forecast(3, 50.0, country="EG"), forecast(-1, 1.0)])
    got = {(r["country"], r["lead_days"]): tuple(r)[5:] for r in learning.corrected_forecasts(current, pairs).collect()}
    assert got == {("PL", 0): (30.0, None, 0, 30.0, None), ("PL", 3): (30.5, 1, 2, 32.5, 1.0),
                   ("PL", 9): (40.0, 4, 1, 38.0, 0.0), ("EG", 3): (50.0, None, 0, 50.0, None)}


def fitted(spark, rows):
    df = spark.createDataFrame(rows, "abs_error double, a double, b double")
    return {r["term"]: tuple(r)[1:] for r in learning.least_squares(df, "abs_error", ["a", "b"]).collect()}


def test_least_squares_recovers_an_exact_relation(spark):
    rows = [(3 + 2 * a - 0.5 * b, float(a), float(b)) for a in range(4) for b in (1, 5, 7)]
    got = fitted(spark, rows)
    assert got["intercept"] == pytest.approx((3.0, None, 12, 1.0)) and got["a"][0] == pytest.approx(2.0)
    assert got["b"][:2] == pytest.approx((-0.5, -0.5 * np.std([1, 5, 7])))


@pytest.mark.parametrize("rows", [
    [(float(i * i), float(i), 2.0 * i + 1) for i in range(9)],  # factors say the same
    [(float(i * i), float(i), 4.0) for i in range(9)],          # a factor never changes
    [(7.0, float(i), float(i * i)) for i in range(9)],          # the error never changes
    [(1.0, 2.0, 3.0), (2.0, 5.0, 4.0)], []])                    # too few rows
def test_no_single_solution_gives_null(spark, rows):
    assert set(fitted(spark, rows).values()) == {(None, None, len(rows), None)}


def test_drivers_match_a_plain_solver(spark):
    feed = Feed(spark, data_dir("sf0.01"))
    rows = learning.factor_rows(feed["forecast_history_day"], feed["history_day"])
    data = np.array(rows.collect())
    x = np.column_stack([np.ones(len(data)), data[:, 1:]])
    want = np.linalg.lstsq(x, data[:, 0], rcond=None)[0]
    got = learning.least_squares(rows, "abs_error", list(learning.FACTORS)).collect()
    assert [r["coefficient"] for r in got] == pytest.approx(want.tolist(), rel=1e-6)
    residual = data[:, 0] - x @ want
    assert got[0]["r_squared"] == pytest.approx(1 - residual.var() / data[:, 0].var(), rel=1e-6)


def test_series_is_filled_by_forecasts_and_lines(spark):
    def measured(day, t):
        return {**ALFA, "date_valid_std": day, "avg_temperature_air_2m_f": t}

    history = table(spark, "history_day", [measured(D(2025, 10, 2), 50.0), measured(D(2025, 10, 7), 60.0), measured(D(2026, 1, 1), 0.0)])
    issues = [(T(2025, 10, 1), 40.0), (T(2025, 10, 2), 54.0), (T(2025, 10, 2), 52.0)]
    forecasts = table(spark, "forecast_history_day", [
        {**ALFA, "date_valid_std": D(2025, 10, 3), "time_init_utc": at, "avg_temperature_air_2m_f": t} for at, t in issues])
    got = {r["date"]: (r["temperature_f"], r["source"]) for r in learning.completed_daily_series(history, forecasts).collect()}
    assert len(got) == 92
    assert [got[D(2025, 10, day)] for day in range(1, 9)] == [
        (None, "none"), (50.0, "measured"), (52.0, "forecast"), (54.0, "interpolated"), (56.0, "interpolated"),
        (58.0, "interpolated"), (60.0, "measured"), (None, "none")]
