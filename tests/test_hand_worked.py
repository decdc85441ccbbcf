"""A small load worked out by hand: location choice, period edges, issue
order, ties, gaps, the UTC-midnight restart, and hours whose date has no
daily reading.  All locations and readings here are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest


from nimbuspark.plans import accuracy, dimensions, facts, staging
from nimbuspark.schemas import FEED_COLUMNS, REQUIRED_COLUMNS

D = dt.date
T = dt.datetime


def _types(name):
    types = {"doy_std": "int"}
    for table_types in REQUIRED_COLUMNS.values():
        types.update(table_types)
    return {c: types[c] for c in FEED_COLUMNS[name]}


def table(spark, name, rows):
    """A feed table from partial rows; columns not given are 0 (measures)
    or NULL."""
    types = _types(name)
    full = []
    for r in rows:
        row = []
        for c, t in types.items():
            if c in r:
                v = r[c]
                row.append(Decimal(str(v)) if t.startswith("decimal") and v is not None else v)
            elif t.startswith("decimal"):
                row.append(Decimal("0"))
            elif t == "int" and c != "doy_std":
                row.append(0)
            else:
                row.append(None)
        full.append(tuple(row))
    schema = ", ".join(f"`{c}` {t}" for c, t in types.items())
    return spark.createDataFrame(full, schema)


ALFA = {"postal_code": "10000", "city_name": "Alfa", "country": "PL"}


@pytest.fixture(scope="module")
def feed(spark):
    pc = table(spark, "postal_codes", [
        ALFA, ALFA, {"postal_code": "9000", "city_name": "Beta", "country": "PL"},
        {"postal_code": "10000", "city_name": "Gama", "country": "EG"},
        {"postal_code": "10000", "city_name": "Delta", "country": "US"},
        {"postal_code": "10000", "city_name": "Omega", "country": None}])
    hd = table(spark, "history_day", [
        {**ALFA, "date_valid_std": D(2025, 9, 30), "avg_temperature_air_2m_f": 49.0},
        {**ALFA, "date_valid_std": D(2025, 10, 1), "avg_temperature_air_2m_f": 50.0},
        {**ALFA, "date_valid_std": D(2025, 10, 2), "avg_temperature_air_2m_f": 53.0,
         "tot_precipitation_in": 0.20},
        {**ALFA, "date_valid_std": D(2025, 10, 2), "avg_temperature_air_2m_f": 99.0},
        {**ALFA, "date_valid_std": D(2025, 10, 4), "avg_temperature_air_2m_f": 47.0},
        {**ALFA, "date_valid_std": D(2026, 1, 1), "avg_temperature_air_2m_f": 30.0}])
    fhd = table(spark, "forecast_history_day", [
        {**ALFA, "date_valid_std": D(2025, 10, 2), "time_init_utc": T(2025, 9, 30),
         "avg_temperature_air_2m_f": 40.0},
        {**ALFA, "date_valid_std": D(2025, 10, 2), "time_init_utc": T(2025, 10, 1),
         "avg_temperature_air_2m_f": 51.0},
        {**ALFA, "date_valid_std": D(2025, 10, 2), "time_init_utc": T(2025, 10, 1, 12),
         "avg_temperature_air_2m_f": 52.5},
        {**ALFA, "date_valid_std": D(2025, 10, 4), "time_init_utc": T(2025, 10, 2),
         "avg_temperature_air_2m_f": 48.0},
        {**ALFA, "date_valid_std": D(2026, 1, 2), "time_init_utc": T(2025, 12, 31),
         "avg_temperature_air_2m_f": 31.0},
        {**ALFA, "date_valid_std": D(2026, 1, 3), "time_init_utc": T(2026, 1, 1),
         "avg_temperature_air_2m_f": 29.0}])
    hh = table(spark, "history_hour", [
        {**ALFA, "time_valid_utc": t, "time_valid_lcl": t, "temperature_air_2m_f": v}
        for t, v in [(T(2025, 10, 1, 22), 45.0), (T(2025, 10, 1, 23), 44.0), (T(2025, 10, 2, 0), 43.0),
                     (T(2025, 10, 2, 12), 55.0), (T(2025, 10, 3, 11), 50.0)]])
    fhh = table(spark, "forecast_history_hour", [
        {**ALFA, "time_valid_utc": T(2025, 10, 2, 12), "time_valid_lcl": T(2025, 10, 2, 12),
         "time_init_utc": T(2025, 10, 1), "temperature_air_2m_f": 52.0},
        {**ALFA, "time_valid_utc": T(2025, 10, 2, 12), "time_valid_lcl": T(2025, 10, 2, 12),
         "time_init_utc": T(2025, 10, 2, 6), "temperature_air_2m_f": 54.0}])
    empty_fd = table(spark, "forecast_day", [])
    empty_fh = table(spark, "forecast_hour", [])
    tables = {"postal_codes": pc, "history_day": hd, "forecast_history_day": fhd, "history_hour": hh,
              "forecast_history_hour": fhh, "forecast_day": empty_fd, "forecast_hour": empty_fh}
    return staging.build_staging(tables)


def test_locations(feed):
    rows = sorted(tuple(r) for r in feed["postal_codes_staging"].collect())
    assert rows == [("10000", "Alfa", "PL"), ("10000", "Gama", "EG")]


def test_daily_fact_changes(feed):
    fact = facts.daily_fact_rows(feed["forecast_history_day_staging"], feed["history_day_staging"])
    got = {(r["data_type"], r["date_id"]): (r["temperature_air_f"], r["day_temperature_change"])
           for r in fact.collect()}
    dec = Decimal
    assert got == {
        ("measurement", "20251001"): (dec("50.0"), None),
        ("measurement", "20251002"): (dec("53.0"), dec("3.0")),
        ("measurement", "20251004"): (dec("47.0"), dec("-6.0")),
        ("forecast", "20251002"): (dec("51.0"), None),
        ("forecast", "20251004"): (dec("48.0"), dec("-3.0")),
        ("forecast", "20260102"): (dec("31.0"), dec("-17.0")),
    }


def test_dim_date_and_bias(feed):
    dates = dimensions.dim_date(feed["history_day_staging"], feed["forecast_history_day_staging"])
    assert sorted(r["date_id"] for r in dates.collect()) == ["20251001", "20251002", "20251004", "20260102"]
    fact = facts.daily_fact_rows(feed["forecast_history_day_staging"], feed["history_day_staging"])
    pairs = accuracy.temperature_pairs(fact)
    bias = accuracy.forecast_bias(pairs).collect()[0]
    assert bias["pair_count"] == 2
    assert bias["bias"] == pytest.approx(-0.5)
    assert bias["mean_abs_error"] == pytest.approx(1.5)
    wet = {r["is_wet"]: r["mean_error"] for r in accuracy.error_by_precipitation(pairs).collect()}
    assert wet == {True: pytest.approx(-2.0), False: pytest.approx(1.0)}


def test_hourly_fact_and_time_dimension(feed):
    times = dimensions.dim_time(feed["history_hour_staging"], feed["forecast_history_hour_staging"])
    assert sorted((r["time_id"], r["am_pm"]) for r in times.collect()) == [
        ("000000", "am"), ("110000", "am"), ("120000", "pm"), ("220000", "pm"), ("230000", "pm")]
    dates = dimensions.dim_date(feed["history_day_staging"], feed["forecast_history_day_staging"])
    fact = facts.hourly_fact_rows(feed["history_hour_staging"], feed["forecast_history_hour_staging"], dates)
    got = {(r["data_type"], r["date_id"], r["time_id"]): (r["temperature_air_f"], r["hour_temperature_change"])
           for r in fact.collect()}
    dec = Decimal
    assert got == {
        ("measurement", "20251001", "220000"): (dec("45.0"), None),
        ("measurement", "20251001", "230000"): (dec("44.0"), dec("-1.0")),
        ("measurement", "20251002", "000000"): (dec("43.0"), None),
        ("measurement", "20251002", "120000"): (dec("55.0"), dec("12.0")),
        ("forecast", "20251002", "120000"): (dec("54.0"), None),
    }


def test_time_keys_ignore_session_time_zone(spark):
    from nimbuspark.functions.keys import time_key, time_of_day, whole_hours_between
    df = spark.createDataFrame([(T(2025, 3, 30, 2, 30, 15, 500000), T(2025, 3, 29, 23, 59))],
                               "t timestamp_ntz, s timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
        r = df.select(time_key("t"), time_of_day("t"), whole_hours_between("s", "t")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(r) == ("023015", "02:30:15", 2)


def test_surrogate_key_separates_nulls_and_text(spark):
    from nimbuspark.functions.keys import surrogate_key
    df = spark.createDataFrame([("a|b", None), ("a", "b|"), ("N", None), (None, "N"), (None, None)],
                               "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("ns", "x", "y")).collect()]
    assert len(set(keys)) == 5 and all(keys)
    # Negative lead times round down, not towards zero.
    from nimbuspark.functions.keys import whole_hours_between
    neg = spark.createDataFrame([(T(2025, 1, 1, 10, 30), T(2025, 1, 1, 10))], "s timestamp_ntz, t timestamp_ntz")
    assert neg.select(whole_hours_between("s", "t")).collect()[0][0] == -1



def test_two_spellings_make_two_series_rows(spark):
    loc = table(spark, "postal_codes", [ALFA])
    hd = table(spark, "history_day", [
        {**ALFA, "date_valid_std": D(2025, 10, 1), "avg_temperature_air_2m_f": 50.0},
        {**ALFA, "city_name": "ALFA", "date_valid_std": D(2025, 10, 1), "avg_temperature_air_2m_f": 52.0},
        {**ALFA, "date_valid_std": D(2025, 10, 2), "avg_temperature_air_2m_f": 51.0}])
    plans = staging.build_staging({"postal_codes": loc, "history_day": hd,
                                   "forecast_history_day": table(spark, "forecast_history_day", [])})
    fact = facts.daily_fact_rows(plans["forecast_history_day_staging"], plans["history_day_staging"])
    got = sorted((r["date_id"], r["city_name"], r["day_temperature_change"]) for r in fact.collect())
    # Ordered by date, then city name: 'ALFA' sorts before 'Alfa' in binary order.
    assert got == [("20251001", "ALFA", None), ("20251001", "Alfa", Decimal("-2.0")),
                   ("20251002", "Alfa", Decimal("1.0"))]


def test_null_valid_date_gives_one_empty_date_member(spark):
    loc = table(spark, "postal_codes", [ALFA])
    hd = table(spark, "history_day", [
        {**ALFA, "date_valid_std": None}, {**ALFA, "date_valid_std": D(2025, 10, 1)}])
    fhd = table(spark, "forecast_history_day", [
        {**ALFA, "date_valid_std": None, "time_init_utc": T(2025, 10, 1)}])
    plans = staging.build_staging({"postal_codes": loc, "history_day": hd, "forecast_history_day": fhd})
    # The measurement with no date is outside the period; the forecast is kept.
    dates = dimensions.dim_date(plans["history_day_staging"], plans["forecast_history_day_staging"])
    rows = sorted((tuple(r) for r in dates.collect()), key=str)
    assert (None,) * 7 in rows and len(rows) == 2
    fact = facts.daily_fact_rows(plans["forecast_history_day_staging"], plans["history_day_staging"])
    assert fact.count() == 1


def test_missing_issue_time_ranks_last(spark):
    loc = table(spark, "postal_codes", [ALFA])
    fd = table(spark, "forecast_day", [
        {**ALFA, "date_valid_std": D(2026, 1, 20), "time_init_utc": None, "avg_temperature_air_2m_f": 1.0},
        {**ALFA, "date_valid_std": D(2026, 1, 20), "time_init_utc": T(2026, 1, 12), "avg_temperature_air_2m_f": 2.0},
        {**ALFA, "date_valid_std": D(2026, 1, 21), "time_init_utc": None, "avg_temperature_air_2m_f": 3.0}])
    plans = staging.build_staging({"postal_codes": loc, "forecast_day": fd})
    got = sorted((r["date_valid_std"], r["avg_temperature_air_2m_f"], r["rn"])
                 for r in plans["forecast_day_staging"].collect())
    assert got == [(D(2026, 1, 20), Decimal("2.0"), 1), (D(2026, 1, 21), Decimal("3.0"), 1)]


def test_time_dimension_drops_fractions_of_seconds(spark):
    loc = table(spark, "postal_codes", [ALFA])
    hh = table(spark, "history_hour", [
        {**ALFA, "time_valid_utc": T(2025, 10, 1, 9, 5, 7, 999000)},
        {**ALFA, "time_valid_utc": T(2025, 10, 2, 9, 5, 7)}])
    plans = staging.build_staging({"postal_codes": loc, "history_hour": hh,
                                   "forecast_history_hour": table(spark, "forecast_history_hour", [])})
    times = dimensions.dim_time(plans["history_hour_staging"], plans["forecast_history_hour_staging"])
    assert [tuple(r) for r in times.collect()] == [("090507", "09:05:07", 9, 5, 7, "am")]
