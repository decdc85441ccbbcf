"""Warehouses that grow: loading month by month, merging dated location lists,
and accounting for dropped rows.  Small tables here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nimbuspark import jobs
from nimbuspark.plans import incremental, indices, loads, scd
from nimbuspark.plans.reports import STAR_TABLES, stored_star
from nimbuspark.plans.staging import LoadSettings
from nimbuspark.sources.feed import Feed
from nimbuspark.sources.store import TableStore
from tests.conftest import data_dir
from tests.sql_check import assert_same, rows_of, sql_rows

D = dt.date


def test_monthly_loads_equal_one_load_of_the_same_period(spark, tmp_path):
    feed_dir = data_dir("sf0.001")
    feed, store = Feed(spark, feed_dir), TableStore(spark, str(tmp_path / "monthly"))
    added = {name: 0 for name in STAR_TABLES}
    for i, month in enumerate(incremental.MONTHS):
        changes = incremental.extend_warehouse(spark, feed, store, month).collect()
        loads.star_schema_load(spark, feed_dir, str(tmp_path / f"whole{i}"), LoadSettings((D(2025, 10, 1), month[1])))
        grown, whole = stored_star(store), stored_star(TableStore(spark, str(tmp_path / f"whole{i}")))
        for row in changes:
            name = row["table_name"]
            assert_same(rows_of(grown[name]), rows_of(whole[name].select(grown[name].columns)))
            added[name] += row["added_count"]
            assert row["row_count"] == added[name] == grown[name].count()
    again = incremental.extend_warehouse(spark, feed, store, incremental.MONTHS[1]).collect()
    assert [(r["added_count"], r["updated_count"]) for r in again] == [(0, 0)] * len(STAR_TABLES)
    assert_same(rows_of(store.read("fact_weather_hour")), rows_of(grown["fact_weather_hour"]))


def test_change_counts_see_values_not_keys(spark):
    schema = "location_id string, country string, postal_code string, city_name string"
    before = spark.createDataFrame([("a", "PL", "1", "Alfa"), ("b", "EG", "2", None), ("c", "SE", "3", None)], schema)
    after = spark.createDataFrame([("x", "PL", "1", "Alfa"), ("b", "EG", "2", "Beta"), ("c", "SE", "3", None), ("d", "FI", "4", None)], schema)
    assert tuple(incremental.change_counts("dim_location", before, after).first()) == ("dim_location", 4, 1, 1)
    assert tuple(incremental.change_counts("dim_location", None, after).first()) == ("dim_location", 4, 4, 0)


def listed(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date date, postal_code string, city_name string, country string")


def test_location_lists_merge_in_date_order(spark, tmp_path):
    one, two, three, four = (D(2025, 1, day) for day in (1, 2, 3, 4))
    lists = listed(spark, [
        (three, "1", "Alfa", "PL"), (two, "1", None, "PL"), (one, "1", "Alfa", "PL"), (one, "1", "Omega", "PL"),
        (one, "2", "Beta", "PL"), (three, "2", "Beta", "PL"), (four, "2", "BETA", "PL"), (two, "1", "Gama", "EG"),
        (None, "9", "Lost", "PL"), (one, None, "Lost", "PL"), (one, "9", "Lost", None)])
    store = TableStore(spark, str(tmp_path))
    want = [("1", "EG", "Gama", two, two, 0, None), ("1", "PL", "Alfa", one, three, 2, three),
            ("2", "PL", "BETA", one, four, 1, four)]

    def rows(df):
        return sorted(tuple(r)[1:] for r in df.collect())

    first = scd.apply_location_lists(store, lists)
    assert rows(first) == want
    keys = {r["location_id"] for r in first.collect()}
    assert len(keys) == 3 and None not in keys
    # The same lists again, or only the latest, change nothing.
    again = scd.apply_location_lists(store, lists)
    assert rows(again) == want and {r["location_id"] for r in again.collect()} == keys
    assert rows(scd.apply_location_lists(store, lists.where(F.col("snapshot_date") == four))) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_location_lists_match_reference_sql(spark, folder):
    got = jobs.location_snapshots_merge(spark, data_dir(folder))
    assert_same(rows_of(got.drop("location_id")), sql_rows(data_dir(folder), scd.LOCATION_SNAPSHOTS_MERGE_SQL))


def test_reconciled_rows_add_up(spark, target):
    feed_dir = data_dir("odd")
    fates = jobs.load_reconciliation(spark, feed_dir, target)
    store, feed = TableStore(spark, target), Feed(spark, feed_dir)
    for name, n in fates.groupBy("table_name").agg(F.sum("row_count")).collect():
        assert n == feed[name].count()
    staged = fates.where(F.col("fate").isin("staged_only", "loaded")).groupBy("table_name").agg(F.sum("row_count"))
    for name, n in staged.collect():
        assert n == store.read(f"{name}_staging").count()
    loaded = fates.where("fate = 'loaded'").agg(F.sum("row_count")).first()[0]
    assert loaded == store.read("fact_weather_day").count() + store.read("fact_weather_hour").count()


def test_countries_with_the_same_readings_rank_by_name(spark):
    readings = [(61.3, 47, 12.7), (58.9, 81, 3.1), (44.4, 63, 17.9), (70.2, 55, 9.4), (66.6, 38, 11.3)]
    rows = [("AB", *r) for r in reversed(readings)] + [("AA", *readings[i]) for i in (2, 0, 4, 1, 3)]
    rows += [("AC", *readings[i]) for i in (1, 3, 0, 2, 4)]
    fact = spark.createDataFrame([("measurement", D(2025, 10, 1), *r) for r in rows], "data_type string, date date, "
                                 "country string, temperature_air_f double, humidity_pct int, wind_speed_mph double").coalesce(1)
    assert [r["country"] for r in indices.country_index(fact, "productivity").orderBy("rank").collect()] == ["AA", "AB", "AC"]
    by_month = indices.country_index_by_month(fact, "productivity").orderBy("rank")
    assert [r["country"] for r in by_month.collect()] == ["AA", "AB", "AC"]
    assert {r["country"] for r in indices.top_countries(fact, "productivity", 2).collect()} == {"AA", "AB"}
