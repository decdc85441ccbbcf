"""Build publishing, star-schema key integrity, reruns, dimension
maintenance, ranking, and the shape of the physical plans."""

import contextlib
import io
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from nimbuspark import jobs
from nimbuspark.operators.ranking import global_rank
from nimbuspark.plans import scd, staging
from nimbuspark.plans.loads import warehouse_full_load
from nimbuspark.sources.feed import Feed
from nimbuspark.sources.store import TableStore
from tests.conftest import data_dir


def test_unpublished_build_stays_invisible(spark, target):
    store = TableStore(spark, target)
    first = store.begin_build()
    first.write("t", spark.range(3))
    first.publish()
    stopped = store.begin_build()
    stopped.write("t", spark.range(10))
    # The second build never publishes, as when a load stops part way.
    assert store.read("t").count() == 3
    third = store.begin_build()
    third.write("t", spark.range(5))
    third.publish()
    assert store.read("t").count() == 5
    old = store.superseded().collect()
    assert [(r["table_name"], r["build_id"]) for r in old] == [("t", first.build_id)]
    assert old[0]["path"].endswith(f"/data/t/{first.build_id}")


def test_full_load_keys_resolve_and_rerun_is_identical(spark, target):
    feed = data_dir("odd")
    first = dict(warehouse_full_load(spark, feed, target).collect())
    store = TableStore(spark, target)
    day, hour = store.read("fact_weather_day"), store.read("fact_weather_hour")
    dims = {n: store.read(n) for n in ["dim_location", "dim_date", "dim_time", "dim_data_type",
                                       "dim_granularity"]}
    for fact in (day, hour):
        for dim, key in [("dim_location", "location_id"), ("dim_date", "date_id"),
                         ("dim_data_type", "data_type_id"), ("dim_granularity", "granularity_id")]:
            assert dims[dim].groupBy(key).count().where("count > 1").count() == 0
            assert fact.join(dims[dim], key, "left_anti").count() == 0
    assert hour.join(dims["dim_time"], "time_id", "left_anti").count() == 0
    assert day.select("fact_weather_day_id").distinct().count() == day.count()
    assert hour.select("fact_weather_hour_id").distinct().count() == hour.count()
    before = day.orderBy("fact_weather_day_id").collect()
    second = dict(warehouse_full_load(spark, feed, target).collect())
    assert first == second
    assert TableStore(spark, target).read("fact_weather_day").orderBy("fact_weather_day_id").collect() == before


def test_type1_merge_is_idempotent(spark):
    feed = Feed(spark, data_dir("odd"))
    current = scd.location_dimension(scd.location_snapshot(feed["postal_codes"]))
    incoming = scd.location_snapshot(feed["postal_codes_refresh"])
    merged = scd.scd1_merge(current, incoming)
    actions = {r["action"] for r in merged.collect()}
    assert {"updated", "inserted", "unchanged"} >= actions and "updated" in actions
    kept = merged.join(current.select("postal_code", "country", F.col("location_id").alias("old")),
                       ["postal_code", "country"])
    assert kept.where(F.col("location_id") != F.col("old")).count() == 0
    again = scd.scd1_merge(merged.drop("action"), incoming)
    assert {r["action"] for r in again.collect()} == {"unchanged"}
    assert sorted(map(tuple, again.drop("action").collect()), key=str) == \
        sorted(map(tuple, merged.drop("action").collect()), key=str)


def test_type0_append_adds_nothing_twice(spark):
    current = spark.createDataFrame([(1,), (None,)], "date int")
    incoming = spark.createDataFrame([(1,), (2,), (None,)], "date int")
    once = scd.scd0_append(current, incoming)
    assert sorted((r["date"] or 0, r["is_new"]) for r in once.collect()) == [(0, False), (1, False), (2, True)]
    twice = scd.scd0_append(once.drop("is_new"), incoming)
    assert twice.where("is_new").count() == 0


def test_global_rank_matches_a_single_partition_window(spark):
    random.seed(3)
    rows = [(random.randint(0, 50), f"k{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = {r["k"]: r["rank"] for r in global_rank(df, order).collect()}
    want = {r["k"]: r["r"] for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("r")).collect()}
    assert got == want


def _plan(df, mode="formatted"):
    """The text ``explain`` prints for ``df``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_staging_plan_is_native_and_pushed_down(spark):
    plans = staging.build_staging(Feed(spark, data_dir("sf0.01")))
    text = _plan(plans["forecast_history_hour_staging"])
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "WindowGroupLimit" in text
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "GreaterThanOrEqual(time_init_utc" in line]
    assert pushed and all("IsNotNull(time_init_utc)" in line and "Not(In(country" in line for line in pushed)


def test_fact_lookups_do_not_shuffle_the_fact(spark, target):
    df = jobs.fact_weather_hour(spark, data_dir("sf0.001"), target)
    text = _plan(df)
    assert "SortMergeJoin" not in text


def test_lookup_beyond_row_limit_stays_a_shuffle_join(spark):
    from nimbuspark.operators.lookups import restrict_to_locations, sized_broadcast
    # Locations and readings made up for the test.
    readings = spark.createDataFrame(
        [("1", "PL", 1), ("1", "EG", 2), ("2", "PL", 3), (None, "PL", 4)], "postal_code string, country string, v int")
    locations = spark.createDataFrame([("1", "PL"), ("2", "PL"), ("3", "PL")], "postal_code string, country string")
    small = restrict_to_locations(readings, sized_broadcast(locations, row_limit=10))
    large = restrict_to_locations(readings, sized_broadcast(locations, row_limit=2))
    def hinted(df):
        return "strategy=broadcast" in _plan(df, "extended")
    assert hinted(small) and not hinted(large)
    assert sorted(r["v"] for r in small.collect()) == sorted(r["v"] for r in large.collect()) == [1, 3]


def test_validated_clean_rows_are_the_feed_rows_unchanged(spark, target):
    feed_dir = data_dir("odd")
    jobs.source_row_validation(spark, feed_dir, target)
    stored = TableStore(spark, target).read("history_day_checked")
    source = Feed(spark, feed_dir)["history_day"]
    clean = stored.where(F.col("reason") == "clean").drop("reason", "table_name")
    assert clean.columns == source.columns
    # Every clean row is a feed row, and no feed row is lost or added overall.
    assert clean.exceptAll(source).count() == 0
    assert stored.drop("reason", "table_name").exceptAll(source).count() == 0
    assert stored.count() == source.count()


def test_staging_does_not_depend_on_input_order(spark):
    feed = Feed(spark, data_dir("odd"))
    shuffled = {name: feed[name].repartition(7, F.rand(seed=11)) for name in
                ["postal_codes", "history_day", "forecast_history_hour"]}
    for name in ["history_day_staging", "forecast_history_hour_staging"]:
        a = staging.build_staging(feed)[name]
        b = staging.build_staging(shuffled)[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_rows_are_staged_rows_less_documented_drops(spark, target):
    feed_dir = data_dir("odd")
    warehouse_full_load(spark, feed_dir, target)
    store = TableStore(spark, target)
    hd, fhd = store.read("history_day_staging"), store.read("forecast_history_day_staging")
    hh, fhh = store.read("history_hour_staging"), store.read("forecast_history_hour_staging")
    dates = store.read("dim_date").where(F.col("date").isNotNull()).select("date")
    expected_day = (hd.where(F.col("date_valid_std").isNotNull()).count()
                    + fhd.where(F.col("date_valid_std").isNotNull()).count())
    assert store.read("fact_weather_day").count() == expected_day

    def kept(df):
        return (df.where(F.col("time_valid_utc").isNotNull())
                .join(dates, F.col("time_valid_utc").cast("date") == F.col("date"), "left_semi").count())
    assert store.read("fact_weather_hour").count() == kept(hh) + kept(fhh)
