"""Every job runs on a feed whose tables have their columns but no rows."""

import os

import pytest

from nimbuspark import jobs
from nimbuspark.schemas import FEED_TABLES, LOCATION_SNAPSHOT
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def empty_feed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-feed")
    for name in FEED_TABLES + [LOCATION_SNAPSHOT]:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).limit(0).write.parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


def test_full_load_of_empty_feed(spark, empty_feed, tmp_path):
    counts = dict(jobs.warehouse_full_load(spark, empty_feed, str(tmp_path / "wh")).collect())
    assert counts.pop("dim_data_type") == 2 and counts.pop("dim_granularity") == 2
    assert set(counts.values()) == {0} and len(counts) == 12


def test_bias_of_empty_feed(spark, empty_feed):
    row = jobs.forecast_bias(spark, empty_feed).collect()[0]
    assert (row["pair_count"], row["bias"], row["mean_abs_error"]) == (0, None, None)


@pytest.mark.parametrize("name", [
    "productivity_index", "forecast_error_by_lead_days", "location_forecast_skill", "top_k_wettest_locations",
    "source_row_validation", "measurement_coverage_gaps", "city_name_variants", "source_duplicate_profile", "location_scd1_merge",
    "approx_forecast_error_quantiles",
])
def test_jobs_on_empty_feed(spark, empty_feed, name):
    df = getattr(jobs, name)(spark, empty_feed)
    rows = df.collect()
    if name == "source_duplicate_profile":
        assert all(r["row_count"] == 0 and r["key_groups"] == 0 for r in rows)
    else:
        assert rows == []
