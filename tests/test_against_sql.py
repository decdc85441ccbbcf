"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same feed tables, on a regular folder and on one with NULLs,
repeated rows and repeated keys."""

import pytest

from nimbuspark import jobs
from nimbuspark.reference_sql import REFERENCE_SQL
from tests.conftest import data_dir
from tests.sql_check import check_against_sql

# Jobs that return one row per stored table with its row count.
COUNT_JOBS = {"staging_load", "star_schema_load", "warehouse_full_load"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    feed_dir = data_dir(folder)
    df = getattr(jobs, name)(spark, feed_dir)
    check_against_sql(df, feed_dir, REFERENCE_SQL[name])


def test_stored_climate_reports_match_reference_sql(spark, target):
    from nimbuspark.sources.store import TableStore
    feed_dir = data_dir("odd")
    counts = dict(jobs.daily_climate_reports(spark, feed_dir, target).collect())
    store = TableStore(spark, target)
    for name in counts:
        if name in REFERENCE_SQL:
            check_against_sql(store.read(name), feed_dir, REFERENCE_SQL[name])


def test_stored_accuracy_reports_match_reference_sql(spark, target):
    from nimbuspark.sources.store import TableStore
    feed_dir = data_dir("odd")
    counts = dict(jobs.forecast_accuracy_reports(spark, feed_dir, target).collect())
    store = TableStore(spark, target)
    sql_names = {"forecast_temperature_correction": "forecast_temperature_correction_fit"}
    checked = 0
    for name in counts:
        sql_name = sql_names.get(name, name)
        if sql_name in REFERENCE_SQL:
            check_against_sql(store.read(name), feed_dir, REFERENCE_SQL[sql_name])
            checked += 1
    assert checked == 8
