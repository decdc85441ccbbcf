import pytest

from nimbuspark.plans import staging
from nimbuspark.plans.loads import staged_table, staging_row_counts
from nimbuspark.sources.feed import Feed
from tests.conftest import data_dir
from tests.sql_check import check_against_sql, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", staging.STAGING_TABLES)
def test_staging_matches_sql(spark, folder, name):
    feed_dir = data_dir(folder)
    df = staging.build_staging(Feed(spark, feed_dir))[name]
    check_against_sql(df, feed_dir, staging.STAGING_SQL[name])


def test_latest_daily_issue_matches_sql(spark):
    feed_dir = data_dir("odd")
    settings = staging.LoadSettings(daily_forecast_issue="latest")
    df = staging.build_staging(Feed(spark, feed_dir), settings)["forecast_history_day_staging"]
    check_against_sql(df, feed_dir, staging.FORECAST_HISTORY_DAY_LATEST_ISSUE_SQL)


def test_staging_keeps_feed_columns(spark):
    feed = Feed(spark, data_dir("sf0.001"))
    plans = staging.build_staging(feed)
    for name in staging.STAGING_TABLES[1:]:
        source = name.replace("_staging", "")
        assert plans[name].columns == feed[source].columns + ["rn"]
        assert dict(plans[name].dtypes)["rn"] == "int"


def test_stored_staging_table_reads_back(spark, target):
    df = staged_table(spark, data_dir("sf0.001"), "history_day_staging", target)
    assert df.count() > 0


def test_staging_row_counts(spark):
    feed_dir = data_dir("sf0.01")
    counts = dict(staging_row_counts(spark, feed_dir).collect())
    for name, sql in staging.STAGING_SQL.items():
        assert counts[name] == len(sql_rows(feed_dir, sql))
