"""Stream jobs end in the same tables as their batch definitions, whatever
the batch sizes, with late rows, and across a stop and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from nimbuspark.streaming import verification
from tests.conftest import data_dir
from tests.sql_check import rows_of, sql_rows, assert_same


def _split_feed(spark, src_dir, dst_dir, name, parts):
    """Copy feed table ``name`` into ``parts`` files in a folder, rows
    shuffled so that older readings arrive after newer ones."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    df.repartition(parts, F.rand(seed=7)).write.mode("overwrite").parquet(
        os.path.join(dst_dir, f"{name}.parquet"))
    for other in ("postal_codes",):
        path = os.path.join(dst_dir, f"{other}.parquet")
        if not os.path.exists(path):
            spark.read.parquet(os.path.join(src_dir, f"{other}.parquet")).write.parquet(path)


@pytest.mark.parametrize("first", ["forecast_history_hour", "history_hour"])
def test_verification_is_right_when_either_side_is_late(spark, tmp_path, first):
    src, staged, feed = data_dir("odd"), str(tmp_path / "staged"), tmp_path / "feed"
    tables = ["forecast_history_hour", "history_hour"]
    for name in tables:
        _split_feed(spark, src, staged, name, 3)
        (feed / f"{name}.parquet").mkdir(parents=True)
    kwargs = dict(target=str(tmp_path / "wh"), checkpoint=str(tmp_path / "ck"), max_files_per_trigger=1)

    def arrive(name, part):
        files = sorted(f for f in os.listdir(os.path.join(staged, f"{name}.parquet")) if f.endswith(".parquet"))
        for f in files[part]:
            os.link(os.path.join(staged, f"{name}.parquet", f), feed / f"{name}.parquet" / f)

    # One side comes whole and a part of the other; the rest comes after a stop.
    second = tables[1 - tables.index(first)]
    arrive(first, slice(None))
    arrive(second, slice(1))
    verification.stream_forecast_verification(spark, str(feed), **kwargs)
    arrive(second, slice(1, None))
    for _ in range(2):  # a run with nothing new changes nothing
        got = verification.stream_forecast_verification(spark, str(feed), **kwargs)
        assert_same(rows_of(got), sql_rows(src, verification.STREAM_FORECAST_VERIFICATION_SQL))
