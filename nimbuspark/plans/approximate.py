"""Approximate aggregates for questions over the largest tables, where an
exact answer would need every value of a group in one place.

Spark's sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for percentiles) are built per partition and merged, so a group
holding a large share of the rows is still reduced before the shuffle.
Exact counts are reported beside each estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the percentile summaries: rank error at most 1/accuracy of a group.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_locations_by_country(forecast_history_hour: DataFrame) -> DataFrame:
    """Per country: an estimate of its distinct postal codes and its exact
    row count."""
    rows = forecast_history_hour.where(F.col("postal_code").isNotNull() & F.col("country").isNotNull())
    return rows.groupBy("country").agg(
        F.approx_count_distinct("postal_code", DISTINCT_RSD).alias("approx_locations"),
        F.count(F.lit(1)).alias("row_count"))


def approx_error_quantiles(pairs: DataFrame) -> DataFrame:
    """Per lead time in days: exact pair count and approximate 10th, 50th and
    90th percentiles of the forecast error."""
    q = F.percentile_approx("error", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    per_lead = pairs.groupBy(F.col("lead_days").cast("int").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("pair_count"), q.alias("q"))
    return per_lead.select("lead_days", "pair_count", F.col("q")[0].alias("p10"),
                           F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_hourly_temperature_median(history_hour: DataFrame) -> DataFrame:
    """Per country and UTC hour of day: exact reading count and approximate
    median temperature (repeated rows included)."""
    t = F.col("temperature_air_2m_f")
    rows = history_hour.where(F.col("country").isNotNull() & F.col("time_valid_utc").isNotNull()
                              & t.isNotNull())
    return rows.groupBy("country", F.hour("time_valid_utc").alias("hour")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.percentile_approx(t.cast("double"), 0.5, PERCENTILE_ACCURACY).alias("median_temperature_f"))


