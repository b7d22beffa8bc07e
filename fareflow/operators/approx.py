"""Approximate aggregates: duration quantiles, distinct dropoff zones and frequent zone pairs.

The sketches are Spark's own mergeable aggregates: ``percentile_approx``
(Greenwald-Khanna) and ``approx_count_distinct`` (HyperLogLog++). Both build
a partial sketch per task and merge after the shuffle, so memory per group stays
bounded however many trips a vendor has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.timing import clock_day, clock_duration_seconds
from fareflow.operators.records import usable

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch. A 5% error then sits
# 2.5 deviations out, so about 99% of groups land within it, and the sketch is a
# quarter of the size needed for 1%. Small groups are counted almost exactly.
DISTINCT_RSD = 0.02


def approx_duration_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per vendor: exact trip count and approximate median and 95th percentile of clock duration."""
    duration = clock_duration_seconds(F.col("pickup"), F.col("dropoff"))
    q = F.percentile_approx("d", [0.5, 0.95], accuracy)
    return (
        records.where(usable()).select("vendor_id", duration.alias("d"))
        .groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select("vendor_id", "trips", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"))
    )


def approx_distinct_dropoff_zones(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per vendor and pickup day: exact trips and an estimate of distinct dropoff zones."""
    return (
        records.where(usable() & F.col("do_location").isNotNull())
        .select("vendor_id", clock_day(F.col("pickup")).alias("pickup_day"), "do_location")
        .groupBy("vendor_id", "pickup_day")
        .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("do_location", rsd).alias("_zones"))
        .select("vendor_id", "pickup_day", "trips", F.least("_zones", "trips").alias("zones"))
    )


def frequent_zone_pairs(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ordered pickup/dropoff zone pairs carrying at least ``min_share`` of all trips.

    The pair counts are exact, which is within any allowed error. The total adds up
    the same counts in a scalar subquery, so the feed is read and shuffled once.
    """
    pairs = records.where(F.col("pu_location").isNotNull() & F.col("do_location").isNotNull())
    counts = pairs.groupBy("pu_location", "do_location").agg(F.count(F.lit(1)).alias("trips"))
    total = counts.select(F.sum("trips")).scalar()
    return counts.where(F.col("trips") >= total * F.lit(min_share))
