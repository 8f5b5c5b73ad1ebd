"""Approximate aggregations using fixed-size sketches, which each task builds before the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.operators import etl

CUSTOMER_SKETCH_SCHEMA = (
    "destination_city string, month date, deliveries bigint, customer_sketch binary"
)
_MERGE_GROUPS = 256


def estimate_lateness_percentiles(
    deliveries: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate p50, p90 and p99 lateness in minutes, per destination and month."""
    lateness = clock.minutes_between("scheduled_datetime", "delivered_datetime")
    return (
        etl.extract(deliveries, trips, routes)
        .filter("delivered_datetime IS NOT NULL")
        .groupBy(
            "destination_city", clock.month_start("scheduled_datetime").alias("month")
        )
        .agg(
            F.expr("count(*) AS deliveries"),
            F.percentile_approx(
                lateness, [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
            ).alias("p"),
        )
        .selectExpr(
            "*", "p[0] AS p50_minutes", "p[1] AS p90_minutes", "p[2] AS p99_minutes"
        )
        .drop("p")
    )


def build_customer_sketches(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of customer names per destination and month.

    With ``2 ** 14`` registers the standard error is 0.8%. Names are hashed first because the
    sketch would skip empty strings.
    """
    return (
        deliveries.filter("scheduled_datetime IS NOT NULL")
        .transform(etl.with_trip_and_route, trips, routes)
        .groupBy(
            "destination_city", clock.month_start("scheduled_datetime").alias("month")
        )
        .agg(
            F.expr("count(*) AS deliveries"),
            F.hll_sketch_agg(F.xxhash64("customer_name"), precision).alias(
                "customer_sketch"
            ),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by city, month and overall from ``build_customer_sketches`` output.

    A null city or month marks a total across that dimension.
    """
    return sketches.cube("destination_city", "month").agg(
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("hll_sketch_estimate(hll_union_agg(customer_sketch)) AS customers"),
    )


def find_frequent_customers(
    deliveries: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all customers with at least ``min_share`` of deliveries, and none with less than half of that.

    A frequent-items sketch with ``20 / min_share`` counters has an error below ``min_share / 4``, so
    the threshold is midway between the two bounds. Sketches are merged in two stages, so that no
    single task receives a sketch from every other task.
    """
    num_counters = math.ceil(20 / min_share)
    return (
        deliveries.groupBy(
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .agg(
            F.expr(f"approx_top_k_accumulate(customer_name, {num_counters}) AS sketch"),
            F.expr("count(*) AS packages"),
        )
        # Unlike a global aggregate, grouping by a constant yields no row when there is no sketch to merge.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(packages) AS total_deliveries"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (customer_name, estimated_deliveries)",
            "total_deliveries",
        )
        .filter(
            F.col("estimated_deliveries")
            >= F.col("total_deliveries") * (0.75 * min_share)
        )
    )
