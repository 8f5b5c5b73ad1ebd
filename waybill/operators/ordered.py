"""Skew-resistant running totals, row numbering and exact medians.

A window function processes each group in one task, which fails when one vehicle or route accounts
for a third of a table. Here the table is range-partitioned evenly by its sort order, regardless of
group boundaries. A window runs within each partition, and a group that spans several partitions
gets one carry-over value from the preceding ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.relational import lookup
from waybill.session import checkpoint

KEY_BUCKETS = 16384


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    value: Column | str,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Spark resamples range boundaries for each job, so checkpoint to keep them the same for both uses below.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = ["_range", *keys]
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a range's first group can start in an earlier range, so this has at most one row per range.
    carry_over = (
        partitioned.groupBy(*range_keys)
        .agg(aggregate(value).alias("_total"))
        .select(
            *range_keys, aggregate("_total").over(preceding_ranges).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    # Hash partitioning would give some tasks several ranges and others none.
    return (
        partitioned.repartitionById(
            max(partitioned.rdd.getNumPartitions(), 1), "_range"
        )
        .withColumn("_inside", aggregate(value).over(preceding_rows))
        .join(F.broadcast(carry_over), range_keys, "left")
        .select(
            *df.columns,
            combine(F.col("_inside"), F.col("_carried")).alias(output_column),
        )
    )


def sum_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    value: Column | str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, or 0 for the first row.

    ``order_by`` must be unique within a group, and the keys must not be null.
    """
    return _aggregate_preceding_rows(
        df,
        keys,
        order_by,
        output_column,
        value,
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def max_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    value: Column | str,
) -> DataFrame:
    """Add the maximum non-null ``value`` over the preceding rows in each group.

    The requirements of ``sum_preceding`` apply. If ``value`` is a struct that starts with the
    ``order_by`` columns, the result is the previous non-null value, as in a lag or an as-of join.
    """
    return _aggregate_preceding_rows(
        df, keys, order_by, output_column, value, F.max, F.greatest
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by``, starting at ``first``."""
    return sum_preceding(df, [], order_by, output_column, F.lit(1)).withColumn(
        output_column, F.col(output_column) + first
    )


def get_max_key(existing: DataFrame, key: str) -> int:
    """Return the maximum existing key, floored at 0, so that any greater key is unused and positive."""
    return max(existing.agg(F.max(key)).first()[0] or 0, 0)


def assign_surrogate_keys(
    df: DataFrame, natural_keys: Sequence[str], key: str, offset: int = 0
) -> DataFrame:
    """Assign each row a unique surrogate key greater than ``offset``, with one shuffle.

    Rows are hashed into buckets, and each bucket assigns keys with a stride of ``KEY_BUCKETS``. The
    keys have gaps, but depend only on ``natural_keys``, so they are deterministic across task retries.
    """
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*natural_keys), F.lit(KEY_BUCKETS))
    )
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_bucket").orderBy(*natural_keys))
        .cast("bigint")
        - 1
    )
    return bucketed.withColumn(
        key, row_index * KEY_BUCKETS + F.col("_bucket") + (offset + 1)
    ).drop("_bucket")


def compute_median_bounds(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's ``size`` and its exact ``lower_middle`` and ``upper_middle`` values.

    The two values are equal when the size is odd. Keys and values must not be null.
    """
    cumulative_counts = sum_preceding(
        df.groupBy(*keys, value).count(), keys, [value], "_below", "count"
    )
    group_sizes = cumulative_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    return (
        lookup(cumulative_counts, group_sizes, keys, "inner")
        .filter("2 * _below <= size AND size <= 2 * (_below + count)")
        .groupBy(*keys, "size")
        .agg(F.min(value).alias("lower_middle"), F.max(value).alias("upper_middle"))
    )
