"""Relational helpers that preserve parallelism on skewed data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_metrics(metrics: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(metrics)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def lookup(
    rows: DataFrame, values: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to per-key ``values`` so that adaptive query execution (AQE) can split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Grouping ``values`` by the key just before the join, or
    grouping by it afterwards, would therefore leave the hot key in a single task. Recomputing the key
    before and after the join (``greatest(k, k)`` is ``k``) hides that partitioning from the planner.
    This costs one shuffle of ``values``, unless it is small enough to broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    recomputed_keys = {key: F.expr(f"greatest({key}, {key})") for key in keys}
    return rows.join(values.withColumns(recomputed_keys), keys, how).withColumns(
        recomputed_keys
    )


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Pre-filter a large table to the keys present in a batch, before joining the two.

    An outer or anti join cannot broadcast the batch, however small, and so would shuffle the whole
    table. This semi join can broadcast it, and then filters the table without a shuffle.
    """
    return lookup(table, batch.select(*keys).distinct(), keys, "left_semi")


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``, with nulls first.

    Partial aggregation keeps only one row per key in each task before the shuffle.
    """
    columns = rows.columns
    values = F.struct(*(name for name in columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest")
    )
    return latest.selectExpr(
        *(name if name in keys else f"_latest.{name}" for name in columns)
    )


def use_all_cores(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )


def compute_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown through a projection inlines the projected expression into the filter, once per
    reference. Spark does not push a filter below the generator that produces its input.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))
