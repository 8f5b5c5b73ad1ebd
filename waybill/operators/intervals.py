"""Exact overlap counts and point-in-interval joins on time intervals, without a range join.

Intervals are half-open: [start, end). Joining a vehicle's intervals to each other, or to its
events, is quadratic for a busy vehicle. Instead, all endpoints are indexed in time order, which
maps each interval to an index range. As in a segment tree, a range decomposes into a few aligned
blocks whose sizes are powers of two, and an index belongs to one block of each size. A range
contains an index exactly when they share a block, so grouping by block replaces the pairwise join.
Row counts grow logarithmically with overlap depth, and not at all if no intervals overlap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.operators.ordered import max_preceding, sum_preceding
from waybill.operators.relational import lookup, union_all
from waybill.session import checkpoint

# Tie-break order for equal timestamps: ends, then starts, then events.
_END, _START, _EVENT = 0, 1, 2


def _explode_endpoints(
    intervals: DataFrame, keys: Sequence[str], identity: str, start: str, end: str
) -> DataFrame:
    endpoints_expr = f"stack(2, {start}, {_START}, {end}, {_END}) AS (_time, _kind)"
    return intervals.filter(f"{end} > {start}").selectExpr(
        *keys, f"{identity} AS _id", endpoints_expr
    )


def _number_endpoints(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_number``, the count of endpoints preceding each row. The count does not reset between keys."""
    is_endpoint = F.expr(f"int(_kind != {_EVENT})")
    return sum_preceding(
        timeline, [], [*keys, "_time", "_kind", "_id"], "_number", is_endpoint
    )


def _to_index_ranges(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each interval's numbered endpoints to the index range ``(_opens, _closes]``."""
    return (
        numbered.filter(f"_kind != {_EVENT}")
        .groupBy(*keys, "_id")
        .agg(F.min("_number").alias("_opens"), F.max("_number").alias("_closes"))
        .withColumn("_top_level", F.expr("length(bin(_closes - _opens)) - 1"))
    )


def _split_ranges_into_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range into aligned blocks. Each level emits the edge blocks that no larger block covers."""
    return (
        ranges.selectExpr("*", "explode(sequence(0, _top_level)) AS _level")
        .selectExpr(
            "*",
            "shiftright(_opens, _level) + 1 AS _first",
            "shiftright(_closes + 1, _level) AS _stop",
        )
        .filter("_first < _stop")
        .selectExpr(
            "*",
            "explode(array(if(_first & 1 = 1, _first, NULL), if(_stop & 1 = 1, _stop - 1, NULL))) AS _block",
        )
        .filter("_block IS NOT NULL")
    )


def _get_enclosing_blocks(
    indices: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the blocks containing each ``_number``, up to the highest level its key's ranges can use."""
    depths = ranges.groupBy(*keys).agg(F.max("_top_level").alias("_depth"))
    return (
        lookup(indices, depths, keys, "inner")
        .selectExpr("*", "explode(sequence(0, _depth)) AS _level")
        .selectExpr("*", "shiftright(_number, _level) AS _block")
    )


def count_overlaps(
    intervals: DataFrame, keys: Sequence[str], identity: str, start: str, end: str
) -> DataFrame:
    """Count the overlaps of each interval that overlaps others with the same key.

    ``overlaps`` is the count and ``first_other`` is the lowest id among the other intervals.
    Of two overlapping intervals, exactly one starts inside the other, in exactly one of its blocks.
    """
    numbered = _number_endpoints(
        _explode_endpoints(intervals, keys, identity, start, end), keys
    )
    ranges = checkpoint(_to_index_ranges(numbered, keys))
    block_columns = [*keys, "_id", "_level", "_block"]
    enclosing_ranges = ranges.filter("_top_level > 0")
    starts = ranges.selectExpr(*keys, "_id", "_opens AS _number")
    blocks = union_all(
        [
            _split_ranges_into_blocks(enclosing_ranges).selectExpr(
                *block_columns, "true AS _covers"
            ),
            _get_enclosing_blocks(starts, enclosing_ranges, keys).selectExpr(
                *block_columns, "false AS _covers"
            ),
        ]
    )
    other_side_stats = (
        blocks.groupBy("_level", "_block", "_covers")
        .agg(F.count("*").alias("_others"), F.min("_id").alias("_least"))
        .withColumn("_covers", ~F.col("_covers"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it might broadcast the blocks.
    return (
        lookup(
            blocks,
            other_side_stats.hint("merge"),
            ["_level", "_block", "_covers"],
            "inner",
        )
        .groupBy(*keys, F.col("_id").alias(identity))
        .agg(F.sum("_others").alias("overlaps"), F.min("_least").alias("first_other"))
    )


def join_enclosing_interval(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    event_id: str,
    time: str,
    identity: str,
    start: str,
    end: str,
) -> DataFrame:
    """Add the ``identity`` of each event's enclosing interval with the same key. Drop unmatched events.

    If several intervals match, pick the latest start, then the greatest identity. All events between
    two adjacent endpoints match the same interval, so the match is computed once for all of them.
    """
    timed_events = events.selectExpr(
        "*", f"{time} AS _time", f"{_EVENT} AS _kind", f"{event_id} AS _id"
    )
    timeline = union_all(
        [timed_events, _explode_endpoints(intervals, keys, identity, start, end)]
    )
    numbered = checkpoint(_number_endpoints(timeline, keys))
    numbered_events = numbered.filter(f"_kind = {_EVENT}")
    ranges = _to_index_ranges(numbered, keys)
    latest_aggs = [
        F.max_by("_id", "_opens").alias("_id"),
        F.max("_opens").alias("_opens"),
    ]
    per_block = (
        _split_ranges_into_blocks(ranges).groupBy("_level", "_block").agg(*latest_aggs)
    )
    blocks = _get_enclosing_blocks(
        numbered_events.select(*keys, "_number").distinct(), ranges, keys
    )
    per_index = (
        lookup(blocks, per_block, ["_level", "_block"], "inner")
        .groupBy("_number")
        .agg(*latest_aggs)
    )
    matches = per_index.select("_number", F.col("_id").alias(identity))
    return lookup(numbered_events, matches, "_number", "inner").select(
        *events.columns, identity
    )


def with_uncovered_start(
    intervals: DataFrame, keys: Sequence[str], identity: str, start: str, end: str
) -> DataFrame:
    """Add ``uncovered_from``, the start of the part of each interval that no earlier interval covers.

    For a fully covered interval it is at or after the end. The trimmed intervals are disjoint and
    cover the same time as the originals.
    """
    with_prior_end = max_preceding(
        intervals, keys, [start, identity], "uncovered_from", end
    )
    return with_prior_end.withColumn(
        "uncovered_from", F.greatest("uncovered_from", start)
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_minutes: int,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_minutes`` apart, including zero-length ones.

    Intervals that start in the same gap-sized time slot always merge, so they are pre-aggregated. The
    window then sees at most one row per slot, however often a faulty device reports. ``measures``
    must be aggregates that can be reapplied to their own output, such as sum and max.
    """
    aggregates = [F.min(start).alias(start), F.max(end).alias(end)]
    aggregates += [measure.alias(name) for name, measure in (measures or {}).items()]
    slot_window = Window.partitionBy(*keys).orderBy("_slot")
    max_prior_end = F.max(end).over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, clock.slot(start, gap_minutes * 60).alias("_slot"))
        .agg(*aggregates)
        .withColumn(
            "_breaks",
            F.col(start) > max_prior_end + clock.minutes_interval(gap_minutes),
        )
        .withColumn("_span", F.count_if("_breaks").over(slot_window))
        .groupBy(*keys, "_span")
        .agg(*aggregates)
        .drop("_span")
    )
