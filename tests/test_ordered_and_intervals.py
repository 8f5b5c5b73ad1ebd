"""Compare the skew-resistant operators with brute-force results on data dominated by one hot key."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import time_at, make_df, rows
from waybill.operators import intervals, ordered

pytestmark = pytest.mark.usefixtures("many_partitions")

INTERVALS_SCHEMA = "key int, id bigint, opens timestamp_ntz, closes timestamp_ntz"


def skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.6 else rng.randrange(1, 25)


def random_intervals(seed: int, count: int = 250) -> list[tuple]:
    """Generate intervals with many shared endpoints, including some that are very long, empty or reversed."""
    rng = random.Random(seed)
    spans = []
    for interval_id in rng.sample(range(-1000, 1000), count):
        start = rng.randrange(300)
        spans.append(
            (
                skewed_key(rng),
                interval_id,
                time_at(start),
                time_at(start + rng.choice([-2, 0, 1, 2, 5, 9, 30, 200])),
            )
        )
    return spans


def test_running_aggregates_carry_across_partition_boundaries():
    rng = random.Random(1)
    records = [
        (skewed_key(rng), row_id, rng.choice([None, *range(9)]))
        for row_id in range(400)
    ]
    df = make_df("key int, id int, value int", records)
    preceding_by_id = {
        n: [v for k, m, v in records if k == key and m < n and v is not None]
        for key, n, _ in records
    }
    sums_df = ordered.sum_preceding(df, ["key"], ["id"], "found", "value")
    maxima_df = ordered.max_preceding(df, ["key"], ["id"], "found", "value")
    assert rows(sums_df, "id", "found") == [
        (n, sum(values)) for n, values in preceding_by_id.items()
    ]
    assert rows(maxima_df, "id", "found") == [
        (n, max(values, default=None)) for n, values in preceding_by_id.items()
    ]


def test_rows_are_numbered_in_order_without_gaps():
    ids = random.Random(2).sample(range(-(2**61), 2**61), 300)
    numbered_df = ordered.number_rows(
        make_df("id bigint", zip(ids)), ["id"], "number", first=10
    )
    assert rows(numbered_df, "number", "id") == list(enumerate(sorted(ids), start=10))


def test_surrogate_keys_are_unique_above_offset_and_independent_of_partitioning(spark):
    ids_df = spark.range(3 * ordered.KEY_BUCKETS)
    keys, repartitioned_keys = (
        dict(ordered.assign_surrogate_keys(df, ["id"], "key", 70).collect())
        for df in (ids_df, ids_df.repartition(3))
    )
    assert keys == repartitioned_keys
    assert len(set(keys.values())) == len(keys) and min(keys.values()) > 70


def test_median_bounds_are_exact():
    rng = random.Random(3)
    records = [(skewed_key(rng), rng.randrange(60)) for _ in range(300)]
    groups = defaultdict(list)
    for key, value in records:
        groups[key].append(value)
    expected = [
        (k, len(v), statistics.median_low(v), statistics.median_high(v))
        for k, v in sorted(groups.items())
    ]
    assert (
        rows(
            ordered.compute_median_bounds(
                make_df("key int, value int", records), ["key"], "value"
            )
        )
        == expected
    )


@pytest.mark.parametrize("seed", [4, 5])
def test_overlap_counts_match_brute_force(seed):
    spans = random_intervals(seed)
    valid_spans = [span for span in spans if span[2] < span[3]]
    expected = []
    for key, interval_id, start, end in valid_spans:
        if overlapping_ids := [
            n
            for k, n, a, b in valid_spans
            if k == key and n != interval_id and a < end and start < b
        ]:
            expected.append(
                (key, interval_id, len(overlapping_ids), min(overlapping_ids))
            )
    assert rows(
        intervals.count_overlaps(
            make_df(INTERVALS_SCHEMA, spans), ["key"], "id", "opens", "closes"
        )
    ) == sorted(expected)


@pytest.mark.parametrize("seed", [6, 7])
def test_events_join_to_latest_enclosing_interval(seed):
    spans = random_intervals(seed, 120)
    rng = random.Random(seed)
    events = [
        (skewed_key(rng), event_id, time_at(rng.randrange(-5, 520)))
        for event_id in range(400)
    ]
    expected = []
    for key, event_id, event_time in events:
        if enclosing_spans := [
            (start, n)
            for k, n, start, end in spans
            if k == key and start <= event_time < end
        ]:
            expected.append((event_id, max(enclosing_spans)[1]))
    matched_df = intervals.join_enclosing_interval(
        make_df("key int, event bigint, time timestamp_ntz", events),
        make_df(INTERVALS_SCHEMA, spans),
        ["key"],
        event_id="event",
        time="time",
        identity="id",
        start="opens",
        end="closes",
    )
    assert rows(matched_df, "event", "id") == expected


def test_intervals_within_max_gap_are_merged():
    rng = random.Random(8)
    starts = [(skewed_key(rng), rng.randrange(2500)) for _ in range(300)]
    spans = sorted(
        (key, time_at(start), time_at(start + rng.choice([0, 0, 0, 40])), 1)
        for key, start in starts
    )
    expected = []
    for key, start_time, end_time, _ in spans:
        previous = expected[-1] if expected else None
        if (
            previous
            and previous[0] == key
            and (start_time - previous[2]).total_seconds() <= 15 * 60
        ):
            expected[-1] = (
                key,
                previous[1],
                max(previous[2], end_time),
                previous[3] + 1,
            )
        else:
            expected.append((key, start_time, end_time, 1))
    df = make_df("key int, opens timestamp_ntz, closes timestamp_ntz, n int", spans)
    assert (
        rows(
            intervals.merge_intervals(
                df, ["key"], "opens", "closes", 15, {"n": F.sum("n")}
            )
        )
        == expected
    )
