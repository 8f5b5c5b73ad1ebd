import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_df,
    get_executed_plan,
    with_conflicting_columns,
)
from waybill.llm import queries, sharding


@pytest.fixture
def keys(spark):
    return spark.range(20_000).selectExpr("id * 7 AS doc_id", "string(id) AS text")


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, i) for s in sorted(sizes) for i in range(sizes[s])
    ]


def test_shard_sizes_are_proportional_to_weights(keys):
    sizes = dict(
        keys.groupBy(sharding.shard_of(F.col("doc_id"), {3: 1, 5: 2, 9: 5}))
        .count()
        .collect()
    )
    assert sizes == pytest.approx({3: 2500, 5: 5000, 9: 12_500}, rel=0.05)


def test_resharding_only_moves_rows_to_or_from_changed_shard(keys):
    moves = sharding.find_shard_moves(keys, 16, 17).collect()
    assert {row.to_shard for row in moves} == {16} and len(moves) == pytest.approx(
        20_000 / 17, rel=0.1
    )
    assert {
        row.from_shard
        for row in sharding.find_shard_moves(keys, 3, {0: 1, 2: 1}).collect()
    } == {1}
    assert {
        row.to_shard
        for row in sharding.find_shard_moves(keys, 3, {0: 1, 1: 4, 2: 1}).collect()
    } == {1}


def test_slot_assignment_is_contiguous_spark_native_and_independent_of_partitioning(
    keys, configure
):
    sharded_df = sharding.assign_shards(keys, 4)
    baseline = collect_by_id(sharded_df)
    assert_contiguous_slots(baseline.values())
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "RDD", "SinglePartition")
    )
    configure({"spark.sql.shuffle.partitions": "37"})
    assert collect_by_id(sharding.assign_shards(keys.repartition(5), 4)) == baseline


def test_skewed_key_maps_to_one_shard_across_multiple_tasks(keys, many_partitions):
    sharded_df = sharding.assign_shards(
        keys.withColumn("host", F.lit("example.org")), 16, key="host"
    )
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert (
        len({row.shard for row in rows}) == 1
        and max(Counter(row.task for row in rows).values()) < len(rows) / 4
    )


def test_assigns_shard_and_slot_to_edge_case_rows():
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        (50, "long " * 500_000),
        (60, "b"),
        (60, "b"),
    ]
    documents = with_conflicting_columns(
        make_df(rows, "doc_id bigint, text string"), "Shard", "slot"
    )
    sharded_rows = sharding.assign_shards(documents, 16).collect()
    assert_contiguous_slots(sharded_rows)
    assert len(sharded_rows) == len(rows) and all(
        row._cell == "mine" for row in sharded_rows
    )
    assert all(
        len({row.shard for row in sharded_rows if row.doc_id == doc_id}) == 1
        for doc_id in (None, 60)
    )
    assert sharding.assign_shards(make_corpus([]), 16).collect() == []


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_layouts(shards):
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), shards)


def test_document_shards_query_returns_metadata_for_every_document(spark, small_export):
    rows_by_id = collect_by_id(queries.document_shards(spark, small_export))
    assert_contiguous_slots(rows_by_id.values())
    for document in queries.read_table(spark, small_export, "documents").collect():
        row = rows_by_id[document.doc_id]
        text_bytes = document.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row.grown_shard in (row.shard, 16)
