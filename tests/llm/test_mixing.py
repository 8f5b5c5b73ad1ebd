import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, make_df, with_conflicting_columns
from waybill.llm import mixing, queries

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
MIX_CONFIG = mixing.MixConfig(
    {"hot": 1, "small": 5, None: 1}, budget=1.0, max_epochs=2, shards=4
)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(8)
    sources = ["hot"] * 6 + [None, None, "small", "unwanted"]
    return make_df(
        [(i, "word " * rng.randint(1, 40), rng.choice(sources)) for i in range(2000)],
        DOCUMENTS_SCHEMA,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=6).filter(any), st.integers(0, 80)
)
def test_sainte_lague_matches_sequential_allocation(weights, total):
    allocations = [0] * len(weights)
    for _ in range(total):
        allocations[
            max(
                range(len(weights)),
                key=lambda i: Fraction(weights[i], 2 * allocations[i] + 1),
            )
        ] += 1
    assert mixing.sainte_lague(weights, total) == allocations


def test_excess_over_cap_is_redistributed():
    assert mixing.capped_targets(Fraction(100), [5, 2, 1, 0], [10, 50, 1000, 9]) == [
        10,
        50,
        40,
        0,
    ]
    assert mixing.capped_targets(Fraction(100), [1, 1], [10, 20]) == [10, 20]


def test_every_shard_gets_whole_blocks_in_the_same_proportions():
    plan = mixing.plan_mix(
        {"b": 10**13, None: 10**13, "a": 10**13}, replace(queries.MIX, budget=0.5)
    )
    assert plan.sources == ["a", "b", None] and plan.block_tokens == 2048
    for shard_quotas in zip(*plan.quotas):
        assert shard_quotas == pytest.approx(
            [1.5e13 / 2048 / 16 * weight / 8 for weight in (5, 2, 1)], abs=2
        )


def test_sources_meet_targets_overall_and_per_shard(documents):
    rows = mixing.apportion(documents, MIX_CONFIG).collect()
    for source in ("hot", "small", None, "unwanted"):
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.001
        )
        assert (
            sum(row.taken != row.size * len(row.mix_shards) for row in source_rows) <= 1
        )
        assert sum(
            row.size * len(row.mix_shards) for row in source_rows
        ) == pytest.approx(source_rows[0].target, abs=30)
        for shard in range(4):
            shard_tokens = sum(
                row.size * row.mix_shards.count(shard) for row in source_rows
            )
            assert shard_tokens == pytest.approx(source_rows[0].target / 4, abs=60)
        epoch_counts = {len(row.mix_shards) for row in source_rows}
        assert max(epoch_counts) <= 2 and max(epoch_counts) - min(epoch_counts) <= 1


def test_sampling_depends_on_seed_but_not_partitioning(documents, configure):
    baseline = collect_by_id(mixing.apportion(documents, MIX_CONFIG))
    configure({"spark.sql.shuffle.partitions": "29"})
    assert (
        collect_by_id(mixing.apportion(documents.repartition(3), MIX_CONFIG))
        == baseline
    )
    assert (
        collect_by_id(mixing.apportion(documents, replace(MIX_CONFIG, seed=1)))
        != baseline
    )


def test_handles_edge_case_rows_and_preserves_columns():
    rows = [
        (1, "long " * 500_000, "a"),
        *[(2, "x y", "b")] * 2,
        (None, "z", None),
        (3, None, "c"),
        (4, "", "c"),
    ]
    documents = with_conflicting_columns(
        make_df(rows, DOCUMENTS_SCHEMA), "size", "target", "mix_shards"
    )
    config = replace(queries.MIX, budget=2)
    mixed_df = mixing.mix_sources(documents, config)
    assert mixed_df.columns == documents.columns
    assert Counter(mixed_df.collect()) == Counter(
        documents.where("source IS DISTINCT FROM 'c'").collect() * 2
    )
    assert sorted(
        row.size for row in mixing.apportion(documents, config).collect()
    ) == [0, 0, 1, 2, 2, 500_000]
    assert mixing.mix_sources(make_df([], DOCUMENTS_SCHEMA), config).collect() == []


def test_source_mix_query_allocates_token_budget_by_weight(spark, export):
    sources_df = queries.read_table(spark, export, "documents").select(
        "doc_id", "source"
    )
    mix_pdf = queries.source_mix(spark, export).join(sources_df, "doc_id").toPandas()
    assert (
        len(mix_pdf) == sources_df.count()
        and (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    )
    totals = mix_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        totals["size"].equals(totals["source_size"])
        and (totals["target"] <= 2 * totals["size"]).all()
    )
    assert totals["target"].sum() == pytest.approx(1.5 * totals["size"].sum())
    assert list(totals["taken"]) == pytest.approx(list(totals["target"]), rel=0.001)
    target_per_weight = totals["target"] / [
        (5, 2, 1)[i % 3] for i in range(len(totals))
    ]
    assert target_per_weight[
        totals["target"] < 2 * totals["size"]
    ].min() == pytest.approx(target_per_weight.max())
