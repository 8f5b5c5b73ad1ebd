import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import make_df, random_text, with_conflicting_columns
from waybill.llm.queries import read_table
from waybill.session import stage_as_parquet

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
CLEAN_DOC_IDS = set(range(40))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a synthetic corpus: 40 clean documents, plus low-quality, duplicate and contaminated ones (ids >= 100)."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(9)
    texts, benchmark_text = {
        i: random_text(rng, 200) for i in CLEAN_DOC_IDS
    }, random_text(rng, 30)
    texts |= {100 + i: f"BUY{i}!! " * 90 for i in range(8)} | {110: None, 111: ""}
    texts |= {
        200: texts[1],
        201: f"{texts[2]} one more thing",
        300: f"{random_text(rng, 170)} {benchmark_text}",
    }
    rows = [(i, text, None, ["a", "b", None][i % 3]) for i, text in texts.items()]
    tables = {
        "documents": with_conflicting_columns(
            make_df([*rows, rows[5]], DOCUMENTS_SCHEMA), "score", "size", "component_id"
        ),
        "labels": make_df(
            [(i, int(i < 100)) for i in (*range(20), *range(100, 107))],
            "doc_id bigint, quality int",
        ),
        "benchmark": make_df([(1, benchmark_text)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    input_df = docs = read_table(spark, data_dir, "documents")
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage_as_parquet(stage(spark, docs, data_dir))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    filtered, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert filtered == Counter([*CLEAN_DOC_IDS, 5, 200, 201, 300])
    assert deduplicated == Counter([*CLEAN_DOC_IDS, 300]) and decontaminated == Counter(
        CLEAN_DOC_IDS
    )
    assert mixed <= decontaminated + decontaminated and mixed.total() == pytest.approx(
        60, abs=2
    )
    assert (
        sharded == mixed
        and docs.select("shard", "slot").distinct().count() == mixed.total()
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage_as_parquet(
                stage(spark, make_df([], DOCUMENTS_SCHEMA), data_dir)
            ).collect()
            == []
        )


def test_end_to_end_run_deduplicates_and_shards_documents(spark, small_export):
    rows = corpus_pipeline.run(spark, small_export).collect()
    assert len({row.doc_id for row in rows}) == len({row.text for row in rows}) > 100
    assert {row.shard for row in rows} == set(range(16))
