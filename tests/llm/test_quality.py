import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_corpus,
    make_df,
    random_text,
    with_conflicting_columns,
)
from waybill.llm import quality, queries

LABELS_SCHEMA = "doc_id bigint, quality int"
RNG = random.Random(2)
HIGH_QUALITY_TEXTS = [random_text(RNG, 80) for _ in range(8)]
# Synthetic spam texts.
LOW_QUALITY_TEXTS = [f"BUY{i}!! " * 60 for i in range(8)]


@pytest.fixture(scope="module")
def model():
    labels = [(i, int(i < 8)) for i in range(16)] + [
        (8, 1),
        (16, None),
        (17, 5),
        (99, 1),
        (None, 0),
    ]
    documents = with_conflicting_columns(
        make_corpus([*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS, None, ""]),
        "label",
        "quality",
        "vector",
    )
    return quality.fit(documents.union(documents), make_df(labels, LABELS_SCHEMA))


def test_predicts_held_out_labels(spark, large_export):
    scores_df = queries.quality_scores(spark, large_export)
    rows = (
        scores_df.join(queries.read_table(spark, large_export, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.predicted for row in rows if row.quality == 0]) < 0.05


def test_batched_knn_votes_match_brute_force(monkeypatch):
    monkeypatch.setattr(quality, "_PRODUCTS_AT_ONCE", 700)
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(100, 6))
    vectors = rng.normal(size=(30, 6))
    labels = rng.integers(2, size=100)
    neighbours = [np.argsort(-examples @ vector)[:5] for vector in vectors]
    expected = [
        np.average(labels[indices], weights=examples[indices] @ v)
        for indices, v in zip(neighbours, vectors)
    ]
    assert quality.QualityModel(np.eye(6), examples, labels, 5).vote(
        vectors
    ) == pytest.approx(expected)


def test_vote_includes_all_tied_neighbours():
    model = quality.QualityModel(
        np.eye(1), np.ones((4, 1)), np.array([1, 0, 0, 0]), neighbours=1
    )
    assert model.vote(np.ones((1, 1))).tolist() == [0.25]


def test_latent_space_matches_svd():
    texts = pa.array([*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS])
    term_vectors = quality.term_vectors(texts)
    tfidf = term_vectors * (
        1 + np.log(17 / (1 + np.count_nonzero(term_vectors, axis=0)))
    )
    expected = tfidf @ np.linalg.svd(tfidf)[2][:3].T
    actual = term_vectors @ quality.fit_latent_basis(make_corpus(texts.to_pylist()), 3)
    assert actual @ actual.T == pytest.approx(expected @ expected.T)


def test_fit_keeps_one_example_per_valid_label_up_to_max_examples(model):
    assert model.labels.tolist() == [1] * 8 + [0] * 8
    assert (
        len(
            quality.fit(
                make_corpus(HIGH_QUALITY_TEXTS),
                make_df([(i, 1) for i in range(50)], LABELS_SCHEMA),
                max_examples=3,
            ).labels
        )
        == 3
    )


def test_handles_edge_case_texts(model):
    texts = [
        None,
        "",
        " \n",
        HIGH_QUALITY_TEXTS[0],
        HIGH_QUALITY_TEXTS[0],
        f"{HIGH_QUALITY_TEXTS[1]} " + "SALE!! " * 400_000,
    ]
    documents = with_conflicting_columns(make_corpus(texts), "score")
    assert [
        row.score for row in collect_by_id(quality.score(documents, model)).values()
    ] == [0, 0, 0, 1, 1, 0]
    filtered_df = quality.filter_by_quality(documents, model)
    assert filtered_df.columns == documents.columns
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [
        (3, "mine"),
        (4, "mine"),
    ]


def test_handles_empty_corpus_or_training_set(model):
    assert quality.score(make_corpus([]), model).collect() == []
    empty_model = quality.fit(make_corpus([]), make_df([], LABELS_SCHEMA))
    assert [
        row.score
        for row in quality.score(
            make_corpus(["some words", None]), empty_model
        ).collect()
    ] == [0.5, 0]
