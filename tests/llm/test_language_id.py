import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_corpus,
    make_df,
    with_conflicting_columns,
)
from waybill.llm import language_id, queries

LABELLED_SCHEMA = "text string, lang string"
# Synthetic test sentences.
SENTENCES = {
    "de": "der hund läuft schnell über die straße und schläft nicht",
    "en": "the dog runs through the street and would rather not think",
    "ru": "собака быстро бежит через улицу и не спит",
}


@pytest.fixture(scope="module")
def model():
    rows = [(text, language) for language, text in SENTENCES.items()] * 2
    return language_id.fit(
        make_df([*rows, (None, "en"), ("", "de"), ("no label", None)], LABELLED_SCHEMA)
    )


def test_predicts_language_of_held_out_documents(spark, export):
    labels_df = queries.read_table(spark, export, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, export).join(labels_df, "doc_id").collect()
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert len(held_out_correct) > 100 and np.mean(held_out_correct) > 0.98


@pytest.mark.parametrize(
    "languages, least_distance", [(2, 1), (4, 4), (7, 32), (8, 10), (60, 15)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, least_distance
):
    codewords = language_id.build_codewords(languages)
    distances = (codewords[:, None] != codewords[None]).sum(axis=2)
    assert distances[np.triu_indices(languages, 1)].min() >= least_distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_ignores_unreliable_bits():
    codewords = language_id.build_codewords(4)
    uniform_model = language_id.LanguageModel(
        list("abcd"), codewords, np.zeros((1, 7)), np.full((4, 7), 1 / 7)
    )
    assert (
        uniform_model.distances(codewords[2] * (1 - 2 * np.eye(7))).argmin(axis=1) == 2
    ).all()

    unreliable_bits = np.flatnonzero(codewords[2] != codewords[3])[:3]
    outputs = codewords[2].astype(float)
    weights = uniform_model.loss_weights.copy()
    outputs[unreliable_bits] *= -1
    weights[2] = np.where(np.isin(np.arange(7), unreliable_bits), 0, 1 / 4)
    weighted_model = language_id.LanguageModel(
        uniform_model.languages, codewords, uniform_model.ngram_weights, weights
    )
    assert (
        uniform_model.distances(outputs[None]).argmin(),
        weighted_model.distances(outputs[None]).argmin(),
    ) == (3, 2)


def test_handles_edge_case_texts(model):
    german_with_english_prefix = "the dog " * 500 + f"{SENTENCES['de']} " * 50_000
    texts = [
        None,
        "",
        "12 + 34 😀",
        SENTENCES["ru"],
        SENTENCES["ru"],
        german_with_english_prefix,
    ]
    rows_by_id = collect_by_id(
        language_id.identify_language(
            with_conflicting_columns(make_corpus(texts), "score", "LANG_PRED"), model
        )
    )
    assert [rows_by_id[i].lang_pred for i in range(6)] == [
        "und",
        "und",
        "und",
        "ru",
        "ru",
        "de",
    ]
    assert (
        rows_by_id[0].score == 0
        and rows_by_id[3].score == rows_by_id[4].score > 0.9
        and rows_by_id[3]["a.b"] == "mine"
    )


def test_flags_mixed_language_text_as_ambiguous(model):
    rows_by_id = collect_by_id(
        language_id.identify_language(
            make_corpus([SENTENCES["en"], f"{SENTENCES['en']} {SENTENCES['de']}"]),
            model,
        )
    )
    assert [rows_by_id[0].ambiguous, rows_by_id[1].ambiguous] == [
        False,
        True,
    ] and rows_by_id[1].score < rows_by_id[0].score


def test_handles_empty_input_and_single_language_training_set(model):
    assert language_id.identify_language(make_corpus([]), model).collect() == []
    for rows, expected in (([], "und"), ([("hola", "es")], "es")):
        assert (
            language_id.identify_language(
                make_corpus(["hello"]), language_id.fit(make_df(rows, LABELLED_SCHEMA))
            ).first()[2]
            == expected
        )
