import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_df,
    plain_words,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from waybill.llm import decontamination

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE = " ".join(f"p{i}" for i in range(13))


def make_benchmark(items):
    return make_df(items, "item_id bigint, text string")


def brute_force_contamination(text, items):
    words = plain_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = plain_words(item, WORD_PATTERN)
        width = min(len(item), 13)
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, database=None)
@given(st.integers(1, 9), st.integers(2, 4), st.integers(0, 700), st.integers(0, 1000))
def test_wu_manber_matches_linear_scan(length, alphabet_size, n_words, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(40, length)), axis=0)
    words = rng.integers(-1, alphabet_size, n_words)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    expected = {
        (i, pattern_ids[window])
        for i in range(n_words)
        if (window := tuple(words[i : i + length])) in pattern_ids
    }
    assert set(zip(*decontamination.WuManber(patterns).occurrences(words))) == expected


def test_wu_manber_skips_most_positions_in_clean_text(monkeypatch):
    matcher = decontamination.WuManber(np.arange(130).reshape(10, 13))
    lookup_counts = []
    block_hash = matcher._block_hash
    monkeypatch.setattr(
        matcher,
        "_block_hash",
        lambda words, ends: lookup_counts.append(len(ends)) or block_hash(words, ends),
    )
    matcher.possible_ends(np.arange(1000, 101_000))
    assert sum(lookup_counts) < 12_000


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 400])
def test_hits_match_brute_force_regardless_of_benchmark_partitioning(part_bytes):
    rng = random.Random(1)
    items = [(i * 5, random_text(rng, rng.randint(5, 40))) for i in range(10)]
    items += [
        items[0],
        (7, items[1][1]),
        (None, "no id"),
        (8, None),
        (9, "..."),
        (11, "École"),
        (12, "Same, TEXT"),
    ]
    contaminated = [
        f"{random_text(rng, 30)}\n{text.upper().replace(' ', ', ')}! {text[9:]}"
        for _, text in items[:10]
    ]
    item_fragments = [items[2][1][:20], items[2][1][20:]]
    texts = [
        *EDGE_CASE_TEXTS,
        *contaminated,
        *item_fragments,
        "no id",
        " ".join(contaminated),
        "filler " * 60_000 + items[3][1],
    ]
    rows_by_id = collect_by_id(
        decontamination.find_contamination(
            make_corpus(texts), make_benchmark(items), part_bytes=part_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            text, items
        ) and row.n_hit == len(hit_positions)


def test_drops_documents_at_five_percent_overlap_without_shuffle():
    rows = [
        (1, PASSAGE + " x" * 247),
        (2, PASSAGE + " x" * 248),
        (None, PASSAGE),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    documents = with_conflicting_columns(
        make_df(rows, "doc_id bigint, text string"), "contaminated", "n_hit"
    )
    clean_df = decontamination.drop_contaminated(
        documents, make_benchmark([(1, PASSAGE)])
    )
    assert (
        clean_df.columns == documents.columns
        and "Exchange" not in get_executed_plan(clean_df)
    )
    assert [(row.doc_id, row.n_hit) for row in clean_df.collect()] == [
        (2, "mine"),
        (None, "mine"),
        *[(3, "mine")] * 2,
    ]


def test_handles_empty_corpus_or_benchmark():
    assert (
        decontamination.find_contamination(
            make_corpus([]), make_benchmark([(1, PASSAGE)])
        ).collect()
        == []
    )
    row = decontamination.find_contamination(
        with_conflicting_columns(make_corpus([PASSAGE]), "n_hit"), make_benchmark([])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        13,
        0,
        [],
        False,
    )
