import random
from fractions import Fraction
from itertools import combinations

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
    random_text,
    with_conflicting_columns,
)
from waybill.llm import jaccard_join, set_linking
from waybill.llm.arrays import lengths_to_offsets
from waybill.llm.divide_skip import InvertedIndex


def brute_force_groups(texts, width, threshold):
    sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in map(plain_words, texts)
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (overlap := len(sets[a] & sets[b])) and Fraction(
            overlap, len(sets[a] | sets[b])
        ) >= Fraction(str(threshold)):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(len(shingles), group) for shingles, group in zip(sets, groups)]


def join(texts, width, threshold, **options):
    rows_by_id = collect_by_id(
        jaccard_join.near_duplicate_groups(
            make_corpus(texts), width, threshold, **options
        )
    )
    return [
        (rows_by_id[i].n_shingles, rows_by_id[i].component_id)
        for i in range(len(rows_by_id))
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 25), min_size=1), st.integers(1, 12)),
        min_size=2,
        max_size=30,
    )
)
def test_divide_skip_finds_records_meeting_min_overlap(rows):
    (query, _), *records = rows
    tokens = np.array([token for tokens, _ in records for token in tokens])
    index = InvertedIndex(
        tokens, lengths_to_offsets([len(tokens) for tokens, _ in records])
    )
    min_overlaps = np.array([min_overlap for _, min_overlap in records])
    is_candidate = np.arange(len(records)) % 5 != 3
    expected = [
        i
        for i, (tokens, min_overlap) in enumerate(records)
        if is_candidate[i] and len(tokens & query) >= min_overlap
    ]
    assert (
        list(index.search(np.array(list(query)), min_overlaps, is_candidate))
        == expected
    )


@pytest.mark.parametrize(
    "width, threshold, block_sets", [(4, 0.85, 256), (4, 0.85, 5), (1, 0.5, 4)]
)
def test_groups_match_brute_force(width, threshold, block_sets):
    rng = random.Random(4)
    base_texts = [random_text(rng, n_words) for n_words in (30, 60, 120, 200)]
    passage = random_text(rng, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(rng, base_text, rng.randint(0, 5))
            for base_text in base_texts
            for _ in range(25)
        ),
        *(f"{passage} {random_text(rng, rng.randint(3, 25))}" for _ in range(30)),
        *(numbered_words("chain", start, start + 60) for start in range(0, 100, 4)),
        *(random_text(rng, rng.randint(1, 8), vocabulary=4) for _ in range(30)),
        *(random_text(rng, 50) for _ in range(20)),
        base_texts[0].upper().replace(" ", "\n\t"),
    ]
    rng.shuffle(texts)
    assert join(texts, width, threshold, block_sets=block_sets) == brute_force_groups(
        texts, width, threshold
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated():
    prefix = numbered_words("x", 0, 150_000)
    texts = [
        numbered_words("a", 0, 23),
        numbered_words("a", 0, 20),
        numbered_words("b", 0, 22),
        numbered_words("b", 0, 19),
    ]
    texts += [prefix, f"{prefix} end", f"{prefix} {numbered_words('y', 0, 50_000)}"]
    assert [group for _, group in join(texts, 4, 0.85)] == [0, 0, 2, 3, 4, 4, 6]


def test_large_group_is_merged_before_cross_block_search(spark):
    rows = [
        (i, 101, [token for token in range(101) if token != i % 101])
        for i in range(600)
    ]
    sets_df = make_df(rows, "doc_id bigint, size bigint, shared array<bigint>")
    blocks_df = set_linking._assign_blocks(sets_df, Fraction(4, 5), block_sets=16)
    assert blocks_df.select("block").distinct().count() > 30
    assert set_linking._find_candidate_blocks(blocks_df, Fraction(4, 5)).count() < 60


def test_keeps_one_row_per_duplicate_group():
    text = numbered_words("a", 0, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (7, "twice"),
        (7, "twice"),
        (8, "twice"),
        (9, "short"),
        (9, "a longer one"),
    ]
    rows += [(10, None), (11, None), (12, ""), (None, text)]
    documents = make_df(rows, "doc_id bigint, text string").select("text", "doc_id")
    documents = with_conflicting_columns(documents, "component_id", "size", "rows")
    deduplicated_df = jaccard_join.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = {
        3: f"{text} more",
        7: "twice",
        9: "a longer one",
        10: None,
        11: None,
        12: "",
        None: text,
    }
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()
    } == expected


def test_repeated_rows_are_deduplicated_before_similarity_search():
    text = numbered_words("a", 0, 100)
    documents = make_df(
        [*[(2, text)] * 500, (2, "shorter"), (1, f"{text} more")],
        "doc_id bigint, text string",
    )
    sets_df = jaccard_join._candidate_sets(
        documents, jaccard_join._group_identical_sets(documents, 5), 5
    )
    assert {
        doc_id: len(row.tokens) for doc_id, row in collect_by_id(sets_df).items()
    } == {1: 97, 2: 96}
    assert sorted(
        map(tuple, jaccard_join.near_duplicate_groups(documents).collect())
    ) == [(1, 97, 1, 1), (2, 96, 1, 501)]


def test_empty_input_returns_no_rows():
    assert jaccard_join.drop_near_duplicates(make_corpus([])).collect() == []
