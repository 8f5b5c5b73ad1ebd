import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import plain_words
from waybill.llm.arrays import split_by_budget
from waybill.llm.packing import group_by_destination, pack_columns, unpack
from waybill.llm.words import PUNCTUATION, WHITE_SPACE, split_words

hypothesis_settings = settings(deadline=None, database=None)
texts = st.lists(
    st.none() | st.text("aZz09 \t\n\x0b\x00_[`@{.é \u0085😀", max_size=20), max_size=6
)


@pytest.mark.parametrize(
    "separator, pattern",
    [
        (WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@hypothesis_settings
@given(texts)
def test_split_words_matches_regex(separator, pattern, texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], separator)
    decoded_words = [
        word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
    ]
    assert [decoded_words[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        plain_words(t, pattern) for t in texts
    ]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=4))
def test_packed_columns_round_trip(columns):
    assert [
        column.tolist()
        for column in unpack(pack_columns(*(np.array(c, np.int64) for c in columns)))
    ] == columns


def test_group_by_destination_preserves_row_order():
    assert {
        destination: rows.tolist()
        for destination, rows in group_by_destination(np.array([300, 2, 300, 2]))
    } == {2: [1, 3], 300: [0, 2]}
    assert not list(group_by_destination(np.array([], np.int64)))


def test_split_by_budget_puts_oversized_item_in_own_slice():
    assert list(split_by_budget(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
