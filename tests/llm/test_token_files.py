import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_df,
    with_conflicting_columns,
)
from waybill.llm import encoding, queries, token_files

BYTE_LEVEL, WORD_LEVEL = (
    Path(os.environ["TOKENIZER_DIR"], n)
    for n in ("byte_bpe_50k.json", "word_bpe_49k.json")
)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\u0085  '.,_!aZs7éß٣😀",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(BYTE_LEVEL))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module", params=[BYTE_LEVEL, WORD_LEVEL], ids=lambda path: path.stem
)
def encoder(request):
    return encoding.Encoder(request.param.read_text(encoding="utf-8"), "<u2")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected


@pytest.mark.parametrize("end_id, dtype", [(0, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip(
    spark, folder, many_partitions, encode, end_id, dtype
):
    folder = f"{folder}/50% done"
    rows = [
        *((2**40 - 3 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (-5, "b"),
        (-5, "a"),
        (-5, "a"),
    ]
    rows.append((9, "a long text. " * 30_000))
    documents = with_conflicting_columns(
        make_df([*rows, (None, "left out")], "doc_id bigint, text string"), "start"
    )
    manifest = (
        token_files.write_tokens(documents, folder, str(BYTE_LEVEL), end_id)
        .orderBy("number")
        .collect()
    )
    Path(folder, "part-000000-abandoned.tokens").write_bytes(
        b"from a task that was lost"
    )

    expected, all_token_ids = [], []
    for doc_id, text in sorted(rows):
        ids = [*encode(text), end_id]
        expected.append((doc_id, len(all_token_ids), len(ids), ids))
        all_token_ids += ids
    assert (
        list(
            map(
                tuple, token_files.read_tokens(spark, folder).orderBy("start").collect()
            )
        )
        == expected
    )
    assert len(manifest) > 2 and manifest[-1].document_base + manifest[
        -1
    ].documents == len(rows)
    for entry in manifest:
        part_tokens = np.memmap(f"{folder}/{entry.part}.tokens", dtype, "r")
        assert (
            part_tokens.tolist()
            == all_token_ids[entry.token_base : entry.token_base + entry.tokens]
        )
        assert np.fromfile(f"{folder}/{entry.part}.offsets", "<u8")[
            [0, -1]
        ].tolist() == [0, entry.tokens]


def test_skewed_doc_id_is_split_across_parts_in_sorted_order(
    spark, folder, many_partitions, encode
):
    texts = [
        f"{prefix}{number} {'é' * 40} {suffix}"
        for prefix in "aÉ😀"
        for number in range(100)
        for suffix in "yx"
    ]
    documents = make_df([(7, text) for text in texts], "doc_id bigint, text string")
    manifest = token_files.write_tokens(documents, folder, str(BYTE_LEVEL), 0).collect()
    assert max(entry.documents for entry in manifest) < len(texts) / 4
    stored = token_files.read_tokens(spark, folder).orderBy("start").collect()
    assert [row.token_ids for row in stored] == [
        [*encode(text), 0] for text in sorted(texts)
    ]


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, folder):
    assert (
        token_files.write_tokens(make_corpus([]), folder, str(BYTE_LEVEL), 0).collect()
        == []
    )
    assert token_files.read_tokens(spark, folder).collect() == []
    with pytest.raises(FileExistsError):
        token_files.write_tokens(make_corpus(["late"]), folder, str(BYTE_LEVEL), 0)


def test_token_round_trip_query_returns_every_document(spark, small_export, encode):
    expected, start = [], 0
    for document in (
        queries.read_table(spark, small_export, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*encode(document.text), 0], "<u4")
        expected.append((document.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_round_trip(spark, small_export).collect()))
        == expected
    )
