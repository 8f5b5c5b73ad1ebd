"""Sets of word shingles, represented as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import hash_combine
from waybill.llm.words import WHITE_SPACE, split_words


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words yields a
    single shingle, and a text with no words yields none.
    """
    words = split_words(texts, WHITE_SPACE)
    # Zero-pad each text so that no shingle spans two texts and a short text still fills one shingle.
    padded = np.insert(
        words.vocabulary_hashes()[words.ids],
        np.repeat(words.bounds[1:], shingle_size - 1),
        0,
    )
    hashes = 0
    for offset in range(shingle_size):
        hashes = hash_combine(
            padded[offset : len(padded) - shingle_size + 1 + offset], hashes
        )
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _sorted_unique(hashes[start:end].view(np.int64))
        for start, end in zip(starts, ends)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = values[1:] != values[:-1]
    return values[is_first_occurrence]
