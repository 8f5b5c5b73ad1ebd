"""Vectorised word tokenisation for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from waybill.llm.arrays import lengths_to_offsets

# Word separators: ASCII whitespace, or any non-alphanumeric ASCII character (matched after lowercasing).
WHITE_SPACE = rb"[\x20\x09-\x0D]"
PUNCTUATION = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(self.vocabulary)),
            np.uint64,
            len(self.vocabulary),
        )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert to a list like ``to_pylist``, without the overhead of an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


@cache
def _byte_tables(separator: bytes, lower: bool) -> tuple[bytes, bytes]:
    all_bytes = [bytes([value]) for value in range(256)]
    separators = b"".join(
        byte for byte in all_bytes if re.match(separator, byte.lower())
    )
    return (
        b"".join(
            b" " if byte in separators else byte.lower() if lower else byte
            for byte in all_bytes
        ),
        separators,
    )


def split_words(
    texts: pa.Array, separator: bytes, lower: bool = True
) -> TokenizedTexts:
    """Split texts on the ASCII characters that match ``separator``. ``lower`` lowercases A-Z only."""
    data, offsets = to_bytes(texts)
    translation_table, separators = _byte_tables(separator, lower)
    raw_bytes = data.tobytes()
    is_word_byte = np.frombuffer(
        raw_bytes.translate(translation_table), np.uint8
    ) != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    words = from_bytes(
        raw_bytes.translate(translation_table, separators),
        lengths_to_offsets(inclusive_ends - starts + 1),
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
