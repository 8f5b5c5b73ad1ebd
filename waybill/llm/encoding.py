"""Encodes texts as token ids with the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import codecs
import json
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waybill.llm.words import from_bytes, to_bytes, to_bytes_list

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_LENGTH = 64
# Matches a word of ASCII and Latin-1 letters, which a byte-level pre-tokenizer passes to the model unsplit.
_PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
)
# Byte-level tokenizers map the non-printable Latin-1 bytes, in this order, to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def _splits_into_words(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never cross a word boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not definition["model"].get("dropout")
        and not any(
            _PLAIN_WORD_PATTERN.fullmatch(f"{token['content']}a".encode())
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a byte-level tokenizer is guaranteed to split.

    It splits where printable ASCII, or a character from U+00C0 to U+07FF, is followed by a space or
    newline, and where an ASCII letter or digit is followed by a non-alphanumeric ASCII character.
    """
    is_alnum = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    is_printable = data - ord("!") < 94
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_printable[1:] |= data[:-1] - 0xC3 < 29
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_printable[:-1] & is_whitespace[1:] | is_alnum[
        :-1
    ] & ~is_alnum[1:] & (data[1:] < 0x80)
    return is_boundary


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str, dtype: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(dtype)
        self._model = self.tokenizer.model
        self._by_word = _splits_into_words(json.loads(definition))
        self._added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache: dict[bytes, bytes] = {}

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        for token in self._added_tokens:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_piece(self, piece: bytes) -> bytes:
        if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(piece):
            ids = [
                token.id
                for token in self._model.tokenize(
                    codecs.charmap_decode(piece, None, _BYTE_ALPHABET)[0]
                )
            ]
        else:
            ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        packed = array(self.dtype.char, ids).tobytes()
        if len(piece) <= _MAX_CACHED_LENGTH:
            self._cache[piece] = packed
        return packed

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._cache) > _MAX_CACHED_PIECES:
            # Frequent words tend to be cached first, so keep the oldest entries and evict the rest.
            self._cache = dict(islice(self._cache.items(), _MAX_CACHED_PIECES // 2))
        return [self._cache.get(piece) or self._encode_piece(piece) for piece in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts are treated as empty."""
        data, text_offsets = to_bytes(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        pieces = from_bytes(data, split_offsets).dictionary_encode()
        packed = pa.array(
            self._look_up(to_bytes_list(pieces.dictionary)), pa.large_binary()
        )
        ids, packed_offsets = to_bytes(packed.take(pieces.indices))
        return (
            ids.view(self.dtype),
            packed_offsets[np.searchsorted(split_offsets, text_offsets)]
            // self.dtype.itemsize,
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str, dtype: str) -> Encoder:
    """Return a per-process encoder so that its word cache is reused across tasks."""
    return Encoder(definition, dtype)
