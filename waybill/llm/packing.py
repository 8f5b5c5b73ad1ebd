"""Packs integer columns into one compressed binary value to cut shuffle size to a few bytes per integer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

from waybill.llm.arrays import find_run_offsets


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns of any lengths, grouping bytes by significance for a better compression ratio."""
    values = np.concatenate([[len(columns), *map(len, columns)], *columns], dtype="<i8")
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.copy().ravel(), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack_columns`` into 64-bit integer columns."""
    values = (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )
    lengths = values[1 : values[0] + 1]
    return np.split(values[len(lengths) + 1 :], np.cumsum(lengths[:-1]))


def unpack_columns(packed: Iterable[bytes]) -> list[np.ndarray]:
    """Unpack one or more packed values and concatenate their corresponding columns."""
    return [np.concatenate(chunks) for chunks in zip(*map(unpack, packed))]


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct destination with its row indices in input order. Destinations must be non-negative."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    offsets = find_run_offsets(destinations[order])
    for start, end in zip(offsets, offsets[1:]):
        yield int(destinations[order[start]]), order[start:end]
