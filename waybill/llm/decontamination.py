"""Detects benchmark contamination in a corpus using word-level Wu-Manber multi-pattern search.

The patterns are all sliding word windows of the benchmark items. A shift table, indexed by the hash
of a block of words, gives the distance the search can skip without missing the end of a pattern.
When the shift is zero, the block hash selects a bucket of patterns with that suffix, a prefix hash
narrows the candidates, and a word-by-word comparison verifies each match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import hash_combine, concat_ranges, to_list_array
from waybill.llm.frames import unique_column_name
from waybill.llm.offsets import HashOrder
from waybill.llm.words import PUNCTUATION, split_words
from waybill.llm.workers import annotate_documents
from waybill.operators.relational import union_all
from waybill.session import stage_as_parquet

WINDOW_WORDS = 13
PART_BYTES = 4 << 20
_BLOCK_WORDS = 3
_LANE_WORDS = 256


class WuManber:
    """Shift table and hash buckets for distinct, equal-length patterns, given as rows of word ids."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        max_shift = self.length - self.block + 1
        self.bits = min((8 * patterns.size).bit_length(), 24)
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        words = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hash(words, ends - shift)] = shift
        keys = self._bucket_key(words, ends)
        self.bucket_order = np.argsort(keys)
        self.bucket_keys = keys[self.bucket_order]

    def _block_hash(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = 0
        for lookback in range(self.block, 0, -1):
            hashes = hash_combine(words[ends - lookback], hashes)
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _bucket_key(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._block_hash(words, ends) << self.bits | self._block_hash(
            words, ends - self.length + self.block
        )

    def possible_ends(self, words: np.ndarray) -> np.ndarray:
        """Return the end positions with a shift of 0, scanning fixed-size lanes in vectorized steps."""
        cursors = np.arange(self.length, len(words) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hash(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match."""
        ends = self.possible_ends(words)
        keys = self._bucket_key(words, ends)
        cursors, bucket_ends = (
            np.searchsorted(self.bucket_keys, keys, side) for side in ("left", "right")
        )
        starts = ends - self.length
        matched_ids = np.full(len(ends), -1)
        pending = np.flatnonzero(cursors < bucket_ends)
        while len(pending):
            pattern_ids = self.bucket_order[cursors[pending]]
            is_match = (
                sliding_window_view(words, self.length)[starts[pending]]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            cursors[pending] += 1
            pending = pending[~is_match & (cursors[pending] < bucket_ends[pending])]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]


class _WindowIndex:
    """Index of equal-length benchmark windows, mapping each window to the items that contain it."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray) -> None:
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        sorted_pattern_ids, self.items = np.unique(
            np.stack([pattern_ids.ravel(), item_indices]), axis=1
        )
        self.item_bounds = np.searchsorted(
            sorted_pattern_ids, np.arange(len(patterns) + 1)
        )
        self.search = WuManber(patterns)


class BenchmarkIndex:
    """Search tables for benchmark items, one per window length so short items do not limit every shift."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int) -> None:
        words = split_words(texts, PUNCTUATION)
        self.item_ids = item_ids
        self.numbers = {
            word: word_id for word_id, word in enumerate(words.vocabulary.to_pylist())
        }
        lengths = np.diff(words.bounds)
        widths = np.minimum(lengths, window_words)
        self.windows = []
        for width in np.unique(widths[widths > 0]):
            item_indices = np.flatnonzero(widths == width)
            window_counts = lengths[item_indices] - width + 1
            windows = sliding_window_view(words.ids, width)[
                concat_ranges(words.bounds[item_indices], window_counts)
            ]
            self.windows.append(
                _WindowIndex(windows, np.repeat(item_indices, window_counts))
            )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, list[list[str]]]:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = split_words(texts, PUNCTUATION)
        word_ids = np.array(
            [self.numbers.get(word, -1) for word in words.vocabulary.to_pylist()],
            np.int32,
        )[words.ids]
        is_hit = np.zeros(len(word_ids), bool)
        items_by_row = defaultdict(set)
        for index in self.windows:
            starts, pattern_ids = index.search.occurrences(word_ids)
            row_indices = np.searchsorted(words.bounds, starts, "right") - 1
            within_text = starts + index.search.length <= words.bounds[row_indices + 1]
            for step in range(index.search.length):
                is_hit[starts[within_text] + step] = True
            for row, pattern_id in set(
                zip(
                    row_indices[within_text].tolist(), pattern_ids[within_text].tolist()
                )
            ):
                items_by_row[row].update(
                    index.items[
                        index.item_bounds[pattern_id] : index.item_bounds[
                            pattern_id + 1
                        ]
                    ]
                )
        positions = np.flatnonzero(is_hit)
        offsets = np.searchsorted(positions, words.bounds)
        positions -= np.repeat(words.bounds[:-1], np.diff(offsets))
        matched_ids = [
            (
                self.item_ids.take(list(items_by_row[i])).to_pylist()
                if i in items_by_row
                else []
            )
            for i in range(len(texts))
        ]
        return (
            np.diff(words.bounds),
            to_list_array(positions.astype(np.int32), offsets),
            matched_ids,
        )


def _broadcast_indexes(
    benchmark: DataFrame, window_words: int, part_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Yield a broadcast index and an ``is_last`` flag for each benchmark part of about ``part_bytes``."""
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
        .filter("text != ''")
        .distinct()
    )
    with_offsets = HashOrder(
        items, F.lit(0), F.xxhash64("item_id", "text"), F.octet_length("text")
    ).with_offsets("offset")
    parts = stage_as_parquet(
        with_offsets.withColumn("part", F.expr(f"offset DIV {part_bytes}"))
    )
    part_ids = [row.part for row in parts.select("part").distinct().collect()] or [0]
    for part_id in part_ids:
        part = parts.filter(F.col("part") == part_id).toArrow()
        index = BenchmarkIndex(
            part["item_id"].combine_chunks(),
            part["text"].combine_chunks(),
            window_words,
        )
        yield benchmark.sparkSession.sparkContext.broadcast(index), part_id == part_ids[
            -1
        ]


def _add_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, part_bytes: int
) -> tuple[DataFrame, list[str]]:
    """Add temporary word count, hit position and item id columns. Return the DataFrame and their names."""
    temp_cols = count_col, hits_col, items_col = [
        unique_column_name(documents, base) for base in ("count", "hits", "items")
    ]
    digest = F.sha2("text", 256)

    def scan_documents(index: Broadcast) -> DataFrame:
        schema = f"{count_col} bigint, {hits_col} array<int>, {items_col} array<string>"
        return annotate_documents(
            documents, lambda texts: index.value.scan(texts), schema
        )

    prior_matches = []
    for index, is_last in _broadcast_indexes(benchmark, window_words, part_bytes):
        scanned = scan_documents(index)
        if not is_last:
            prior_matches.append(
                stage_as_parquet(
                    scanned.select(digest.alias("digest"), hits_col, items_col).filter(
                        F.size(hits_col) > 0
                    )
                )
            )
            index.destroy()
    if prior_matches:
        prior_col = unique_column_name(documents, "more")
        agg_exprs = [
            F.flatten(F.collect_set(name)).alias(name) for name in (hits_col, items_col)
        ]
        merged = stage_as_parquet(
            union_all(prior_matches).groupBy("digest").agg(*agg_exprs)
        )
        scanned = scanned.join(
            merged.select(F.struct("*").alias(prior_col)),
            digest == F.col(prior_col)["digest"],
            "left",
        )
        scanned = scanned.withColumns(
            {
                c: F.concat(c, F.ifnull(F.col(prior_col)[c], F.array()))
                for c in (hits_col, items_col)
            }
        )
        scanned = scanned.drop(prior_col)
    dedup_exprs = {
        name: F.sort_array(F.array_distinct(F.array_compact(name)))
        for name in (hits_col, items_col)
    }
    return scanned.withColumns(dedup_exprs), temp_cols


def _is_contaminated(count_col: str, hits_col: str, min_percent: int) -> Column:
    return (F.size(hits_col) > 0) & (
        F.size(hits_col).cast("bigint") * 100 >= F.col(count_col) * min_percent
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse consecutive positions in a sorted array into half-open ``[start, end)`` spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item
    (``item_id``, ``text``) shorter than ``window_words`` forms a single window. All rows are kept,
    including duplicates and null ids. These columns are added, replacing any of the same name:
    ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word positions), ``item_ids`` (sorted strings) and
    ``contaminated`` (true if there is a match and matches cover at least ``min_percent`` of the words).

    Null and empty texts have no words and never match. An item with a null id still matches but is
    omitted from ``item_ids``. An empty benchmark yields no matches, and an empty corpus yields no rows.

    At most ``part_bytes`` of benchmark text, plus one item, are broadcast at a time. A benchmark that
    fits needs one pass over the corpus and no shuffle. A larger one needs one pass per part.
    """
    annotated, (count_col, hits_col, items_col) = _add_benchmark_matches(
        documents, benchmark, window_words, part_bytes
    )
    output_columns = {
        "n_words": F.col(count_col),
        "n_hit": F.size(hits_col).cast("bigint"),
        "hit_spans": _positions_to_spans(F.col(hits_col)),
        "item_ids": F.col(items_col),
        "contaminated": _is_contaminated(count_col, hits_col, min_percent),
    }
    return annotated.withColumns(output_columns).drop(count_col, hits_col, items_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the columns unchanged."""
    annotated, (count_col, hits_col, items_col) = _add_benchmark_matches(
        documents, benchmark, window_words, part_bytes
    )
    return annotated.filter(~_is_contaminated(count_col, hits_col, min_percent)).drop(
        count_col, hits_col, items_col
    )
