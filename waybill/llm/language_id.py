"""Language identification with error-correcting output codes.

Each language has a codeword. For each bit, a binary naive Bayes classifier over the byte n-grams of
words separates the languages coded +1 from those coded -1. A text is assigned the language whose
codeword is nearest to the classifier outputs under loss-weighted decoding (Escalera, Pujol and Radeva,
2010), which weights each bit by its classifier's accuracy on that language's training texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import offsets_to_segment_ids, segment_sums
from waybill.llm.words import PUNCTUATION, split_words, to_bytes
from waybill.llm.workers import annotate_documents, prepare_workers, split_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 0.01
_SHORT_TEXT_NGRAMS = 8
_SHARPNESS = 4.0
_BITS_PER_BATCH = 8


def build_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1 and -1 values per language.

    For up to seven languages, use the exhaustive code of all binary splits. Otherwise, generate fifty
    seeded random codes and choose the one with the largest minimum Hamming distance.
    """
    if num_languages <= 7:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_split = np.resize([1, -1], num_languages)[None, :, None]
    candidates = np.random.default_rng(0).permuted(
        np.tile(balanced_split, (50, 1, num_bits)), axis=1
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and byte position, along with the word offsets.

    Words are padded with a space on each side. Bucket 0 marks positions where no n-gram fits.
    """
    space = pa.scalar(b" ", vocabulary.type)
    separator = pa.scalar(b"", vocabulary.type)
    data, offsets = to_bytes(
        pc.binary_join_element_wise(space, vocabulary, space, separator)
    )
    buckets = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.uint32)
    ngrams = np.zeros(len(data), np.uint32)
    in_bounds = np.ones(len(data), bool)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | np.roll(data, -shift)
        buckets[shift] = (
            np.maximum(ngrams * _HASH_MULTIPLIER >> 32 - BUCKET_BITS, 1) * in_bounds
        )
        in_bounds[np.maximum(offsets[1:] - shift - 1, offsets[:-1])] = False
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in split_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], language)), PUNCTUATION
            )
            buckets, offsets = _ngram_buckets(words.vocabulary)
            frequencies = np.bincount(words.ids).astype(np.float64)[
                offsets_to_segment_ids(offsets)
            ]
            for row in buckets:
                counts[language] = counts.get(language, 0) + np.bincount(
                    row, frequencies, 1 << BUCKET_BITS
                )
    for language, totals in counts.items():
        nonempty_buckets = np.flatnonzero(totals[1:]) + 1
        columns = [
            pa.repeat(language, len(nonempty_buckets)),
            nonempty_buckets,
            totals[nonempty_buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "count"])


@dataclass(frozen=True)
class LanguageModel:
    """One codeword per language and one linear classifier over n-gram buckets per bit."""

    languages: list[str]
    code: np.ndarray
    ngram_weights: np.ndarray
    loss_weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin per text, in [-1, 1]. Margins of very short texts shrink towards 0."""
        words = split_words(texts, PUNCTUATION)
        buckets, offsets = _ngram_buckets(words.vocabulary)

        def sum_by_text(per_byte_values: np.ndarray) -> np.ndarray:
            return segment_sums(
                segment_sums(per_byte_values, offsets)
                .astype(np.float64)
                .take(words.ids, axis=0),
                words.bounds,
            )

        sums = np.empty((len(texts), self.code.shape[1]))
        for start in range(0, sums.shape[1], _BITS_PER_BATCH):
            bits = slice(start, start + _BITS_PER_BATCH)
            sums[:, bits] = sum_by_text(
                sum(self.ngram_weights[:, bits].take(row, axis=0) for row in buckets)
            )
        ngram_counts = sum_by_text(np.count_nonzero(buckets, axis=0))
        return np.clip(sums / (ngram_counts + _SHORT_TEXT_NGRAMS)[:, None], -1, 1)

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each row of margins against each codeword."""
        positive_weights, negative_weights = (
            self.loss_weights * (self.code == sign) for sign in (1, -1)
        )
        return (
            np.exp(-margins) @ positive_weights.T + np.exp(margins) @ negative_weights.T
        )

    def predict(
        self, texts: pa.Array, min_gap: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, its confidence, and whether the runner-up is within ``min_gap``."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        distances = self.distances(self.margins(texts))
        gaps = distances - distances.min(axis=1, keepdims=True)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return (
            np.where(
                has_letter,
                np.array(self.languages, object)[distances.argmin(axis=1)],
                UNDETERMINED,
            ),
            has_letter / np.exp(-_SHARPNESS * gaps).sum(axis=1),
            ~has_letter | ((gaps < min_gap).sum(axis=1) > 1),
        )


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit n-gram log-likelihood ratios per bit, scaled so the two classes' closest languages average +1 and -1."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    weights = np.empty((counts.shape[1], code.shape[1]), np.float32)
    for bit, is_positive in enumerate(code.T > 0):
        positive_probs, negative_probs = (
            frequencies[mask].mean(axis=0) + _SMOOTHING / counts.shape[1]
            for mask in (is_positive, ~is_positive)
        )
        log_ratios = np.log(positive_probs / negative_probs)
        means = frequencies @ log_ratios
        low = means[~is_positive].max()
        high = means[is_positive].min()
        weights[:, bit] = (log_ratios - (low + high) / 2) / max((high - low) / 2, 0.01)
    return weights


def fit(labelled: DataFrame) -> LanguageModel:
    """Train a model in two passes over the rows with non-null ``text`` and ``lang``.

    Duplicate rows are all counted, but languages are weighted equally. With no usable rows, the model
    has no languages. To bound the model size, more than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    prepare_workers(labelled.sparkSession)
    labelled = labelled.selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    ).dropna()
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model takes at most {MAX_LANGUAGES} languages")

    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    language_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[language_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    code = build_codewords(len(languages))
    unweighted_model = LanguageModel(
        languages, code, _fit_bit_classifiers(counts, code), np.ones(code.shape)
    )

    with_margins = annotate_documents(
        labelled,
        lambda texts: [unweighted_model.margins(texts).tolist()],
        "margins array<double>",
    )
    # With a plain posexplode, Spark would add an empty-array filter that classifies every text a second time.
    by_bit = with_margins.select("lang", F.posexplode_outer("margins")).groupBy(
        "lang", "pos"
    )
    mean_signs = by_bit.agg(F.avg(F.sign("col")).alias("leaning")).filter(
        "leaning IS NOT NULL"
    )
    accuracy = np.full(code.shape, _SMOOTHING)
    for language, bit, mean_sign in mean_signs.collect():
        row = languages.index(language)
        accuracy[row, bit] += (1 + mean_sign * code[row, bit]) / 2
    return replace(
        unweighted_model, loss_weights=accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_gap: float = 0.3
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, based only on the full ``text``.

    A text is ambiguous if the distances to its two nearest codewords differ by less than ``min_gap``.
    Ties go to the first language in code point order. A text that is null or has no letters is marked
    ``und`` and ambiguous with score 0, as is every text if the model has no languages. All rows are
    kept, existing columns with those three names are replaced, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, ambiguous boolean"
    return annotate_documents(
        documents, lambda texts: broadcast_model.value.predict(texts, min_gap), schema
    )
