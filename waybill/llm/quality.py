"""A k-nearest-neighbour quality classifier in a latent semantic space.

Each text is represented as a bag of three kinds of terms: words, word shapes and word repetition gaps.
Latent semantic analysis of the whole corpus reduces the weighted term vectors to a few dimensions.
The vectors of a bounded set of labelled documents are broadcast, every document is compared with all
of them in blocks, and its nearest neighbours vote, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import from_list_array, hash_combine, offsets_to_segment_ids
from waybill.llm.frames import unique_column_name
from waybill.llm.words import WHITE_SPACE, split_words, to_bytes
from waybill.llm.workers import annotate_documents, prepare_workers, split_batches

THRESHOLD = 0.3
MAX_EXAMPLES = 8192
_WORD_TERMS = 128
_SHAPE_TERMS = 224
_GAP_CLASSES = 16
TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * _GAP_CLASSES
_TERM_SCALE = 1024
_PRODUCTS_AT_ONCE = 1 << 20


def _character_kind(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_KINDS = np.array([_character_kind(byte) for byte in range(256)], np.uint8)


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's length bucket and the character classes of its first byte and last two bytes."""
    data, offsets = to_bytes(vocabulary)
    first_positions = offsets[:-1]
    last_positions = offsets[1:] - 1
    hashes = hash_combine(np.digitize(np.diff(offsets), [5, 20]))
    for positions in (
        first_positions,
        np.maximum(last_positions - 1, first_positions),
        last_positions,
    ):
        hashes = hash_combine(_KINDS[data[positions]], hashes)
    return hashes


def _repetition_features(ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Encode each word's log-bucketed gap since it last occurred in its text, and whether the prior word's gap matches."""
    sorted_ids, positions = np.divmod(
        np.sort(ids.astype(np.int64) * len(ids) + np.arange(len(ids))), max(len(ids), 1)
    )
    is_repeat = (np.diff(sorted_ids) == 0) & (np.diff(text_indices[positions]) == 0)
    gaps = np.zeros(len(ids), np.int64)
    gaps[positions[1:]] = np.diff(positions) * is_repeat
    matches_previous_gap = (gaps > 0) & (gaps == np.roll(gaps, 1))
    return (
        np.minimum(np.frexp(gaps)[1], _GAP_CLASSES - 1)
        + _GAP_CLASSES * matches_previous_gap
    )


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies, in integer 1024ths so that sums are exact."""
    words = split_words(texts, WHITE_SPACE, lower=False)
    text_indices = offsets_to_segment_ids(words.bounds)
    term_groups = [
        (words.vocabulary_hashes() % _WORD_TERMS).astype(np.int16)[words.ids],
        (_hash_word_shapes(words.vocabulary) % _SHAPE_TERMS).astype(np.int16)[words.ids]
        + _WORD_TERMS,
        _repetition_features(words.ids, text_indices) + _WORD_TERMS + _SHAPE_TERMS,
    ]
    counts = sum(
        np.bincount(text_indices * TERMS + terms, minlength=len(texts) * TERMS)
        for terms in term_groups
    )
    frequencies = (
        counts.reshape(-1, TERMS) / np.maximum(np.diff(words.bounds), 1)[:, None]
    )
    return np.rint(np.sqrt(frequencies) * _TERM_SCALE)


def _term_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's term Gram matrix. An extra column holds document frequencies and the document count."""
    totals = np.zeros((TERMS + 1, TERMS + 1))
    for batch in split_batches(batches):
        vectors = term_vectors(batch["text"])
        totals[:TERMS, :TERMS] += vectors.T @ vectors
        totals[:, TERMS] += [*np.count_nonzero(vectors, axis=0), len(vectors)]
    flat_indices = np.flatnonzero(np.triu(totals))
    yield pa.record_batch(
        [flat_indices, totals.ravel()[flat_indices].astype(np.int64)],
        names=["cell", "total"],
    )


def fit_latent_basis(documents: DataFrame, dimensions: int) -> np.ndarray:
    """Fit the matrix that projects term vectors onto the top singular vectors of the corpus's TF-IDF matrix."""
    prepare_workers(documents.sparkSession)
    partial_sums = documents.selectExpr("string(text) AS text").mapInArrow(
        _term_products, "cell bigint, total bigint"
    )
    summed = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((TERMS + 1, TERMS + 1))
    totals.flat[summed["cell"].to_numpy()] = summed["total"].to_numpy()
    idf = 1 + np.log((1 + totals[TERMS, TERMS]) / (1 + totals[:TERMS, TERMS]))
    _, eigenvectors = np.linalg.eigh(
        totals[:TERMS, :TERMS] * np.outer(idf, idf), UPLO="U"
    )
    return idf[:, None] * eigenvectors[:, -dimensions:]


def embed(texts: pa.Array, basis: np.ndarray) -> np.ndarray:
    """Return unit-length latent vectors. A text without words gets the zero vector."""
    vectors = term_vectors(texts) @ basis
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """The latent basis, and the vectors and labels of the training examples."""

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted fraction of positive labels among each vector's nearest neighbours."""
        if not len(self.examples):
            return 0.5 * vectors.any(axis=1)
        kth = -min(self.neighbours, len(self.examples))
        block_size = max(_PRODUCTS_AT_ONCE // len(self.examples), 1)
        scores = np.zeros(len(vectors))
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.examples.T
            nearest = np.flatnonzero(
                similarities >= np.partition(similarities, kth, axis=1)[:, kth, None]
            )
            rows, example_indices = np.divmod(nearest, len(self.examples))
            weights = np.maximum(similarities.ravel()[nearest], 0)
            positive_weight, total_weight = (
                np.bincount(rows, w, len(similarities))
                for w in (weights * self.labels[example_indices], weights)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        return scores

    def score(self, texts: pa.Array) -> np.ndarray:
        """Embed each text and return its nearest-neighbour quality score."""
        return self.vote(embed(texts, self.basis))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 48,
    neighbours: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Fit the latent space on all texts and sample at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` columns. Labels other than 0 and 1 (including null) and
    labels with no matching document are ignored. Duplicate ids are reduced to their lowest label and
    one of their texts. The sample takes the first ids in a seeded random order.
    """
    basis = fit_latent_basis(documents, dimensions)
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    embedded = annotate_documents(
        labelled, lambda texts: [list(embed(texts, basis))], "vector array<float>"
    )
    examples = (
        embedded.groupBy("doc_id", "label")
        .agg(F.max("vector").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = from_list_array(examples["vector"])[0].reshape(-1, basis.shape[1])
    return QualityModel(basis, vectors, examples["label"].to_numpy(), neighbours)


def score(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add or replace column ``name`` with a quality score from 0 to 1, based only on the full ``text``.

    Examples tied with the k-th neighbour also vote. A null text or one without words has no neighbours
    and scores 0. A model without examples scores all other texts 0.5. All rows are kept, including
    duplicates and rows with null ids, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return annotate_documents(
        documents, lambda texts: [broadcast_model.value.score(texts)], f"{name} double"
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(documents, "score")
    return (
        score(documents, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
