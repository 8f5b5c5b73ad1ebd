"""An exact n-gram Jaccard self-join that groups near-duplicates using T-occurrence search.

This module converts texts to shingle sets and prunes those that cannot have a match; ``set_linking``
searches the rest with DivideSkip. Shingles are recomputed where needed, which is cheaper than storing
or shuffling them all. Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.frames import broadcast_if_small, short_lived_shuffles
from waybill.llm.set_linking import BLOCK_SETS, link_sets
from waybill.llm.shingles import shingle_sets
from waybill.llm.workers import annotate_documents
from waybill.operators.relational import lookup
from waybill.session import stage_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8
_PREFILTER_MARGIN = 1.6


def _with_shingle_sets(
    texts: DataFrame, shingle_words: int, sample_fraction: float
) -> DataFrame:
    """Add each set's ``size``, ``digest`` and the ``tokens`` in the lowest ``sample_fraction`` of the hash space."""
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def summarize_sets(
        batch: pa.Array,
    ) -> tuple[list[int], list[bytes], list[np.ndarray]]:
        sets = shingle_sets(batch, shingle_words)
        sampled_tokens = [
            tokens[: tokens.searchsorted(max_hash, "right")] for tokens in sets
        ]
        return (
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            sampled_tokens,
        )

    return annotate_documents(
        texts, summarize_sets, "size bigint, digest binary, tokens array<bigint>"
    )


def _group_identical_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each id's row count, set ``size`` and ``digest``, and the lowest id with that set (``first_id``)."""
    sets_by_id = (
        _with_shingle_sets(texts, shingle_words, 0)
        .groupBy("doc_id")
        .agg(F.max(F.struct("size", "digest")).alias("set"), F.count("*").alias("rows"))
    )
    sets = stage_as_parquet(sets_by_id.select("doc_id", "rows", "set.*"))
    first_ids = (
        sets.filter("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    )
    return stage_as_parquet(lookup(sets, first_ids, "digest"))


def _prefilter_candidates(
    texts: DataFrame, sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one representative id for each distinct set that may have a near-duplicate.

    A set cannot match if more than ``1 - threshold`` of its shingles occur in no other document. For
    most sets a fixed range of the hash space is enough to prove this, so only that range is counted.
    """
    sampled = _with_shingle_sets(
        texts, shingle_words, _PREFILTER_MARGIN * (1 - threshold)
    )
    # Use explode_outer: with explode, Spark adds an empty-array filter that shingles every text again.
    singleton_counts = (
        sampled.select("doc_id", F.explode_outer("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("doc_id").alias("doc_id"), F.count("token").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("lonely"))
    )
    is_candidate = f"rows > 1 OR (size - zeroifnull(lonely)) * {threshold.denominator} >= size * {threshold.numerator}"
    return (
        sets.filter("doc_id = first_id")
        .join(singleton_counts, "doc_id", "left")
        .filter(is_candidate)
    )


def _candidate_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each candidate's full set of ``tokens``, deduplicated to one row per id."""
    candidate_keys = broadcast_if_small(
        candidates.selectExpr("doc_id", "rows", "digest AS wanted")
    )
    tokens = F.when(F.expr("digest = wanted"), F.col("tokens")).alias("tokens")
    sets = stage_as_parquet(
        _with_shingle_sets(
            texts.join(candidate_keys, "doc_id"), shingle_words, 1
        ).select("doc_id", "rows", "size", tokens)
    )
    return sets.filter("rows = 1").union(
        sets.filter("rows > 1 AND tokens IS NOT NULL").distinct()
    )


def _shared_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets with enough shared shingles to match, listing those shingles by ascending frequency."""
    postings = sets.select("doc_id", "size", F.explode("tokens").alias("token"))
    doc_frequencies = postings.groupBy("token").count().filter("count > 1")
    return stage_as_parquet(
        lookup(postings, doc_frequencies, "token", "inner")
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "shared"
            )
        )
        .filter(
            f"bigint(size(shared)) * {threshold.denominator} >= size * {threshold.numerator}"
        )
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and its input row count (``rows``).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the lowest id in the document's connected component. A text shorter than
    ``shingle_words`` forms a single shingle; a null or blank text has none and is never linked.
    Rows that share an id are treated as one document, using their largest set. Rows with a null id
    are dropped, other columns are ignored, and empty input yields empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    with short_lived_shuffles(documents.sparkSession):
        sets = _group_identical_sets(texts, shingle_words)
        candidates = _candidate_sets(
            texts,
            _prefilter_candidates(texts, sets, shingle_words, exact_threshold),
            shingle_words,
        )
        components = link_sets(
            _shared_tokens(candidates, exact_threshold), exact_threshold, block_sets
        )
    # Documents without shingles use their own id as the join key to avoid skew on null.
    keyed_sets = sets.withColumn("first_id", F.coalesce("first_id", "doc_id"))
    return lookup(
        keyed_sets, components.withColumnRenamed("doc_id", "first_id"), "first_id"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, first_id) AS component_id",
        "rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the lowest-id document in each group from ``near_duplicate_groups``, with its columns unchanged.

    Rows that share an id are deduplicated to one with the longest text. Rows with a null id or no
    words belong to no group and are all kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, threshold)
    duplicates = stage_as_parquet(groups.filter("doc_id != component_id OR rows > 1"))
    unique_docs = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(documents["*"])
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    longest_row = F.max_by(
        F.struct(documents["*"]), F.struct(F.length("text"), "text")
    ).alias("row")
    deduplicated = (
        documents.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))
