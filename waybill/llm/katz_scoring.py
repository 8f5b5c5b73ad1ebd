"""Scores documents with a stored Katz model by shuffling their bigrams to the model's shards."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import find_run_offsets, hash_combine, segment_sums
from waybill.llm.katz import (
    CHUNK_BYTES,
    KatzModel,
    Lexicon,
    apply_discounts,
    find_sorted_indices,
)
from waybill.llm.packing import (
    group_by_destination,
    pack_columns,
    unpack,
    unpack_columns,
)
from waybill.llm.workers import prepare_workers, split_batches
from waybill.operators.relational import union_all

# Log probabilities are summed in fixed point so that results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32
_SUM_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]
_CONTEXT_STAT_COLUMNS = ["count", "total", "backoff"]


def back_off(
    levels: Sequence[tuple[np.ndarray, np.ndarray]], token_indices: np.ndarray
) -> np.ndarray:
    """Compute the log10 probabilities of the given tokens with recursive Katz backoff.

    Each level holds, for one n-gram order, every token's discounted probability (0 if the n-gram is
    unseen) and the log backoff weight of its context. Levels run from highest to lowest order, and
    the last level must have no zero probabilities.
    """
    (probability, backoff), *lower_levels = levels
    unseen = probability[token_indices] == 0
    log_probs = np.log10(probability[token_indices] + unseen)
    if unseen.any():
        log_probs[unseen] = backoff[token_indices[unseen]] + back_off(
            lower_levels, token_indices[unseen]
        )
    return log_probs


@dataclass(frozen=True)
class _BroadcastState:
    """State broadcast to every task: frequent-word statistics and the replica count of each hot shard."""

    lexicon: Lexicon
    bigram_ratios: list[float]
    frequent_figures: np.ndarray
    copies: dict[int, int]


def _extract_context_stats(contexts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    contexts = contexts.sort_by("context")
    return contexts["context"].to_numpy(), np.column_stack(
        [contexts[name].to_numpy() for name in _CONTEXT_STAT_COLUMNS]
    )


class _Shard:
    """Bigram counts and rare-word statistics for one model shard."""

    def __init__(self, rows: pa.Table, state: _BroadcastState) -> None:
        self.shared = state
        contexts, words, counts = unpack_columns(
            rows["packed"].drop_null().to_pylist()
        ) or np.empty((3, 0), np.int64)
        self.bigrams = pd.Index(hash_combine(words, hash_combine(contexts)))
        self.counts = np.append(counts, 0)
        self.rare, stats = _extract_context_stats(
            rows.drop_columns("packed").filter(pc.is_valid(rows["context"]))
        )
        self.rare_figures = np.vstack([stats, [0, 1, 0]])

    def figures(self, codes: np.ndarray) -> np.ndarray:
        """Look up each word's count, denominator and log backoff weight, defaulting to 0, 1 and 0 if not found."""
        stats = np.empty((len(codes), 3))
        stats[codes >= 0] = self.shared.frequent_figures[codes[codes >= 0]]
        stats[codes < 0] = self.rare_figures[
            find_sorted_indices(self.rare, codes[codes < 0])
        ]
        return stats.T

    def score(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each bigram's per-occurrence contribution to the ``_SUM_COLUMNS`` of a document."""
        totals = self.shared.lexicon.totals
        (_, denominator, backoff), (count, _, next_backoff) = self.figures(
            contexts
        ), self.figures(words)
        bigram_counts = self.counts[
            self.bigrams.get_indexer(hash_combine(words, hash_combine(contexts)))
        ]
        levels = [
            (
                apply_discounts(bigram_counts, self.shared.bigram_ratios) / denominator,
                backoff,
            ),
            (totals.unigram_probability(count.astype(np.int64)), np.zeros(len(words))),
        ]
        # A shard has a rare context's backoff weight only if it stores a bigram with that word. So the weight is added
        # up front in the rare word's own shard, and the next token subtracts whichever weight its shard looked up.
        log_probs = (
            back_off(levels, np.arange(len(words)))
            + (words < 0) * next_backoff
            - (contexts < 0) * backoff
        )
        base_log_probs = np.log10((count + 1) / (totals.tokens + totals.distinct + 1))
        return (
            np.column_stack(
                [
                    np.ones(len(words)),
                    count > 0,
                    base_log_probs / _FIXED_POINT_UNIT,
                    log_probs / _FIXED_POINT_UNIT,
                ]
            )
            .round()
            .astype(np.int64)
        )


def _sum_by_id(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    offsets = find_run_offsets(ids[order])
    return ids[order[offsets[:-1]]], segment_sums(values[order], offsets)


def _build_broadcast_state(model: KatzModel, num_texts: int) -> _BroadcastState:
    """Build the broadcast state, estimating each shard's lookups per text from its tokens per training text."""
    totals = model.totals
    frequent_contexts = (
        model.table("contexts")
        .where("context >= 0")
        .select("context", *_CONTEXT_STAT_COLUMNS)
        .distinct()
        .toArrow()
    )
    replicas_per_token = (
        num_texts / max(totals.texts, 1) * totals.shards / max(totals.tokens, 1)
    )
    replica_counts = model.table("bigrams").select(
        "shard", F.floor(F.col("tokens") * replicas_per_token).alias("copies")
    )
    hot_shards = dict(replica_counts.where("copies > 1").collect())
    return _BroadcastState(
        Lexicon(model.table("unigrams"), totals),
        model.bigram_ratios,
        _extract_context_stats(frequent_contexts)[1],
        hot_shards,
    )


def score(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per ``doc_id`` over the full ``text``.

    ``score`` is the text's log10 probability under the model. ``base_score`` is the same measure under
    a unigram baseline with add-one smoothing. A null or empty text is scored as just the end token.
    Rows with the same id are scored separately and summed. Rows with a null id are dropped, other
    columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).where("doc_id IS NOT NULL")
    state = _build_broadcast_state(model, texts.count())
    broadcast_state = spark.sparkContext.broadcast(state)
    num_shards = model.totals.shards
    num_buckets = num_shards + sum(state.copies.values())

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = broadcast_state.value.lexicon
        replica_counts = broadcast_state.value.copies
        for batch in split_batches(batches, CHUNK_BYTES):
            ids = batch["doc_id"].to_numpy()
            contexts, words, text_indices, counts = lexicon.bigrams(
                batch["text"], by_text=True
            )
            salt, requests = int(hash_combine(ids[:1])[0]), []
            for shard, rows in group_by_destination(lexicon.shard_of(contexts, words)):
                local_indices, unique_text_indices = pd.factorize(
                    text_indices[rows], sort=True
                )
                packed = pack_columns(
                    ids[unique_text_indices],
                    local_indices,
                    contexts[rows],
                    words[rows],
                    counts[rows],
                )
                requests.append(
                    {
                        "shard": shard,
                        "copy": salt % replica_counts.get(shard, 1),
                        "packed": packed,
                    }
                )
            yield pa.RecordBatch.from_pylist(requests)

    def score_requests(requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
        shard = _Shard(shard_rows, broadcast_state.value)
        all_ids = [np.empty(0, np.int64)]
        all_sums = [np.empty((0, len(_SUM_COLUMNS)), np.int64)]
        for request in requests["packed"]:
            ids, local_indices, contexts, words, counts = unpack(request.as_py())
            all_ids.append(ids)
            local_indices = local_indices.astype(np.min_scalar_type(len(ids)))
            all_sums.append(
                _sum_by_id(
                    local_indices, shard.score(contexts, words) * counts[:, None]
                )[1]
            )
        ids, sums = np.concatenate(all_ids), np.concatenate(all_sums)
        bucket_groups = group_by_destination(
            (hash_combine(ids) % np.uint64(num_buckets)).astype(np.int64)
        )
        partial_scores = [
            {"bucket": bucket, "packed": pack_columns(ids[rows], *sums[rows].T)}
            for bucket, rows in bucket_groups
        ]
        return pa.Table.from_pylist(
            partial_scores, pa.schema({"bucket": pa.int64(), "packed": pa.binary()})
        )

    def aggregate_scores(partial_scores: pa.Table) -> pa.Table:
        ids, *sums = unpack_columns(partial_scores["packed"].to_pylist())
        ids, sums = _sum_by_id(ids, np.column_stack(sums))
        return pa.table(
            [ids, *sums.T[:2], *sums.T[2:] * _FIXED_POINT_UNIT],
            names=["doc_id", *_SUM_COLUMNS],
        )

    model_rows = union_all(
        [
            model.table("bigrams").select("shard", "packed"),
            model.table("contexts").where("context < 0"),
        ]
    )
    hot_shards = spark.createDataFrame(
        pd.DataFrame(state.copies.items(), columns=["shard", "n"]),
        "shard bigint, n bigint",
    )
    replicated_rows = model_rows.join(
        F.broadcast(hot_shards), "shard", "left"
    ).selectExpr(*model_rows.columns, "explode(sequence(0, nvl(n, 1) - 1)) AS copy")
    requests = texts.mapInArrow(
        build_requests, "shard bigint, copy bigint, packed binary"
    )
    cogrouped = requests.groupBy("shard", "copy").cogroup(
        replicated_rows.groupBy("shard", "copy")
    )
    output_schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return (
        cogrouped.applyInArrow(score_requests, "bucket bigint, packed binary")
        .groupBy("bucket")
        .applyInArrow(aggregate_scores, output_schema)
    )
