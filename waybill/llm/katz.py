"""A Katz backoff language model over word bigrams, stored in sharded Parquet tables.

Good-Turing discounting applies to counts up to ``MAX_DISCOUNTED_COUNT``. Each context's leftover
probability mass goes to the words never seen after it, through a backoff weight that makes its
probabilities sum to exactly 1. The leftover unigram mass is the probability of an unknown word.
No n-grams are pruned.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which also
serves as the context of its first word. Words are identified by 63-bit hashes.

A model folder contains ``unigrams`` (one row per word), ``bigrams`` (one row per shard, with packed
columns), ``contexts`` (counts and backoff weights, replicated to each shard that needs them) and
``model.json``. Only the statistics for a bounded number of frequent words are ever broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    find_run_offsets,
    hash_combine,
    offsets_to_segment_ids,
    segment_sums,
    unique_counts,
)
from waybill.llm.frames import short_lived_shuffles
from waybill.llm.packing import (
    group_by_destination,
    pack_columns,
    unpack,
    unpack_columns,
)
from waybill.llm.words import WHITE_SPACE, split_words
from waybill.llm.workers import prepare_workers, split_batches
from waybill.operators.relational import lookup
from waybill.session import stage_as_parquet
from waybill.sources import files

MAX_DISCOUNTED_COUNT = 5
FREQUENT_WORDS = 1 << 19
SHARD_TOKENS = 1_500_000
CHUNK_BYTES = 4 << 20

_SIGN_BIT = np.uint64(1 << 63)
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))
_TABLE_SCHEMAS = {
    "unigrams": "word bigint, count bigint",
    "bigrams": "shard bigint, tokens bigint, count_of_counts array<bigint>, packed binary",
    "contexts": "shard bigint, context bigint, count bigint, total bigint, backoff double",
}


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Compute Katz discount ratios for counts 0 to ``MAX_DISCOUNTED_COUNT + 1`` from the count-of-counts.

    The ratio is 1 where the estimate is undefined or not a valid discount, as in a tiny or very
    repetitive corpus.
    """
    ratios = [1.0] * (MAX_DISCOUNTED_COUNT + 2)
    singletons = count_of_counts[1]
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * count_of_counts[MAX_DISCOUNTED_COUNT + 1]
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if count_of_counts[count] and singletons > cutoff_mass:
            turing_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            if (
                0
                < (
                    ratio := (turing_ratio * singletons - cutoff_mass)
                    / (singletons - cutoff_mass)
                )
                < 1
            ):
                ratios[count] = ratio
    return ratios


def apply_discounts(counts: np.ndarray, ratios: Sequence[float]) -> np.ndarray:
    """Multiply each count by its discount ratio."""
    return counts * np.take(ratios, counts, mode="clip")


def find_sorted_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is not found."""
    indices = np.searchsorted(keys, values)
    return (
        np.where(keys.take(indices, mode="clip") == values, indices, -1)
        if len(keys)
        else indices - 1
    )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary as negative hashes, each token's vocabulary index, and per-text offsets."""
    words = split_words(texts, WHITE_SPACE)
    hashes = (np.append(words.vocabulary_hashes(), _END_TOKEN_HASH) | _SIGN_BIT).view(
        np.int64
    )
    return (
        hashes,
        np.insert(words.ids, words.bounds[1:], len(hashes) - 1),
        words.bounds + np.arange(len(texts) + 1),
    )


@dataclass(frozen=True)
class UnigramStats:
    """Unigram-level statistics and the number of bigram shards."""

    texts: int
    tokens: int
    distinct: int
    ratios: list[float]
    unknown_count: float
    denominator: int
    frequent_words: int
    shards: int

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probability for each count, where 0 denotes an unknown word."""
        return (
            np.where(
                counts > 0, apply_discounts(counts, self.ratios), self.unknown_count
            )
            / self.denominator
        )


class Lexicon:
    """Encodes words as integer codes and assigns bigrams to shards.

    Frequent words are encoded by rank, which packs into few bytes. Rare words keep their negative hash.
    """

    def __init__(self, unigrams: DataFrame, totals: UnigramStats) -> None:
        top_words = (
            unigrams.orderBy(F.desc("count"), "word")
            .limit(totals.frequent_words)
            .toArrow()
        )
        self.totals = totals
        self.counts = top_words["count"].to_numpy()
        self._ranks = np.argsort(top_words["word"].to_numpy())
        self._hashes = top_words["word"].to_numpy()[self._ranks]

    def bigrams(
        self, texts: pa.Array, by_text: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct bigrams as context, word, text index (0 unless ``by_text``) and count, sorted in that order."""
        hashes, tokens, offsets = tokenize(texts)
        indices = find_sorted_indices(self._hashes, hashes)
        hashes[indices >= 0] = self._ranks[indices[indices >= 0]]
        codes, code_indices = np.unique(hashes, return_inverse=True)
        tokens = code_indices[tokens]
        shape = (len(codes), len(codes), len(texts))
        keys, counts = unique_counts(
            np.ravel_multi_index(
                (np.roll(tokens, 1), tokens, offsets_to_segment_ids(offsets) * by_text),
                shape,
            )
        )
        contexts, words, text_indices = np.unravel_index(keys, shape)
        return codes[contexts], codes[words], text_indices, counts

    def shard_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the shard id of each bigram.

        Bigrams ending in a rare word are partitioned by that word, so its count can be computed within
        the shard. The rest are partitioned by context, with hot contexts salted by word to avoid skew.
        """
        is_hot = (contexts >= 0) & (contexts < 8 * self.totals.shards)
        keys = np.where(words < 0, words, contexts + is_hot * (words + 1) * (1 << 32))
        return (hash_combine(keys) % np.uint64(self.totals.shards)).astype(np.int64)


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model stored in a folder."""

    spark: SparkSession
    folder: str
    totals: UnigramStats
    bigram_ratios: list[float]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model from the output folder of a completed ``fit``."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        return cls(
            spark, folder, UnigramStats(**metadata["totals"]), metadata["bigram_ratios"]
        )

    def table(self, name: str) -> DataFrame:
        """Read the ``unigrams``, ``bigrams`` or ``contexts`` table."""
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}"
        )


def _materialize_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}")


def _count_unigrams(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, CHUNK_BYTES):
            hashes, tokens, _ = tokenize(batch["text"])
            yield pa.record_batch({"word": hashes, "count": np.bincount(tokens)})

    return (
        texts.mapInArrow(count_per_batch, _TABLE_SCHEMAS["unigrams"])
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _compute_unigram_stats(
    unigrams: DataFrame, frequent_words: int, shard_tokens: int
) -> UnigramStats:
    num_texts, num_tokens, vocab_size, *count_of_counts = unigrams.selectExpr(
        f"zeroifnull(sum(count) FILTER (WHERE word = {(_END_TOKEN_HASH | _SIGN_BIT).view(np.int64)}))",
        "zeroifnull(sum(count))",
        "count(*)",
        *(f"count_if(count = {count})" for count in range(MAX_DISCOUNTED_COUNT + 2)),
    ).first()
    ratios = good_turing_discounts(count_of_counts)
    leftover_mass = sum(
        (1 - ratio) * count * num_words
        for count, (ratio, num_words) in enumerate(zip(ratios, count_of_counts))
    )
    num_shards = max(math.ceil(num_tokens / shard_tokens), 1)
    return UnigramStats(
        num_texts,
        num_tokens,
        vocab_size,
        ratios,
        leftover_mass or 1,
        num_tokens + (not leftover_mass),
        frequent_words,
        num_shards,
    )


def _count_bigrams(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, CHUNK_BYTES):
            contexts, words, _, counts = lexicon.value.bigrams(
                batch["text"], by_text=False
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "packed": pack_columns(
                            contexts[indices], words[indices], counts[indices]
                        ),
                    }
                    for shard, indices in group_by_destination(
                        lexicon.value.shard_of(contexts, words)
                    )
                ]
            )

    def merge_counts(partials: pa.Table) -> pa.Table:
        contexts, words, counts = unpack_columns(partials["packed"].to_pylist())
        order = np.lexsort((words, contexts))
        offsets = find_run_offsets(contexts[order], words[order])
        counts = segment_sums(counts[order], offsets)
        first_indices = order[offsets[:-1]]
        shard_row = {
            "shard": partials["shard"][0].as_py(),
            "tokens": counts.sum(),
            "count_of_counts": np.bincount(
                counts[counts <= MAX_DISCOUNTED_COUNT + 1],
                minlength=MAX_DISCOUNTED_COUNT + 2,
            ),
            "packed": pack_columns(
                contexts[first_indices], words[first_indices], counts
            ),
        }
        return pa.Table.from_pylist([shard_row])

    partial_counts = texts.mapInArrow(count_per_batch, "shard bigint, packed binary")
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, _TABLE_SCHEMAS["bigrams"]
    )


def _compute_backoff_weights(
    bigrams: DataFrame, lexicon: Broadcast, ratios: list[float]
) -> DataFrame:
    """Compute backoff weights. A context with no leftover mass gets a pseudocount of 1 so it can still back off."""

    def aggregate_shard(shard: int, packed: bytes) -> pa.RecordBatch:
        contexts, words, counts = unpack(packed)
        is_rare = words < 0
        rare_words, rare_indices = np.unique(words[is_rare], return_inverse=True)
        word_counts = lexicon.value.counts.take(words, mode="clip")
        word_counts[is_rare] = np.bincount(rare_indices, counts[is_rare])[rare_indices]
        offsets = find_run_offsets(contexts)
        seen_contexts = contexts[offsets[:-1]]
        all_contexts = np.append(
            seen_contexts,
            rare_words[find_sorted_indices(seen_contexts, rare_words) < 0],
        )
        sums = {
            "count": counts,
            "freed": counts - apply_discounts(counts, ratios),
            "covered": lexicon.value.totals.unigram_probability(word_counts),
        }
        sums = {
            name: np.pad(
                segment_sums(values, offsets),
                (0, len(all_contexts) - len(seen_contexts)),
            )
            for name, values in sums.items()
        }
        return pa.record_batch(
            {
                "shard": np.full(len(all_contexts), shard),
                "context": all_contexts,
                **sums,
            }
        )

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed in zip(*batch.columns):
                yield aggregate_shard(shard.as_py(), packed.as_py())

    schema = "shard bigint, context bigint, count bigint, freed double, covered double"
    partial_sums = stage_as_parquet(
        bigrams.select("shard", "packed").mapInArrow(aggregate_shards, schema)
    )
    weights = (
        partial_sums.groupBy("context")
        .agg(*(F.sum(name).alias(name) for name in ("count", "freed", "covered")))
        .withColumn("total", F.expr("count + int(freed = 0)"))
        .selectExpr(
            "context",
            "count",
            "total",
            "log10(if(freed = 0, 1, freed) / total / (1 - covered)) AS backoff",
        )
    )
    return lookup(partial_sums.select("shard", "context"), weights, "context", "inner")


def fit(
    documents: DataFrame,
    folder: str,
    frequent_words: int = FREQUENT_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> KatzModel:
    """Fit a model on all tokens in the ``text`` column and save it to a new folder.

    A null or empty text contributes only the end token, duplicate rows are each counted, and other
    columns are ignored. Empty input yields a model that treats every word as unknown, with
    probability 1. ``frequent_words`` limits the broadcast size and ``shard_tokens`` limits per-task
    memory; neither affects the model's probabilities.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.selectExpr("string(text) AS text")
    with short_lived_shuffles(spark):
        unigrams = _materialize_table(_count_unigrams(texts), folder, "unigrams")
        totals = _compute_unigram_stats(unigrams, max(frequent_words, 1), shard_tokens)
        lexicon = spark.sparkContext.broadcast(Lexicon(unigrams, totals))
        bigrams = _materialize_table(_count_bigrams(texts, lexicon), folder, "bigrams")
        sum_exprs = (
            f"zeroifnull(sum(count_of_counts[{count}]))"
            for count in range(MAX_DISCOUNTED_COUNT + 2)
        )
        ratios = good_turing_discounts(bigrams.selectExpr(*sum_exprs).first())
        _materialize_table(
            _compute_backoff_weights(bigrams, lexicon, ratios), folder, "contexts"
        )
    lexicon.destroy()
    files.write_json(
        spark,
        f"{folder}/model.json",
        {"totals": asdict(totals), "bigram_ratios": ratios},
    )
    return KatzModel.load(spark, folder)
