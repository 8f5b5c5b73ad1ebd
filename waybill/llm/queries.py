"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``.

Each applies one operator to a whole table and returns a compact result that is easy to audit.
"""

from __future__ import annotations

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import (
    decontamination,
    jaccard_join,
    katz,
    katz_scoring,
    language_id,
    mixing,
    quality,
    sharding,
    token_files,
    top_k,
)
from waybill.session import make_scratch_folder

SHARDS = 16
MIX = mixing.MixConfig(
    weights=lambda sources: list(islice(cycle([5, 2, 1]), len(sources))),
    budget=1.5,
    max_epochs=2,
    shards=SHARDS,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    model = language_id.fit(documents.filter("NOT held_out"))
    return language_id.identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of the matched item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard assignment if one more shard were added."""
    documents = read_table(spark, data_dir, "documents")
    text_bytes = F.ifnull("text", F.lit("")).cast("binary")
    with_sizes = documents.withColumns(
        {
            "size": F.length(text_bytes).cast("bigint") + 1,
            "text_crc32": F.crc32(text_bytes),
        }
    )
    return sharding.assign_shards(with_sizes, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the fifth held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score(
        documents, quality.fit(documents, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every twentieth embedding, with components quantized to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose four-word shingles have at least 85% Jaccard similarity."""
    groups = jaccard_join.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log probability of every document under a Katz model, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    model = katz.fit(
        documents.filter(~_in_fold(2, 7)), make_scratch_folder(spark, "katz")
    )
    return katz_scoring.score(documents, model).select(
        "doc_id",
        _in_fold(2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    output_dir = make_scratch_folder(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file, end_id=0
    )
    stored_tokens = token_files.read_tokens(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    apportioned = mixing.apportion(read_table(spark, data_dir, "documents"), MIX)
    return apportioned.select("doc_id", "size", "source_size", "target", "taken")
