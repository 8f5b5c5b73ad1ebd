"""From raw documents to a sharded training mix, in five stages.

Each stage takes the SparkSession, the previous stage's output DataFrame and the data directory. All
stages except the last preserve the input columns. Empty input produces empty output at every stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from waybill.llm import decontamination, jaccard_join, mixing, quality, sharding
from waybill.llm.queries import MIX, SHARDS, read_table, training_labels
from waybill.session import build_session, stage_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the nearest-neighbour classifier, including those with null or blank text.

    The classifier is trained on the documents and labels in ``sf_dir``. Predictions depend only on the text.
    """
    model = quality.fit(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Rows with the
    same id are deduplicated. Rows with a null id or no words are not clustered and are retained.
    """
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null or empty text are retained."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to approximate the target source weights.

    Each row is sampled at most twice. Null is treated as its own source.
    """
    return mixing.mix_sources(docs, MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Rows with the same id, including null, go to the same shard."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_copies", drop_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir", help="new folder for the mix, with one subfolder per shard"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.partitionBy("shard").parquet(
        arguments.output_dir
    )
