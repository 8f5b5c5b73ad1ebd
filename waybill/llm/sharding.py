"""Sharding by weighted rendezvous hashing, using only built-in DataFrame functions.

Each key is scored against every shard and assigned to the highest-scoring one. A score depends only
on the key and that shard's id and weight. Adding a shard therefore moves rows only to the new shard,
and removing a shard moves only the rows it held.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.offsets import HashOrder

Shards = int | Mapping[int, float]


def shard_of(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard for a key. ``shards`` is a count of equally weighted shards, or a map of shard id to weight.

    The score is ``ln(u) / weight`` for a uniform hash ``u``, so a shard is selected with probability
    proportional to its weight (Schindelhauer and Schomaker, 2005). Ties go to the higher shard id.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((F.ln(uniform) / weight).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.zip_with(
            F.lit(list(weights)), F.lit(list(map(float, weights.values()))), score_shard
        )
    )["shard"]


def assign_shards(
    documents: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position within the shard in a seeded random order.

    All rows are kept regardless of text, and existing columns with those names are replaced. Rows with
    the same key, including null, share a shard, and get adjacent slots if their texts are also equal.
    Empty input gives empty output. Neither a shard nor a key's texts are forced into a single task.
    """
    sharded = documents.withColumn("shard", shard_of(F.col(key), shards, seed))
    sort_hash = F.xxhash64(F.lit(seed), F.lit("slot"), key, "text")
    return HashOrder(sharded, F.col("shard"), sort_hash, F.lit(1)).with_offsets("slot")


def find_shard_moves(
    documents: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the keys that change shard between two layouts, with ``from_shard`` and ``to_shard``."""
    assignments = documents.select(
        key,
        shard_of(F.col(key), old_shards, seed).alias("from_shard"),
        shard_of(F.col(key), new_shards, seed).alias("to_shard"),
    )
    return assignments.filter("from_shard != to_shard")
