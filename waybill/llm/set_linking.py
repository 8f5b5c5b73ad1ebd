"""Finds connected components of similar sets without enumerating the edges within a component.

The sets are partitioned into small blocks, each with its own inverted index, and every edge is found
by a DivideSkip search within a block. The algorithm has two phases:

1. *Blocking.* Sets are sorted by MinHash so that near-duplicates land in one block and are linked there.
   Leaders of large groups go through further passes, so a group of any size converges in a few passes.
2. *Cross-block linking.* Every set queries each block that may contain a match from a larger group,
   according to the prefix and positional filters. This phase misses no connection between groups.

A set is a row of ``doc_id``, ``size`` and ``shared``: its tokens that also occur in another set, in
ascending order of frequency. The remaining tokens cannot contribute to an overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import split_by_budget, from_list_array
from waybill.llm.divide_skip import InvertedIndex
from waybill.llm.frames import broadcast_if_small
from waybill.operators.graph import connected_components
from waybill.operators.relational import lookup
from waybill.session import stage_as_parquet

BLOCK_SETS = 256
_BLOCK_TOKENS = 1 << 19
_LARGE_GROUP = 4
_BLOCKED_SETS_SCHEMA = "doc_id bigint, size bigint, shared array<bigint>, block bigint, leader bigint, members bigint"


class _Block:
    """A block of sets with an inverted index and group labels, which are merged as matches are found."""

    def __init__(self, sets: pa.Table, groups: np.ndarray, threshold: Fraction) -> None:
        self.tokens, self.bounds = from_list_array(sets["shared"])
        self.sizes, self.shared = sets["size"].to_numpy(), np.diff(self.bounds)
        self.index = InvertedIndex(self.tokens, self.bounds)
        self.groups = groups.copy()
        self.share = threshold / (1 + threshold)

    def join(
        self, tokens: np.ndarray, size: int, group: int, mask: np.ndarray | bool = True
    ) -> list[int]:
        """Merge every other group containing a match for the query set into ``group``, and return their labels."""
        min_overlap = -(
            -(size + self.sizes) * self.share.numerator // self.share.denominator
        )
        is_candidate = (
            mask
            & (self.groups != group)
            & (min_overlap <= np.minimum(self.shared, len(tokens)))
        )
        merged_groups = []
        for match_idx in (
            self.index.search(tokens, min_overlap, is_candidate)
            if is_candidate.any()
            else ()
        ):
            merged_groups.append(int(self.groups[match_idx]))
            in_matched_group = self.groups == merged_groups[-1]
            self.groups[in_matched_group] = group
            is_candidate[in_matched_group] = False
        return merged_groups


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_sets: int
) -> Iterator[pa.Table]:
    for batch in batches:
        costs = np.maximum(
            batch["shared"].value_lengths().to_numpy(), _BLOCK_TOKENS // block_sets
        )
        for rows in split_by_budget(
            np.minimum(costs, _BLOCK_TOKENS // _LARGE_GROUP), _BLOCK_TOKENS
        ):
            yield pa.table(batch[rows])


def _link_within_block(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Group the similar sets in a block. A group's leader is the set with the highest fraction of shared tokens."""
    doc_ids = sets["doc_id"].to_numpy()
    row_indices = np.arange(len(sets))
    block = _Block(sets, row_indices, threshold)
    for row_idx, (start, end) in enumerate(zip(block.bounds, block.bounds[1:])):
        block.join(
            block.tokens[start:end],
            block.sizes[row_idx],
            row_idx,
            row_indices < row_idx,
        )
    by_shared_fraction = np.argsort(block.shared / block.sizes)
    leaders = dict(zip(block.groups[by_shared_fraction], doc_ids[by_shared_fraction]))
    group_sizes = np.bincount(block.groups, sets["members"].to_numpy()).astype(np.int64)
    group_columns = {
        "block": np.full(len(sets), doc_ids[0]),
        "leader": [leaders[group] for group in block.groups],
        "members": group_sizes[block.groups],
    }
    return pa.table(
        {name: sets[name] for name in ("doc_id", "size", "shared")} | group_columns
    )


def _run_blocking_pass(
    sets: DataFrame, threshold: Fraction, block_sets: int, seed: int
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_sets):
            yield from _link_within_block(block, threshold).to_batches()

    min_hash = F.array_min(
        F.transform("shared", lambda token: F.xxhash64(F.lit(seed), token))
    )
    keyed = sets.select("doc_id", "size", "shared", "members", min_hash.alias("key"))
    # Salt skewed MinHash keys into buckets small enough that most fit entirely within one block.
    salt_counts = keyed.groupBy("key").agg(
        F.ceil(F.count("*") / max(block_sets // 4, _LARGE_GROUP)).alias("pieces")
    )
    return stage_as_parquet(
        keyed.join(broadcast_if_small(salt_counts.filter("pieces > 1")), "key", "left")
        .withColumn("piece", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "pieces"))
        .repartition("key", "piece")
        .sortWithinPartitions("key", "piece", "size", "doc_id")
        .mapInArrow(link_partition, _BLOCKED_SETS_SCHEMA)
    )


def _assign_blocks(sets: DataFrame, threshold: Fraction, block_sets: int) -> DataFrame:
    """Add each set's ``block``, plus the ``leader`` and size (``members``) of its provisional group."""
    blocked_sets = last_pass = _run_blocking_pass(
        sets.withColumn("members", F.lit(1)), threshold, block_sets, 0
    )
    for seed in count(1):
        leaders = last_pass.filter(f"doc_id = leader AND members >= {_LARGE_GROUP}")
        last_pass = _run_blocking_pass(leaders, threshold, block_sets, seed)
        if last_pass.filter("doc_id != leader").isEmpty():
            return blocked_sets
        merges = broadcast_if_small(
            last_pass.selectExpr("doc_id AS leader", "struct(leader, members) AS later")
        )
        blocked_sets = (
            blocked_sets.join(merges, "leader", "left")
            .withColumns(
                {
                    name: F.coalesce(f"later.{name}", name)
                    for name in ("leader", "members")
                }
            )
            .drop("later")
        )


def _find_candidate_blocks(blocked_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the blocks each set must search: those that may contain a match from a larger group.

    The overlap of two matching sets is bounded by the length of either set's suffix, starting at their
    rarest common token. Each token of a set therefore has a ``reach``: the maximum size of a matching set.
    Tokens that occur in the same blocks, as a large group's do, share a ``spread`` hash and are routed together.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix = f"slice(shared, 1, int(greatest(size(shared) + 1 - (size * {numerator} + {denominator - 1}) DIV {denominator}, 0)))"
    postings = blocked_sets.selectExpr(
        "doc_id",
        "size",
        "block",
        "members",
        "leader",
        "size(shared) AS in_all",
        f"posexplode({prefix}) AS (at, token)",
    ).selectExpr(
        "doc_id",
        "size",
        "block",
        "token",
        f"bigint(in_all - at) * {numerator + denominator} DIV {numerator} - size AS reach",
        # Pack (group size, leader) into one numeric rank: unlike a struct, it supports hash aggregation.
        f"cast(members AS decimal(15)) * {2**64}BD + leader AS rank",
    )
    bound_aggs = [
        F.max("rank").alias("top_rank"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("top_reach"),
    ]
    is_candidate = "rank < top_rank AND reach >= least_size AND size <= top_reach"
    token_stats = (
        postings.groupBy("token", "block")
        .agg(*bound_aggs, F.min("rank").alias("low_rank"))
        .withColumnsRenamed(
            {"top_rank": "rank", "least_size": "size", "top_reach": "reach"}
        )
        .groupBy("token")
        .agg(
            *bound_aggs,
            F.min("low_rank").alias("low_rank"),
            F.bit_xor(F.xxhash64("block")).alias("spread"),
        )
    )
    cross_group_postings = stage_as_parquet(
        postings.join(
            broadcast_if_small(token_stats.filter("low_rank < top_rank")), "token"
        )
    )
    queries = (
        cross_group_postings.filter(is_candidate)
        .groupBy("doc_id", "size", "rank", "spread")
        .agg(F.max("reach").alias("reach"))
    )
    block_stats = cross_group_postings.groupBy("spread", "block").agg(*bound_aggs)
    return (
        lookup(queries, block_stats, "spread", "inner")
        .filter(is_candidate)
        .select("doc_id", "block")
        .distinct()
    )


def _link_across_blocks(
    blocked_sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between leaders, sufficient to connect all groups that have matching sets."""

    def find_edges(queries: pa.Table, sets: pa.Table) -> pa.Table:
        block = _Block(sets, sets["leader"].to_numpy(), threshold)
        tokens, offsets = from_list_array(queries["shared"])
        sizes = queries["size"].to_numpy()
        leaders = queries["leader"].to_numpy()
        edges = [
            (leader, other_leader)
            for start, end, size, leader in zip(offsets, offsets[1:], sizes, leaders)
            for other_leader in block.join(tokens[start:end], size, leader)
        ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    candidates = stage_as_parquet(_find_candidate_blocks(blocked_sets, threshold))
    # To limit skew, replicate heavily queried blocks and distribute their queries across the replicas.
    replica_counts = broadcast_if_small(
        candidates.groupBy("block").agg(
            F.ceil(F.count("*") / block_sets).alias("copies")
        )
    )
    salted = candidates.join(replica_counts, "block").selectExpr(
        "doc_id", "block", "pmod(xxhash64(doc_id), copies) AS copy"
    )
    queries = blocked_sets.select("doc_id", "size", "shared", "leader").join(
        broadcast_if_small(salted), "doc_id"
    )
    blocks = blocked_sets.join(replica_counts, "block").selectExpr(
        "size", "shared", "leader", "block", "explode(sequence(0, copies - 1)) AS copy"
    )
    # Both sides derive from one DataFrame, so re-alias their columns to avoid ambiguity in the cogroup.
    queries, blocks = (
        df.toDF(*df.columns).groupBy("block", "copy") for df in (queries, blocks)
    )
    return (
        queries.cogroup(blocks)
        .applyInArrow(find_edges, "a bigint, b bigint")
        .distinct()
    )


def link_sets(
    sets: DataFrame, threshold: Fraction, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return each set's ``doc_id`` and ``component_id``, the minimum id in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold``. The block size does
    not affect the result.
    """
    blocked_sets = _assign_blocks(sets, threshold, block_sets)
    components = connected_components(
        _link_across_blocks(blocked_sets, threshold, block_sets)
    ).withColumnRenamed("node", "leader")
    labelled = stage_as_parquet(
        blocked_sets.join(components, "leader", "left").selectExpr(
            "doc_id", "coalesce(component, leader) AS name"
        )
    )
    component_ids = labelled.groupBy("name").agg(F.min("doc_id").alias("component_id"))
    return lookup(labelled, component_ids, "name", "inner").drop("name")
