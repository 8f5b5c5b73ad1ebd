"""Mixes sources to target weights using Sainte-Lague apportionment.

The token budget is split into equal blocks, which are allocated to sources by highest quotient. Each
output shard takes the next contiguous range of that allocation sequence, so it gets an integer number
of blocks from each source. A source's blocks are filled from its documents in a seeded random order
that repeats every epoch. A token here is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.frames import unique_column_name
from waybill.llm.offsets import HashOrder

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

MAX_SOURCES = 100_000
_MIN_BLOCKS = 1000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a function
    that returns the weights for the sources in code point order, null last. The mix has ``budget`` times
    the corpus's token count, and repeats no source more than ``max_epochs`` times. The block size is
    ``block_tokens``, reduced if the smallest target would otherwise get fewer than a thousand blocks.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    block_tokens: int = 2048
    shards: int = 16
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Each source's token count, token target and ``quotas`` (the number of blocks per shard)."""

    sources: list[Source]
    sizes: list[int]
    targets: list[Fraction]
    quotas: list[list[int]]
    block_tokens: int


def capped_targets(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap among the remaining targets."""
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total -= targets[index]
        remaining_weight -= weights[index]
    return targets


def sainte_lague(weights: Sequence[Fraction | int], num_blocks: int) -> list[int]:
    """Allocate each block to the highest quotient ``weight / (2 * allocated + 1)``, breaking ties by lowest index.

    Guaranteed blocks are allocated in bulk first, so the running time does not grow with ``num_blocks``.
    """
    total_weight = sum(weights)
    if not total_weight:
        return [0] * len(weights)
    bulk_blocks = max(num_blocks - len(weights), 0)
    allocated = [
        math.floor(Fraction(weight * bulk_blocks, total_weight) + Fraction(1, 2))
        for weight in weights
    ]
    quotients = [
        (-Fraction(weight, 2 * allocated[index] + 1), index)
        for index, weight in enumerate(weights)
    ]
    heapq.heapify(quotients)
    for _ in range(num_blocks - sum(allocated)):
        index = quotients[0][1]
        allocated[index] += 1
        heapq.heapreplace(
            quotients, (-Fraction(weights[index], 2 * allocated[index] + 1), index)
        )
    return allocated


def plan_mix(source_sizes: Mapping[Source, int], config: MixConfig) -> MixPlan:
    """Compute token targets and per-shard block quotas for the given source sizes."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    sizes = [source_sizes[source] for source in sources]
    weights = (
        config.weights(sources)
        if callable(config.weights)
        else [config.weights.get(s, 0) for s in sources]
    )
    if len(weights) != len(sources) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("every source needs a finite weight of 0 or more")
    targets = capped_targets(
        Fraction(config.budget) * sum(sizes),
        weights,
        [config.max_epochs * s for s in sizes],
    )
    min_target = min(filter(None, targets), default=0)
    block_tokens = max(min(config.block_tokens, min_target // _MIN_BLOCKS), 1)
    num_blocks = round(sum(targets) / block_tokens)
    # Adding blocks never reduces an allocation (house monotonicity), so successive differences give the shard quotas.
    cumulative_allocations = [
        sainte_lague(targets, num_blocks * shard // config.shards)
        for shard in range(config.shards + 1)
    ]
    quotas = [
        [after - before for before, after in zip(allocated, allocated[1:])]
        for allocated in zip(*cumulative_allocations)
    ]
    return MixPlan(sources, sizes, targets, quotas, block_tokens)


def apportion(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many tokens each document contributes to the mix, and to which shards.

    All rows are kept. These columns are added, replacing any existing ones with the same name:

    - ``size`` (the document's token count), ``source_size`` and the source's ``target``;
    - ``taken``: the number of its tokens within the source's blocks, summed over epochs. If the last
      block ends inside a document, only the prefix up to that point counts;
    - ``mix_shards``: the same allocation rounded to whole documents, as one shard number per copy. A copy
      is assigned to the block containing its midpoint, so a source misses its quota by at most half a document.

    A null ``source`` is treated as its own source, and a null or empty text has size 0. Duplicate rows
    and rows with a null ``doc_id`` each count separately. Empty input produces empty output. Raises
    ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    size = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )
    sort_hash = F.xxhash64(F.lit(config.seed), F.lit("mix"), "doc_id", "text")
    order = HashOrder(
        documents.withColumn("size", size), F.col("source"), sort_hash, F.col("size")
    )
    source_sizes = order.totals().limit(MAX_SOURCES + 1).collect()
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    plan = plan_mix(dict(source_sizes), config)

    offset_col = unique_column_name(documents, "offset")
    allocation_col = unique_column_name(documents, "share")
    allocations = documents.sparkSession.createDataFrame(
        [
            [
                (
                    source,
                    tokens,
                    float(target),
                    [blocks * plan.block_tokens for blocks in accumulate(quotas)],
                )
            ]
            for source, tokens, target, quotas in zip(
                plan.sources, plan.sizes, plan.targets, plan.quotas
            )
        ],
        f"{allocation_col} struct<source: string, size: bigint, target: double, shard_ends: array<bigint>>",
    )
    source = F.col(allocation_col)
    starts = F.transform(
        F.lit(list(range(config.max_epochs))),
        lambda epoch: epoch * source["size"] + F.col(offset_col),
    )
    quota = source["shard_ends"][config.shards - 1]
    tokens_per_epoch = F.transform(
        starts,
        lambda start: F.greatest(F.least(quota - start, F.col("size")), F.lit(0)),
    )
    midpoints = F.transform(starts, lambda start: start + F.shiftright("size", 1))
    shards = F.transform(
        midpoints,
        lambda midpoint: F.size(
            F.filter(source["shard_ends"], lambda end: end <= midpoint)
        ),
    )
    output_columns = {
        "source_size": source["size"],
        "target": source["target"],
        "taken": F.aggregate(
            tokens_per_epoch, F.lit(0).cast("bigint"), lambda acc, tokens: acc + tokens
        ),
        "mix_shards": F.filter(shards, lambda shard: shard < config.shards),
    }
    return (
        order.with_offsets(offset_col)
        .join(F.broadcast(allocations), F.col("source").eqNullSafe(source["source"]))
        .withColumns(output_columns)
        .drop(offset_col, allocation_col)
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by emitting each row, with its columns unchanged, once per copy assigned by ``apportion``."""
    metadata = F.struct("*").dropFields("text").alias("rest")
    apportioned = apportion(
        documents.select("doc_id", "source", "text", metadata), config
    )
    exploded = apportioned.select("text", "rest", F.explode("mix_shards"))
    return exploded.select(
        *(
            "text" if name == "text" else F.col("rest")[name].alias(name)
            for name in documents.columns
        )
    )
