"""Runs file streams that incrementally update tables.

Rows can arrive days late and duplicated, and each must be counted exactly once. A watermark would
drop late rows, and without one Spark's state store would grow unbounded. The stored tables therefore
act as the state: each micro-batch reads only the time ranges it affects and writes under its own
batch name. On restart Spark replays the uncommitted batch, and tables that already contain that
batch skip it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.decoding import allow_duplicate_json_keys, decode_requests
from waybill.operators.relational import use_all_cores
from waybill.session import cached, run_in_parallel
from waybill.sources import files
from waybill.sources.keyed import KeyedTable
from waybill.sources.schemas import APP_REQUESTS, DELIVERIES, TableSpec
from waybill.sources.table import Table

MAX_FILES = 1000
COMPACT_EVERY = 256
CACHED_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Output:
    """An output that a stream updates incrementally.

    ``update`` takes a micro-batch and its name, ``read`` returns the current result, and ``tables``
    lists the backing tables.
    """

    update: Callable[[DataFrame, str], None]
    read: Callable[[], DataFrame]
    tables: Sequence[Table | KeyedTable]


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame and the transformation that prepares each micro-batch for the sinks.

    ``prepare`` is part of the micro-batch's query plan, so a sink's filters are still pushed down past it.
    ``spread`` repartitions the input to ``prepare``, unless it was already repartitioned for caching.
    """

    stream: DataFrame
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    spread: Callable[[DataFrame], DataFrame] = lambda df: df


def read_file_stream(
    spark: SparkSession, path: str, spec: TableSpec, max_files: int = MAX_FILES
) -> DataFrame:
    """Stream Parquet files from ``path``, reading at most ``max_files`` per micro-batch."""
    if files.is_file(spark, path):
        # Spark's file source requires a directory or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(spec.schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def create_request_source(
    spark: SparkSession, path: str, max_files: int = MAX_FILES
) -> StreamSource:
    """Create a source that streams and decodes the request log."""
    allow_duplicate_json_keys(spark)
    return StreamSource(
        read_file_stream(spark, path, APP_REQUESTS, max_files),
        decode_requests,
        use_all_cores,
    )


def create_delivery_source(
    spark: SparkSession, path: str, max_files: int = MAX_FILES
) -> StreamSource:
    """Create a source that streams new delivery files."""
    return StreamSource(read_file_stream(spark, path, DELIVERIES, max_files))


def _repartition_for_cache(source: StreamSource, batch_df: DataFrame) -> DataFrame:
    """Repartition by row count if any partition is too large, since file splits expand greatly when cached."""
    partition_counts = batch_df.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_counts.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    if (max_partition_rows or 0) <= CACHED_ROWS_PER_TASK:
        return source.spread(batch_df)
    parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
    return batch_df.repartition(
        max(math.ceil(total_rows / CACHED_ROWS_PER_TASK), parallelism)
    )


def _process_micro_batch(
    source: StreamSource, sinks: Sequence[Output], batch_df: DataFrame, batch: str
) -> None:
    if len(sinks) == 1:
        sinks[0].update(source.prepare(source.spread(batch_df)), batch)
        return
    with cached(
        source.prepare(_repartition_for_cache(source, batch_df))
    ) as prepared_df:
        # Materialize the cache first, or each concurrent sink would recompute the rows on its own executors.
        prepared_df.count()
        run_in_parallel(
            prepared_df.sparkSession,
            lambda sink: sink.update(prepared_df, batch),
            sinks,
        )


def start(
    source: StreamSource,
    sinks: Sequence[Output],
    checkpoint_dir: str,
    every: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start a streaming query that updates the sinks, resuming from ``checkpoint_dir``.

    If ``every`` sets a trigger interval, such as '1 minute', the query runs until stopped. Otherwise
    it processes the available files and terminates. Small files are compacted every ``compact_every``
    micro-batches; compacting more often speeds up reads but increases write amplification.
    """
    spark = source.stream.sparkSession
    tables = [table for sink in sinks for table in sink.tables]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the checkpoint's query ID in the batch name.
        batch = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
        )
        with ExitStack() as stack:
            for table in tables:
                stack.enter_context(table.listed_once())
            _process_micro_batch(source, sinks, batch_df, batch)
            if (batch_id + 1) % compact_every == 0:
                run_in_parallel(
                    spark,
                    lambda table: table.compact(max(compact_every // 2, 1)),
                    tables,
                )

    writer = source.stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def process_available_files(
    source: StreamSource,
    sinks: Sequence[Output],
    checkpoint_dir: str,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Process the files that have arrived since the last run, blocking until done."""
    start(source, sinks, checkpoint_dir, compact_every=compact_every).awaitTermination()
