"""Reads and writes a tokenised corpus as flat binary files that a trainer can memory-map.

Each part holds a range of documents sorted by ``doc_id``, stored in three little-endian files:

- ``<part>.tokens``: the concatenated token ids of its documents, as unsigned 16- or 32-bit integers;
- ``<part>.offsets``: each document's start offset and the final end offset, as unsigned 64-bit integers;
- ``<part>.ids``: the document ids, as signed 64-bit integers.

The Parquet table ``manifest`` lists the parts with their ``token_base`` and ``document_base``, the
prefix sums that give their global offsets. Each task attempt writes to a unique name and only parts
listed in the manifest are read, so executor loss or task retries cannot corrupt the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waybill.llm.arrays import split_by_budget, to_list_array
from waybill.llm.encoding import Encoder, shared_encoder
from waybill.llm.words import from_bytes
from waybill.llm.workers import prepare_workers, split_batches
from waybill.operators.ordered import sum_preceding
from waybill.session import stage_as_parquet
from waybill.sources import files

_PARTS_SCHEMA = "number int, part string, dtype string, documents bigint, tokens bigint"
_TOKENS_PER_BATCH = 1 << 20
_BOUNDARY_BYTES = 64


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def _open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path)


class PartReader:
    """Reads one part, using memory mapping on locally mounted filesystems and range reads elsewhere."""

    def __init__(self, uri: str, dtype: str) -> None:
        self._system, self._path = _resolve_filesystem(uri)
        self._dtype = np.dtype(dtype)
        self.doc_ids = self._read("ids", np.dtype("<i8"))
        self.offsets = self._read("offsets", np.dtype("<u8")).view("<i8")

    def _read(
        self, suffix: str, dtype: np.dtype, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        path = f"{self._path}.{suffix}"
        is_local = isinstance(self._system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else self._system.open_input_file(path)
        ) as file:
            file.seek(start * dtype.itemsize)
            return np.frombuffer(
                file.read_buffer(
                    None if end is None else (end - start) * dtype.itemsize
                ),
                dtype,
            )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents at indices ``[start, stop)`` in this part."""
        return self._read(
            "tokens", self._dtype, int(self.offsets[start]), int(self.offsets[stop])
        )


def _write_part(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: Encoder, end_id: int
) -> tuple[int, int]:
    num_documents = num_tokens = 0
    with _open_output_stream(f"{uri}.tokens") as token_file, _open_output_stream(
        f"{uri}.offsets"
    ) as offset_file, _open_output_stream(f"{uri}.ids") as id_file:
        offset_file.write(np.zeros(1, "<u8"))
        for batch in split_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_file.write(np.insert(token_ids, offsets[1:], end_id))
            offset_file.write(
                (num_tokens + np.cumsum(np.diff(offsets) + 1)).astype("<u8")
            )
            id_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            num_documents += len(batch)
            num_tokens += len(token_ids) + len(batch)
    return num_documents, num_tokens


def write_tokens(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, write the parts to a new folder and return the manifest.

    A null or empty text is written as just ``end_id``. Rows with a null ``doc_id`` cannot be ordered and
    are dropped; rows with a duplicate ``doc_id`` are all written, sorted by text. Other columns are
    ignored, and empty input gives an empty manifest. The folder must be accessible to both Spark
    and PyArrow from every executor.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    max_token_id = max(
        end_id, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(folder)
    uri = files.make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        part_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
        counts = _write_part(
            chain([first_batch], batches),
            f"{uri}/{part_name}",
            shared_encoder(tokenizer_json.value, dtype),
            end_id,
        )
        columns = [
            pa.array([partition_id], pa.int32()),
            *(pa.array([value]) for value in (part_name, dtype, *counts)),
        ]
        yield pa.record_batch(
            columns, names=["number", "part", "dtype", "documents", "tokens"]
        )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).filter("doc_id IS NOT NULL")
    # One doc_id's texts may span parts. Spark collects a sample of the range keys, so use only a short text prefix.
    partitioned = texts.repartitionByRange(
        "doc_id", F.substring(F.col("text").cast("binary"), 1, _BOUNDARY_BYTES)
    )
    parts = stage_as_parquet(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _PARTS_SCHEMA
        )
    )
    for base_col, count_col in (
        ("token_base", "tokens"),
        ("document_base", "documents"),
    ):
        parts = sum_preceding(parts, [], ["number"], base_col, count_col)
    parts.hint("rebalance").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed output folder, with one row per part."""
    return spark.read.schema(
        f"{_PARTS_SCHEMA}, token_base bigint, document_base bigint"
    ).parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    If ``packed`` is set, ``token_ids`` is a binary column of little-endian 32-bit integers instead of an array.
    """
    prepare_workers(spark)
    uri = files.qualify_path(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            reader = PartReader(f"{uri}/{entry['part']}", entry["dtype"])
            for rows in split_by_budget(np.diff(reader.offsets), _TOKENS_PER_BATCH):
                part_offsets = reader.offsets[rows.start : rows.stop + 1]
                token_ids = reader.tokens(rows.start, rows.stop).astype("<i4")
                batch_offsets = part_offsets - part_offsets[0]
                columns = {
                    "doc_id": reader.doc_ids[rows],
                    "start": entry["token_base"] + part_offsets[:-1],
                    "n_tokens": np.diff(part_offsets),
                    "token_ids": (
                        from_bytes(token_ids, 4 * batch_offsets).cast(pa.binary())
                        if packed
                        else to_list_array(token_ids, batch_offsets)
                    ),
                }
                yield pa.record_batch(columns)

    manifest = read_manifest(spark, folder)
    num_partitions = (manifest.agg(F.max("number")).first()[0] or 0) + 1
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionById(num_partitions, "number").mapInArrow(
        read_parts, schema
    )
