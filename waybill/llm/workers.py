"""Runs NumPy code on the executors over bounded-size Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import waybill
from waybill.llm.arrays import split_by_budget
from waybill.llm.frames import add_struct_fields
from waybill.session import make_scratch_folder
from waybill.sources import files

SLICE_BYTES = 2 << 20
_CODE_ARCHIVE_NAME = "waybill-code.zip"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 512


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(3 * SLICE_BYTES))
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if any(path.endswith(_CODE_ARCHIVE_NAME) for path in sc.listFiles):
        return
    package_dir = Path(waybill.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from a --py-files archive, which the executors already have.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{make_scratch_folder(spark, 'code')}/{_CODE_ARCHIVE_NAME}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about ``max_bytes`` to bound memory use. Individual texts are never split."""
    return split_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of ``text``."""
    for batch in batches:
        for rows in text_slices(batch["text"], max_bytes):
            yield batch[rows]


def annotate_documents(
    documents: DataFrame, annotate_fn: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, which ``annotate_fn`` computes from an array of texts.

    Only ``text`` is sent to the Python workers, with no shuffle. Existing columns with the same names are replaced.
    """
    prepare_workers(documents.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for rows in text_slices(texts):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(annotate_fn(texts[rows]), arrow_type)
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    return add_struct_fields(
        documents,
        F.arrow_udf(annotate_batch, struct_type)(F.col("text").cast("string")),
        struct_type.names,
    )
