"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered folder and is committed once Spark creates its ``_SUCCESS`` marker::

    fact_deliveries/write=00000001-append-load-1/period=2024-08/part-....parquet

Files are never overwritten, so readers see a consistent snapshot while a job runs, failed writes are
ignored, and earlier versions remain readable. A write can have a batch name; batches that are
already committed are skipped, making reruns idempotent. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.sources import files

PeriodFilter = Callable[[str], bool]

_WRITE_FOLDER_PATTERN = re.compile(r"write=(\d+)-(append|replace|patch)-(.*)")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]*")
_MIN_PARTITIONS = 512


@cache
def _parse_column_types(schema: str) -> Mapping[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    null_exprs = (
        f"cast(NULL AS {dtype}) AS `{name}`"
        for name, dtype in _parse_column_types(schema).items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


@dataclass(frozen=True)
class TableLayout:
    """The partitioning and sort order of a large table, used for partition pruning and data skipping.

    ``period`` is a SQL expression for a row's partition value, and each file is sorted by ``sort_by``.
    """

    period: str
    sort_by: tuple[str, ...] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Shuffle into about one partition per period and sort. Rebalancing merges small ones and splits large ones."""
        num_partitions = max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            _MIN_PARTITIONS,
        )
        return (
            df.withColumn(
                "period", F.expr(f"coalesce(cast({self.period} AS string), 'none')")
            )
            .hint("rebalance", num_partitions, "period")
            .sortWithinPartitions("period", *self.sort_by)
        )


@dataclass(frozen=True)
class CommittedWrite:
    """Metadata for a committed write, including its success ``marker`` path and data folders by period."""

    version: int
    kind: str
    batch: str
    marker: str
    folders: dict[str, str]


class Table:
    """A versioned table with a declared schema. Reads return no rows until the first write commits."""

    file_format = "parquet"
    file_options: Mapping[str, str] = {"compression": "zstd"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: TableLayout | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.layout = layout
        self._types = _parse_column_types(schema)
        self._finished: dict[str, CommittedWrite] = {}
        self._listing: list[str] | None = None

    @property
    def columns(self) -> list[str]:
        return list(self._types)

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the directory listing within the context. This instance must be the table's only writer."""
        self._listing = self._write_names()
        try:
            yield
        finally:
            self._listing = None

    def writes(self) -> list[CommittedWrite]:
        """Return the committed writes, oldest first."""
        names = self._write_names()
        for name in names:
            folder = f"{self.path}/{name}"
            if name not in self._finished and files.exists(
                self.spark, marker := f"{folder}/_SUCCESS"
            ):
                version, mode, batch_name = _WRITE_FOLDER_PATTERN.fullmatch(
                    name
                ).groups()
                self._finished[name] = CommittedWrite(
                    int(version), mode, batch_name, marker, self._data_folders(folder)
                )
        return [self._finished[name] for name in names if name in self._finished]

    def version(self, as_of: datetime | None = None) -> int:
        """Return the latest committed version, optionally as of a UTC timestamp, or 0 if there is none."""
        for write in reversed(self.writes()):
            if (
                as_of is None
                or files.get_modification_time(self.spark, write.marker) <= as_of
            ):
                return write.version
        return 0

    def has(self, batch_name: str) -> bool:
        return bool(batch_name) and any(
            write.batch == batch_name for write in self.writes()
        )

    def is_empty(self) -> bool:
        return not self.writes() or self.read().isEmpty()

    def read(
        self, period_filter: PeriodFilter | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one at ``version``. Partitions are pruned before their files are listed."""
        folders = self._live_folders(version)
        return self._scan(
            [
                path
                for period in folders
                if not period_filter or period_filter(period)
                for path in folders[period]
            ]
        )

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows written by the given batch."""
        writes = [write for write in self.writes() if write.batch == batch_name]
        return self._scan([path for write in writes for path in write.folders.values()])

    def append(self, df: DataFrame, batch_name: str = "") -> None:
        self._write(df, "append", batch_name)

    def replace(self, df: DataFrame, batch_name: str = "") -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._write(df, "replace", batch_name)

    def replace_periods(self, df: DataFrame, batch_name: str = "") -> None:
        """Replace only the partitions present in ``df``, like a dynamic partition overwrite."""
        self._write(df, "patch", batch_name)

    def load_if_empty(self, build_df: Callable[[], DataFrame]) -> bool:
        """Seed the table if it is missing or empty, and return whether it was seeded."""
        if was_empty := self.is_empty():
            self.replace(build_df())
        return was_empty

    def scattered_periods(
        self, max_folders: int = 1, version: int | None = None
    ) -> set[str]:
        """Return the partitions fragmented across more than ``max_folders`` write folders."""
        return {
            period
            for period, paths in self._live_folders(version).items()
            if len(paths) > max_folders
        }

    def compact(
        self,
        max_folders: int = 1,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact fragmented partitions, applying ``transform`` to their rows."""
        if fragmented_periods := self.scattered_periods(max_folders):
            self.replace_periods(transform(self.read(fragmented_periods.__contains__)))

    def unused_folders(self, oldest_version: int) -> list[str]:
        """Return the data folders unreferenced by ``oldest_version`` or any later version, for retention cleanup."""
        referenced_paths = {
            path
            for paths in self._live_folders(oldest_version).values()
            for path in paths
        }
        older_writes = [
            write for write in self.writes() if write.version < oldest_version
        ]
        return [
            path
            for write in older_writes
            for path in write.folders.values()
            if path not in referenced_paths
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"cast(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self._types.items()
            )
        )

    def _write(self, df: DataFrame, mode: str, batch_name: str) -> None:
        if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"a batch name holds only letters, digits, '_', '.' and '-': {batch_name!r}"
            )
        if self.has(batch_name):
            return
        max_version = max(
            (
                int(_WRITE_FOLDER_PATTERN.fullmatch(name)[1])
                for name in self._write_names()
            ),
            default=0,
        )
        name = f"write={max_version + 1:08d}-{mode}-{batch_name}"
        if self._listing is not None:
            self._listing.append(name)
        self._save(self.conform(df), f"{self.path}/{name}")

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = (
            self.layout.arrange(df).write.partitionBy("period")
            if self.layout
            else df.write
        )
        writer.options(**self.file_options, **_SUCCESS_MARKER_OPTIONS).save(
            folder, self.file_format
        )

    def _write_names(self) -> list[str]:
        if self._listing is not None:
            return self._listing
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if _WRITE_FOLDER_PATTERN.fullmatch(name)
        ]

    def _data_folders(self, folder: str) -> dict[str, str]:
        if not self.layout:
            return {"": folder}
        names = [
            name
            for name in files.list_names(self.spark, folder)
            if name.startswith("period=")
        ]
        return {name.removeprefix("period="): f"{folder}/{name}" for name in names}

    def _live_folders(self, version: int | None = None) -> dict[str, list[str]]:
        folders_by_period: dict[str, list[str]] = {}
        for write in self.writes():
            if version is not None and write.version > version:
                break
            if write.kind == "replace":
                folders_by_period.clear()
            for period, path in write.folders.items():
                folders_by_period[period] = (
                    [path]
                    if write.kind == "patch"
                    else [*folders_by_period.get(period, []), path]
                )
        return folders_by_period

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, period string" if self.layout else self.schema
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.options(**self.file_options, basePath=self.path)
        return reader.load(folders, self.file_format, schema).drop("write")
