"""Verified backups of the operational tables: text dumps and timestamped snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.relational import union_all
from waybill.session import run_in_parallel
from waybill.sources import files
from waybill.sources.fleet import Fleet, Store
from waybill.sources.schemas import (
    OPERATIONAL_SPECS,
    OPERATIONAL_TABLE_NAMES,
    SPECS_BY_NAME,
)
from waybill.sources.table import Table

_MANIFEST = "manifest.json"


class CopyMismatchError(RuntimeError):
    """Raised when a copied table does not match its source."""


def _compute_checksum(df: DataFrame) -> DataFrame:
    """Return the row count and the sum of 64-bit row hashes, sensitive to nulls and duplicate rows."""
    row_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in df.columns)})"
    )
    return df.selectExpr(
        "count(*) AS row_count", f"sum(cast({row_hash} AS decimal(28,0))) AS checksum"
    )


def verify_copy(source: Fleet, target: Store) -> dict[str, int]:
    """Compare all operational tables in one scan of each side, without shuffling rows; return their row counts."""

    def verify_table(name: str) -> int:
        expected, actual = (
            _compute_checksum(source[name])
            .union(_compute_checksum(target[name]))
            .collect()
        )
        if expected != actual or source[name].dtypes != target[name].dtypes:
            raise CopyMismatchError(
                f"{name} in {target.folder} differs from its original: {expected} against {actual}"
            )
        return expected.row_count

    return dict(
        zip(
            OPERATIONAL_TABLE_NAMES,
            run_in_parallel(target.spark, verify_table, OPERATIONAL_TABLE_NAMES),
            strict=True,
        )
    )


class _JsonLines(Table):
    file_format = "json"
    file_options = {"ignoreNullFields": "false", "mode": "FAILFAST"}


@dataclass(frozen=True)
class Dump:
    """A JSON Lines dump of the operational tables.

    The format distinguishes nulls from empty strings and preserves any character. Dates and timestamps
    are cast to strings because the JSON writer's default format drops microseconds.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        table = self._table(name)
        if not table.writes():
            raise FileNotFoundError(
                f"the dump in {self.folder} has no finished table {name}"
            )
        return SPECS_BY_NAME[name].with_defaults(table.read())

    def write(self, source: Fleet) -> None:
        run_in_parallel(
            self.spark,
            lambda name: self._table(name).replace(source[name]),
            OPERATIONAL_TABLE_NAMES,
        )

    def _table(self, name: str) -> Table:
        type_overrides = {"date": "string", "timestamp_ntz": "string"}
        schema = ", ".join(
            f"{field.name} {type_overrides.get(field.type, field.type)}"
            for field in SPECS_BY_NAME[name].fields
        )
        return _JsonLines(self.spark, f"{self.folder}/{name}", schema)


def replace_tables(
    source: Fleet, target: Store, table_names: Sequence[str] = OPERATIONAL_TABLE_NAMES
) -> None:
    """Overwrite the named tables in ``target`` with those from ``source``."""
    run_in_parallel(
        target.spark, lambda name: target.table(name).replace(source[name]), table_names
    )


def dump_and_restore(source: Fleet, dump: Dump, target: Store) -> dict[str, int]:
    """Migrate the operational tables to a new store through text files, and fail on any difference."""
    tables = {name: source[name] for name in OPERATIONAL_TABLE_NAMES}
    dump.write(tables)
    replace_tables(dump, target)
    return verify_copy(tables, target)


@dataclass(frozen=True)
class Snapshots:
    """A directory of snapshots named by timestamp. A snapshot is complete once it is verified and has a manifest."""

    spark: SparkSession
    folder: str

    def take(self, source: Fleet, taken_at: datetime) -> str:
        """Snapshot the tables as of the start of the call and return the snapshot id."""
        snapshot_id = f"{taken_at:%Y%m%d%H%M%S}"
        if not self._is_finished(snapshot_id):
            tables = {name: source[name] for name in OPERATIONAL_TABLE_NAMES}
            snapshot = Store(self.spark, f"{self.folder}/{snapshot_id}")
            replace_tables(tables, snapshot)
            manifest = {
                "taken_at": taken_at.isoformat(),
                "row_counts": verify_copy(tables, snapshot),
            }
            files.write_json(self.spark, f"{snapshot.folder}/{_MANIFEST}", manifest)
        return snapshot_id

    def ids(self) -> list[str]:
        """Return the ids of restorable snapshots, oldest first."""
        return [
            name
            for name in files.list_names(self.spark, self.folder)
            if self._is_finished(name)
        ]

    def open(self, snapshot_id: str) -> Store:
        if not self._is_finished(snapshot_id):
            raise FileNotFoundError(
                f"no finished snapshot {snapshot_id} in {self.folder}"
            )
        return Store(self.spark, f"{self.folder}/{snapshot_id}")

    def describe(self, snapshot_id: str) -> DataFrame:
        """Return the row count and id range of each table in a snapshot."""
        snapshot = self.open(snapshot_id)
        return union_all(
            snapshot[spec.name].selectExpr(
                f"'{snapshot_id}' AS snapshot_id",
                f"'{spec.name}' AS table_name",
                "count(*) AS row_count",
                f"min({spec.key}) AS min_id",
                f"max({spec.key}) AS max_id",
            )
            for spec in OPERATIONAL_SPECS
        )

    def restore(self, snapshot_id: str, target: Store) -> None:
        """Overwrite the tables in ``target`` from the snapshot and verify the result."""
        snapshot = self.open(snapshot_id)
        replace_tables(snapshot, target)
        verify_copy(snapshot, target)

    def _is_finished(self, snapshot_id: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{snapshot_id}/{_MANIFEST}")
