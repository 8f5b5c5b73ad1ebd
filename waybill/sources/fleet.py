"""Data sources for the fleet tables. All support lookup by table name, as in ``fleet["trips"]``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.ordered import get_max_key, number_rows
from waybill.sources import files
from waybill.sources.jdbc import Database
from waybill.sources.schemas import OPERATIONAL_TABLE_NAMES, SPECS_BY_NAME
from waybill.sources.table import TableLayout, Table

# A clustered store partitions trips by departure month and deliveries by scheduled date ('none' if null).
CLUSTERED_LAYOUTS = {
    "trips": TableLayout(
        period="left(string(departure_datetime), 7)",
        sort_by=("vehicle_id", "driver_id", "route_id", "departure_datetime"),
    ),
    "deliveries": TableLayout(
        period="to_date(scheduled_datetime)",
        sort_by=("delivery_status", "scheduled_datetime"),
    ),
}


class Fleet(Protocol):
    """Interface for looking up tables by name. A plain dict of DataFrames also satisfies it."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Export:
    """A read-only folder with one Parquet file or folder per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SPECS_BY_NAME[name].schema).parquet(
            self.path(name)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


@dataclass(frozen=True)
class Catalog:
    """The tables of a ``database`` in Spark's catalog."""

    spark: SparkSession
    database: str

    def __getitem__(self, name: str) -> DataFrame:
        return SPECS_BY_NAME[name].with_defaults(
            self.spark.table(f"{self.database}.{name}")
        )


@dataclass(frozen=True)
class Store:
    """A folder of writable tables."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read().drop("period")

    def table(self, name: str) -> Table:
        """Return the table in its original layout, which subsequent writes preserve."""
        if (
            name in CLUSTERED_LAYOUTS
            and (clustered := self.clustered_table(name)).writes()
        ):
            return clustered
        return Table(self.spark, f"{self.folder}/{name}", SPECS_BY_NAME[name].schema)

    def clustered_table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}_by_period",
            SPECS_BY_NAME[name].schema,
            CLUSTERED_LAYOUTS[name],
        )

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table, which stores rejected rows unchanged with a rejection ``reason``."""
        return Table(
            self.spark,
            f"{self.folder}/quarantine/{name}",
            f"{SPECS_BY_NAME[name].schema}, reason string",
        )

    def append_rows(self, name: str, df: DataFrame, batch_name: str = "") -> None:
        """Bulk append rows. Missing columns get their defaults, and missing IDs continue from the stored maximum."""
        spec = SPECS_BY_NAME[name]
        table = self.table(name)
        if name in OPERATIONAL_TABLE_NAMES and spec.key not in df.columns:
            df = number_rows(
                df, df.columns, spec.key, first=get_max_key(table.read(), spec.key) + 1
            )
        table.append(spec.with_defaults(df), batch_name)


def open_fleet(spark: SparkSession, location: str) -> Fleet:
    """Open a fleet source from a ``jdbc:`` URL, ``catalog:<database>``, or an export or store folder."""
    if location.startswith("jdbc:"):
        return Database.from_settings(spark, location)
    if location.startswith("catalog:"):
        return Catalog(spark, location.removeprefix("catalog:"))
    names = files.list_names(spark, location)
    if any(name in SPECS_BY_NAME for name in names):
        return Store(spark, location)
    if any(name.removesuffix(".parquet") in SPECS_BY_NAME for name in names):
        return Export(spark, location)
    raise FileNotFoundError(f"no fleet tables in {location}")


def scan_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read tables from an export using their declared schemas."""
    return [Export(spark, folder)[name] for name in table_names]
