"""Write clustered or bucketed copies of trips and deliveries, using data layout in place of database indexes."""

from __future__ import annotations

from waybill.session import run_in_parallel
from waybill.sources.fleet import CLUSTERED_LAYOUTS, Catalog, Fleet, Store
from waybill.sources.schemas import OPERATIONAL_TABLE_NAMES
from waybill.sources.table import Table


def write_clustered(source: Fleet, store: Store) -> dict[str, Table]:
    """Write trips partitioned by month and deliveries by day to a store, overwriting any earlier run.

    Partition pruning takes the place of a time index. Sorting lets Parquet statistics skip most of
    each file when filtering on status, vehicle or time. Later jobs that modify the store preserve
    the layout.
    """
    for name in CLUSTERED_LAYOUTS:
        if (existing := store.table(name)).writes() and not existing.layout:
            raise ValueError(
                f"{store.folder} already holds {name} in the plain layout; write to a new store"
            )
    tables = {name: store.clustered_table(name) for name in CLUSTERED_LAYOUTS}
    run_in_parallel(
        store.spark, lambda name: tables[name].replace(source[name]), tables
    )
    return tables


def write_bucketed(source: Fleet, catalog: Catalog, folder: str, buckets: int) -> None:
    """Copy the operational tables to a catalog, bucketing trips and deliveries identically by ``trip_id``.

    Reports can then group deliveries by trip and join them to trips without a shuffle. Each bucket is read
    by one task, so choose enough buckets, and prefer a store if the data is heavily skewed by trip.
    Existing tables are skipped. The catalog persists across sessions only if it has a metastore.
    """
    catalog.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {folder}",
        name=catalog.database,
        folder=folder,
    )

    def copy_table(name: str) -> None:
        df = source[name]
        writer = df.write
        if "trip_id" in df.columns:
            writer = (
                df.hint("rebalance", buckets, "trip_id")
                .write.bucketBy(buckets, "trip_id")
                .sortBy("trip_id")
            )
        writer.saveAsTable(f"{catalog.database}.{name}", "parquet", mode="ignore")

    run_in_parallel(catalog.spark, copy_table, OPERATIONAL_TABLE_NAMES)
