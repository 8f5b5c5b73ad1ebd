"""Commands that load, update, copy and optimize the operational tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from waybill.cli.arguments import save_or_show
from waybill.functions.clock import utc_now
from waybill.plans import backup, clustering, operational, synthesis
from waybill.sources.fleet import Catalog, Store, open_fleet
from waybill.sources.jdbc import Database
from waybill.sources.schemas import OPERATIONAL_TABLE_NAMES


def load(spark: SparkSession, source: str, store: str) -> None:
    """Load a new operational store and quarantine rows that violate its constraints."""
    save_or_show(
        operational.load_operational_tables(
            open_fleet(spark, source), Store(spark, store)
        )
    )


def synth(
    spark: SparkSession,
    store: str,
    *,
    vehicles: int,
    drivers: int,
    trips: int,
    seed: int,
    as_of: date,
) -> None:
    """Populate a new store with synthetic data."""
    sizes = synthesis.DatasetSizes(vehicles=vehicles, drivers=drivers, trips=trips)
    save_or_show(
        synthesis.generate_fleet_dataset(Store(spark, store), sizes, as_of, seed)
    )


def intake(spark: SparkSession, source: str, store: str, *, batch: str) -> None:
    """Append the source's spreadsheet rows to the store's deliveries table."""
    intake_df = open_fleet(spark, source)["delivery_intake"]
    tables = Store(spark, store)
    save_or_show(
        operational.load_delivery_intake(intake_df, tables["trips"], tables, batch)
        .groupBy("outcome")
        .count()
    )


def retire(spark: SparkSession, store: str) -> None:
    """Delete the store's inactive vehicles, cascading to their trips, deliveries and maintenance records."""
    save_or_show(operational.cascade_delete(Store(spark, store)))


def migrate(spark: SparkSession, source: str, dump: str, store: str) -> None:
    """Dump the operational tables to text files, restore them to a new store, and verify the copy."""
    print(
        backup.dump_and_restore(
            open_fleet(spark, source), backup.Dump(spark, dump), Store(spark, store)
        )
    )


def publish(spark: SparkSession, source: str, url: str) -> None:
    """Insert missing operational rows into a relational database over JDBC."""
    operational.copy_to_database(
        open_fleet(spark, source), Database.from_settings(spark, url)
    )


def snapshot(spark: SparkSession, source: str, snapshots: str) -> None:
    """Take a verified snapshot of the operational tables and print its ID."""
    print(backup.Snapshots(spark, snapshots).take(open_fleet(spark, source), utc_now()))


def restore(spark: SparkSession, snapshots: str, snapshot_id: str, store: str) -> None:
    """Restore a store's tables from a snapshot, overwriting their contents."""
    backup.Snapshots(spark, snapshots).restore(snapshot_id, Store(spark, store))


def cluster(spark: SparkSession, source: str, store: str) -> None:
    """Copy the operational tables to a new store, clustered for data skipping on time and status filters."""
    tables = open_fleet(spark, source)
    target = Store(spark, store)
    clustered_tables = clustering.write_clustered(tables, target)
    backup.replace_tables(
        tables,
        target,
        [name for name in OPERATIONAL_TABLE_NAMES if name not in clustered_tables],
    )


def bucket(
    spark: SparkSession, source: str, target: str, *, database: str, buckets: int
) -> None:
    """Copy the operational tables to the Spark catalog, bucketed so deliveries join trips without a shuffle."""
    clustering.write_bucketed(
        open_fleet(spark, source), Catalog(spark, database), target, buckets
    )


COMMANDS = (
    load,
    synth,
    intake,
    retire,
    migrate,
    publish,
    snapshot,
    restore,
    cluster,
    bucket,
)
