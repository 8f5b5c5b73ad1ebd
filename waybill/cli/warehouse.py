"""Commands that load and maintain the star schema."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import SparkSession

from waybill.cli.arguments import save_or_show
from waybill.functions.clock import utc_now
from waybill.plans import warehouse_load, warehouse_upkeep
from waybill.plans.closeout import close_pending_deliveries
from waybill.sources.fleet import Store, open_fleet
from waybill.sources.warehouse import Warehouse


def load_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    batch_id: int,
    as_of: date,
    hours: int,
    backfill: bool,
) -> None:
    """Load deliveries into the star schema (the latest 24 hours by default) and refresh the daily totals."""
    tables = open_fleet(spark, source)
    star_schema = Warehouse(spark, warehouse)
    if backfill:
        warehouse_load.run_etl(tables, star_schema, batch_id, as_of)
    else:
        warehouse_load.run_nightly_load(tables, star_schema, batch_id, as_of, hours)
    warehouse_upkeep.refresh_daily_totals(star_schema, batch_id)


def close_out(
    spark: SparkSession, store: str, warehouse: str, *, batch_id: int, as_of: date
) -> None:
    """Close pending deliveries marked as delivered in the store's delivery state, and load them as facts."""
    tables = Store(spark, store)
    closed_deliveries = close_pending_deliveries(
        tables, tables, Warehouse(spark, warehouse), batch_id, as_of
    )
    warehouse_upkeep.refresh_daily_totals(Warehouse(spark, warehouse), batch_id)
    print(f"closed {closed_deliveries.count()} deliveries")


def merge_changes(
    spark: SparkSession, source: str, warehouse: str, *, as_of: date
) -> None:
    """Merge vehicle and driver changes into the warehouse and backfill their missing keys in the fact table."""
    warehouse_upkeep.apply_changes(
        Warehouse(spark, warehouse), open_fleet(spark, source), as_of
    )


def refresh_profiles(
    spark: SparkSession, source: str, warehouse: str, *, as_of: date
) -> None:
    """Refresh vehicle ages, driver grades and customer categories in the dimension tables."""
    star_schema = Warehouse(spark, warehouse)
    warehouse_upkeep.refresh_vehicle_profiles(
        star_schema, open_fleet(spark, source)["maintenance"], as_of
    )
    warehouse_upkeep.refresh_categories(star_schema)


def reconcile(spark: SparkSession, source: str, warehouse: str) -> None:
    """Reconcile source deliveries against the warehouse fact table."""
    save_or_show(
        warehouse_upkeep.reconcile(
            Warehouse(spark, warehouse), open_fleet(spark, source)
        )
    )


def expired(spark: SparkSession, warehouse: str, *, keep_days: int) -> None:
    """List folders referenced only by warehouse versions past the retention period. Nothing is deleted."""
    for folder in Warehouse(spark, warehouse).unused_folders(
        utc_now() - timedelta(days=keep_days)
    ):
        print(folder)


COMMANDS = (
    load_warehouse,
    close_out,
    merge_changes,
    refresh_profiles,
    reconcile,
    expired,
)
