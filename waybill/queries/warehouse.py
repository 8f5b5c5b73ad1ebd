"""Warehouse jobs, each run against a new warehouse.

For incremental jobs, the export's history is replayed in batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.numeric import bucketize
from waybill.operators import etl, history, star
from waybill.operators.relational import lookup, filter_by_batch_keys, union_all
from waybill.plans import warehouse_load as load
from waybill.plans import warehouse_upkeep as upkeep
from waybill.plans.closeout import close_pending_deliveries
from waybill.queries import AS_OF
from waybill.queries.storage import new_store
from waybill.session import make_scratch_folder, stage_as_parquet
from waybill.sources.fleet import Export, scan_tables
from waybill.sources.schemas import VEHICLES
from waybill.sources.warehouse import Warehouse

_READABLE_FACT = """delivery_id delivery_key date_key scheduled_time_key delivered_time_key vehicle_id driver_id
    route_id customer_name customer_city trip_id tracking_number package_weight_kg distance_km fuel_consumed_liters
    delivery_time_minutes delay_minutes deliveries_per_hour fuel_efficiency_km_per_liter cost_per_delivery
    revenue_per_delivery is_on_time is_damaged has_signature delivery_status etl_batch_id""".split()


def _open_export_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Export, Warehouse]:
    return Export(spark, data_dir), Warehouse(
        spark, make_scratch_folder(spark, "warehouse")
    )


def _read_resolved_facts(warehouse: Warehouse) -> DataFrame:
    return star.resolve_natural_keys(
        warehouse["fact_deliveries"], warehouse
    ).selectExpr(*_READABLE_FACT)


def _build_all_facts(export: Export, warehouse: Warehouse) -> DataFrame:
    """Build the facts of a full load, for jobs that need only some or none of the dimensions."""
    return load.build_facts_with_keys(warehouse, load.Batch.of(export))


def _split_into_two_batches(changes: DataFrame) -> list[DataFrame]:
    """Split a change feed into an earlier and a later batch at the approximate median ``change_id``."""
    in_first_batch = F.col("change_id") <= (
        changes.agg(F.percentile_approx("change_id", 0.5, 100)).first()[0] or 0
    )
    return [changes.filter(in_first_batch), changes.filter(~in_first_batch)]


def extract_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last day's completed deliveries, joined to their trips and routes."""
    return etl.extract_daily(
        *scan_tables(spark, data_dir, "deliveries", "trips", "routes")
    )


def transform_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timeliness, throughput, cost and revenue for each completed delivery with a valid weight."""
    return etl.transform_deliveries(Export(spark, data_dir)).selectExpr(
        "delivery_id",
        "delivery_time_minutes",
        "delay_minutes",
        "is_on_time",
        "trip_duration_hours",
        "deliveries_in_trip",
        "deliveries_per_hour",
        "fuel_efficiency_km_per_liter",
        "cost_per_delivery",
        "revenue_per_delivery",
        "valid_from",
        "valid_to",
        "is_current",
    )


def daily_warehouse_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the nightly load and return the loaded facts."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    load.run_nightly_load(export, warehouse, 1, as_of)
    return _read_resolved_facts(warehouse)


def warehouse_backfill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill the full history and return the loaded facts."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    load.run_etl(export, warehouse, 1, as_of)
    return _read_resolved_facts(warehouse)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill all but the last 18 hours, then run the overlapping nightly load twice."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    load.run_etl(
        export,
        warehouse,
        1,
        as_of,
        ~load.scheduled_within(load.get_latest_scheduled_time(export, as_of), hours=18),
    )
    load.run_nightly_load(export, warehouse, 2, as_of)
    load.run_nightly_load(export, warehouse, 3, as_of)
    facts = star.resolve_natural_keys(
        warehouse["fact_deliveries"], warehouse, "customer"
    )
    return facts.select(
        "delivery_id", "etl_batch_id", "date_key", "cost_per_delivery", "customer_city"
    )


def daily_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals after two batches: deliveries completed by their scheduled date, then the rest."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    facts = stage_as_parquet(_build_all_facts(export, warehouse))
    batch_col = F.expr("if(to_date(delivered_datetime) <= full_date, 1, 2)")
    for batch_id in (1, 2):
        load.append_facts(warehouse, facts.filter(batch_col == batch_id), batch_id)
        upkeep.refresh_daily_totals(warehouse, batch_id)
    return warehouse["daily_delivery_totals"].drop("created_at")


def facts_as_of(
    spark: SparkSession,
    data_dir: str,
    batch_id: int = 2,
    batch_starts: Sequence[date] = (date(2024, 8, 10), date(2024, 8, 20)),
) -> DataFrame:
    """Load the facts in batches by scheduled date, then return the snapshot as of ``batch_id``."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    batch_ids = range(1, len(batch_starts) + 2)
    facts = stage_as_parquet(_build_all_facts(export, warehouse))
    batch_col = bucketize("full_date", batch_starts, batch_ids)
    for etl_batch_id in batch_ids:
        load.append_facts(
            warehouse, facts.filter(batch_col == etl_batch_id), etl_batch_id
        )
    return warehouse.facts_as_of(batch_id).select(
        "delivery_id", "date_key", "revenue_per_delivery", "etl_batch_id"
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source deliveries with the facts after a full load, grouping excluded rows by reason."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    load.run_etl(export, warehouse, 1, AS_OF)
    return upkeep.reconcile(warehouse, export)


def _load_and_read_dimension(
    spark: SparkSession, data_dir: str, name: str, *run_days: date
) -> DataFrame:
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    for as_of in run_days:
        load.load_dimension(warehouse, name, export, as_of)
    return warehouse[name]


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle dimension after two nightly loads, the second of which is a no-op."""
    vehicles = _load_and_read_dimension(
        spark, data_dir, "dim_vehicle", AS_OF, AS_OF + timedelta(days=1)
    )
    return vehicles.drop("last_change_id", "last_change_date")


def dim_vehicle_profile(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh and return each vehicle's age and last maintenance date in the vehicle dimension."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    load.load_dimension(warehouse, "dim_vehicle", export, as_of)
    upkeep.refresh_vehicle_profiles(warehouse, export["maintenance"], as_of)
    return warehouse["dim_vehicle"].select(
        "vehicle_id", "license_plate", "age_months", "last_maintenance_date"
    )


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver dimension, with full names and months of experience."""
    return _load_and_read_dimension(spark, data_dir, "dim_driver", AS_OF).drop(
        "last_change_id"
    )


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route dimension, with routes categorized by distance."""
    return _load_and_read_dimension(spark, data_dir, "dim_route", AS_OF)


def dim_customer(
    spark: SparkSession, data_dir: str, first_load: date = date(2024, 8, 1)
) -> DataFrame:
    """Return the customer dimension after an initial load on ``first_load`` and an incremental load of later facts."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    is_early = (F.col("full_date") < first_load).alias("is_early")
    customers = stage_as_parquet(
        etl.build_delivery_facts(export)
        .select("customer_name", "destination_city", is_early)
        .distinct()
    )
    load.load_customers(warehouse, customers.filter("is_early"), first_load)
    load.load_customers(warehouse, customers.filter("NOT is_early"), AS_OF)
    return warehouse["dim_customer"]


def dim_vehicle_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vehicle changes in batches (SCD Type 1) and return the vehicle dimension."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    load.load_dimension(warehouse, "dim_vehicle", export, AS_OF)
    for changes in _split_into_two_batches(export["vehicle_changes"]):
        upkeep.merge_vehicle_changes(warehouse, changes, AS_OF)
    return warehouse["dim_vehicle"].select(
        "vehicle_id", "vehicle_key", *VEHICLES.columns[1:], "last_change_id"
    )


def dim_driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge driver changes in batches (SCD Type 2) and return each driver's version history."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    load.load_dimension(warehouse, "dim_driver", export, AS_OF)
    for changes in _split_into_two_batches(export["driver_changes"]):
        upkeep.merge_driver_changes(warehouse, changes, AS_OF)
    versions = warehouse.driver_history()
    return versions.select(
        "driver_id",
        "valid_from",
        "driver_key",
        *history.TRACKED_COLUMNS,
        "valid_to",
        "is_current",
    )


def warehouse_driver_versions(
    spark: SparkSession, data_dir: str, merged_on: date = date(2024, 8, 1)
) -> DataFrame:
    """Merge driver changes between two loads and return the driver version each fact references."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    is_before_merge = F.col("scheduled_datetime") < clock.timestamp_lit(merged_on)
    load.load_dimension(warehouse, "dim_driver", export, AS_OF)
    load.run_etl(export, warehouse, 1, AS_OF, is_before_merge)
    upkeep.merge_driver_changes(warehouse, export["driver_changes"], AS_OF)
    upkeep.repair_late_arriving_keys(warehouse, export["trips"], "driver")
    load.run_etl(export, warehouse, 2, AS_OF, ~is_before_merge)
    return lookup(
        warehouse["fact_deliveries"], warehouse["dim_driver"], "driver_key"
    ).selectExpr(
        "delivery_id",
        "etl_batch_id",
        "driver_key",
        "driver_id",
        "full_name",
        "status",
        "valid_from",
        "is_current",
        "loaded_without_driver AND driver_key IS NOT NULL AS repaired",
    )


def trip_driver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its driver's status and license as of the departure date."""
    return history.join_driver_as_of_departure(
        *scan_tables(spark, data_dir, "trips", "drivers", "driver_changes")
    )


def late_vehicle_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts loaded without a vehicle key, after merging vehicle changes and repairing late-arriving keys."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    for name in ("dim_vehicle", "dim_driver"):
        load.load_dimension(warehouse, name, export, AS_OF)
    load.append_facts(warehouse, _build_all_facts(export, warehouse), 1)
    upkeep.merge_vehicle_changes(warehouse, export["vehicle_changes"], AS_OF)
    upkeep.repair_late_arriving_keys(warehouse, export["trips"], "vehicle")
    return (
        warehouse.unmatched_facts()
        .filter("loaded_without_vehicle")
        .join(export["trips"].select("trip_id", "vehicle_id"), "trip_id")
        .join(warehouse["dim_vehicle"].drop("vehicle_id"), "vehicle_key", "left")
        .selectExpr(
            "delivery_id",
            "vehicle_id",
            "vehicle_key IS NOT NULL AS repaired",
            "license_plate",
            "vehicle_type",
        )
    )


def dimension_category_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh driver and customer categories and return them with old and new surrogate keys and fact counts."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    load.run_etl(export, warehouse, 1, AS_OF)
    dims_before = {
        entity: warehouse[f"dim_{entity}"] for entity in ("driver", "customer")
    }
    upkeep.refresh_categories(warehouse)

    def read_refreshed_dim(
        entity: str, natural_keys: list[str], *exprs: str
    ) -> DataFrame:
        key = f"{entity}_key"
        return (
            warehouse[f"dim_{entity}"]
            .join(
                dims_before[entity].selectExpr(*natural_keys, f"{key} AS old_key"),
                natural_keys,
            )
            .join(warehouse["fact_deliveries"].groupBy(key).count(), key, "left")
            .selectExpr(
                f"'{entity}' AS dimension",
                *natural_keys,
                "old_key",
                f"{key} AS new_key",
                *exprs,
                "count",
            )
        )

    profile_cols = ["first_delivery_date", "total_deliveries"]
    drivers = read_refreshed_dim(
        "driver", ["driver_id"], "performance_category AS category"
    )
    customers = read_refreshed_dim(
        "customer",
        ["customer_name", "city"],
        "customer_category AS category",
        *profile_cols,
    )
    return union_all([drivers, customers]).selectExpr(
        "dimension",
        "driver_id",
        "customer_name",
        "city",
        "old_key",
        "new_key",
        "category",
        "first_delivery_date",
        "bigint(total_deliveries) AS total_deliveries",
        "zeroifnull(count) AS linked_facts",
    )


def pending_delivery_closeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close pending deliveries that the app reports as delivered and return them with any resulting facts."""
    export, warehouse = _open_export_and_warehouse(spark, data_dir)
    load.run_etl(export, warehouse, 1, AS_OF)
    store = new_store(export, "deliveries")
    closed = close_pending_deliveries(store, export, warehouse, 2, AS_OF)
    facts = warehouse["fact_deliveries"].select(
        "delivery_id",
        "etl_batch_id",
        "date_key",
        "delay_minutes",
        "is_on_time",
        "cost_per_delivery",
    )
    deliveries = store["deliveries"].select(
        "delivery_id", "delivery_status", "delivered_datetime"
    )
    deliveries, facts = (
        filter_by_batch_keys(df, closed, "delivery_id") for df in (deliveries, facts)
    )
    return deliveries.join(facts, "delivery_id", "left")
