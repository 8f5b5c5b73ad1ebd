"""Synthetic load-test tables that reference an export's tables or match their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.operators import synth
from waybill.operators.relational import lookup
from waybill.plans import synthesis
from waybill.queries import AS_OF
from waybill.queries.storage import new_store
from waybill.session import run_in_parallel
from waybill.sources.fleet import Export, scan_tables


def _write_and_read_back(export: Export, name: str, df: DataFrame) -> DataFrame:
    store = new_store(export)
    store.append_rows(name, df)
    return store[name]


def synth_fleet_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, validate and summarize a full dataset with the export's vehicle, driver, route and trip counts."""
    export = Export(spark, data_dir)
    counts = run_in_parallel(
        spark,
        lambda name: export[name].count(),
        ["vehicles", "drivers", "routes", "trips"],
    )
    return synthesis.generate_fleet_dataset(
        new_store(export), synthesis.DatasetSizes(*counts), AS_OF
    )


def synth_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic trips for the export's vehicles, drivers and routes, matching its trip count."""
    export = Export(spark, data_dir)
    trips = synth.generate_trips(
        export["vehicles"],
        export["drivers"],
        export["routes"],
        export["trips"].count(),
        AS_OF,
    )
    return _write_and_read_back(export, "trips", trips)


def synth_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic deliveries for the export's trips and return them with a per-trip stop index."""
    export = Export(spark, data_dir)
    deliveries = _write_and_read_back(
        export,
        "deliveries",
        synth.generate_deliveries(export["trips"], export["routes"], AS_OF),
    )
    # A synthetic trip has at most six stops, so window partitions stay small.
    stop_index = (
        F.row_number().over(Window.partitionBy("trip_id").orderBy("delivery_id")) - 1
    )
    return deliveries.select(
        "trip_id",
        stop_index.alias("stop_index"),
        "tracking_number",
        "scheduled_datetime",
        "delivered_datetime",
        "delivery_status",
        "recipient_signature",
    )


def allocate_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each trip's cargo weight across its packages in random proportions."""
    return synth.allocate_weight(*scan_tables(spark, data_dir, "deliveries", "trips"))


def synth_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic maintenance records for the export's vehicles and return them with a per-vehicle index."""
    export = Export(spark, data_dir)
    maintenance = _write_and_read_back(
        export,
        "maintenance",
        synth.generate_maintenance(export["vehicles"], export["trips"]),
    )
    first_ids = maintenance.groupBy("vehicle_id").agg(
        F.expr("min(maintenance_id) AS first_id")
    )
    return lookup(maintenance, first_ids, "vehicle_id").selectExpr(
        "vehicle_id",
        "int(maintenance_id - first_id) AS service_index",
        "maintenance_date",
        "maintenance_type",
        "cost",
        "next_maintenance_date",
    )
