"""Jobs that load, migrate and reorganize the operational tables, each run against a new store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.relational import union_all
from waybill.plans import backup, clustering, operational
from waybill.plans.archive import RawHistory
from waybill.queries import AS_OF
from waybill.session import make_scratch_folder
from waybill.sources.fleet import Export, Store


def new_store(export: Export, *table_names: str) -> Store:
    """Create a store in a scratch folder and copy the named tables into it."""
    store = Store(export.spark, make_scratch_folder(export.spark, "store"))
    operational.copy_tables(export, store, table_names)
    return store


def operational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six tables, enforcing schema constraints, and count the loaded and quarantined rows."""
    export = Export(spark, data_dir)
    return operational.load_operational_tables(export, new_store(export))


def delivery_intake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the intake spreadsheet to the deliveries table and return the load outcome of each line."""
    export = Export(spark, data_dir)
    store = new_store(export, "deliveries")
    outcomes = operational.load_delivery_intake(
        export["delivery_intake"], export["trips"], store, batch="export"
    )
    return outcomes.join(store["deliveries"], "delivery_id", "left").select(
        "line_id",
        "outcome",
        "delivery_id",
        "package_weight_kg",
        "scheduled_datetime",
        "delivery_status",
        "recipient_signature",
    )


def deliveries_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the key-value state table and return each row with its change type."""
    export = Export(spark, data_dir)
    return operational.upsert_delivery_state(
        export["deliveries"], new_store(export, "deliveries_status")
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive vehicles and their dependent rows, and return row counts per table."""
    store = new_store(
        Export(spark, data_dir), "vehicles", "trips", "deliveries", "maintenance"
    )
    return operational.cascade_delete(store)


def dump_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the six tables through text files, verify the copy, and return the restored deliveries."""
    export = Export(spark, data_dir)
    target = new_store(export)
    backup.dump_and_restore(
        export, backup.Dump(spark, make_scratch_folder(spark, "dump")), target
    )
    return target["deliveries"]


def raw_history_archive(
    spark: SparkSession,
    data_dir: str,
    retention_runs: Sequence[date] = (date(2024, 8, 15), AS_OF),
) -> DataFrame:
    """Ingest the request log, archive old date partitions, and count rows and requests per date and tier."""
    history = RawHistory(spark, make_scratch_folder(spark, "history"))
    history.ingest(Export(spark, data_dir)["app_requests"], batch="export")
    for as_of in retention_runs:
        history.archive_by_age(as_of)
    return (
        history.read()
        .groupBy("ingest_date", "tier")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT request_id) AS request_count"),
        )
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips by month and deliveries by day, and return row counts and the time range per period."""
    export = Export(spark, data_dir)
    tables = clustering.write_clustered(export, new_store(export))
    projections = {
        "trips": ("departure_datetime AS time", "status = 'completed' AS done"),
        "deliveries": (
            "scheduled_datetime AS time",
            "delivery_status = 'delivered' AS done",
        ),
    }
    dfs = (
        tables[name]
        .read()
        .selectExpr(f"'{name}' AS table_name", "period", *projections[name])
        for name in tables
    )
    return (
        union_all(dfs)
        .groupBy("table_name", "period")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(done) AS done_rows"),
            F.expr("min(time) AS first_time"),
            F.expr("max(time) AS last_time"),
        )
    )
