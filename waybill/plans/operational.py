"""Jobs that modify the operational store. Rerunning an interrupted job completes it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators import endpoints, validation
from waybill.operators.relational import union_all
from waybill.session import checkpoint, run_in_parallel
from waybill.sources.fleet import Fleet, Store
from waybill.sources.jdbc import Database
from waybill.sources.schemas import (
    DELIVERIES_STATUS,
    TABLE_DEPENDENCY_LEVELS,
    OPERATIONAL_TABLE_NAMES,
    TableSpec,
)
from waybill.sources.table import Table

INITIAL_LOAD_BATCH = "initial"
INTAKE_OUTCOME_SCHEMA = "line_id bigint, outcome string, delivery_id bigint"
SWEEP_RESPONSE_SCHEMA = """delivery_id bigint, status_code int, tracking_number string, is_completed boolean, status string,
    delivered_datetime string"""


def copy_tables(
    source: Fleet, store: Store, table_names: Sequence[str] = OPERATIONAL_TABLE_NAMES
) -> None:
    """Copy tables to a new store without validation, skipping any that were already copied."""
    run_in_parallel(
        store.spark,
        lambda name: store.table(name).replace(source[name], INITIAL_LOAD_BATCH),
        table_names,
    )


def copy_to_database(source: Fleet, database: Database) -> None:
    """Insert operational rows whose key is not in the database, parent tables first, creating missing tables."""
    for spec in chain(*TABLE_DEPENDENCY_LEVELS):
        database.create_table(spec)
        new_rows = source[spec.name].join(
            database[spec.name].select(spec.key), spec.key, "left_anti"
        )
        database.append_rows(spec.name, checkpoint(new_rows))


def load_operational_tables(source: Fleet, store: Store) -> DataFrame:
    """Load rows that satisfy the schema constraints into a new store, and quarantine the rest.

    Parent tables load first and child tables are validated against the loaded rows, so rejections
    cascade. Returns row counts by table and outcome.
    """

    def load_table(spec: TableSpec) -> None:
        df = source[spec.name]
        quarantine = store.quarantine(spec.name)
        quarantine.append(
            validation.find_rejected_rows(df, spec, store), INITIAL_LOAD_BATCH
        )
        rejected_keys = quarantine.read_batch(INITIAL_LOAD_BATCH).select(spec.key)
        store.table(spec.name).append(
            df.join(rejected_keys, spec.key, "left_anti"), INITIAL_LOAD_BATCH
        )

    for level in TABLE_DEPENDENCY_LEVELS:
        run_in_parallel(store.spark, load_table, level)

    outcomes = []
    for name in OPERATIONAL_TABLE_NAMES:
        loaded = (
            store.table(name)
            .read_batch(INITIAL_LOAD_BATCH)
            .selectExpr("'loaded' AS outcome")
        )
        rejected = (
            store.quarantine(name)
            .read_batch(INITIAL_LOAD_BATCH)
            .selectExpr("reason AS outcome")
        )
        outcomes.append(loaded.union(rejected).withColumn("table_name", F.lit(name)))
    return (
        union_all(outcomes)
        .groupBy("table_name", "outcome")
        .agg(F.expr("count(*) AS row_count"))
    )


def load_delivery_intake(
    intake_lines: DataFrame, trips: DataFrame, store: Store, batch: str
) -> DataFrame:
    """Append valid spreadsheet lines to the deliveries table, and quarantine the rest.

    Validation outcomes and new delivery IDs are persisted first, so a rerun with the same ``batch``
    name reuses them. Returns those outcomes and IDs.
    """
    if not batch:
        raise ValueError("an intake needs a batch name, by which a rerun is recognised")
    batch = f"intake-{batch}"
    outcomes_table = Table(
        store.spark, f"{store.folder}/intake_outcomes", INTAKE_OUTCOME_SCHEMA
    )
    deliveries = store.table("deliveries")
    for previous in outcomes_table.writes()[-1:]:
        if previous.batch != batch and not deliveries.has(previous.batch):
            raise RuntimeError(
                f"run {previous.batch} again first: it was stopped after taking new delivery ids"
            )
    if not outcomes_table.has(batch):
        outcomes_table.append(
            validation.validate_intake(intake_lines, deliveries.read(), trips), batch
        )
    outcomes = outcomes_table.read_batch(batch)
    rejected = outcomes.filter("outcome != 'loaded'").selectExpr(
        "line_id", "outcome AS reason"
    )
    store.quarantine("delivery_intake").append(
        intake_lines.join(rejected, "line_id"), batch
    )
    store.append_rows(
        "deliveries", validation.get_accepted_deliveries(intake_lines, outcomes), batch
    )
    return outcomes


def upsert_delivery_state(deliveries: DataFrame, store: Store) -> DataFrame:
    """Upsert ``deliveries`` into the stored delivery state and return it with each key's ``change`` type."""
    state = store.table(DELIVERIES_STATUS.name)
    state_with_changes = Table(
        store.spark, state.path, f"{state.schema}, change string"
    )
    state_with_changes.replace(
        endpoints.refresh_delivery_state(state.read(), deliveries)
    )
    return state_with_changes.read()


def sweep_pending_deliveries(store: Store) -> DataFrame:
    """Verify every pending delivery against the delivery state, overwriting the previous sweep's responses."""
    responses = Table(
        store.spark, f"{store.folder}/pending_sweep", SWEEP_RESPONSE_SCHEMA
    )
    responses.replace(
        endpoints.verify_pending_deliveries(
            store["deliveries"], store["deliveries_status"]
        )
    )
    return responses.read()


def cascade_delete(store: Store, retired_status: str = "inactive") -> DataFrame:
    """Delete retired vehicles and their trips, deliveries and maintenance records; return row counts by table.

    Child rows are deleted before their parents, so an interruption leaves no orphans and a rerun can
    derive the outstanding deletes from the remaining parent rows.
    """
    before = {
        name: store[name] for name in ("vehicles", "trips", "deliveries", "maintenance")
    }
    vehicle_ids = (
        before["vehicles"]
        .filter(F.col("status") == retired_status)
        .select("vehicle_id")
    )
    trip_ids = (
        before["trips"].join(vehicle_ids, "vehicle_id", "left_semi").select("trip_id")
    )
    delete_keys = {
        "deliveries": trip_ids,
        "maintenance": vehicle_ids,
        "trips": vehicle_ids,
        "vehicles": vehicle_ids,
    }

    def delete_rows(name: str) -> None:
        store.table(name).replace(
            before[name].join(delete_keys[name], delete_keys[name].columns, "left_anti")
        )

    if not vehicle_ids.isEmpty():
        for table_names in (("deliveries", "maintenance"), ("trips",), ("vehicles",)):
            run_in_parallel(store.spark, delete_rows, table_names)

    counts = [
        tables[name].selectExpr(f"'{name}' AS table_name", f"count(*) AS {column}")
        for tables, column in ((before, "rows_before"), (store, "rows_after"))
        for name in before
    ]
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            F.expr("max(rows_before) AS rows_before"),
            F.expr("max(rows_before) - max(rows_after) AS rows_deleted"),
            F.expr("max(rows_after) AS rows_after"),
        )
    )
