"""Close pending deliveries that the driver app reports as delivered, and load them into the fact table.

The nightly load would miss deliveries scheduled before its lookback window. The deliveries to close are
persisted first, so a run interrupted after the update can still determine which trips need loading.
"""

from __future__ import annotations

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.operators import endpoints
from waybill.operators.relational import filter_by_batch_keys, union_all
from waybill.plans.warehouse_load import load_trips
from waybill.sources.fleet import Fleet, Store
from waybill.sources.table import Table
from waybill.sources.warehouse import Warehouse, format_batch_name

CLOSED_DELIVERIES = "delivery_id bigint, trip_id bigint, reported_at timestamp_ntz"


def _find_completed_in_app(
    deliveries: DataFrame, delivery_state: DataFrame
) -> DataFrame:
    completed = endpoints.verify_pending_deliveries(deliveries, delivery_state).filter(
        "is_completed"
    )
    pending = deliveries.filter("delivery_status = 'pending'").select(
        "delivery_id", "trip_id"
    )
    return completed.withColumn(
        "reported_at", clock.parse_iso_seconds("delivered_datetime")
    ).join(pending, "delivery_id")


def _mark_delivered(deliveries: Table, closed: DataFrame, batch: str) -> None:
    """Mark closed deliveries as delivered, rewriting only the affected partitions if the table is partitioned."""
    df, write = deliveries.read(), deliveries.replace
    if deliveries.layout:
        periods = (
            filter_by_batch_keys(df, closed, "delivery_id")
            .agg(F.collect_set("period"))
            .first()[0]
        )
        df = deliveries.read(periods.__contains__)
        write = deliveries.replace_periods
    updates = closed.selectExpr(
        "delivery_id", "reported_at", "'delivered' AS closed_as"
    )
    update_exprs = {
        "delivery_status": F.coalesce("closed_as", "delivery_status"),
        "delivered_datetime": F.coalesce("reported_at", "delivered_datetime"),
    }
    write(df.join(updates, "delivery_id", "left").withColumns(update_exprs), batch)


def close_pending_deliveries(
    store: Store, source: Fleet, warehouse: Warehouse, batch_id: int, as_of: date
) -> DataFrame:
    """Close stored deliveries using the delivery state in ``source``, load their trips, and return the closed rows.

    A closed delivery takes the state's timestamp if it is valid and otherwise keeps its own. Rerunning
    a batch that is already in the warehouse is a no-op. The load also includes trips from earlier
    closeouts that were interrupted before their facts were loaded.
    """
    batch = format_batch_name(batch_id)
    deliveries = store.table("deliveries")
    closeout_log = Table(
        store.spark, f"{store.folder}/closed_deliveries", CLOSED_DELIVERIES
    )
    if warehouse.facts.has(batch):
        return closeout_log.read_batch(batch)
    closeout_log.append(
        _find_completed_in_app(deliveries.read(), source["deliveries_status"]), batch
    )
    closed = closeout_log.read_batch(batch)
    if not closed.isEmpty():
        _mark_delivered(deliveries, closed, f"closeout-{batch}")
    unloaded_writes = takewhile(
        lambda write: not warehouse.facts.has(write.batch),
        reversed(closeout_log.writes()),
    )
    to_load = union_all(
        [
            closed,
            *(
                closeout_log.read_batch(write.batch)
                for write in unloaded_writes
                if write.batch != batch
            ),
        ]
    )
    tables = {name: source[name] for name in ("trips", "routes", "vehicles", "drivers")}
    load_trips(
        tables | {"deliveries": store["deliveries"]},
        warehouse,
        batch_id,
        as_of,
        to_load,
    )
    return closed
