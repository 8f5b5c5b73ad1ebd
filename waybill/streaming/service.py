"""Streaming sinks that serve the app's three endpoints from decoded requests.

Each request is answered once, using the lookup tables as of processing time. Duplicates are dropped,
both within and across micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators import endpoints
from waybill.operators.relational import union_all
from waybill.sources.fleet import Fleet
from waybill.sources.keyed import KeyedTable, open_request_table
from waybill.streaming.runner import Output

VERIFY_RESPONSES_SCHEMA = """status_code int, delivery_id string, tracking_number string, is_completed boolean,
    status string, delivered_datetime string"""
ETA_RESPONSES_SCHEMA = """status_code int, vehicle_id string, distance_remaining_km double, eta timestamp_ntz,
    estimated_minutes bigint"""
DEVIATION_RESPONSES_SCHEMA = """status_code int, vehicle_id string, is_deviated boolean, deviation_km double,
    alert_sent boolean, threshold_km int"""
VEHICLE_TRACKING_SCHEMA = """vehicle_id string, tracked_at timestamp_ntz, lat double, lon double, dest_lat double,
    dest_lon double, distance_remaining_km double, eta timestamp_ntz, current_speed_kmh double, request_id bigint"""
ALERTS_HISTORY_SCHEMA = """vehicle_id string, alerted_at timestamp_ntz, driver_id string, route_id string,
    deviation_km double, lat double, lon double, alert_type string, request_id bigint"""

RequestHandler = Callable[[DataFrame], DataFrame]


def _create_request_sink(
    spark: SparkSession, path: str, schema: str, handler: RequestHandler
) -> Output:
    table = open_request_table(spark, path, schema)
    return Output(
        lambda requests, batch: table.upsert(handler(requests), batch),
        lambda: table.read().drop("logged_at"),
        [table],
    )


def _create_vehicle_time_sink(
    spark: SparkSession, path: str, schema: str, time_col: str, handler: RequestHandler
) -> Output:
    """Create a sink keyed by vehicle and timestamp that keeps the row with the highest request ID per key."""
    table = KeyedTable(
        spark,
        path,
        schema,
        keys=["vehicle_id"],
        time=time_col,
        precedence=["request_id"],
    )
    return Output(
        lambda requests, batch: table.upsert(handler(requests), batch),
        lambda: table.read().drop("request_id"),
        [table],
    )


def verify_responses(spark: SparkSession, folder: str, fleet: Fleet) -> Output:
    """Create the sink for 'verify' responses, including error responses."""
    return _create_request_sink(
        spark,
        f"{folder}/verify_responses",
        VERIFY_RESPONSES_SCHEMA,
        lambda requests: endpoints.verify_delivery(
            requests, fleet["deliveries_status"]
        ),
    )


def eta_responses(spark: SparkSession, folder: str, fleet: Fleet) -> Output:
    """Create the sink for 'eta' responses, including error responses."""
    return _create_request_sink(
        spark, f"{folder}/eta_responses", ETA_RESPONSES_SCHEMA, endpoints.estimate_eta
    )


def deviation_responses(spark: SparkSession, folder: str, fleet: Fleet) -> Output:
    """Create the sink for 'deviation' responses, including error responses."""
    return _create_request_sink(
        spark,
        f"{folder}/deviation_responses",
        DEVIATION_RESPONSES_SCHEMA,
        lambda requests: endpoints.check_route_deviation(
            requests, fleet["routes_waypoints"]
        ),
    )


def unrouted_requests(spark: SparkSession, folder: str, fleet: Fleet) -> Output:
    """Create the sink that quarantines raw requests to unknown endpoints."""
    table = open_request_table(
        spark,
        f"{folder}/unrouted_requests",
        "endpoint string, event_json string, duration_ms int",
    )
    return Output(
        lambda requests, batch: table.upsert(
            endpoints.filter_unrouted_requests(requests), batch
        ),
        table.read,
        [table],
    )


def vehicle_tracking(spark: SparkSession, folder: str, fleet: Fleet) -> Output:
    """Create the sink for valid ETA requests, keyed by vehicle and timestamp."""
    return _create_vehicle_time_sink(
        spark,
        f"{folder}/vehicle_tracking",
        VEHICLE_TRACKING_SCHEMA,
        "tracked_at",
        endpoints.vehicle_tracking,
    )


def alerts_history(spark: SparkSession, folder: str, fleet: Fleet) -> Output:
    """Create the sink for route deviation alerts, keyed by vehicle and timestamp."""
    return _create_vehicle_time_sink(
        spark,
        f"{folder}/alerts_history",
        ALERTS_HISTORY_SCHEMA,
        "alerted_at",
        lambda requests: endpoints.build_deviation_alerts(
            requests, fleet["routes_waypoints"]
        ),
    )


OUTPUT_HANDLERS = (
    verify_responses,
    eta_responses,
    deviation_responses,
    unrouted_requests,
    vehicle_tracking,
    alerts_history,
)


def create_service_sinks(
    spark: SparkSession, folder: str, fleet: Fleet
) -> dict[str, Output]:
    """Create all six service sinks, keyed by name, to be updated from a single stream."""
    return {
        create_sink.__name__: create_sink(spark, folder, fleet)
        for create_sink in OUTPUT_HANDLERS
    }


def count_service_rows(sinks: dict[str, Output]) -> DataFrame:
    """Count the rows in each service sink, breaking responses down by endpoint and status code."""
    counts = [
        sinks[f"{endpoint}_responses"]
        .read()
        .agg(
            *(
                F.expr(f"count_if(status_code = {code}) AS {endpoint}_{code}")
                for code in (200, *errors)
            )
        )
        .unpivot([], None, "output_name", "row_count")
        for endpoint, errors in endpoints.ERROR_MESSAGES.items()
    ]
    for name in ("unrouted_requests", "vehicle_tracking", "alerts_history"):
        label = name.removesuffix("_requests")
        counts.append(
            sinks[name]
            .read()
            .selectExpr(f"'{label}' AS output_name", "count(*) AS row_count")
        )
    return union_all(counts)
