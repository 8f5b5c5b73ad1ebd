"""Request decoding, streaming response and batch telemetry queries over app requests.

Each ``_stream`` query processes all available files in the export, then returns the contents of its sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import decoding, endpoints, telemetry
from waybill.operators.relational import use_all_cores
from waybill.session import make_scratch_folder
from waybill.sources.fleet import Export, Fleet, scan_tables
from waybill.streaming import incidents, runner, service, totals


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.decode_requests(
        use_all_cores(Export(spark, data_dir)["app_requests"])
    )


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    build: Callable[[SparkSession, str, Fleet], runner.Output],
    feed: runner.StreamSource | None = None,
) -> DataFrame:
    export = Export(spark, data_dir)
    scratch_dir = make_scratch_folder(spark, "stream")
    feed = feed or runner.create_request_source(spark, export.path("app_requests"))
    sink = build(spark, scratch_dir, export)
    runner.process_available_files(feed, [sink], f"{scratch_dir}/progress")
    return sink.read()


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with their envelope type and typed fields, including malformed events."""
    requests = _requests(spark, data_dir)
    return requests.selectExpr(
        "request_id", "received_at", "endpoint", "envelope", *decoding.FIELDS
    ).distinct()


def response_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status code and JSON response body for each request to a known endpoint."""
    lookup_tables = scan_tables(
        spark, data_dir, "deliveries_status", "routes_waypoints"
    )
    return endpoints.build_response_bodies(
        _requests(spark, data_dir), *lookup_tables
    ).distinct()


def pending_delivery_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every pending delivery against the current delivery state."""
    return endpoints.verify_pending_deliveries(
        *scan_tables(spark, data_dir, "deliveries", "deliveries_status")
    )


def verify_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses to requests that verify whether a delivery is completed."""
    return _run_stream(spark, data_dir, service.verify_responses).drop("received_at")


def estimate_eta_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses to ETA requests, with remaining distance and estimated arrival time."""
    return _run_stream(spark, data_dir, service.eta_responses).drop("received_at")


def route_deviation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses to requests that check a position against the planned route."""
    return _run_stream(spark, data_dir, service.deviation_responses).drop("received_at")


def vehicle_tracking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle tracking table, with one row per vehicle and timestamp."""
    return _run_stream(spark, data_dir, service.vehicle_tracking)


def deviation_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation alert history, with one row per vehicle and timestamp."""
    return _run_stream(spark, data_dir, service.alerts_history)


def endpoint_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request volume, error rate, latency and alarm flags per endpoint."""
    return _run_stream(spark, data_dir, totals.endpoint_health)


def latest_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position of each vehicle."""
    return _run_stream(spark, data_dir, totals.latest_positions)


def city_daily_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate deliveries by city and day."""
    delivery_source = runner.create_delivery_source(
        spark, Export(spark, data_dir).path("deliveries")
    )
    return _run_stream(spark, data_dir, totals.city_daily_totals, delivery_source)


def deviation_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive deviation alerts into one episode per detour."""
    return _run_stream(spark, data_dir, incidents.deviation_episodes)


def silent_vehicles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each vehicle's position reports, with the times reporting stopped and resumed."""
    return _run_stream(spark, data_dir, incidents.silent_vehicles)


def alert_eta_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deviation alert to the vehicle's most recent ETA."""
    return _run_stream(spark, data_dir, incidents.alerts_with_eta)


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ETAs with actual arrival times."""
    return telemetry.compute_eta_accuracy(
        _requests(spark, data_dir), *scan_tables(spark, data_dir, "trips")
    )


def trip_deviation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize route deviation checks and late deliveries per trip."""
    tables = scan_tables(spark, data_dir, "routes_waypoints", "trips", "deliveries")
    return telemetry.summarize_trip_deviations(_requests(spark, data_dir), *tables)


def route_corridor_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deviation alert's distance to the nearest route segment to identify false alarms."""
    route_waypoints = Export(spark, data_dir)["routes_waypoints"]
    return telemetry.compute_route_corridor_deviation(
        _requests(spark, data_dir), route_waypoints
    )


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracked distance per vehicle and day."""
    return telemetry.compute_vehicle_daily_distance(_requests(spark, data_dir))


def deviation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent grid cells with frequent route deviations."""
    return telemetry.find_deviation_hotspots(
        _requests(spark, data_dir), *scan_tables(spark, data_dir, "routes_waypoints")
    )
