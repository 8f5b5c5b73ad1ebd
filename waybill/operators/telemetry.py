"""Vehicle telemetry analytics over decoded requests. Duplicate requests are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock, geo
from waybill.functions.numeric import bucketize
from waybill.operators import endpoints
from waybill.operators.graph import connected_components
from waybill.operators.intervals import join_enclosing_interval
from waybill.operators.ordered import max_preceding
from waybill.operators.relational import get_latest_by_key, lookup, union_all
from waybill.session import checkpoint, stage_as_parquet

DISTANCE_BANDS = ((50, 200), ("under_50", "under_200", "from_200"))


def extract_positions(requests: DataFrame) -> DataFrame:
    """Return the timestamped positions reported by vehicles, including duplicates."""
    positions = requests.filter(
        "endpoint IN ('eta', 'deviation') AND vehicle_id IS NOT NULL AND lat IS NOT NULL"
    )
    return positions.select(
        "request_id", "vehicle_id", "received_at", "logged_at", "lat", "lon"
    )


def _match_requests_to_trips(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return requests sent during one of their vehicle's trips, with the matching ``trip_id``."""
    requests = stage_as_parquet(requests.distinct())
    # The log covers a much shorter period than the trips table, so filter out-of-range trips at the scan.
    min_time, max_time = (
        requests.agg(agg_func("received_at")).scalar() for agg_func in (F.min, F.max)
    )
    trips_in_range = trips.filter(
        (F.col("arrival_datetime") > min_time)
        & (F.col("departure_datetime") <= max_time)
    )
    return join_enclosing_interval(
        requests,
        trips_in_range.filter("vehicle_id IS NOT NULL").withColumn(
            "vehicle_id", F.col("vehicle_id").cast("string")
        ),
        ["vehicle_id"],
        event_id="request_id",
        time="received_at",
        identity="trip_id",
        start="departure_datetime",
        end="arrival_datetime",
    )


def compute_eta_accuracy(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute ETA error against actual arrival times, grouped by remaining-distance band."""
    estimates = (
        endpoints.estimate_eta(requests)
        .filter("eta IS NOT NULL")
        .select(
            "request_id", "vehicle_id", "received_at", "distance_remaining_km", "eta"
        )
    )
    return (
        _match_requests_to_trips(estimates, trips)
        .transform(
            lookup, trips.select("trip_id", "arrival_datetime"), "trip_id", "inner"
        )
        .withColumn("error", clock.minutes_between("arrival_datetime", "eta"))
        .groupBy(
            bucketize("distance_remaining_km", *DISTANCE_BANDS).alias("distance_band")
        )
        .agg(
            F.expr("count(*) AS estimates"),
            F.expr("count(DISTINCT trip_id) AS trips"),
            F.expr("avg(error) AS mean_error_minutes"),
            F.expr("avg(abs(error)) AS mean_abs_error_minutes"),
            F.expr("count_if(abs(error) <= 30) AS within_30_minutes"),
        )
    )


def summarize_trip_deviations(
    requests: DataFrame,
    geometry: DataFrame,
    trips: DataFrame,
    deliveries: DataFrame,
    open_trip_hours: int = 24,
    grace_minutes: int = 30,
) -> DataFrame:
    """Aggregate route checks and late deliveries per trip, assuming in-progress trips last ``open_trip_hours``."""
    checks = (
        endpoints.check_route_deviation(requests, geometry)
        .filter("status_code = 200")
        .select(
            "request_id", "vehicle_id", "received_at", "is_deviated", "deviation_km"
        )
    )
    assumed_arrival = F.col("departure_datetime") + clock.minutes_interval(
        60 * open_trip_hours
    )
    late_counts = (
        deliveries.filter(
            F.col("delivered_datetime")
            > F.col("scheduled_datetime") + clock.minutes_interval(grace_minutes)
        )
        .groupBy("trip_id")
        .agg(F.expr("count(*) AS late_deliveries"))
    )
    deviation_stats = (
        _match_requests_to_trips(
            checks,
            trips.withColumn(
                "arrival_datetime", F.coalesce("arrival_datetime", assumed_arrival)
            ),
        )
        .groupBy("trip_id")
        .agg(
            F.expr("count(*) AS checks"),
            F.expr("count_if(is_deviated) AS deviated_checks"),
            F.expr("max(deviation_km) AS max_deviation_km"),
            F.expr("min(received_at) FILTER (WHERE is_deviated) AS first_deviated_at"),
        )
    )
    return (
        trips.select("trip_id", "driver_id")
        .join(deviation_stats, "trip_id")
        .join(late_counts, "trip_id", "left")
        .fillna({"late_deliveries": 0})
    )


def compute_route_corridor_deviation(
    requests: DataFrame, geometry: DataFrame
) -> DataFrame:
    """Flag false alarms by measuring each alert's distance to the nearest segment between waypoints."""
    alert_distances = (
        endpoints.build_deviation_alerts(requests, geometry)
        .filter("deviation_km IS NOT NULL")
        .select(
            "request_id",
            "route_id",
            "deviation_km",
            geo.nearest_line_km(geo.point(), "waypoints").alias("km"),
        )
    )
    return alert_distances.distinct().selectExpr(
        "request_id",
        "route_id",
        "deviation_km",
        "if(km < 0.001, 0, km) AS line_km",
        f"km <= {endpoints.DEVIATION_THRESHOLD_KM} AS false_alarm",
    )


def compute_vehicle_daily_distance(
    requests: DataFrame, max_gap_minutes: int = 30, max_speed_kmh: float = 150
) -> DataFrame:
    """Compute tracked distance per vehicle and day, excluding reporting gaps and implausible position jumps."""
    positions = extract_positions(requests).drop("logged_at")
    unique_positions = get_latest_by_key(
        positions, ["vehicle_id", "received_at"], ["request_id"]
    ).drop("request_id")
    elapsed_minutes = clock.minutes_between("previous.received_at", "received_at")
    return (
        max_preceding(
            unique_positions,
            ["vehicle_id"],
            ["received_at"],
            "previous",
            F.struct("received_at", "lat", "lon"),
        )
        .withColumn(
            "minutes", F.when(elapsed_minutes <= max_gap_minutes, elapsed_minutes)
        )
        .withColumn("km", geo.great_circle_km(F.col("previous"), geo.point()))
        .selectExpr(
            "*",
            f"km / (minutes / 60) > {max_speed_kmh} AS is_jump",
            "to_date(received_at) AS full_date",
        )
        .groupBy("vehicle_id", "full_date")
        .agg(
            F.expr("count(*) AS positions"),
            F.expr("count_if(is_jump) AS jumps"),
            F.expr("sum(if(NOT is_jump, km, 0)) AS distance_km"),
            F.expr("sum(if(NOT is_jump, minutes, 0)) AS tracked_minutes"),
        )
    )


def union_alerts_and_etas(requests: DataFrame, geometry: DataFrame) -> DataFrame:
    """Union deviation alerts and successful ETA requests, including duplicates."""
    event_cols = ["request_id", "vehicle_id", "received_at"]
    alerts = endpoints.build_deviation_alerts(requests, geometry)
    estimates = endpoints.estimate_eta(requests).filter("status_code = 200")
    return union_all(
        [
            alerts.selectExpr(*event_cols, "true AS is_alert", "deviation_km"),
            estimates.selectExpr(
                *event_cols,
                "false AS is_alert",
                "distance_remaining_km",
                "eta",
                "current_speed_kmh",
            ),
        ]
    )


def join_alerts_to_latest_eta(events: DataFrame, within_minutes: int = 5) -> DataFrame:
    """As-of join each alert to its vehicle's latest ETA in the preceding ``within_minutes``, if any.

    ``events`` must be the deduplicated output of ``union_alerts_and_etas``.
    """
    eta_cols = [
        "received_at",
        "request_id",
        "distance_remaining_km",
        "eta",
        "current_speed_kmh",
    ]
    estimate = F.when(~F.col("is_alert"), F.struct(*eta_cols))
    is_recent = F.col("latest.received_at") >= F.col(
        "received_at"
    ) - clock.minutes_interval(within_minutes)
    return (
        max_preceding(
            events,
            ["vehicle_id"],
            ["received_at", "is_alert", "request_id"],
            "latest",
            estimate,
        )
        .filter("is_alert")
        .withColumn("latest", F.when(is_recent, F.col("latest")))
        .selectExpr(
            "request_id",
            "vehicle_id",
            "received_at AS alerted_at",
            "deviation_km",
            "latest.received_at AS eta_received_at",
            "latest.request_id AS eta_request_id",
            "latest.distance_remaining_km",
            "latest.eta",
            "latest.current_speed_kmh",
        )
    )


def find_deviation_hotspots(
    requests: DataFrame,
    geometry: DataFrame,
    cells_per_degree: int = 20,
    min_alerts: int = 3,
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_alerts`` alerts each, identifying clusters by minimum cell."""
    cell_expr = f"struct(int(floor(lat * {cells_per_degree:d})) AS y, int(floor(lon * {cells_per_degree:d})) AS x) AS cell"
    cell_vehicle_stats = stage_as_parquet(
        endpoints.build_deviation_alerts(requests, geometry)
        .filter("deviation_km IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180")
        .select("request_id", "vehicle_id", "lat", "lon")
        .distinct()
        .groupBy(F.expr(cell_expr), "vehicle_id")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("sum(lat) AS lat_sum"),
            F.expr("sum(lon) AS lon_sum"),
        )
    )
    dense_cells = checkpoint(
        cell_vehicle_stats.groupBy("cell")
        .agg(F.expr("sum(visits) AS n"))
        .filter(F.col("n") >= min_alerts)
        .select("cell")
    )
    # Adjacency is symmetric, so only four of each cell's eight neighbours need checking.
    neighbours = ", ".join(
        f"struct(cell.y + {dy} AS y, cell.x + {dx} AS x)"
        for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = dense_cells.selectExpr(
        "cell AS a", f"explode(array({neighbours})) AS b"
    ).join(dense_cells.toDF("b"), "b", "left_semi")
    hotspots = dense_cells.join(
        connected_components(edges).toDF("cell", "component"), "cell", "left"
    )
    return (
        lookup(cell_vehicle_stats, hotspots, "cell", "inner")
        .groupBy(F.coalesce("component", "cell").alias("hotspot"))
        .agg(
            F.expr("min(cell).y AS cell_lat"),
            F.expr("min(cell).x AS cell_lon"),
            F.expr("count(DISTINCT cell) AS cells"),
            F.expr("sum(visits) AS alerts"),
            F.expr("count(DISTINCT vehicle_id) AS vehicles"),
            F.expr("sum(lat_sum) / sum(visits) AS center_lat"),
            F.expr("sum(lon_sum) / sum(visits) AS center_lon"),
        )
        .drop("hotspot")
    )
