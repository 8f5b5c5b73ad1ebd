"""Responses for the app's three endpoints, computed from a batch or stream of decoded requests.

Each handler filters the requests to its endpoint and adds the response columns. Rejected requests
remain in the output with ``status_code`` 400 (missing field) or 404 (not found).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock, geo
from waybill.functions.numeric import round_half_even
from waybill.operators.relational import (
    compute_once,
    lookup,
    filter_by_batch_keys,
    union_all,
)

DEFAULT_SPEED_KMH = 60
DEVIATION_THRESHOLD_KM = 5

# Decoded fields required by each endpoint. The latitude is checked as a proxy for the whole point.
REQUIRED_FIELDS = {
    "verify": ("delivery_id",),
    "eta": ("vehicle_id", "lat", "dest_lat"),
    "deviation": ("vehicle_id", "lat", "route_id"),
}
# Response fields for each endpoint.
RESPONSE_FIELDS = {
    "verify": (
        "delivery_id",
        "tracking_number",
        "is_completed",
        "status",
        "delivered_datetime",
    ),
    "eta": ("vehicle_id", "distance_remaining_km", "eta", "estimated_minutes"),
    "deviation": (
        "vehicle_id",
        "is_deviated",
        "deviation_km",
        "alert_sent",
        "threshold_km",
    ),
}
# User-facing error messages by endpoint and status code.
ERROR_MESSAGES = {
    "verify": {400: "delivery_id es requerido", 404: "Entrega no encontrada"},
    "eta": {400: "Faltan parámetros requeridos"},
    "deviation": {400: "Faltan parámetros requeridos", 404: "Ruta no encontrada"},
}
# Request fields echoed in error responses.
ECHOED_FIELDS = {("verify", 404): ("delivery_id",)}


def _status_code_sql(endpoint: str, found_condition: str = "true") -> str:
    missing_condition = " OR ".join(
        f"{field} IS NULL" for field in REQUIRED_FIELDS[endpoint]
    )
    return f"CASE WHEN {missing_condition} THEN 400 WHEN {found_condition} THEN 200 ELSE 404 END"


def _join_delivery_state(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Join requests to delivery state. In batch mode, null IDs skip the join and state is pruned to requested IDs."""
    if requests.isStreaming:
        return lookup(requests, state, "delivery_id")
    keyed_requests = requests.filter("delivery_id IS NOT NULL")
    joined = lookup(
        keyed_requests,
        filter_by_batch_keys(state, keyed_requests, "delivery_id"),
        "delivery_id",
    )
    return union_all([joined, requests.filter("delivery_id IS NULL")])


def _look_up_delivery(requests: DataFrame, delivery_state: DataFrame) -> DataFrame:
    state = delivery_state.selectExpr(
        "delivery_id",
        "tracking_number",
        "status <=> 'delivered' AS is_completed",
        "status",
        "coalesce(delivered_datetime, '') AS delivered_datetime",
    )
    joined = _join_delivery_state(requests.drop("tracking_number"), state)
    return joined.withColumn(
        "status_code", F.expr(_status_code_sql("verify", "is_completed IS NOT NULL"))
    )


def verify_delivery(requests: DataFrame, delivery_state: DataFrame) -> DataFrame:
    """Look up each requested delivery's completion status, tracking number and delivery time."""
    return _look_up_delivery(requests.filter("endpoint = 'verify'"), delivery_state)


def verify_pending_deliveries(
    deliveries: DataFrame, delivery_state: DataFrame
) -> DataFrame:
    """Return the ``verify_delivery`` response for every pending delivery."""
    pending = deliveries.filter("delivery_status = 'pending'").selectExpr(
        "string(delivery_id) AS delivery_id"
    )
    return _look_up_delivery(pending, delivery_state).selectExpr(
        "bigint(delivery_id) AS delivery_id",
        "status_code",
        "tracking_number",
        "is_completed",
        "status",
        "delivered_datetime",
    )


def refresh_delivery_state(
    delivery_state: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Upsert deliveries into the state and return it with each key's ``change`` type."""
    existing = delivery_state.selectExpr(
        "delivery_id", "struct(tracking_number, status, delivered_datetime) AS old"
    )
    new_record = F.struct(
        "tracking_number",
        F.col("delivery_status").alias("status"),
        clock.format_iso_seconds("delivered_datetime").alias("delivered_datetime"),
    )
    change_type_sql = """CASE
        WHEN new IS NULL THEN 'kept'
        WHEN old IS NULL THEN 'inserted'
        WHEN new <=> old THEN 'unchanged'
        ELSE 'updated' END"""
    return (
        deliveries.select(F.col("delivery_id").cast("string"), new_record.alias("new"))
        .join(existing, "delivery_id", "full")
        .selectExpr(
            "delivery_id", "coalesce(new, old) AS item", f"{change_type_sql} AS change"
        )
        .select("delivery_id", "item.*", "change")
    )


def estimate_eta(
    requests: DataFrame, default_speed_kmh: float = DEFAULT_SPEED_KMH
) -> DataFrame:
    """Estimate the remaining distance and arrival time. The ETA is null for stopped or nearly stopped vehicles."""
    distance = geo.planar_distance_km(geo.point(), geo.point("dest_lat", "dest_lon"))
    hours = F.col("_hours")
    max_seconds = (
        clock.seconds_between("received_at", clock.timestamp_lit(clock.END_OF_TIME))
        + 24 * 3600
    )
    is_eta_in_range = hours * 3600 < max_seconds
    return (
        requests.filter("endpoint = 'eta'")
        .withColumn("status_code", F.expr(_status_code_sql("eta")))
        .withColumns(
            {
                "current_speed_kmh": F.coalesce(
                    "current_speed_kmh", F.lit(float(default_speed_kmh))
                ),
                "_km": F.when(F.expr("status_code = 200"), distance),
            }
        )
        .selectExpr(
            "*",
            "if(current_speed_kmh > 0, try_divide(_km, current_speed_kmh), NULL) AS _hours",
        )
        .withColumns(
            {
                "distance_remaining_km": round_half_even(F.col("_km")),
                "eta": clock.floor_time(
                    clock.add_seconds(
                        "received_at", F.when(is_eta_in_range, hours * 3600)
                    ),
                    1,
                ),
                "estimated_minutes": F.when(is_eta_in_range, F.rint(hours * 60)).cast(
                    "bigint"
                ),
            }
        )
        .drop("_km", "_hours")
    )


def vehicle_tracking(requests: DataFrame) -> DataFrame:
    """Build one tracking record per valid ETA request, including requests from stopped vehicles."""
    return (
        estimate_eta(requests)
        .filter("status_code = 200")
        .withColumnRenamed("received_at", "tracked_at")
    )


def _join_route_geometry(requests: DataFrame, geometry: DataFrame) -> DataFrame:
    routes = geometry.select(
        "route_id",
        geo.filter_valid_points("waypoints").alias("waypoints"),
        F.expr("true AS _known"),
    )
    joined = lookup(requests.filter("endpoint = 'deviation'"), routes, "route_id")
    return joined.withColumn(
        "status_code", F.expr(_status_code_sql("deviation", "_known"))
    ).drop("_known")


def check_route_deviation(
    requests: DataFrame, geometry: DataFrame, threshold_km: int = DEVIATION_THRESHOLD_KM
) -> DataFrame:
    """Flag positions that are more than ``threshold_km`` from the nearest waypoint on their route.

    If the route has no valid waypoints, the position is flagged as deviated with a null
    distance. The output also includes the valid ``waypoints``.
    """
    nearest_km = geo.nearest_point_km(geo.point(), "waypoints")
    return (
        _join_route_geometry(requests, geometry)
        .transform(compute_once, "_km", F.when(F.expr("status_code = 200"), nearest_km))
        .withColumns(
            {
                "is_deviated": F.expr(
                    f"if(status_code = 200, coalesce(_km > {threshold_km}, true), NULL)"
                ),
                "deviation_km": round_half_even(F.col("_km")),
                "threshold_km": F.expr(f"if(status_code = 200, {threshold_km}, NULL)"),
            }
        )
        .withColumn("alert_sent", F.col("is_deviated"))
        .drop("_km")
    )


def build_deviation_alerts(requests: DataFrame, geometry: DataFrame) -> DataFrame:
    """Build one alert per off-route request. Repeated alerts are not deduplicated."""
    deviated = check_route_deviation(requests, geometry).filter("is_deviated")
    return deviated.selectExpr(
        "*", "received_at AS alerted_at", "'ROUTE_DEVIATION' AS alert_type"
    )


def build_response_bodies(
    requests: DataFrame, delivery_state: DataFrame, geometry: DataFrame
) -> DataFrame:
    """Build the status code and JSON ``body`` returned to the app for each routed request.

    A successful response contains the endpoint's ``RESPONSE_FIELDS``, including nulls. An error
    response contains an ``error`` message and the ``ECHOED_FIELDS``.
    """
    responses = {
        "verify": verify_delivery(requests, delivery_state),
        "eta": estimate_eta(requests).withColumn(
            "eta", clock.format_iso_seconds("eta")
        ),
        "deviation": check_route_deviation(requests, geometry),
    }

    def serialize_responses(endpoint: str) -> DataFrame:
        success_body = F.to_json(
            F.struct(*RESPONSE_FIELDS[endpoint]), {"ignoreNullFields": "false"}
        )
        body = F.when(F.col("status_code") == 200, success_body)
        for code, message in ERROR_MESSAGES[endpoint].items():
            error_payload = F.struct(
                F.lit(message).alias("error"), *ECHOED_FIELDS.get((endpoint, code), ())
            )
            body = body.when(F.col("status_code") == code, F.to_json(error_payload))
        return responses[endpoint].select(
            "request_id", "endpoint", "status_code", body.alias("body")
        )

    return union_all(map(serialize_responses, responses))


def filter_unrouted_requests(requests: DataFrame) -> DataFrame:
    """Return the requests, decoded or raw, that target an unknown endpoint."""
    return requests.filter(~F.col("endpoint").isin(*REQUIRED_FIELDS))


def compute_status_codes(
    requests: DataFrame, delivery_state: DataFrame, geometry: DataFrame
) -> DataFrame:
    """Compute only the ``status_code`` for all three endpoints, filtering by endpoint before each lookup."""
    responses = (
        verify_delivery(requests, delivery_state),
        estimate_eta(requests),
        _join_route_geometry(requests, geometry),
    )
    passthrough_cols = [
        name
        for name in requests.columns
        if name not in ("tracking_number", "current_speed_kmh")
    ]
    return union_all(
        response.select(*passthrough_cols, "status_code") for response in responses
    )
