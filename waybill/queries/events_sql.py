"""DuckDB SQL equivalents of ``queries.events``, assuming events have no duplicate JSON keys."""

from waybill.queries.warehouse_sql import WITH_FACTS, seconds


def _identifier_sql(field: str) -> str:
    is_text_or_integer = f"""json_type(payload, '$.{field}') = 'VARCHAR'
        OR regexp_full_match(json_extract(payload, '$.{field}')::VARCHAR, '-?[0-9]+')"""
    return f"CASE WHEN {is_text_or_integer} THEN nullif(json_extract_string(payload, '$.{field}'), '') END AS {field}"


def _number(path: str, *required_paths: str) -> str:
    all_numeric = " AND ".join(
        f"json_type(payload, '$.{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        for p in (path, *required_paths)
    )
    return f"CASE WHEN {all_numeric} THEN json_extract_string(payload, '$.{path}')::DOUBLE END"


DECODE_REQUESTS = f"""
WITH events AS (
    SELECT *, try_cast(event_json AS JSON) AS event FROM (SELECT DISTINCT * FROM app_requests)
), bodies AS (
    SELECT *, json_type(event, '$.body') AS body_type,
        if(body_type IS NULL, event, try_cast(json_extract_string(event, '$.body') AS JSON)) AS body
    FROM events
), payloads AS (SELECT *, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS payload FROM bodies)
SELECT request_id, received_at, endpoint,
    CASE WHEN payload IS NULL THEN 'invalid' WHEN body_type IS NULL THEN 'bare'
        WHEN body_type = 'OBJECT' THEN 'object' ELSE 'string' END AS envelope,
    {", ".join(map(_identifier_sql, ("delivery_id", "tracking_number", "vehicle_id", "route_id", "driver_id")))},
    {_number("current_location.lat", "current_location.lon")} AS lat,
    {_number("current_location.lon", "current_location.lat")} AS lon,
    {_number("destination.lat", "destination.lon")} AS dest_lat,
    {_number("destination.lon", "destination.lat")} AS dest_lon,
    {_number("current_speed_kmh")} AS current_speed_kmh
FROM payloads
"""

_STATE = """s.tracking_number, CASE WHEN s.delivery_id IS NOT NULL THEN status IS NOT DISTINCT FROM 'delivered' END
    AS is_completed, status,
    CASE WHEN s.delivery_id IS NOT NULL THEN coalesce(s.delivered_datetime, '') END AS delivered_datetime"""

WITH_ANSWERS = f"""
WITH RECURSIVE requests AS MATERIALIZED ({DECODE_REQUESTS}),
verified AS (
    SELECT request_id,
        CASE WHEN r.delivery_id IS NULL THEN 400 WHEN s.delivery_id IS NULL THEN 404 ELSE 200 END AS status_code,
        r.delivery_id, {_STATE}
    FROM requests r LEFT JOIN deliveries_status s ON s.delivery_id = r.delivery_id WHERE endpoint = 'verify'
), estimates AS (
    SELECT *, if(vehicle_id IS NULL OR lat IS NULL OR dest_lat IS NULL, 400, 200) AS status_code,
        CASE WHEN status_code = 200 THEN 111 * sqrt((dest_lat - lat) ** 2 + (dest_lon - lon) ** 2) END AS km,
        round_even(km * 100, 0) / 100 AS distance_remaining_km, coalesce(current_speed_kmh, 60) AS speed,
        CASE WHEN speed > 0 THEN epoch_us(received_at) + round(km / speed * 3.6e9) END AS due,
        CASE WHEN due < 253402300800e6 THEN date_trunc('second', make_timestamp(due::BIGINT)) END AS eta,
        CASE WHEN eta IS NOT NULL THEN round_even(km / speed * 60, 0)::BIGINT END AS estimated_minutes
    FROM requests WHERE endpoint = 'eta'
), geometry AS (
    SELECT route_id, [p FOR p IN waypoints IF p.lat IS NOT NULL AND p.lon IS NOT NULL] AS points, true AS known
    FROM routes_waypoints
), checks AS (
    SELECT *, CASE WHEN status_code = 200 THEN coalesce(km > 5, true) END AS is_deviated,
        CASE WHEN status_code = 200 THEN round_even(km * 100, 0) / 100 END AS deviation_km
    FROM (
        SELECT *, list_min([111 * sqrt((p.lat - r.lat) ** 2 + (p.lon - r.lon) ** 2) FOR p IN points]) AS km,
            CASE WHEN vehicle_id IS NULL OR lat IS NULL OR route_id IS NULL THEN 400 WHEN known THEN 200 ELSE 404 END
                AS status_code
        FROM requests r LEFT JOIN geometry USING (route_id) WHERE endpoint = 'deviation'
    )
), alerts AS (SELECT * FROM checks WHERE is_deviated),
positions AS (
    SELECT * FROM requests WHERE endpoint IN ('eta', 'deviation') AND vehicle_id IS NOT NULL AND lat IS NOT NULL
), responses AS (
    SELECT request_id, status_code FROM verified UNION ALL SELECT request_id, status_code FROM estimates
    UNION ALL SELECT request_id, status_code FROM checks
)"""

_LAST_AT_INSTANT = (
    "QUALIFY request_id = max(request_id) OVER (PARTITION BY vehicle_id, received_at)"
)

PENDING_DELIVERY_SWEEP = f"""
SELECT d.delivery_id, if(s.delivery_id IS NULL, 404, 200) AS status_code, {_STATE}
FROM deliveries d LEFT JOIN deliveries_status s ON s.delivery_id = d.delivery_id::VARCHAR
WHERE delivery_status = 'pending'
"""

VERIFY_RESPONSES = f"{WITH_ANSWERS} SELECT * FROM verified"

ETA_RESPONSES = f"""{WITH_ANSWERS}
SELECT request_id, status_code, vehicle_id, distance_remaining_km, eta, estimated_minutes FROM estimates
"""

DEVIATION_RESPONSES = f"""{WITH_ANSWERS}
SELECT request_id, status_code, vehicle_id, is_deviated, deviation_km, is_deviated AS alert_sent,
    CASE WHEN status_code = 200 THEN 5 END AS threshold_km
FROM checks
"""

RESPONSE_BODIES = f"""{WITH_ANSWERS}, bodies(request_id, answer, message) AS (
    SELECT request_id, to_json(struct_pack(delivery_id, tracking_number, is_completed, status, delivered_datetime)),
        if(status_code = 400, 'delivery_id es requerido', 'Entrega no encontrada')
    FROM verified
    UNION ALL SELECT request_id, to_json(struct_pack(
            vehicle_id, distance_remaining_km, eta := strftime(eta, '%Y-%m-%dT%H:%M:%S'), estimated_minutes)),
        'Faltan parámetros requeridos'
    FROM estimates
    UNION ALL SELECT request_id,
        to_json(struct_pack(vehicle_id, is_deviated, deviation_km, alert_sent := is_deviated, threshold_km := 5)),
        if(status_code = 400, 'Faltan parámetros requeridos', 'Ruta no encontrada')
    FROM checks
)
SELECT request_id, endpoint, status_code,
    CASE WHEN status_code = 200 THEN answer
        WHEN status_code = 404 AND endpoint = 'verify' THEN json_object('error', message, 'delivery_id', delivery_id)
        ELSE json_object('error', message) END::VARCHAR AS body
FROM requests JOIN responses USING (request_id) JOIN bodies USING (request_id)
"""

VEHICLE_TRACKING = f"""{WITH_ANSWERS}
SELECT vehicle_id, received_at AS tracked_at, lat, lon, dest_lat, dest_lon, distance_remaining_km, eta,
    speed AS current_speed_kmh
FROM estimates WHERE status_code = 200 {_LAST_AT_INSTANT}
"""

ALERTS_HISTORY = f"""{WITH_ANSWERS}
SELECT vehicle_id, received_at AS alerted_at, driver_id, route_id, deviation_km, lat, lon,
    'ROUTE_DEVIATION' AS alert_type
FROM alerts {_LAST_AT_INSTANT}
"""

ENDPOINT_HEALTH = f"""{WITH_ANSWERS}
SELECT endpoint, date_trunc('hour', received_at) AS window_start, count(*) AS requests,
    count(*) FILTER (status_code != 200) AS errors, errors / count(*) AS error_rate,
    max(duration_ms) AS max_duration_ms, errors * 20 > count(*) AS error_alarm,
    coalesce(max_duration_ms > 3000, false) AS latency_alarm
FROM (SELECT DISTINCT * FROM app_requests) JOIN responses USING (request_id) GROUP BY endpoint, window_start
"""

LATEST_POSITIONS = f"""{WITH_ANSWERS}
SELECT vehicle_id, received_at AS last_seen_at, request_id, lat, lon,
    count(*) OVER (PARTITION BY vehicle_id) AS positions
FROM positions QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY received_at DESC, request_id DESC) = 1
"""

CITY_DAILY_TOTALS = f"""{WITH_FACTS}
SELECT destination_city, full_date, count(*) AS deliveries, count(*) FILTER (is_on_time) AS on_time_deliveries,
    sum(package_weight_kg)::DECIMAL(20,2) AS total_weight_kg, sum(revenue_per_delivery)::DECIMAL(20,2) AS total_revenue
FROM facts GROUP BY ALL
"""

DEVIATION_EPISODES = f"""{WITH_ANSWERS}, marked AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY vehicle_id, route_id ORDER BY received_at) AS pause
    FROM alerts
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTE)
        OVER (PARTITION BY vehicle_id, route_id ORDER BY received_at) AS episode
    FROM marked
)
SELECT vehicle_id, route_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS alerts,
    max(deviation_km) AS max_deviation_km
FROM numbered GROUP BY vehicle_id, route_id, episode
"""

SILENT_VEHICLES = f"""{WITH_ANSWERS}, gaps AS (
    SELECT vehicle_id, received_at AS last_seen_at,
        lead(received_at) OVER (PARTITION BY vehicle_id ORDER BY received_at) AS resumed_at,
        max(received_at) OVER () AS newest
    FROM positions GROUP BY vehicle_id, received_at
)
SELECT * EXCLUDE (newest), {seconds("last_seen_at", "coalesce(resumed_at, newest)")} / 60 AS silent_minutes
FROM gaps WHERE silent_minutes > 20
"""

ALERTS_WITH_ETA = f"""{WITH_ANSWERS}
SELECT a.request_id, a.vehicle_id, a.received_at AS alerted_at, deviation_km, e.request_id AS eta_request_id,
    distance_remaining_km, eta, speed AS current_speed_kmh
FROM alerts a LEFT JOIN (FROM estimates WHERE status_code = 200) e
    ON e.vehicle_id = a.vehicle_id AND e.received_at BETWEEN a.received_at - INTERVAL 5 MINUTE AND a.received_at
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY e.received_at DESC, e.request_id DESC) = 1
"""


def _join_trips_sql(requests: str, arrival_expr: str) -> str:
    return f"""
    SELECT r.*, trip_id, t.driver_id AS trip_driver_id, arrival_datetime
    FROM ({requests}) r JOIN trips t
        ON t.vehicle_id::VARCHAR = r.vehicle_id AND departure_datetime <= received_at AND received_at < {arrival_expr}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY departure_datetime DESC, trip_id DESC) = 1"""


ETA_ACCURACY = f"""{WITH_ANSWERS}, errors AS (
    SELECT *, {seconds("arrival_datetime", "eta")} / 60 AS error
    FROM ({_join_trips_sql("FROM estimates WHERE eta IS NOT NULL", "arrival_datetime")})
)
SELECT CASE WHEN distance_remaining_km < 50 THEN 'under_50' WHEN distance_remaining_km < 200 THEN 'under_200'
        ELSE 'from_200' END AS distance_band,
    count(*) AS estimates, count(DISTINCT trip_id) AS trips, avg(error) AS mean_error_minutes,
    avg(abs(error)) AS mean_abs_error_minutes, count(*) FILTER (abs(error) <= 30) AS within_30_minutes
FROM errors GROUP BY ALL
"""

_ASSUMED_ARRIVAL = "coalesce(arrival_datetime, departure_datetime + INTERVAL 24 HOUR)"

TRIP_DEVIATION_SUMMARY = f"""{WITH_ANSWERS}
SELECT trip_id, trip_driver_id AS driver_id, count(*) AS checks, count(*) FILTER (is_deviated) AS deviated_checks,
    max(deviation_km) AS max_deviation_km, min(received_at) FILTER (is_deviated) AS first_deviated_at,
    (SELECT count(*) FROM deliveries d
     WHERE d.trip_id = c.trip_id AND delivered_datetime > scheduled_datetime + INTERVAL 30 MINUTE) AS late_deliveries
FROM ({_join_trips_sql("FROM checks WHERE status_code = 200", _ASSUMED_ARRIVAL)}) c GROUP BY trip_id, trip_driver_id
"""

ROUTE_CORRIDOR_DEVIATION = f"""{WITH_ANSWERS}, segments AS (
    SELECT route_id, unnest(points) AS a, unnest(points[2:] || points[-1:]) AS b FROM geometry
), offsets AS (
    SELECT request_id, route_id, deviation_km, lat - a.lat AS y, lon - a.lon AS x,
        b.lat - a.lat AS dy, b.lon - a.lon AS dx
    FROM alerts JOIN segments USING (route_id)
), measured AS (
    SELECT request_id, route_id, deviation_km, 111 * min(CASE
        WHEN x * dx + y * dy <= 0 THEN sqrt(x * x + y * y)
        WHEN x * dx + y * dy >= dx * dx + dy * dy THEN sqrt((x - dx) ** 2 + (y - dy) ** 2)
        ELSE abs(x * dy - y * dx) / sqrt(dx * dx + dy * dy) END) AS km
    FROM offsets GROUP BY ALL
)
SELECT * EXCLUDE (km), if(km < 0.001, 0, km) AS line_km, km <= 5 AS false_alarm FROM measured
"""

VEHICLE_DAILY_DISTANCE = f"""{WITH_ANSWERS}, steps AS (
    SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lag(received_at) OVER w AS time0
    FROM (FROM positions {_LAST_AT_INSTANT}) WINDOW w AS (PARTITION BY vehicle_id ORDER BY received_at)
), legs AS (
    SELECT *, {seconds("time0", "received_at")} / 60 AS elapsed,
        2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lat0) / 2) ** 2
            + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ** 2))) AS km,
        CASE WHEN elapsed <= 30 THEN km / (elapsed / 60) > 150 END AS is_jump
    FROM steps
)
SELECT vehicle_id, received_at::DATE AS full_date, count(*) AS positions, count(*) FILTER (is_jump) AS jumps,
    coalesce(sum(km) FILTER (NOT is_jump), 0) AS distance_km,
    coalesce(sum(elapsed) FILTER (NOT is_jump), 0) AS tracked_minutes
FROM legs GROUP BY ALL
"""

DEVIATION_HOTSPOTS = f"""{WITH_ANSWERS}, located AS (
    SELECT *, floor(lat * 20)::INT AS y, floor(lon * 20)::INT AS x
    FROM alerts WHERE deviation_km IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), dense AS MATERIALIZED (SELECT y, x FROM located GROUP BY ALL HAVING count(*) >= 3),
reached(y, x, other) AS (
    SELECT y, x, [y, x] FROM dense
    UNION SELECT d.y, d.x, other FROM reached r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1
)
SELECT home[1] AS cell_lat, home[2] AS cell_lon, count(DISTINCT [y, x]) AS cells, count(*) AS alerts,
    count(DISTINCT vehicle_id) AS vehicles, avg(lat) AS center_lat, avg(lon) AS center_lon
FROM located JOIN (SELECT y, x, min(other) AS home FROM reached GROUP BY ALL) USING (y, x) GROUP BY home
"""
