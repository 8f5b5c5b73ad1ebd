"""DuckDB SQL reference queries for ``queries.storage``."""

from waybill.queries.quality_sql import CONSTRAINTS

_PARENTS = {
    "trips": {"vehicle_id": "vehicles", "driver_id": "drivers", "route_id": "routes"},
    "deliveries": {"trip_id": "trips"},
    "maintenance": {"vehicle_id": "vehicles"},
}


def _validation_cte(table: str) -> str:
    (key, *unique_columns), _, max_lengths = CONSTRAINTS[table]
    cases = [
        f"WHEN length({column}) > {limit} THEN 'too_long'"
        for column, limit in max_lengths.items()
    ]
    cases += [
        f"WHEN {key} > min({key}) OVER (PARTITION BY {column}) THEN 'duplicate'"
        for column in unique_columns
    ]
    cases += [
        f"""WHEN {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM judged_{parent} WHERE outcome = 'loaded')
            THEN 'unknown_parent'"""
        for column, parent in _PARENTS.get(table, {}).items()
    ]
    return f"judged_{table} AS (SELECT {key} AS id, CASE {' '.join(cases)} ELSE 'loaded' END AS outcome FROM {table})"


OPERATIONAL_LOAD = f"WITH {', '.join(map(_validation_cte, CONSTRAINTS))} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, outcome, count(*) AS row_count FROM judged_{table} GROUP BY outcome"
    for table in CONSTRAINTS
)

DELIVERY_INTAKE_LOAD = r"""
WITH trimmed AS (
    SELECT *, nullif(trim(package_weight_kg, ' '), '') AS weight_text,
        nullif(trim(scheduled_datetime, ' '), '') AS time_text
    FROM delivery_intake
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(weight_text, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(weight_text AS DECIMAL(10,2)) END AS weight,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND time_text >= '0001'
            THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS schedule,
        CASE WHEN tracking_number IS NULL OR customer_name IS NULL OR delivery_address IS NULL THEN 'missing'
            WHEN length(tracking_number) > 50 OR length(customer_name) > 200 THEN 'too_long'
            WHEN weight_text IS NOT NULL AND weight IS NULL THEN 'bad_weight'
            WHEN time_text IS NOT NULL AND schedule IS NULL THEN 'bad_time'
            WHEN trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips) THEN 'unknown_trip'
            WHEN tracking_number IN (SELECT tracking_number FROM deliveries) THEN 'duplicate' END AS fault
    FROM trimmed
), firsts AS (
    SELECT * FROM parsed WHERE fault IS NULL QUALIFY line_id = min(line_id) OVER (PARTITION BY tracking_number)
), loaded AS (
    SELECT line_id,
        (SELECT greatest(max(delivery_id), 0) FROM deliveries) + row_number() OVER (ORDER BY line_id) AS delivery_id,
        weight AS package_weight_kg, schedule AS scheduled_datetime, 'pending' AS delivery_status,
        false AS recipient_signature
    FROM firsts
)
SELECT p.line_id, coalesce(fault, if(delivery_id IS NULL, 'duplicate', 'loaded')) AS outcome, l.* EXCLUDE (line_id)
FROM parsed p LEFT JOIN loaded l ON l.line_id = p.line_id
"""

DELIVERIES_STATUS_UPSERT = """
WITH items AS (
    SELECT delivery_id::VARCHAR AS delivery_id, tracking_number, delivery_status AS status,
        strftime(delivered_datetime, '%Y-%m-%dT%H:%M:%S') AS delivered_datetime
    FROM deliveries
)
SELECT *, 'kept' AS change FROM deliveries_status ANTI JOIN items USING (delivery_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM items INTERSECT FROM deliveries_status)
UNION ALL SELECT *, if(delivery_id IN (SELECT delivery_id FROM deliveries_status), 'updated', 'inserted')
FROM (FROM items EXCEPT FROM deliveries_status)
"""

CASCADE_DELETE = """
WITH retired AS (SELECT vehicle_id FROM vehicles WHERE status = 'inactive'),
marked(table_name, doomed) AS (
    SELECT 'vehicles', vehicle_id IN (FROM retired) FROM vehicles
    UNION ALL SELECT 'trips', vehicle_id IN (FROM retired) FROM trips
    UNION ALL SELECT 'maintenance', vehicle_id IN (FROM retired) FROM maintenance
    UNION ALL SELECT 'deliveries', trip_id IN (SELECT trip_id FROM trips JOIN retired USING (vehicle_id))
    FROM deliveries
)
SELECT t.table_name, count(m.table_name) AS rows_before, count(*) FILTER (doomed) AS rows_deleted,
    rows_before - rows_deleted AS rows_after
FROM unnest(['vehicles', 'trips', 'deliveries', 'maintenance']) t(table_name)
LEFT JOIN marked m ON m.table_name = t.table_name GROUP BY t.table_name
"""

DUMP_AND_RESTORE = "SELECT * FROM deliveries"

RAW_HISTORY_ARCHIVE = """
SELECT logged_at::DATE AS ingest_date, if(logged_at::DATE <= DATE '2024-06-03', 'archive', 'hot') AS tier,
    count(*) AS row_count, count(DISTINCT request_id) AS request_count
FROM app_requests GROUP BY ALL
"""

WRITE_CLUSTERED = """
SELECT 'trips' AS table_name, strftime(departure_datetime, '%Y-%m') AS period, count(*) AS row_count,
    count(*) FILTER (status = 'completed') AS done_rows,
    min(departure_datetime) AS first_time, max(departure_datetime) AS last_time
FROM trips GROUP BY ALL
UNION ALL
SELECT 'deliveries', coalesce(strftime(scheduled_datetime, '%Y-%m-%d'), 'none'), count(*),
    count(*) FILTER (delivery_status = 'delivered'), min(scheduled_datetime), max(scheduled_datetime)
FROM deliveries GROUP BY ALL
"""
