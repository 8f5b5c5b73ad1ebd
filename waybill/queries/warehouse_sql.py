"""DuckDB SQL reference queries for ``queries.warehouse``.

Surrogate keys are arbitrary, so the queries ending in ``_WITHOUT_KEYS`` omit those columns.
"""


def _round_two_decimals_sql(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def _transform_sql(predicate: str = "true", deliveries: str = "deliveries") -> str:
    return f"""
    SELECT *, {_round_two_decimals_sql(seconds("scheduled_datetime", "delivered_datetime") + " / 60")} AS minutes_after,
        greatest(minutes_after, 0) AS minutes_late, minutes_late <= 30 AS is_on_time,
        {_round_two_decimals_sql(seconds("departure_datetime", "arrival_datetime") + " / 3600")} AS trip_hours,
        {_round_two_decimals_sql("in_trip / nullif(trip_hours, 0)")} AS per_hour,
        {_round_two_decimals_sql("distance_km::DOUBLE / nullif(fuel_consumed_liters::DOUBLE, 0)")} AS km_per_liter,
        {_round_two_decimals_sql("(fuel_consumed_liters::DOUBLE * 5000 + toll_cost::DOUBLE) / in_trip")} AS cost_share,
        {_round_two_decimals_sql("20000 + package_weight_kg::DOUBLE * 500")} AS fare
    FROM (
        SELECT *, count(*) OVER (PARTITION BY trip_id) AS in_trip
        FROM {deliveries} JOIN trips USING (trip_id) JOIN routes USING (route_id)
        WHERE delivery_status = 'delivered' AND scheduled_datetime IS NOT NULL AND {predicate}
    ) WHERE package_weight_kg > 0 AND package_weight_kg < 10000"""


def _facts_sql(predicate: str = "true", deliveries: str = "deliveries") -> str:
    return f"""
    SELECT *, scheduled_datetime::DATE AS full_date, strftime(scheduled_datetime, '%Y%m%d')::INT AS date_key,
        try_cast(round(minutes_after) AS INT) AS delivery_time_minutes,
        try_cast(round(minutes_late) AS INT) AS delay_minutes,
        try_cast(cost_share AS DECIMAL(10,2)) AS cost_per_delivery, fare::DECIMAL(10,2) AS revenue_per_delivery
    FROM ({_transform_sql(predicate, deliveries)})"""


def _lookback_filter_sql(hours: int) -> str:
    return f"scheduled_datetime >= (SELECT max(scheduled_datetime) - INTERVAL {hours} HOUR FROM deliveries)"


def _stored_facts_sql(predicate: str) -> str:
    return f"""
    SELECT delivery_id, delivery_id AS delivery_key, date_key,
        (hour(scheduled_datetime) * 100 + minute(scheduled_datetime) // 30 * 30)::INT AS scheduled_time_key,
        (hour(delivered_datetime) * 100 + minute(delivered_datetime) // 30 * 30)::INT AS delivered_time_key,
        v.vehicle_id, d.driver_id, route_id, customer_name,
        max(destination_city) OVER (PARTITION BY customer_name) AS customer_city,
        trip_id, tracking_number, package_weight_kg, distance_km, fuel_consumed_liters,
        delivery_time_minutes, delay_minutes, try_cast(per_hour AS DECIMAL(5,2)) AS deliveries_per_hour,
        try_cast(km_per_liter AS DECIMAL(5,2)) AS fuel_efficiency_km_per_liter, cost_per_delivery,
        revenue_per_delivery, is_on_time, false AS is_damaged, recipient_signature AS has_signature,
        delivery_status, 1::BIGINT AS etl_batch_id
    FROM ({_facts_sql(predicate)}) f
    LEFT JOIN vehicles v ON v.vehicle_id = f.vehicle_id LEFT JOIN drivers d ON d.driver_id = f.driver_id"""


WITH_FACTS = f"WITH facts AS ({_facts_sql()})"

EXTRACT_DAILY = f"""
SELECT delivery_id, trip_id, tracking_number, vehicle_id, driver_id, route_id, customer_name, destination_city,
    package_weight_kg, distance_km, toll_cost, fuel_consumed_liters, scheduled_datetime, delivered_datetime,
    departure_datetime, arrival_datetime, delivery_status, recipient_signature
FROM deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id)
WHERE delivery_status = 'delivered' AND {_lookback_filter_sql(24)}
"""

TRANSFORM_DELIVERIES = f"""
SELECT delivery_id, minutes_after AS delivery_time_minutes, minutes_late AS delay_minutes, is_on_time,
    trip_hours AS trip_duration_hours, in_trip AS deliveries_in_trip, per_hour AS deliveries_per_hour,
    km_per_liter AS fuel_efficiency_km_per_liter, cost_share AS cost_per_delivery, fare AS revenue_per_delivery,
    scheduled_datetime::DATE AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM ({_transform_sql()})
"""

DAILY_WAREHOUSE_LOAD = _stored_facts_sql(_lookback_filter_sql(24))

WAREHOUSE_BACKFILL = _stored_facts_sql("true")

WAREHOUSE_INCREMENTAL_LOAD = f"""
WITH offered AS (
    SELECT *, 1::BIGINT AS etl_batch_id FROM ({_facts_sql(f"NOT {_lookback_filter_sql(18)}")})
    UNION ALL SELECT *, 2 FROM ({_facts_sql(_lookback_filter_sql(24))})
), stored AS (SELECT * FROM offered QUALIFY etl_batch_id = min(etl_batch_id) OVER (PARTITION BY delivery_id))
SELECT delivery_id, etl_batch_id, date_key, cost_per_delivery,
    first(destination_city) OVER (
        PARTITION BY customer_name ORDER BY etl_batch_id, destination_city DESC) AS customer_city
FROM stored
"""

DAILY_DELIVERY_TOTALS = f"""{WITH_FACTS}
SELECT date_key, count(*) AS total_deliveries,
    (sum(distance_km) FILTER (nth = 1))::DECIMAL(20,2) AS total_distance_km,
    (sum(fuel_consumed_liters) FILTER (nth = 1))::DECIMAL(20,2) AS total_fuel_liters,
    count(*) FILTER (is_on_time) AS on_time_deliveries, count(*) FILTER (NOT is_on_time) AS total_delayed,
    (round(sum(delay_minutes) * 100 / count(delay_minutes)) / 100)::DECIMAL(20,2) AS avg_delay_minutes,
    sum(revenue_per_delivery)::DECIMAL(20,2) AS total_revenue, sum(cost_per_delivery)::DECIMAL(20,2) AS total_cost
FROM (SELECT *, row_number() OVER (PARTITION BY date_key, trip_id) AS nth FROM facts) GROUP BY date_key
"""

FACTS_AS_OF = f"""{WITH_FACTS}
SELECT delivery_id, date_key, revenue_per_delivery, if(date_key < 20240810, 1, 2)::BIGINT AS etl_batch_id
FROM facts WHERE date_key < 20240820
"""

WAREHOUSE_RECONCILIATION = f"""{WITH_FACTS}
SELECT CASE WHEN d.delivery_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
        WHEN d.scheduled_datetime IS NULL THEN 'no_schedule' WHEN t.trip_id IS NULL THEN 'no_trip'
        WHEN r.route_id IS NULL THEN 'no_route'
        WHEN d.package_weight_kg > 0 AND d.package_weight_kg < 10000 THEN 'loaded' ELSE 'bad_weight' END AS reason,
    count(*) AS source_rows, count(f.delivery_id) AS fact_rows,
    coalesce(sum(d.package_weight_kg), 0)::DECIMAL(20,2) AS source_kg,
    coalesce(sum(f.package_weight_kg), 0)::DECIMAL(20,2) AS fact_kg
FROM deliveries d LEFT JOIN trips t ON t.trip_id = d.trip_id LEFT JOIN routes r ON r.route_id = t.route_id
LEFT JOIN facts f ON f.delivery_id = d.delivery_id
GROUP BY reason
"""

_CURRENT = (
    "DATE '2024-09-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current"
)

DIM_VEHICLE_WITHOUT_KEYS = f"""
SELECT * EXCLUDE (status), NULL::INT AS age_months, status, NULL::DATE AS last_maintenance_date, {_CURRENT}
FROM vehicles
"""

DIM_VEHICLE_PROFILE = """
SELECT vehicle_id, license_plate, date_sub('month', acquisition_date, DATE '2024-09-01')::INT AS age_months,
    (SELECT max(maintenance_date) FROM maintenance m
     WHERE m.vehicle_id = v.vehicle_id AND maintenance_date <= DATE '2024-09-01') AS last_maintenance_date
FROM vehicles v
"""

DIM_DRIVER_WITHOUT_KEYS = f"""
SELECT driver_id, employee_code, first_name || ' ' || last_name AS full_name, license_number, license_expiry, phone,
    hire_date, date_sub('month', hire_date, DATE '2024-09-01')::INT AS experience_months, status,
    'Regular' AS performance_category, {_CURRENT}
FROM drivers
"""

DIM_ROUTE_WITHOUT_KEYS = """
SELECT *, ['Fácil', 'Medio', 'Difícil'][1 + (distance_km >= 100)::INT + (distance_km >= 300)::INT] AS difficulty_level,
    ['Urbana', 'Interurbana', 'Rural'][1 + (distance_km >= 50)::INT + (distance_km >= 200)::INT] AS route_type
FROM routes
"""

DIM_CUSTOMER_WITHOUT_KEYS = f"""{WITH_FACTS}
SELECT DISTINCT customer_name, 'Individual' AS customer_type, destination_city AS city,
    if(date_key < 20240801, DATE '2024-08-01', DATE '2024-09-01') AS first_delivery_date,
    0 AS total_deliveries, 'Regular' AS customer_category
FROM facts QUALIFY first_delivery_date = min(first_delivery_date) OVER (PARTITION BY customer_name)
"""

DIM_VEHICLE_MERGE_WITHOUT_KEYS = """
SELECT * EXCLUDE (change_id, effective_date), change_id AS last_change_id
FROM (FROM vehicles UNION ALL BY NAME FROM vehicle_changes)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY effective_date DESC NULLS LAST, change_id DESC) = 1
"""

DIM_DRIVER_HISTORY_WITHOUT_KEYS = """
WITH versions AS (
    SELECT driver_id, coalesce(effective_date, DATE '2020-01-01') AS valid_from,
        struct_pack(full_name := first_name || ' ' || last_name, license_number, license_expiry, phone, status) AS v
    FROM (FROM drivers UNION ALL BY NAME FROM driver_changes)
    QUALIFY row_number() OVER (PARTITION BY driver_id, valid_from ORDER BY change_id DESC NULLS LAST) = 1
), changed AS (
    SELECT * FROM versions QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY driver_id ORDER BY valid_from)
)
SELECT driver_id, valid_from, v.*, lead(valid_from, 1, DATE '9999-12-31') OVER w AS valid_to,
    lead(valid_from) OVER w IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY driver_id ORDER BY valid_from)
"""

TRIP_DRIVER_AS_OF = """
SELECT trip_id, t.driver_id, change_id, r.status AS driver_status, license_expiry,
    license_expiry >= departure_datetime::DATE AS license_valid
FROM trips t LEFT JOIN (FROM drivers UNION ALL BY NAME FROM driver_changes) r
    ON r.driver_id = t.driver_id AND (effective_date IS NULL OR effective_date <= departure_datetime::DATE)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY effective_date DESC NULLS LAST, change_id DESC) = 1
"""

LATE_VEHICLE_KEY_REPAIR = f"""{WITH_FACTS}
SELECT delivery_id, vehicle_id, last_change_id IS NOT NULL AS repaired, license_plate, vehicle_type
FROM facts ANTI JOIN vehicles USING (vehicle_id) LEFT JOIN ({DIM_VEHICLE_MERGE_WITHOUT_KEYS}) USING (vehicle_id)
"""

WAREHOUSE_DRIVER_VERSIONS_WITHOUT_KEYS = f"""{WITH_FACTS}, loaded AS (
    SELECT delivery_id, driver_id AS trip_driver, if(date_key < 20240801, 1, 2)::BIGINT AS etl_batch_id,
        etl_batch_id = 1 AND coalesce(driver_id IN (SELECT driver_id FROM drivers), false) AS keyed_at_first
    FROM facts
)
SELECT delivery_id, etl_batch_id, driver_id, full_name, status, valid_from, is_current,
    etl_batch_id = 1 AND NOT keyed_at_first AND driver_id IS NOT NULL AS repaired
FROM loaded LEFT JOIN ({DIM_DRIVER_HISTORY_WITHOUT_KEYS}) ON driver_id = trip_driver
    AND if(keyed_at_first, valid_from <= DATE '2020-01-01' AND DATE '2020-01-01' < valid_to, is_current)
"""

DIMENSION_CATEGORY_REFRESH_WITHOUT_KEYS = f"""{WITH_FACTS}, names AS (
    SELECT customer_name, min(full_date) AS first_day, count(*) AS packages, max(destination_city) AS last_city
    FROM facts GROUP BY customer_name
)
SELECT 'driver' AS dimension, driver_id, NULL::VARCHAR AS customer_name, NULL::VARCHAR AS city,
    CASE WHEN count(delivery_id) = 0 THEN 'Regular' WHEN count(*) FILTER (is_on_time) >= 0.95 * count(*) THEN 'Alto'
        WHEN count(*) FILTER (is_on_time) >= 0.8 * count(*) THEN 'Medio' ELSE 'Bajo' END AS category,
    NULL::DATE AS first_delivery_date, NULL::BIGINT AS total_deliveries, count(delivery_id) AS linked_facts
FROM drivers LEFT JOIN facts USING (driver_id) WHERE EXISTS (FROM facts) GROUP BY driver_id
UNION ALL SELECT DISTINCT 'customer', NULL, customer_name, destination_city,
    CASE WHEN packages >= 20 THEN 'Premium' WHEN packages >= 3 THEN 'Regular' ELSE 'Ocasional' END,
    first_day, packages, if(destination_city = last_city, packages, 0)
FROM facts JOIN names USING (customer_name)
"""

PENDING_DELIVERY_CLOSEOUT = rf"""
WITH closed AS (
    SELECT d.* REPLACE ('delivered' AS delivery_status, coalesce(
        try_strptime(replace(regexp_extract(
            s.delivered_datetime, '^(\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(\+00:00)?$', 1), 'T', ' '), '%Y-%m-%d %X'),
        d.delivered_datetime) AS delivered_datetime)
    FROM deliveries d JOIN deliveries_status s ON s.delivery_id = d.delivery_id::VARCHAR
    WHERE delivery_status = 'pending' AND status = 'delivered'
), updated AS (FROM deliveries UNION ALL FROM closed)
SELECT delivery_id, closed.delivery_status, closed.delivered_datetime,
    if(date_key IS NULL, NULL, 2)::BIGINT AS etl_batch_id, date_key, delay_minutes, is_on_time, cost_per_delivery
FROM closed LEFT JOIN ({_facts_sql(deliveries="updated")}) USING (delivery_id)
"""
