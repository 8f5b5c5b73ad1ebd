"""DuckDB SQL equivalents of ``queries.reports``."""

VEHICLES_BY_TYPE = (
    "SELECT count(*) AS vehicle_count, vehicle_type FROM vehicles GROUP BY vehicle_type"
)

LICENSES_EXPIRING = """
SELECT license_expiry, first_name || ' ' || last_name AS full_name, license_number
FROM drivers WHERE license_expiry < DATE '2024-10-01'
"""

LICENSES_EXPIRED = "SELECT * FROM drivers WHERE license_expiry < DATE '2024-09-01'"

TRIPS_BY_STATUS = "SELECT count(*) AS trip_count, status FROM trips GROUP BY ALL"

DELIVERIES_BY_CITY = """
SELECT count(*) AS delivery_count, sum(package_weight_kg)::DECIMAL(20,2) AS total_weight_kg, destination_city
FROM deliveries JOIN trips USING (trip_id) JOIN routes USING (route_id)
WHERE delivered_datetime >= (SELECT max(departure_datetime) - INTERVAL 2 MONTH FROM trips)
GROUP BY ALL
"""

ACTIVE_DRIVER_WORKLOAD = """
SELECT count(*) AS trip_count, first_name || ' ' || last_name AS full_name
FROM trips JOIN drivers USING (driver_id)
WHERE drivers.status = 'active'
GROUP BY first_name, last_name ORDER BY trip_count DESC
"""

DRIVER_MONTHLY_DELIVERIES = """
SELECT first_name || ' ' || last_name AS full_name, count(*) AS total_deliveries, count(*) // 6 AS monthly_avg
FROM deliveries JOIN trips USING (trip_id) JOIN drivers USING (driver_id)
WHERE delivered_datetime >= (SELECT max(delivered_datetime) - INTERVAL 6 MONTH FROM deliveries)
GROUP BY first_name, last_name ORDER BY total_deliveries DESC
"""

ROUTE_FUEL_TOP = """
WITH pairs AS (
    SELECT origin_city || ' a ' || destination_city AS route_label,
        sum(distance_km)::DECIMAL(20,2) AS total_km, sum(fuel_consumed_liters)::DECIMAL(20,2) AS total_fuel_liters
    FROM trips JOIN routes USING (route_id) GROUP BY origin_city, destination_city
), lists AS (
    SELECT 'km_per_100_liters' AS ranking, *, total_km / nullif(total_fuel_liters, 0) * 100 AS ratio FROM pairs
    UNION ALL
    SELECT 'liters_per_100_km', *, total_fuel_liters / nullif(total_km, 0) * 100 FROM pairs
)
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY ratio DESC NULLS FIRST, route_label)::INT AS position,
    route_label, total_km, total_fuel_liters, ratio
FROM lists QUALIFY position <= 10
"""

MAINTENANCE_COST_PER_KM = """
WITH driven AS (SELECT vehicle_id, sum(distance_km) AS km FROM trips JOIN routes USING (route_id) GROUP BY ALL),
serviced AS (SELECT vehicle_id, sum(cost) AS cost FROM maintenance GROUP BY ALL)
SELECT vehicle_type, (round(sum(cost * 10000) / nullif(sum(km * 100), 0)) / 100)::DECIMAL(20,2) AS cost_per_km,
    sum(km)::DECIMAL(20,2) AS total_km, sum(cost)::DECIMAL(20,2) AS total_cost
FROM vehicles JOIN driven USING (vehicle_id) JOIN serviced USING (vehicle_id)
GROUP BY vehicle_type
"""

DRIVER_EFFICIENCY_RANK = """
WITH carried AS (
    SELECT driver_id, first_name || ' ' || last_name AS full_name, sum(package_weight_kg)::DECIMAL(20,2) AS total_kg,
        count(*) FILTER (delivered_datetime <= scheduled_datetime) AS on_time_deliveries, count(*) AS total_deliveries
    FROM deliveries JOIN trips USING (trip_id) JOIN drivers USING (driver_id)
    WHERE delivered_datetime - scheduled_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY total_kg * 100 * on_time_deliveries / total_deliveries DESC NULLS FIRST)::INT AS rank, *,
    (round(10000 * on_time_deliveries / total_deliveries) / 100)::DECIMAL(5,2) AS on_time_pct
FROM carried ORDER BY rank, driver_id LIMIT 20
"""

_BUSINESS_REPORTS = {
    "vehicles_by_type": VEHICLES_BY_TYPE,
    "licenses_expiring": LICENSES_EXPIRING,
    "licenses_expired": LICENSES_EXPIRED,
    "trips_by_status": TRIPS_BY_STATUS,
    "deliveries_by_city": DELIVERIES_BY_CITY,
    "active_driver_workload": ACTIVE_DRIVER_WORKLOAD,
    "driver_monthly_deliveries": DRIVER_MONTHLY_DELIVERIES,
    "route_fuel_top": ROUTE_FUEL_TOP,
    "maintenance_cost_per_km": MAINTENANCE_COST_PER_KM,
    "driver_efficiency_rank": DRIVER_EFFICIENCY_RANK,
}

BUSINESS_REPORT_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in _BUSINESS_REPORTS.items()
)

VEHICLE_OPERATING_COST = """
WITH driven AS (
    SELECT vehicle_id, count(*) AS n, sum(distance_km) AS km, sum(fuel_consumed_liters) * 5000 AS fuel,
        sum(toll_cost) AS tolls
    FROM trips LEFT JOIN routes USING (route_id) GROUP BY ALL
), serviced AS (SELECT vehicle_id, sum(cost) AS bills FROM maintenance GROUP BY ALL)
SELECT vehicle_id, vehicle_type, coalesce(n, 0) AS trips, coalesce(km, 0)::DECIMAL(20,2) AS total_km,
    coalesce(fuel, 0)::DECIMAL(20,2) AS fuel_cost, coalesce(tolls, 0)::DECIMAL(20,2) AS toll_cost,
    coalesce(bills, 0)::DECIMAL(20,2) AS maintenance_cost,
    (fuel_cost + toll_cost + maintenance_cost)::DECIMAL(20,2) AS total_cost,
    total_cost / nullif(total_km, 0) AS cost_per_km
FROM vehicles LEFT JOIN driven USING (vehicle_id) LEFT JOIN serviced USING (vehicle_id)
"""

VEHICLE_UTILIZATION = """
WITH months AS (
    SELECT vehicle_id, departure_datetime AS departs, arrival_datetime AS arrives,
        unnest(range(date_trunc('month', departure_datetime), arrival_datetime, INTERVAL 1 MONTH)) AS opens
    FROM trips SEMI JOIN vehicles USING (vehicle_id) WHERE arrival_datetime > departure_datetime
), edges AS (
    SELECT vehicle_id, opens, greatest(departs, opens) AS moment, 1 AS step FROM months
    UNION ALL SELECT vehicle_id, opens, least(arrives, opens + INTERVAL 1 MONTH), -1 FROM months
), swept AS (
    SELECT *, sum(step) OVER w AS under_way, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS micros
    FROM edges WINDOW w AS (PARTITION BY vehicle_id, opens ORDER BY moment)
)
SELECT vehicle_id, opens::DATE AS month, count(*) FILTER (step = 1) AS trips,
    sum(micros) FILTER (under_way > 0) / 3.6e9 AS busy_hours, busy_hours / (24 * day(last_day(opens))) AS utilization
FROM swept GROUP BY vehicle_id, opens
"""

MAINTENANCE_OVERDUE = """
WITH last_service AS (
    SELECT * FROM maintenance SEMI JOIN vehicles USING (vehicle_id)
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, maintenance_type ORDER BY maintenance_date DESC, maintenance_id DESC) = 1
)
SELECT vehicle_id, maintenance_type, maintenance_id, next_maintenance_date,
    (DATE '2024-09-01' - next_maintenance_date)::INT AS days_overdue,
    (SELECT count(*) FROM trips t
     WHERE t.vehicle_id = s.vehicle_id AND departure_datetime::DATE > next_maintenance_date) AS trips_since_due
FROM last_service s WHERE next_maintenance_date < DATE '2024-09-01'
"""

KM_BETWEEN_SERVICES = """
WITH visits AS (
    SELECT vehicle_id, maintenance_date, count(*) AS services, coalesce(sum(cost), 0)::DECIMAL(20,2) AS cost,
        lag(maintenance_date) OVER (PARTITION BY vehicle_id ORDER BY maintenance_date) AS previous_date
    FROM maintenance WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id, maintenance_date
)
SELECT v.*, count(trip_id) AS trips, coalesce(sum(distance_km), 0)::DECIMAL(20,2) AS total_km
FROM visits v
LEFT JOIN trips t ON t.vehicle_id = v.vehicle_id AND departure_datetime::DATE < maintenance_date
    AND (previous_date IS NULL OR departure_datetime::DATE >= previous_date)
LEFT JOIN routes USING (route_id)
GROUP BY ALL
"""

FUEL_OUTLIER_TRIPS = """
WITH rates AS (
    SELECT trip_id, vehicle_id, fuel_consumed_liters::DOUBLE / distance_km::DOUBLE * 100 AS liters_per_100_km
    FROM trips JOIN routes USING (route_id)
    WHERE vehicle_id IS NOT NULL AND fuel_consumed_liters > 0 AND distance_km > 0
)
SELECT *, median(liters_per_100_km) OVER w AS vehicle_median, count(*) OVER w AS vehicle_trips
FROM rates WINDOW w AS (PARTITION BY vehicle_id)
QUALIFY vehicle_trips >= 5 AND liters_per_100_km > 1.5 * vehicle_median
"""

CITY_FASTEST_PATHS = """
WITH RECURSIVE links AS (
    SELECT origin_city, destination_city,
        quantile_disc((epoch_us(arrival_datetime) - epoch_us(departure_datetime)) // 1000000, 0.5) AS direct_seconds
    FROM trips JOIN routes USING (route_id)
    WHERE origin_city != destination_city AND arrival_datetime >= departure_datetime + INTERVAL 1 SECOND
    GROUP BY ALL
), walks AS (
    SELECT origin_city, destination_city, direct_seconds AS travel_seconds, 1 AS legs FROM links
    UNION ALL
    SELECT w.origin_city, l.destination_city, min(travel_seconds + direct_seconds), legs + 1
    FROM walks w JOIN links l ON l.origin_city = w.destination_city
    WHERE legs < (SELECT count(DISTINCT origin_city) FROM links)
    GROUP BY ALL
)
SELECT * FROM walks LEFT JOIN links USING (origin_city, destination_city)
WHERE origin_city != destination_city
QUALIFY row_number() OVER (PARTITION BY origin_city, destination_city ORDER BY travel_seconds, legs) = 1
"""

EMPTY_REPOSITIONING = """
WITH steps AS (
    SELECT vehicle_id, origin_city AS to_city,
        lag(destination_city) OVER (PARTITION BY vehicle_id ORDER BY departure_datetime, trip_id) AS from_city
    FROM trips LEFT JOIN routes USING (route_id) WHERE vehicle_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
)
SELECT from_city, to_city, count(*) AS moves, count(DISTINCT vehicle_id) AS vehicles,
    sum((SELECT min(distance_km) FROM routes WHERE origin_city = from_city AND destination_city = to_city)
    )::DECIMAL(20,2) AS empty_km
FROM steps WHERE from_city != to_city GROUP BY from_city, to_city
"""

DRIVER_SHORT_RESTS = """
SELECT trip_id, driver_id,
    max(arrival_datetime) FILTER (arrival_datetime > departure_datetime) OVER (
        PARTITION BY driver_id ORDER BY departure_datetime, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS free_since,
    departure_datetime, (epoch_us(departure_datetime) - epoch_us(free_since)) / 3.6e9 AS rest_hours
FROM trips WHERE driver_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
QUALIFY rest_hours >= 0 AND rest_hours < 8
"""
