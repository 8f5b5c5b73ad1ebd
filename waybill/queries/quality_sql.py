"""DuckDB SQL equivalents of ``queries.quality``."""

QUALITY_REPORT = """
WITH checks(check_name, violations) AS (
    SELECT 'trips_without_vehicle', count(*) FROM trips ANTI JOIN vehicles USING (vehicle_id)
    UNION ALL SELECT 'deliveries_without_trip', count(*) FROM deliveries ANTI JOIN trips USING (trip_id)
    UNION ALL SELECT 'arrival_before_departure', count(*) FROM trips WHERE arrival_datetime < departure_datetime
    UNION ALL SELECT 'over_capacity', count(*) FROM trips JOIN vehicles USING (vehicle_id)
        WHERE total_weight_kg > capacity_kg
    UNION ALL SELECT 'missing_tracking', count(*) FROM deliveries WHERE coalesce(tracking_number, '') = ''
)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS all_passed FROM checks
"""

DATASET_SUMMARY = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM vehicles) AS vehicle_rows, (SELECT count(*) FROM drivers) AS driver_rows,
        (SELECT count(*) FROM routes) AS route_rows, (SELECT count(*) FROM trips) AS trip_rows,
        (SELECT count(*) FROM deliveries) AS delivery_rows, (SELECT count(*) FROM maintenance) AS maintenance_rows
), loads AS (SELECT count(*) AS packages FROM deliveries GROUP BY trip_id)
SELECT *, vehicle_rows + driver_rows + route_rows + trip_rows + delivery_rows + maintenance_rows AS total_records,
    (SELECT avg(packages) FROM loads) AS avg_deliveries_per_trip,
    (SELECT min(packages) FROM loads) AS min_deliveries, (SELECT max(packages) FROM loads) AS max_deliveries,
    (SELECT bool_and(passed) FROM ({QUALITY_REPORT})) AS validations_passed
FROM sizes
"""

REFERENTIAL_AUDIT = " UNION ALL ".join(
    f"""SELECT '{child}.{foreign_key}' AS relation, count(*) AS child_rows, count(*) - count(p.{foreign_key}) AS orphans,
        count(*) - count(c.{foreign_key}) AS null_keys, count(DISTINCT c.{foreign_key}) - count(DISTINCT p.{foreign_key}) AS unknown_keys
    FROM {child} c LEFT JOIN {parent} p ON p.{foreign_key} = c.{foreign_key}"""
    for child, foreign_key, parent in (
        ("trips", "vehicle_id", "vehicles"),
        ("trips", "driver_id", "drivers"),
        ("trips", "route_id", "routes"),
        ("deliveries", "trip_id", "trips"),
        ("maintenance", "vehicle_id", "vehicles"),
    )
)

# Table name -> (unique not-null columns, other not-null columns, maximum length by column).
CONSTRAINTS = {
    "vehicles": (
        ["vehicle_id", "license_plate"],
        ["vehicle_type"],
        {"license_plate": 20, "vehicle_type": 50, "fuel_type": 20, "status": 20},
    ),
    "drivers": (
        ["driver_id", "employee_code", "license_number"],
        ["first_name", "last_name"],
        {
            "employee_code": 20,
            "first_name": 100,
            "last_name": 100,
            "license_number": 50,
            "phone": 20,
            "status": 20,
        },
    ),
    "routes": (
        ["route_id", "route_code"],
        ["origin_city", "destination_city"],
        {"route_code": 20, "origin_city": 100, "destination_city": 100},
    ),
    "trips": (["trip_id"], ["departure_datetime"], {"status": 20}),
    "deliveries": (
        ["delivery_id", "tracking_number"],
        ["customer_name", "delivery_address"],
        {"tracking_number": 50, "customer_name": 200, "delivery_status": 20},
    ),
    "maintenance": (
        ["maintenance_id"],
        ["maintenance_date", "maintenance_type"],
        {"maintenance_type": 50, "performed_by": 200},
    ),
}

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, {count_expr} AS violations FROM {table}"
    for table, (unique_columns, required_columns, max_lengths) in CONSTRAINTS.items()
    for column, rule, count_expr in (
        *(
            (name, "unique", f"count({name}) - count(DISTINCT {name})")
            for name in unique_columns
        ),
        *(
            (name, "not_null", f"count(*) - count({name})")
            for name in unique_columns + required_columns
        ),
        *(
            (name, "max_length", f"count(*) FILTER (length({name}) > {limit})")
            for name, limit in max_lengths.items()
        ),
    )
)

TRIP_RULE_VIOLATIONS = """
WITH known AS (
    SELECT t.*, capacity_kg, hire_date, license_expiry,
        (SELECT sum(package_weight_kg) FROM deliveries d WHERE d.trip_id = t.trip_id) AS packages_kg
    FROM trips t LEFT JOIN vehicles USING (vehicle_id) LEFT JOIN drivers USING (driver_id)
), broken AS (
    SELECT *, 'over_capacity' AS rule, total_weight_kg - capacity_kg AS excess FROM known WHERE excess > 0
    UNION ALL SELECT *, 'packages_over_load', packages_kg - total_weight_kg AS excess FROM known WHERE excess > 0
    UNION ALL SELECT *, 'arrival_before_departure', NULL FROM known WHERE arrival_datetime < departure_datetime
    UNION ALL SELECT *, 'before_hire', NULL FROM known WHERE departure_datetime::DATE < hire_date
    UNION ALL SELECT *, 'license_expired', NULL FROM known WHERE departure_datetime::DATE > license_expiry
)
SELECT trip_id, rule, vehicle_id, driver_id, excess::DECIMAL(20,2) AS excess_kg FROM broken
"""

DOUBLE_BOOKED_TRIPS = " UNION ALL ".join(
    f"""SELECT '{resource}' AS resource, a.trip_id, a.{resource}_id AS resource_id,
        count(*) AS overlapping_trips, min(b.trip_id) AS first_other_trip_id
    FROM trips a JOIN trips b ON a.{resource}_id = b.{resource}_id AND a.trip_id != b.trip_id
        AND a.departure_datetime < b.arrival_datetime AND b.departure_datetime < a.arrival_datetime
    WHERE a.departure_datetime < a.arrival_datetime AND b.departure_datetime < b.arrival_datetime
    GROUP BY ALL""" for resource in ("vehicle", "driver")
)

DUPLICATE_ENTRIES = """
FROM (
    SELECT 'trips' AS table_name, trip_id AS row_id, min(trip_id) OVER w AS first_id, count(*) OVER w AS entries
    FROM trips WHERE vehicle_id IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id, driver_id, route_id, departure_datetime)
    UNION ALL SELECT 'maintenance', maintenance_id, min(maintenance_id) OVER v, count(*) OVER v
    FROM maintenance WHERE vehicle_id IS NOT NULL
    WINDOW v AS (PARTITION BY vehicle_id, maintenance_date, maintenance_type, cost)
) WHERE row_id > first_id
"""
