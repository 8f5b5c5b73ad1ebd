"""Read-only data quality checks that count or list violations in the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.numeric import TOTAL_TYPE
from waybill.operators.intervals import count_overlaps
from waybill.operators.relational import lookup, combine_metrics, union_all
from waybill.sources.fleet import Fleet
from waybill.sources.schemas import OPERATIONAL_SPECS, SPECS_BY_NAME, TableSpec

CHECKS = (
    "trips_without_vehicle",
    "deliveries_without_trip",
    "arrival_before_departure",
    "over_capacity",
    "missing_tracking",
)
# The business key that identifies a trip or maintenance record for duplicate detection.
DUPLICATE_MATCH_COLUMNS = {
    "trips": ("vehicle_id", "driver_id", "route_id", "departure_datetime"),
    "maintenance": ("vehicle_id", "maintenance_date", "maintenance_type", "cost"),
}

ROW_COUNT_COLUMNS = {
    "vehicles": "vehicle_rows",
    "drivers": "driver_rows",
    "routes": "route_rows",
    "trips": "trip_rows",
    "deliveries": "delivery_rows",
    "maintenance": "maintenance_rows",
}

# The violation predicate for each rule. A comparison with null is not a violation.
TRIP_RULES = {
    "arrival_before_departure": "arrival_datetime < departure_datetime",
    "over_capacity": "total_weight_kg > capacity_kg",
    "packages_over_load": "packages_kg > total_weight_kg",
    "before_hire": "to_date(departure_datetime) < hire_date",
    "license_expired": "to_date(departure_datetime) > license_expiry",
}
_EXCESS_KG = {
    "over_capacity": "total_weight_kg - capacity_kg",
    "packages_over_load": "packages_kg - total_weight_kg",
}


def compute_trip_metrics(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return one row of trip counts: total, without a vehicle, arriving before departure, and over capacity."""
    capacities = vehicles.selectExpr("vehicle_id", "capacity_kg", "true AS known")
    return trips.join(capacities, "vehicle_id", "left").selectExpr(
        "count(*) AS trip_rows",
        "count_if(known IS NULL) AS trips_without_vehicle",
        *(
            f"count_if({TRIP_RULES[rule]}) AS {rule}"
            for rule in ("arrival_before_departure", "over_capacity")
        ),
    )


def compute_delivery_metrics(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row of delivery counts: total, without a trip or tracking number, and avg/min/max per trip id."""
    return (
        deliveries.groupBy("trip_id")
        .agg(
            F.expr("count(*) AS packages"),
            F.expr("count_if(coalesce(tracking_number, '') = '') AS untracked"),
        )
        .join(trips.selectExpr("trip_id", "true AS known"), "trip_id", "left")
        .selectExpr(
            "coalesce(sum(packages), 0) AS delivery_rows",
            "coalesce(sum(packages) FILTER (WHERE known IS NULL), 0) AS deliveries_without_trip",
            "coalesce(sum(untracked), 0) AS missing_tracking",
            "avg(packages) AS avg_deliveries_per_trip",
            "min(packages) AS min_deliveries",
            "max(packages) AS max_deliveries",
        )
    )


def _compute_quality_metrics(fleet: Fleet, *extra_metrics: DataFrame) -> DataFrame:
    trips = fleet["trips"]
    metrics = [
        compute_trip_metrics(trips, fleet["vehicles"]),
        compute_delivery_metrics(fleet["deliveries"], trips),
        *extra_metrics,
    ]
    return combine_metrics(metrics).withColumn("all_passed", F.greatest(*CHECKS) == 0)


def build_quality_report(fleet: Fleet) -> DataFrame:
    """Return one row per post-load check with its violation count, its result and the overall result."""
    return (
        _compute_quality_metrics(fleet)
        .unpivot("all_passed", list(CHECKS), "check_name", "violations")
        .selectExpr(
            "check_name", "violations", "violations = 0 AS passed", "all_passed"
        )
    )


def build_dataset_summary(fleet: Fleet) -> DataFrame:
    """Return one row with each table's row count, deliveries per trip, and whether all ``CHECKS`` passed."""
    remaining_tables = ("vehicles", "drivers", "routes", "maintenance")
    row_counts = [
        fleet[name].selectExpr(f"count(*) AS {ROW_COUNT_COLUMNS[name]}")
        for name in remaining_tables
    ]
    return _compute_quality_metrics(fleet, *row_counts).selectExpr(
        *ROW_COUNT_COLUMNS.values(),
        f"{' + '.join(ROW_COUNT_COLUMNS.values())} AS total_records",
        "avg_deliveries_per_trip",
        "min_deliveries",
        "max_deliveries",
        "all_passed AS validations_passed",
    )


def count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row with counts of child rows, orphans, null foreign keys and distinct unmatched keys."""
    return (
        child_df.groupBy(key)
        .count()
        .join(parent_df.selectExpr(key, "true AS known"), key, "left")
        .selectExpr(
            "coalesce(sum(count), 0) AS child_rows",
            "coalesce(sum(count) FILTER (WHERE known IS NULL), 0) AS orphans",
            f"coalesce(sum(count) FILTER (WHERE {key} IS NULL), 0) AS null_keys",
            f"count({key}) FILTER (WHERE known IS NULL) AS unknown_keys",
        )
    )


def audit_referential_integrity(fleet: Fleet) -> DataFrame:
    """Run ``count_orphans`` independently for every foreign key."""
    return union_all(
        count_orphans(fleet[spec.name], fleet[field.parent], field.name).selectExpr(
            f"'{spec.name}.{field.name}' AS relation", "*"
        )
        for spec in OPERATIONAL_SPECS
        for field in spec.foreign_keys
    )


def count_table_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per not-null, unique or max-length constraint of a table, with its violation count."""

    def count_violations(checks: list[tuple[str, str, str]]) -> DataFrame:
        structs = ", ".join(
            f"struct('{column}', '{rule}', {count_expr})"
            for column, rule, count_expr in checks
        )
        return df.selectExpr(f"array({structs}) AS cells").selectExpr(
            f"'{spec.name}' AS table_name",
            "inline(cells) AS (column_name, rule, violations)",
        )

    row_checks, uniqueness_checks = [], []
    for field in spec.fields:
        name = field.name
        if field.required:
            row_checks.append((name, "not_null", f"count_if({name} IS NULL)"))
        if field.max_length:
            row_checks.append(
                (name, "max_length", f"count_if(length({name}) > {field.max_length})")
            )
        if field.unique:
            uniqueness_checks.append(
                (name, "unique", f"count({name}) - count(DISTINCT {name})")
            )
    # Each uniqueness check shuffles its own column; all other checks share a scan without a shuffle.
    return union_all(
        [
            count_violations(row_checks),
            *(count_violations([check]) for check in uniqueness_checks),
        ]
    )


def count_constraint_violations(fleet: Fleet) -> DataFrame:
    """Run ``count_table_violations`` on every operational table."""
    return union_all(
        count_table_violations(fleet[spec.name], spec) for spec in OPERATIONAL_SPECS
    )


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Profile each column in a single scan: null count, distinct count (about 1% error), min and max.

    String columns report min and max length, so no names or addresses leak into the result.
    """

    def build_stats_expr(name: str, data_type: str) -> str:
        value_expr = f"length({name})" if data_type == "string" else name
        return f"""struct(
            '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count, count(*) - count({name}) AS nulls,
            hll_sketch_estimate(hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), 14)) AS distinct_values,
            string(min({value_expr})) AS lowest, string(max({value_expr})) AS highest)"""

    structs = ", ".join(
        build_stats_expr(name, data_type) for name, data_type in df.dtypes
    )
    return df.selectExpr(f"array({structs}) AS cells").selectExpr("inline(cells)")


def compute_table_statistics(fleet: Fleet) -> DataFrame:
    """Run ``compute_column_statistics`` on every operational table."""
    return union_all(
        compute_column_statistics(fleet[spec.name]).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in OPERATIONAL_SPECS
    )


def find_trip_rule_violations(fleet: Fleet) -> DataFrame:
    """Return one row per trip and violated rule, with the excess kilograms for weight rules."""
    package_weights = (
        fleet["deliveries"]
        .groupBy("trip_id")
        .agg(F.sum("package_weight_kg").alias("packages_kg"))
    )
    rule_structs = ", ".join(
        f"struct('{rule}', {predicate}, cast({_EXCESS_KG.get(rule, 'NULL')} AS {TOTAL_TYPE}))"
        for rule, predicate in TRIP_RULES.items()
    )
    return (
        fleet["trips"]
        .join(
            fleet["vehicles"].select("vehicle_id", "capacity_kg"), "vehicle_id", "left"
        )
        .join(
            fleet["drivers"].select("driver_id", "hire_date", "license_expiry"),
            "driver_id",
            "left",
        )
        .join(package_weights, "trip_id", "left")
        .selectExpr("*", f"inline(array({rule_structs})) AS (rule, broken, excess_kg)")
        .filter("broken")
        .select("trip_id", "rule", "vehicle_id", "driver_id", "excess_kg")
    )


def find_double_booked_trips(trips: DataFrame) -> DataFrame:
    """Return trips that overlap in time with other trips for the same vehicle or driver."""
    bookings = trips.selectExpr(
        "trip_id",
        "departure_datetime",
        "arrival_datetime",
        "stack(2, 'vehicle', vehicle_id, 'driver', driver_id) AS (resource, resource_id)",
    ).filter("resource_id IS NOT NULL")
    overlaps = count_overlaps(
        bookings,
        ["resource", "resource_id"],
        "trip_id",
        "departure_datetime",
        "arrival_datetime",
    )
    return overlaps.selectExpr(
        "resource",
        "trip_id",
        "resource_id",
        "overlaps AS overlapping_trips",
        "first_other AS first_other_trip_id",
    )


def find_duplicate_entries(fleet: Fleet) -> DataFrame:
    """Return duplicate trip and maintenance records, each with the original (lowest) id.

    Rows are duplicates if they match on their table's ``DUPLICATE_MATCH_COLUMNS`` and have a vehicle id.
    """

    def find_duplicates(name: str) -> DataFrame:
        match_key = F.struct(*DUPLICATE_MATCH_COLUMNS[name]).alias("entry")
        df = (
            fleet[name]
            .filter("vehicle_id IS NOT NULL")
            .select(F.col(SPECS_BY_NAME[name].key).alias("row_id"), match_key)
        )
        first_ids = df.groupBy("entry").agg(
            F.expr("min(row_id) AS first_id"), F.expr("count(*) AS entries")
        )
        return (
            lookup(df, first_ids.filter("entries > 1"), "entry", "inner")
            .filter("row_id > first_id")
            .selectExpr(f"'{name}' AS table_name", "row_id", "first_id", "entries")
        )

    return union_all(map(find_duplicates, DUPLICATE_MATCH_COLUMNS))
