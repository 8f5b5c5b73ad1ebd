"""Analytical aggregations over delivery facts.

Input facts must have natural keys and names: use ``etl.build_delivery_facts`` on the operational
tables, or ``star.resolve_natural_keys`` on a loaded warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.numeric import TOTAL_TYPE, bucketize, safe_divide, total

# Minimum on-time delivery percentage for each grade above 'Bajo'.
HIGH_GRADE_PERCENT = 95
MIDDLE_GRADE_PERCENT = 80
# Delivery count thresholds at which the next customer category starts, and the category labels.
CUSTOMER_CATEGORIES = ((3, 20), ("Ocasional", "Regular", "Premium"))

# The bit that each cube dimension sets in ``rollup_level`` when it is rolled up.
_CUBE_AXES = {"month": 4, "destination_city": 2, "vehicle_type": 1}


def _flag_first_customer_cells(cells: DataFrame) -> DataFrame:
    """Add ``first_at_<level>`` flags, true for exactly one cell per customer in each group at that rollup level.

    Every single dimension and every pair is a prefix of one of the three rotations, so three sorts cover all levels.
    """
    axes = list(_CUBE_AXES)
    for rotation in range(len(axes)):
        sort_cols = axes[rotation:] + axes[:rotation]
        customer_window = Window.partitionBy("customer_name").orderBy(*sort_cols)
        level = sum(_CUBE_AXES.values())
        is_first = F.row_number().over(customer_window) == 1
        flags = {f"first_at_{level}": is_first}
        for axis in sort_cols[:-1]:
            level -= _CUBE_AXES[axis]
            is_first |= ~F.col(axis).eqNullSafe(F.lag(axis).over(customer_window))
            flags[f"first_at_{level}"] = is_first
        cells = cells.withColumns(flags)
    return cells.withColumn("first_at_0", F.lit(True))


def build_delivery_cube(facts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate all eight grouping sets of month, destination and vehicle type, with exact distinct customer counts.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for city and 1 for type.
    A plain cube would expand every row eight times to count distinct names. Instead, facts are
    pre-aggregated to one row per cell and customer, which bounds each customer's rows by the cell count.
    At each level a customer is counted in only one cell per group, so counts are additive and only cells are expanded.
    """
    sums = [
        F.sum(name).alias(name)
        for name in ("deliveries", "on_time_deliveries", "revenue")
    ]
    customer_counts = [F.count_if(f"first_at_{level}") for level in range(8)]
    return (
        facts.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
        .withColumn("month", clock.month_start("full_date"))
        .selectExpr(
            "*",
            "1 AS deliveries",
            "int(is_on_time) AS on_time_deliveries",
            "revenue_per_delivery AS revenue",
        )
        .groupBy(*_CUBE_AXES, "customer_name")
        .agg(*sums)
        .transform(_flag_first_customer_cells)
        .groupBy(*_CUBE_AXES)
        .agg(*sums, F.array(*customer_counts).alias("by_level"))
        .select("*", F.posexplode("by_level").alias("rollup_level", "customers"))
        .withColumns(
            {
                axis: F.expr(f"if(rollup_level & {bit} = 0, {axis}, NULL)")
                for axis, bit in _CUBE_AXES.items()
            }
        )
        .groupBy("rollup_level", *_CUBE_AXES)
        .agg(
            *sums[:2],
            F.expr("sum(customers) AS customers"),
            total("revenue").alias("total_revenue"),
        )
    )


def compute_route_profitability(facts: DataFrame) -> DataFrame:
    """Compute each route's monthly margin and its rank within the month, excluding facts with a null cost."""
    trip_totals = (
        facts.filter("cost_per_delivery IS NOT NULL")
        .groupBy("route_id", clock.month_start("full_date").alias("month"), "trip_id")
        .agg(
            F.expr("count(*) AS packages"),
            F.expr("sum(revenue_per_delivery) AS earned"),
            F.expr("sum(cost_per_delivery) AS spent"),
            F.expr("count_if(cost_per_delivery > revenue_per_delivery) AS losses"),
        )
    )
    return (
        trip_totals.groupBy("route_id", "month")
        .agg(
            F.expr("sum(packages) AS deliveries"),
            F.expr("count(*) AS trips"),
            total("earned").alias("revenue"),
            total("spent").alias("cost"),
            F.expr(f"cast(sum(earned) - sum(spent) AS {TOTAL_TYPE}) AS margin"),
            F.expr("sum(losses) AS loss_deliveries"),
        )
        .withColumn(
            "margin_rank",
            F.rank().over(Window.partitionBy("month").orderBy(F.desc("margin"))),
        )
    )


def compute_rolling_on_time_rate(facts: DataFrame) -> DataFrame:
    """Compute each city's on-time rate over the seven calendar days ending on each date, and the previous seven."""
    city_window = Window.partitionBy("destination_city").orderBy(
        F.unix_date("full_date")
    )
    current_week = city_window.rangeBetween(-6, 0)
    previous_week = city_window.rangeBetween(-13, -7)
    on_time_count = F.sum("punctual")
    delivery_count = F.sum("deliveries")
    return (
        facts.groupBy("destination_city", "full_date")
        .agg(
            F.expr("count(*) AS deliveries"), F.expr("count_if(is_on_time) AS punctual")
        )
        .select(
            "destination_city",
            "full_date",
            "deliveries",
            delivery_count.over(current_week).alias("deliveries_7d"),
            safe_divide(
                on_time_count.over(current_week), delivery_count.over(current_week)
            ).alias("on_time_rate_7d"),
            safe_divide(
                on_time_count.over(previous_week), delivery_count.over(previous_week)
            ).alias("previous_rate_7d"),
        )
    )


def driver_grades(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Grade each driver by on-time rate. Drivers with no deliveries default to 'Regular'."""
    counts = facts.groupBy("driver_id").agg(
        F.expr("count(*) AS deliveries"),
        F.expr("count_if(is_on_time) AS on_time_deliveries"),
        F.expr("count_if(has_signature) AS signed_deliveries"),
    )
    grade = f"""CASE
        WHEN deliveries = 0 THEN 'Regular'
        WHEN on_time_deliveries * 100 >= deliveries * {HIGH_GRADE_PERCENT} THEN 'Alto'
        WHEN on_time_deliveries * 100 >= deliveries * {MIDDLE_GRADE_PERCENT} THEN 'Medio'
        ELSE 'Bajo' END"""
    driver_stats = (
        drivers.select("driver_id").join(counts, "driver_id", "left").fillna(0)
    )
    return driver_stats.withColumn("performance_category", F.expr(grade))


def customer_categories(facts: DataFrame) -> DataFrame:
    """Return first and last delivery date, delivery count, revenue, main city and category per customer name."""
    return (
        facts.groupBy("customer_name", "destination_city")
        .agg(
            F.expr("min(full_date) AS first_day"),
            F.expr("max(full_date) AS last_day"),
            F.expr("count(*) AS packages"),
            F.expr("sum(revenue_per_delivery) AS revenue"),
        )
        .groupBy("customer_name")
        .agg(
            F.expr("min(first_day) AS first_delivery_date"),
            F.expr("max(last_day) AS last_delivery_date"),
            F.expr("sum(packages) AS total_deliveries"),
            total("revenue").alias("total_revenue"),
            F.expr(
                "max_by(destination_city, struct(packages, destination_city)) AS main_city"
            ),
        )
        .withColumn(
            "customer_category", bucketize("total_deliveries", *CUSTOMER_CATEGORIES)
        )
    )


def compute_customer_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly customer retention by cohort, where a customer's cohort is their first delivery month.

    Facts are pre-aggregated to one row per customer and month, so the month count bounds every window partition.
    """
    return (
        facts.groupBy("customer_name", clock.month_start("full_date").alias("month"))
        .agg(F.expr("sum(revenue_per_delivery) AS revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_name")))
        .groupBy("cohort", F.expr("int(months_between(month, cohort)) AS months_later"))
        .agg(F.expr("count(*) AS customers"), total("revenue").alias("revenue"))
        .withColumn(
            "retention",
            F.col("customers") / F.max("customers").over(Window.partitionBy("cohort")),
        )
    )
