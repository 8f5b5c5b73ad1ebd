"""Vehicle cost, utilization and maintenance metrics.

Windows partitioned by vehicle run over daily aggregates, so partition size is bounded by the number
of days regardless of trip volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.numeric import TOTAL_TYPE, coalesce_zero, safe_divide
from waybill.operators.etl import DEFAULT_BUSINESS_RULES, BusinessRules
from waybill.operators.intervals import with_uncovered_start
from waybill.operators.ordered import compute_median_bounds
from waybill.operators.relational import get_latest_by_key, lookup, union_all
from waybill.session import checkpoint


def compute_vehicle_operating_cost(
    vehicles: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    maintenance: DataFrame,
    rules: BusinessRules = DEFAULT_BUSINESS_RULES,
) -> DataFrame:
    """Compute each vehicle's fuel, toll and maintenance costs, their total and the cost per kilometre."""
    trip_totals = (
        trips.join(routes, "route_id", "left")
        .groupBy("vehicle_id")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("sum(distance_km) AS km"),
            F.expr("sum(fuel_consumed_liters) AS liters"),
            F.expr("sum(toll_cost) AS tolls"),
        )
    )
    maintenance_totals = maintenance.groupBy("vehicle_id").agg(
        F.expr("sum(cost) AS bills")
    )
    return (
        vehicles.join(trip_totals, "vehicle_id", "left")
        .join(maintenance_totals, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "vehicle_type",
            F.expr("coalesce(trips, 0) AS trips"),
            coalesce_zero("km").alias("total_km"),
            coalesce_zero(F.col("liters") * rules.fuel_price_per_liter).alias(
                "fuel_cost"
            ),
            coalesce_zero("tolls").alias("toll_cost"),
            coalesce_zero("bills").alias("maintenance_cost"),
        )
        .withColumn(
            "total_cost",
            F.expr("fuel_cost + toll_cost + maintenance_cost").cast(TOTAL_TYPE),
        )
        .withColumn("cost_per_km", safe_divide("total_cost", "total_km"))
    )


def compute_vehicle_utilization(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute driving hours and utilization per vehicle and month, counting overlapping trip time once."""
    trip_intervals = (
        trips.filter("arrival_datetime > departure_datetime")
        .join(vehicles, "vehicle_id", "left_semi")
        .selectExpr(
            "vehicle_id",
            "trip_id",
            "departure_datetime AS departs",
            "arrival_datetime AS arrives",
        )
    )
    months = F.sequence(
        clock.month_start("departs"),
        clock.month_start("arrives"),
        F.expr("INTERVAL 1 MONTH"),
    )
    busy_seconds = clock.exact_seconds_between(
        F.greatest("uncovered_from", "opens"), F.least("arrives", "closes")
    )
    return (
        with_uncovered_start(
            trip_intervals, ["vehicle_id"], "trip_id", "departs", "arrives"
        )
        .withColumn("month", F.explode(months))
        .selectExpr(
            "*",
            "to_timestamp_ntz(month) AS opens",
            "to_timestamp_ntz(add_months(month, 1)) AS closes",
        )
        .filter("opens < arrives")
        .groupBy("vehicle_id", "month")
        .agg(
            F.expr("count(*) AS trips"),
            (F.sum(F.greatest(busy_seconds, F.lit(0))).cast("double") / 3600).alias(
                "busy_hours"
            ),
        )
        .selectExpr("*", "busy_hours / (24 * day(last_day(month))) AS utilization")
    )


def find_overdue_maintenance(
    maintenance: DataFrame, vehicles: DataFrame, trips: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest service per vehicle and type where the next is overdue, with the trip count since the due date."""
    services = maintenance.select(
        "vehicle_id",
        "maintenance_type",
        "maintenance_id",
        "maintenance_date",
        "next_maintenance_date",
    )
    overdue = (
        get_latest_by_key(
            services,
            ["vehicle_id", "maintenance_type"],
            ["maintenance_date", "maintenance_id"],
        )
        .filter(f"next_maintenance_date < DATE '{as_of}'")
        .join(vehicles.select("vehicle_id"), "vehicle_id")
        .withColumn("day", F.col("next_maintenance_date"))
    )
    daily_trip_counts = trips.groupBy(
        "vehicle_id", F.to_date("departure_datetime").alias("day")
    ).count()
    later_days_window = (
        Window.partitionBy("vehicle_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_trip_counts = (
        union_all([daily_trip_counts, overdue.select("vehicle_id", "day")])
        .groupBy("vehicle_id", "day")
        .agg(F.expr("sum(count) AS trips"))
        .withColumn(
            "trips_since_due", F.zeroifnull(F.sum("trips").over(later_days_window))
        )
    )
    return lookup(
        overdue, later_trip_counts, ["vehicle_id", "day"], "inner"
    ).selectExpr(
        "vehicle_id",
        "maintenance_type",
        "maintenance_id",
        "next_maintenance_date",
        f"datediff(DATE '{as_of}', next_maintenance_date) AS days_overdue",
        "trips_since_due",
    )


def compute_km_between_services(
    maintenance: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return each vehicle's service dates with the trips and kilometres since the previous one.

    Running totals exclude the current day, so trips on a service date count towards the next service.
    """
    events = union_all(
        [
            maintenance.selectExpr(
                "vehicle_id", "maintenance_date AS day", "cost", "true AS is_service"
            ),
            trips.join(routes, "route_id", "left").selectExpr(
                "vehicle_id",
                "to_date(departure_datetime) AS day",
                "distance_km",
                "false AS is_service",
            ),
        ]
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("day")
    prior_days_window = vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id", "day")
        .agg(
            F.expr("count_if(is_service) AS services"),
            coalesce_zero(F.sum("cost")).alias("cost"),
            F.expr("count_if(NOT is_service) AS trips"),
            F.expr("sum(distance_km) AS km"),
        )
        .withColumns(
            {
                "trips": F.zeroifnull(F.sum("trips").over(prior_days_window)),
                "km": coalesce_zero(F.sum("km").over(prior_days_window)),
            }
        )
        .filter("services > 0")
        .select(
            "vehicle_id",
            F.col("day").alias("maintenance_date"),
            "services",
            "cost",
            F.lag("day").over(vehicle_window).alias("previous_date"),
            (F.col("trips") - F.lag("trips", 1, 0).over(vehicle_window)).alias("trips"),
            (F.col("km") - F.lag("km", 1, 0).over(vehicle_window))
            .cast(TOTAL_TYPE)
            .alias("total_km"),
        )
    )


def find_fuel_outlier_trips(
    trips: DataFrame, routes: DataFrame, factor: float = 1.5, min_trips: int = 5
) -> DataFrame:
    """Return trips whose fuel consumption rate exceeds ``factor`` times the vehicle's exact median.

    Vehicles with fewer than ``min_trips`` eligible trips are skipped.
    """
    fuel_rates = checkpoint(
        trips.filter("vehicle_id IS NOT NULL AND fuel_consumed_liters > 0")
        .join(routes.filter("distance_km > 0"), "route_id")
        .select(
            "trip_id",
            "vehicle_id",
            (safe_divide("fuel_consumed_liters", "distance_km") * 100).alias("rate"),
        )
    )
    vehicle_medians = (
        compute_median_bounds(fuel_rates, ["vehicle_id"], "rate")
        .filter(F.col("size") >= min_trips)
        .selectExpr(
            "vehicle_id",
            "(lower_middle + upper_middle) / 2 AS vehicle_median",
            "size AS vehicle_trips",
        )
    )
    return (
        lookup(fuel_rates, vehicle_medians, "vehicle_id", "inner")
        .filter(F.col("rate") > F.col("vehicle_median") * factor)
        .selectExpr(
            "trip_id",
            "vehicle_id",
            "rate AS liters_per_100_km",
            "vehicle_median",
            "vehicle_trips",
        )
    )
