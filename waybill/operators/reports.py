"""Operational reports.

Large tables are pre-aggregated to one row per join key before each join, which reduces shuffle size
and removes key skew. There are no broadcast hints: Spark picks join strategies from runtime sizes.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.numeric import stable_ratio, rounded_ratio, total
from waybill.functions.text import full_name


def _get_lookback_start(df: DataFrame, time_column: str, months: int) -> Column:
    """Return the latest timestamp minus ``months`` as a scalar subquery, which Spark pushes into the Parquet scan."""
    return df.selectExpr(f"max({time_column}) - INTERVAL {months:d} MONTHS").scalar()


def count_vehicles_by_type(vehicles: DataFrame) -> DataFrame:
    """Count vehicles by type, regardless of status."""
    return (
        vehicles.groupBy("vehicle_type")
        .count()
        .selectExpr("count AS vehicle_count", "vehicle_type")
    )


def find_expired_licenses(drivers: DataFrame, as_of: date) -> DataFrame:
    """Return the full record of each driver whose license expired before ``as_of``."""
    return drivers.filter(f"license_expiry < DATE '{as_of.isoformat()}'")


def find_expiring_licenses(
    drivers: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Return drivers whose license expires within ``days`` or has already expired."""
    expiring = find_expired_licenses(drivers, as_of + timedelta(days=days))
    return expiring.select("license_expiry", full_name(), "license_number")


def trips_by_status(trips: DataFrame) -> DataFrame:
    """Count trips by status, with null as a separate group."""
    return trips.groupBy("status").count().selectExpr("count AS trip_count", "status")


def summarize_deliveries_by_city(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame, months: int = 2
) -> DataFrame:
    """Return delivery count and weight per destination, starting ``months`` before the latest departure."""
    per_trip = (
        deliveries.filter(
            F.col("delivered_datetime")
            >= _get_lookback_start(trips, "departure_datetime", months)
        )
        .groupBy("trip_id")
        .agg(F.expr("count(*) AS packages"), F.expr("sum(package_weight_kg) AS weight"))
    )
    return (
        per_trip.join(trips, "trip_id")
        .join(routes, "route_id")
        .groupBy("destination_city")
        .agg(
            F.expr("sum(packages) AS delivery_count"),
            total("weight").alias("total_weight_kg"),
        )
        .selectExpr("delivery_count", "total_weight_kg", "destination_city")
    )


def compute_active_driver_workload(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Count trips per active driver, in descending order. Drivers with the same name are grouped together."""
    return (
        trips.groupBy("driver_id")
        .count()
        .join(drivers.filter("status = 'active'"), "driver_id")
        .groupBy("first_name", "last_name")
        .agg(F.expr("sum(count) AS trip_count"))
        .select("trip_count", full_name())
        .orderBy(F.desc("trip_count"))
    )


def compute_driver_monthly_deliveries(
    drivers: DataFrame, trips: DataFrame, deliveries: DataFrame, months: int = 6
) -> DataFrame:
    """Count deliveries per driver name in the last ``months``, with the monthly average rounded down."""
    cutoff = _get_lookback_start(deliveries, "delivered_datetime", months)
    return (
        deliveries.filter(F.col("delivered_datetime") >= cutoff)
        .groupBy("trip_id")
        .count()
        .join(trips, "trip_id")
        .groupBy("driver_id")
        .agg(F.expr("sum(count) AS packages"))
        .join(drivers, "driver_id")
        .groupBy("first_name", "last_name")
        .agg(F.expr("sum(packages) AS total_deliveries"))
        .select(
            full_name(),
            "total_deliveries",
            F.expr(f"total_deliveries div {months:d} AS monthly_avg"),
        )
        .orderBy(F.desc("total_deliveries"))
    )


def rank_routes_by_fuel_efficiency(
    routes: DataFrame, trips: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return two rankings of origin-destination pairs: the most and the least fuel-efficient.

    Pairs with a null ratio sort first in both rankings, so that missing readings get noticed.
    """
    city_pairs = (
        trips.groupBy("route_id")
        .agg(F.expr("count(*) AS trips"), F.expr("sum(fuel_consumed_liters) AS fuel"))
        .join(routes, "route_id")
        .groupBy("origin_city", "destination_city")
        .agg(
            total(F.expr("distance_km * trips")).alias("total_km"),
            total("fuel").alias("total_fuel_liters"),
        )
    )
    rankings = F.create_map(
        F.lit("km_per_100_liters"),
        stable_ratio("total_km", "total_fuel_liters") * 100,
        F.lit("liters_per_100_km"),
        stable_ratio("total_fuel_liters", "total_km") * 100,
    )
    label = F.expr("concat(origin_city, ' a ', destination_city) AS route_label")
    # Spark applies the row number filter before the shuffle, so each task sends ``top_n`` rows per ranking.
    rank_window = Window.partitionBy("ranking").orderBy(
        F.desc_nulls_first("ratio"), "route_label", "origin_city"
    )
    return (
        city_pairs.select("*", label, F.explode(rankings).alias("ranking", "ratio"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(f"position <= {top_n:d}")
        .selectExpr(
            "ranking",
            "position",
            "route_label",
            "total_km",
            "total_fuel_liters",
            "ratio",
        )
    )


def compute_maintenance_cost_per_km(
    trips: DataFrame, routes: DataFrame, maintenance: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute maintenance cost per kilometre by vehicle type, over vehicles with both trips and maintenance."""
    distances = (
        trips.join(routes, "route_id")
        .groupBy("vehicle_id")
        .agg(F.expr("sum(distance_km) AS km"))
    )
    costs = maintenance.groupBy("vehicle_id").agg(F.expr("sum(cost) AS cost"))
    return (
        distances.join(costs, "vehicle_id")
        .join(vehicles, "vehicle_id")
        .groupBy("vehicle_type")
        .agg(
            rounded_ratio(F.sum("cost"), F.sum("km")).alias("cost_per_km"),
            total("km").alias("total_km"),
            total("cost").alias("total_cost"),
        )
    )


def rank_drivers_by_efficiency(
    drivers: DataFrame, trips: DataFrame, deliveries: DataFrame, top_n: int = 20
) -> DataFrame:
    """Rank the top drivers by kilograms delivered multiplied by on-time delivery rate.

    A driver's rank depends only on those ranked higher, so the ``top_n`` limit is applied before ranking.
    """
    per_trip = (
        deliveries.filter(
            "scheduled_datetime IS NOT NULL AND delivered_datetime IS NOT NULL"
        )
        .groupBy("trip_id")
        .agg(
            F.expr("sum(package_weight_kg) AS weight"),
            F.expr("count_if(delivered_datetime <= scheduled_datetime) AS punctual"),
            F.expr("count(*) AS packages"),
        )
    )
    per_driver = (
        per_trip.join(trips, "trip_id")
        .groupBy("driver_id")
        .agg(
            total("weight").alias("total_kg"),
            F.expr("sum(punctual) AS on_time_deliveries"),
            F.expr("sum(packages) AS total_deliveries"),
        )
        .join(drivers, "driver_id")
        .withColumn(
            "score",
            stable_ratio(F.expr("total_kg * on_time_deliveries"), "total_deliveries"),
        )
    )
    score_desc = F.desc_nulls_first("score")
    on_time_pct = rounded_ratio(F.expr("on_time_deliveries * 100"), "total_deliveries")
    return (
        per_driver.orderBy(score_desc, "driver_id")
        .limit(top_n)
        .select(
            F.rank().over(Window.orderBy(score_desc)).alias("rank"),
            "driver_id",
            full_name(),
            "total_kg",
            "on_time_deliveries",
            "total_deliveries",
            on_time_pct.cast("decimal(5,2)").alias("on_time_pct"),
        )
    )
