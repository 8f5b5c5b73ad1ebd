"""Vehicle repositioning and driver rest periods between consecutive trips.

Lookups of preceding trips are range-partitioned, so a high-volume vehicle or driver does not skew a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.numeric import TOTAL_TYPE
from waybill.operators.ordered import max_preceding
from waybill.operators.relational import lookup

MIN_REST_HOURS = 8


def _filter_driven_trips(trips: DataFrame, key_col: str) -> DataFrame:
    return trips.filter(
        f"{key_col} IS NOT NULL AND status IS DISTINCT FROM 'cancelled'"
    )


def compute_empty_repositioning(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Count, per city pair, how often a vehicle ended a trip in one city and started its next in the other.

    These moves are not recorded as trips and earn no revenue. ``empty_km`` uses the shortest direct
    route for each move, and is null if there is none. Cancelled trips are excluded, and a trip on
    an unknown route leaves the vehicle's location unknown.
    """
    order_cols = ["departure_datetime", "trip_id"]
    legs = _filter_driven_trips(trips, "vehicle_id").select(
        "vehicle_id", "route_id", *order_cols
    )
    legs = lookup(
        legs, routes.select("route_id", "origin_city", "destination_city"), "route_id"
    )
    direct_routes = routes.groupBy(
        F.col("origin_city").alias("from_city"),
        F.col("destination_city").alias("to_city"),
    )
    return (
        max_preceding(
            legs,
            ["vehicle_id"],
            order_cols,
            "previous",
            F.struct(*order_cols, "destination_city"),
        )
        .filter("previous.destination_city != origin_city")
        .groupBy(
            F.col("previous.destination_city").alias("from_city"),
            F.col("origin_city").alias("to_city"),
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT vehicle_id) AS vehicles"),
        )
        .join(
            direct_routes.agg(F.min("distance_km").alias("km")),
            ["from_city", "to_city"],
            "left",
        )
        .selectExpr(
            "from_city",
            "to_city",
            "moves",
            "vehicles",
            f"cast(moves * km AS {TOTAL_TYPE}) AS empty_km",
        )
    )


def find_driver_short_rests(
    trips: DataFrame, min_rest_hours: float = MIN_REST_HOURS
) -> DataFrame:
    """Return trips that started less than ``min_rest_hours`` after all of the driver's earlier trips had ended.

    Cancelled trips are excluded, and an arrival counts only if it is later than its departure. A trip
    that overlaps an earlier one is a double booking and is not returned.
    """
    order_cols = ["departure_datetime", "trip_id"]
    driver_trips = _filter_driven_trips(trips, "driver_id").selectExpr(
        "driver_id",
        *order_cols,
        "if(arrival_datetime > departure_datetime, arrival_datetime, NULL) AS arrived",
    )
    return (
        max_preceding(driver_trips, ["driver_id"], order_cols, "free_since", "arrived")
        .withColumn(
            "rest_hours", clock.hours_between("free_since", "departure_datetime")
        )
        .filter(f"rest_hours >= 0 AND rest_hours < {min_rest_hours}")
        .select(
            "trip_id", "driver_id", "free_since", "departure_datetime", "rest_hours"
        )
    )
