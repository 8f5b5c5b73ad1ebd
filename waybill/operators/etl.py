"""Build fact rows from completed deliveries: extraction, measures and weight validation.

Trip-level data (package counts, dimension keys) is joined to the trips first, so the much larger
and wider deliveries table is shuffled only once. The small routes table is joined afterwards,
which keeps its columns out of that shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.numeric import (
    safe_divide,
    round_half_even,
    round_to_int,
    to_decimal,
)
from waybill.operators.relational import lookup
from waybill.sources.fleet import Fleet

EXTRACT_COLUMNS = (
    "delivery_id",
    "trip_id",
    "tracking_number",
    "vehicle_id",
    "driver_id",
    "route_id",
    "customer_name",
    "destination_city",
    "package_weight_kg",
    "distance_km",
    "toll_cost",
    "fuel_consumed_liters",
    "scheduled_datetime",
    "delivered_datetime",
    "departure_datetime",
    "arrival_datetime",
    "delivery_status",
    "recipient_signature",
)


@dataclass(frozen=True)
class BusinessRules:
    """Prices (in pesos) and thresholds used to compute the measures."""

    fuel_price_per_liter: float = 5000
    base_fare: float = 20000
    fare_per_kg: float = 500
    grace_minutes: float = 30
    max_weight_kg: float = 10000


DEFAULT_BUSINESS_RULES = BusinessRules()


def get_lookback_start(deliveries: DataFrame, lookback_hours: int) -> Column:
    """Return the latest scheduled delivery time minus ``lookback_hours``, as a scalar subquery."""
    return deliveries.selectExpr(
        f"max(scheduled_datetime) - INTERVAL {lookback_hours:d} HOURS"
    ).scalar()


def filter_recent_deliveries(
    deliveries: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Filter to the nightly window: deliveries scheduled within ``lookback_hours`` of the latest one."""
    return deliveries.filter(
        F.col("scheduled_datetime") >= get_lookback_start(deliveries, lookback_hours)
    )


def filter_completed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Filter to completed deliveries with a scheduled time, which determines the fact date."""
    return deliveries.filter(
        "delivery_status = 'delivered' AND scheduled_datetime IS NOT NULL"
    )


def is_valid_weight(terms: BusinessRules = DEFAULT_BUSINESS_RULES) -> Column:
    """Return whether the package weight is in the valid range, or null if the weight is missing."""
    return F.expr(
        f"package_weight_kg > 0 AND package_weight_kg < {terms.max_weight_kg}"
    )


def with_trip_and_route(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Inner join deliveries to their trip and to its route's destination, distance and toll."""
    route_details = routes.select(
        "route_id", "destination_city", "distance_km", "toll_cost"
    )
    return lookup(deliveries, trips, "trip_id", "inner").join(route_details, "route_id")


def extract(deliveries: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Extract completed deliveries that have a trip and a route, with columns from all three tables."""
    return with_trip_and_route(
        filter_completed_deliveries(deliveries), trips, routes
    ).selectExpr(*EXTRACT_COLUMNS)


def extract_daily(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Run ``extract`` on the nightly window."""
    return extract(filter_recent_deliveries(deliveries, lookback_hours), trips, routes)


def with_delivery_counts(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``deliveries_in_trip``, the trip's row count in ``deliveries`` regardless of weight; null if it has none.

    The outer join lets Spark eliminate the join from queries that do not use the count.
    """
    delivery_counts = deliveries.groupBy("trip_id").agg(
        F.expr("count(*) AS deliveries_in_trip")
    )
    return trips.join(delivery_counts, "trip_id", "left")


def delivery_timeliness(
    batch: DataFrame, terms: BusinessRules = DEFAULT_BUSINESS_RULES
) -> DataFrame:
    """Add the signed minutes after schedule, the delay and the on-time flag. Null timestamps count as no delay."""
    lateness = round_half_even(
        clock.minutes_between("scheduled_datetime", "delivered_datetime")
    )
    return (
        batch.withColumn("delivery_time_minutes", lateness)
        .selectExpr(
            "*",
            "if(delivery_time_minutes > 0, delivery_time_minutes, 0) AS delay_minutes",
        )
        .selectExpr("*", f"delay_minutes <= {terms.grace_minutes} AS is_on_time")
    )


def trip_throughput(batch: DataFrame) -> DataFrame:
    """Add the trip duration in hours, and deliveries per hour based on the rounded duration."""
    duration_hours = round_half_even(
        clock.hours_between("departure_datetime", "arrival_datetime")
    )
    hourly_rate = round_half_even(
        safe_divide("deliveries_in_trip", "trip_duration_hours")
    )
    return batch.withColumn("trip_duration_hours", duration_hours).withColumn(
        "deliveries_per_hour", hourly_rate
    )


def delivery_economics(
    batch: DataFrame, terms: BusinessRules = DEFAULT_BUSINESS_RULES
) -> DataFrame:
    """Add fuel efficiency, revenue, and the trip's fuel and toll costs split evenly across its rows in the batch."""
    trip_cost = F.expr(
        f"double(fuel_consumed_liters) * {terms.fuel_price_per_liter} + double(toll_cost)"
    )
    fare = F.expr(
        f"{terms.base_fare} + double(package_weight_kg) * {terms.fare_per_kg}"
    )
    return batch.withColumns(
        {
            "fuel_efficiency_km_per_liter": round_half_even(
                safe_divide("distance_km", "fuel_consumed_liters")
            ),
            "cost_per_delivery": round_half_even(
                safe_divide(trip_cost, "deliveries_in_trip")
            ),
            "revenue_per_delivery": round_half_even(fare),
        }
    )


def transform(
    deliveries: DataFrame,
    trips_with_counts: DataFrame,
    routes: DataFrame,
    terms: BusinessRules = DEFAULT_BUSINESS_RULES,
) -> DataFrame:
    """Join completed deliveries to trips (with delivery counts) and routes, add measures and drop invalid weights."""
    return (
        with_trip_and_route(
            deliveries.filter(is_valid_weight(terms)), trips_with_counts, routes
        )
        .transform(delivery_timeliness, terms)
        .transform(trip_throughput)
        .transform(delivery_economics, terms)
        .selectExpr(
            "*",
            "to_date(scheduled_datetime) AS valid_from",
            f"DATE '{clock.END_OF_TIME}' AS valid_to",
            "true AS is_current",
        )
    )


def transform_deliveries(
    fleet: Fleet, terms: BusinessRules = DEFAULT_BUSINESS_RULES
) -> DataFrame:
    """Run ``transform`` on all of a fleet's completed deliveries as a single batch."""
    deliveries = filter_completed_deliveries(fleet["deliveries"])
    return transform(
        deliveries,
        with_delivery_counts(fleet["trips"], deliveries),
        fleet["routes"],
        terms,
    )


def to_fact_rows(transformed: DataFrame) -> DataFrame:
    """Add date and time keys and cast the measures to their storage types. Values that overflow become null."""
    return transformed.withColumns(
        {
            "full_date": F.col("valid_from"),
            "date_key": clock.date_key("valid_from"),
            "scheduled_time_key": clock.time_key("scheduled_datetime"),
            "delivered_time_key": clock.time_key("delivered_datetime"),
            "delivery_time_minutes": round_to_int("delivery_time_minutes"),
            "delay_minutes": round_to_int("delay_minutes"),
            "deliveries_per_hour": to_decimal("deliveries_per_hour", 5),
            "fuel_efficiency_km_per_liter": to_decimal(
                "fuel_efficiency_km_per_liter", 5
            ),
            "cost_per_delivery": to_decimal("cost_per_delivery", 10),
            "revenue_per_delivery": to_decimal("revenue_per_delivery", 10),
            "is_damaged": F.lit(False),
            "has_signature": F.col("recipient_signature"),
        }
    )


def build_delivery_facts(
    fleet: Fleet, terms: BusinessRules = DEFAULT_BUSINESS_RULES
) -> DataFrame:
    """Build the fact rows for a full load, with natural keys (IDs and names) instead of surrogate keys."""
    return to_fact_rows(transform_deliveries(fleet, terms))


def with_load_reason(
    fleet: Fleet, terms: BusinessRules = DEFAULT_BUSINESS_RULES
) -> DataFrame:
    """Label each delivery with the first ``reason`` it is excluded from the fact table, or 'loaded' if none applies."""
    routes = fleet["routes"].selectExpr("route_id", "true AS has_route")
    trips = (
        fleet["trips"]
        .join(routes, "route_id", "left")
        .selectExpr("trip_id", "true AS has_trip", "has_route")
    )
    reason = (
        F.when(F.expr("delivery_status IS DISTINCT FROM 'delivered'"), "not_delivered")
        .when(F.isnull("scheduled_datetime"), "no_schedule")
        .when(F.isnull("has_trip"), "no_trip")
        .when(F.isnull("has_route"), "no_route")
        .when(is_valid_weight(terms), "loaded")
        .otherwise("bad_weight")
    )
    deliveries = fleet["deliveries"]
    return deliveries.join(trips, "trip_id", "left").select(
        *deliveries.columns, reason.alias("reason")
    )
