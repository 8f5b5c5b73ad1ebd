"""The star schema, its two role-based views, and the analytical reports built on it."""

from __future__ import annotations

from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.numeric import rounded_ratio, total
from waybill.operators import dimensions, etl
from waybill.operators.relational import lookup, combine_metrics
from waybill.sources.fleet import Fleet

SALES_VIEW = "v_sales_deliveries"
OPERATIONS_VIEW = "v_operations_deliveries"

_NATURAL_KEYS = {
    "vehicle_id": "vehicle_key",
    "driver_id": "driver_key",
    "route_id": "route_key",
    "customer_name": "customer_key",
}
_RESOLVED_COLUMNS = {
    "route": ("route_id", "destination_city"),
    "vehicle": ("vehicle_id",),
    "driver": ("driver_id",),
    "customer": ("customer_name", "city AS customer_city"),
}


class StarSchema(Protocol):
    """Access to ``fact_deliveries`` and the six ``dim_`` tables by name: a warehouse, ``LiveStarSchema`` or dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class LiveStarSchema:
    """The star schema as views over the operational tables, for reports that cannot wait for a load.

    Nothing is materialized, so natural keys replace surrogate keys and customers are keyed by name.
    ``customer_type`` is an optional expression over ``customer_name`` that overrides the default type.
    """

    def __init__(self, fleet: Fleet, as_of: date, customer_type: Column | None = None):
        self._fleet = fleet
        self._as_of = as_of
        self._customer_type = (
            F.col("customer_type") if customer_type is None else customer_type
        )

    def with_customer(self, df: DataFrame) -> DataFrame:
        """Add the customer dimension columns, all derived from each row's ``customer_key``."""
        enriched = dimensions.with_customer_defaults(
            df.selectExpr("*", "customer_key AS customer_name"), self._as_of
        )
        return enriched.withColumn("customer_type", self._customer_type)

    def __getitem__(self, name: str) -> DataFrame:
        fleet, as_of = self._fleet, self._as_of
        match name:
            case "fact_deliveries":
                return (
                    etl.build_delivery_facts(fleet)
                    .withColumnsRenamed(_NATURAL_KEYS)
                    .drop("full_date")
                )
            case "dim_date":
                return dimensions.dim_date(fleet["routes"].sparkSession)
            case "dim_time":
                return dimensions.dim_time(fleet["routes"].sparkSession)
            case "dim_vehicle":
                return dimensions.dim_vehicle(fleet["vehicles"], as_of).selectExpr(
                    "*", "vehicle_id AS vehicle_key"
                )
            case "dim_driver":
                return dimensions.dim_driver(fleet["drivers"], as_of).selectExpr(
                    "*", "driver_id AS driver_key"
                )
            case "dim_route":
                return dimensions.dim_route(fleet["routes"]).selectExpr(
                    "*", "route_id AS route_key"
                )
            case "dim_customer":
                names = etl.filter_completed_deliveries(fleet["deliveries"]).selectExpr(
                    "customer_name AS customer_key"
                )
                return self.with_customer(names.distinct())
        raise KeyError(name)


def _join_dimension(
    facts: DataFrame, dimension: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the dimension's ``columns`` to the facts, using the first as the join key."""
    projected = dimension.selectExpr(*columns)
    return lookup(facts, projected, projected.columns[0], how)


def _with_customer(facts: DataFrame, star: StarSchema) -> DataFrame:
    """Add the customer's name and type. ``LiveStarSchema`` needs no join, which avoids a shuffle by customer."""
    if isinstance(star, LiveStarSchema):
        return star.with_customer(facts)
    return _join_dimension(
        facts, star["dim_customer"], "customer_key", "customer_name", "customer_type"
    )


def sales_view(star: StarSchema) -> DataFrame:
    """Return facts with date and customer attributes, excluding government customers and those of unknown type."""
    return (
        star["fact_deliveries"]
        .transform(_join_dimension, star["dim_date"], "date_key", "full_date")
        .transform(_with_customer, star)
        .filter("customer_type != 'Gobierno'")
        .selectExpr(
            "full_date",
            "customer_name",
            "customer_type",
            "package_weight_kg",
            "delivery_status",
            "revenue_per_delivery",
        )
    )


def operations_view(star: StarSchema) -> DataFrame:
    """Join facts to all six dimensions, dropping those that fail any dimension lookup."""
    return (
        star["fact_deliveries"]
        .transform(_join_dimension, star["dim_date"], "date_key", "full_date")
        .transform(
            _join_dimension,
            star["dim_time"],
            "time_key AS scheduled_time_key",
            "hour_24",
        )
        .transform(_join_dimension, star["dim_route"], "route_key", "route_code")
        .transform(_join_dimension, star["dim_vehicle"], "vehicle_key", "license_plate")
        .transform(
            _join_dimension,
            star["dim_driver"],
            "driver_key",
            "full_name AS driver_name",
        )
        .transform(_with_customer, star)
        .selectExpr(
            "full_date",
            "hour_24",
            "license_plate",
            "driver_name",
            "route_code",
            "customer_name",
            "delivery_time_minutes",
            "delay_minutes",
            "is_on_time",
            "fuel_consumed_liters",
        )
    )


VIEWS = {SALES_VIEW: sales_view, OPERATIONS_VIEW: operations_view}


def register_view(star: StarSchema, name: str) -> DataFrame:
    """Register one of the ``VIEWS`` as a temporary view for ``spark.sql`` and return it."""
    view = VIEWS[name](star)
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


def resolve_natural_keys(
    facts: DataFrame, star: StarSchema, *entities: str
) -> DataFrame:
    """Resolve stored facts' surrogate keys to the natural keys and names that ``operators.analytics`` expects.

    ``entities``, such as 'driver', limits the dimensions joined, since Spark does not prune unused joins.
    The customer dimension grows with the facts, so it uses a shuffle hash join to avoid sorting wide fact rows.
    """
    for entity in entities or _RESOLVED_COLUMNS:
        dimension = star[f"dim_{entity}"]
        if entity == "customer":
            dimension = dimension.hint("shuffle_hash")
        facts = _join_dimension(
            facts, dimension, f"{entity}_key", *_RESOLVED_COLUMNS[entity], how="left"
        )
    return facts.withColumn("full_date", clock.date_from_key("date_key"))


def summarize_star_schema(star: StarSchema) -> DataFrame:
    """Return one row with each table's row count and the number of facts with a dangling foreign key."""
    entities = ("vehicle", "driver", "route", "customer")
    facts = star["fact_deliveries"]
    for name in entities:
        facts = _join_dimension(
            facts, star[f"dim_{name}"], f"{name}_key", f"true AS has_{name}", how="left"
        )
    has_dangling_key = " OR ".join(
        f"({name}_key IS NOT NULL AND has_{name} IS NULL)" for name in entities
    )
    fact_counts = (
        "count(*) AS fact_rows",
        "count(DISTINCT delivery_id) AS distinct_deliveries",
    )
    return combine_metrics(
        [
            star["fact_deliveries"].selectExpr(*fact_counts),
            *(
                star[f"dim_{name}"].selectExpr(f"count(*) AS {name}_rows")
                for name in ("date", "time", *entities)
            ),
            facts.selectExpr(f"count_if({has_dangling_key}) AS dangling_keys"),
        ]
    )


def compute_monthly_trend(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute delivery count and average delay per calendar month, in chronological order."""
    return (
        facts.join(dim_date.select("date_key", "year", "month_num"), "date_key")
        .groupBy("year", "month_num")
        .agg(
            F.expr("count(*) AS total_deliveries"),
            F.expr("avg(delay_minutes) AS avg_delay"),
        )
        .orderBy("year", "month_num")
    )


def compute_shift_performance(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute average minutes from scheduled to actual delivery, total cost and total revenue per shift."""
    return (
        facts.join(
            dim_time.selectExpr("time_key AS scheduled_time_key", "shift"),
            "scheduled_time_key",
        )
        .groupBy("shift")
        .agg(
            F.expr("avg(delivery_time_minutes) AS avg_duration"),
            total("cost_per_delivery").alias("total_cost"),
            total("revenue_per_delivery").alias("total_revenue"),
        )
    )


def compute_weekly_punctuality(
    facts: DataFrame, dim_date: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Compute delivery count, on-time rate and average delay by day of week and time of day."""
    return (
        facts.join(
            dim_date.select("date_key", "day_of_week", "day_name", "is_weekend"),
            "date_key",
        )
        .join(
            dim_time.selectExpr("time_key AS scheduled_time_key", "time_of_day"),
            "scheduled_time_key",
        )
        .groupBy("day_of_week", "day_name", "is_weekend", "time_of_day")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("avg(int(is_on_time)) AS on_time_rate"),
            F.expr("avg(delay_minutes) AS avg_delay"),
        )
    )


def daily_delivery_totals(facts: DataFrame) -> DataFrame:
    """Compute totals per date. Trip distance and fuel repeat on every fact, so count them once per trip and date."""
    per_trip = facts.groupBy("date_key", "trip_id").agg(
        F.expr("count(*) AS packages"),
        F.expr("max(distance_km) AS km"),
        F.expr("max(fuel_consumed_liters) AS fuel"),
        F.expr("count_if(is_on_time) AS punctual"),
        F.expr("sum(delay_minutes) AS delay"),
        F.expr("count(delay_minutes) AS timed"),
        F.expr("sum(revenue_per_delivery) AS revenue"),
        F.expr("sum(cost_per_delivery) AS cost"),
    )
    return per_trip.groupBy("date_key").agg(
        F.expr("sum(packages) AS total_deliveries"),
        total("km").alias("total_distance_km"),
        total("fuel").alias("total_fuel_liters"),
        F.expr("sum(punctual) AS on_time_deliveries"),
        F.expr("sum(packages - punctual) AS total_delayed"),
        rounded_ratio(F.sum("delay"), F.sum("timed")).alias("avg_delay_minutes"),
        total("revenue").alias("total_revenue"),
        total("cost").alias("total_cost"),
    )
