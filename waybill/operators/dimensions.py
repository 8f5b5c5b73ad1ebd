"""Builders for the six dimension tables. Surrogate keys are assigned during the load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.numeric import bucketize
from waybill.functions.text import full_name
from waybill.operators.relational import filter_by_batch_keys

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Bucket boundaries (hours or kilometres) and analyst-facing labels. Each boundary starts the next bucket.
TIMES_OF_DAY = ((6, 12, 20), ("Noche", "Mañana", "Tarde", "Noche"))
SHIFTS = ((6, 14, 22), ("Turno 3", "Turno 1", "Turno 2", "Turno 3"))
DIFFICULTY_LEVELS = ((100, 300), ("Fácil", "Medio", "Difícil"))
ROUTE_TYPES = ((50, 200), ("Urbana", "Interurbana", "Rural"))


def _with_scd_columns(df: DataFrame, as_of: date) -> DataFrame:
    return df.selectExpr(
        "*",
        f"DATE '{as_of}' AS valid_from",
        f"DATE '{clock.END_OF_TIME}' AS valid_to",
        "true AS is_current",
    )


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day. Monday is day 0, weeks are ISO weeks, and the fiscal year is the calendar year."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    return (
        days.selectExpr(f"date_add(DATE '{start}', int(id)) AS full_date")
        .select(clock.date_key("full_date").alias("date_key"), "full_date")
        .selectExpr(
            "*",
            "weekday(full_date) AS day_of_week",
            "date_format(full_date, 'EEEE') AS day_name",
            "day(full_date) AS day_of_month",
            "dayofyear(full_date) AS day_of_year",
            "weekofyear(full_date) AS week_of_year",
            "month(full_date) AS month_num",
            "date_format(full_date, 'MMMM') AS month_name",
            "quarter(full_date) AS quarter",
            "year(full_date) AS year",
            "weekday(full_date) >= 5 AS is_weekend",
            "false AS is_holiday",
            "string(NULL) AS holiday_name",
            "quarter(full_date) AS fiscal_quarter",
            "year(full_date) AS fiscal_year",
        )
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension, with one row per half hour of the day."""
    slots = spark.range(48, numPartitions=1).selectExpr(
        "int(id div 2) AS hour", "int(id % 2 * 30) AS minute"
    )
    return slots.select(
        F.expr("hour * 100 + minute AS time_key"),
        "hour",
        "minute",
        F.expr("0 AS second"),
        bucketize("hour", *TIMES_OF_DAY).alias("time_of_day"),
        F.expr("format_string('%02d:%02d', hour, minute) AS hour_24"),
        F.expr("format_string('%d:%02d', (hour + 11) % 12 + 1, minute) AS hour_12"),
        F.expr("if(hour < 12, 'AM', 'PM') AS am_pm"),
        F.expr("hour BETWEEN 8 AND 17 AS is_business_hour"),
        bucketize("hour", *SHIFTS).alias("shift"),
    )


def dim_vehicle(vehicles: DataFrame, as_of: date) -> DataFrame:
    """Build current vehicle dimension rows with null profile and change-tracking columns."""
    return _with_scd_columns(vehicles, as_of).selectExpr(
        "*",
        "int(NULL) AS age_months",
        "date(NULL) AS last_maintenance_date",
        "bigint(NULL) AS last_change_id",
        "date(NULL) AS last_change_date",
    )


def build_vehicle_profiles(
    vehicles: DataFrame, maintenance: DataFrame, as_of: date
) -> DataFrame:
    """Compute each vehicle's completed months since acquisition and last maintenance date up to ``as_of``."""
    last_maintenance = (
        maintenance.filter(f"maintenance_date <= DATE '{as_of}'")
        .groupBy("vehicle_id")
        .agg(F.expr("max(maintenance_date) AS last_maintenance_date"))
    )
    ages = vehicles.select(
        "vehicle_id",
        clock.completed_months("acquisition_date", as_of).alias("age_months"),
    )
    return ages.join(last_maintenance, "vehicle_id", "left")


def dim_driver(drivers: DataFrame, as_of: date) -> DataFrame:
    """Build current driver rows with completed months of service, a default performance category and no change ID."""
    return _with_scd_columns(drivers, as_of).select(
        "*",
        F.expr("bigint(NULL) AS last_change_id"),
        full_name(),
        clock.completed_months("hire_date", as_of).alias("experience_months"),
        F.expr("'Regular' AS performance_category"),
    )


def dim_route(routes: DataFrame) -> DataFrame:
    """Build the route dimension, bucketing distance into a difficulty level and a route type."""
    return routes.withColumns(
        {
            "difficulty_level": bucketize("distance_km", *DIFFICULTY_LEVELS),
            "route_type": bucketize("distance_km", *ROUTE_TYPES),
        }
    )


def with_customer_defaults(customers: DataFrame, as_of: date) -> DataFrame:
    """Add the default attributes for new customers."""
    return customers.selectExpr(
        "*",
        "'Individual' AS customer_type",
        f"DATE '{as_of}' AS first_delivery_date",
        "0 AS total_deliveries",
        "'Regular' AS customer_category",
    )


def find_new_customer_names(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch's distinct customer names that are not in ``existing``, shuffling only the names, once."""
    batch_names = batch.selectExpr("customer_name", "false AS known")
    existing_names = existing.selectExpr("customer_name", "true AS known").filter(
        "customer_name IS NOT NULL"
    )
    names = (
        batch_names.union(existing_names)
        .groupBy("customer_name")
        .agg(F.expr("bool_or(known) AS known"))
    )
    return names.filter("NOT known").drop("known")


def dim_customer(batch: DataFrame, existing: DataFrame, as_of: date) -> DataFrame:
    """Build one customer row per distinct name and city in the batch, excluding names already in ``existing``."""
    batch_customers = batch.selectExpr(
        "customer_name", "destination_city AS city"
    ).distinct()
    existing_names = filter_by_batch_keys(existing, batch, "customer_name").selectExpr(
        "customer_name", "true AS known"
    )
    # Avoid an anti join: Spark would push it below the distinct, where high-volume customers still skew the data.
    new_customers = (
        batch_customers.join(existing_names, "customer_name", "left")
        .filter("known IS NULL")
        .drop("known")
    )
    return with_customer_defaults(new_customers, as_of)


def get_customer_keys(customers: DataFrame) -> DataFrame:
    """Return one key per customer name, taken from the city that sorts last, so fact joins never fan out."""
    return customers.groupBy("customer_name").agg(
        F.expr("max_by(customer_key, city) AS customer_key")
    )
