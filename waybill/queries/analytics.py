"""Views and analyses of the delivery facts, computed directly from the export without a warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import analytics, etl, sketches, star
from waybill.queries import AS_OF
from waybill.session import make_scratch_folder
from waybill.sources.fleet import Export, scan_tables
from waybill.sources.table import Table


def _build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.build_delivery_facts(Export(spark, data_dir))


def _build_live_star_schema(spark: SparkSession, data_dir: str) -> star.LiveStarSchema:
    return star.LiveStarSchema(Export(spark, data_dir), AS_OF)


def operations_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view joining facts to their date, time slot, vehicle, driver, route and customer."""
    return star.register_view(
        _build_live_star_schema(spark, data_dir), star.OPERATIONS_VIEW
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery count and average delay by month."""
    tables = _build_live_star_schema(spark, data_dir)
    return star.compute_monthly_trend(tables["fact_deliveries"], tables["dim_date"])


def shift_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lateness, cost and revenue for each of the three work shifts."""
    tables = _build_live_star_schema(spark, data_dir)
    return star.compute_shift_performance(tables["fact_deliveries"], tables["dim_time"])


def weekly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate and average delay by day of week and time of day."""
    tables = _build_live_star_schema(spark, data_dir)
    return star.compute_weekly_punctuality(
        tables["fact_deliveries"], tables["dim_date"], tables["dim_time"]
    )


def delivery_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of deliveries, on-time deliveries, customers and revenue by month, city and vehicle type."""
    return analytics.build_delivery_cube(
        _build_facts(spark, data_dir), *scan_tables(spark, data_dir, "vehicles")
    )


def route_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's monthly margin after fuel and toll costs."""
    return analytics.compute_route_profitability(_build_facts(spark, data_dir))


def rolling_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rolling 7-day on-time rate alongside the rate for the previous 7 days."""
    return analytics.compute_rolling_on_time_rate(_build_facts(spark, data_dir))


def driver_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each driver by on-time rate."""
    return analytics.driver_grades(
        _build_facts(spark, data_dir), *scan_tables(spark, data_dir, "drivers")
    )


def customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last delivery dates, volume, revenue, main city and category."""
    return analytics.customer_categories(_build_facts(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly cohort and months since first delivery."""
    return analytics.compute_customer_retention(_build_facts(spark, data_dir))


def lateness_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of lateness per destination and month."""
    return sketches.estimate_lateness_percentiles(
        *scan_tables(spark, data_dir, "deliveries", "trips", "routes")
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per city and month, rolled up from stored sketches."""
    sketch_table = Table(
        spark, make_scratch_folder(spark, "sketches"), sketches.CUSTOMER_SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.build_customer_sketches(
            *scan_tables(spark, data_dir, "deliveries", "trips", "routes")
        )
    )
    return sketches.estimate_distinct_customers(sketch_table.read())


def frequent_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that receive a significant share of all packages (heavy hitters)."""
    return sketches.find_frequent_customers(*scan_tables(spark, data_dir, "deliveries"))
