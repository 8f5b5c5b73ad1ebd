"""Operational, vehicle and road network report queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import dispatch, graph, reports, vehicles
from waybill.plans import reporting
from waybill.queries import AS_OF
from waybill.session import make_scratch_folder
from waybill.sources.fleet import Export, scan_tables


def vehicles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by type."""
    return reports.count_vehicles_by_type(*scan_tables(spark, data_dir, "vehicles"))


def licenses_expiring(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find drivers whose license has expired or expires within 30 days of ``as_of``."""
    return reports.find_expiring_licenses(
        *scan_tables(spark, data_dir, "drivers"), as_of
    )


def licenses_expired(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find drivers whose license expired before ``as_of``."""
    return reports.find_expired_licenses(
        *scan_tables(spark, data_dir, "drivers"), as_of
    )


def trips_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by status."""
    return reports.trips_by_status(*scan_tables(spark, data_dir, "trips"))


def deliveries_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery count and total weight per destination city over the last two months."""
    return reports.summarize_deliveries_by_city(
        *scan_tables(spark, data_dir, "deliveries", "trips", "routes")
    )


def active_driver_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per active driver, sorted by descending trip count."""
    return reports.compute_active_driver_workload(
        *scan_tables(spark, data_dir, "drivers", "trips")
    )


def driver_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's delivery count and monthly average over the last six months."""
    return reports.compute_driver_monthly_deliveries(
        *scan_tables(spark, data_dir, "drivers", "trips", "deliveries")
    )


def route_fuel_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least fuel-efficient city pairs."""
    return reports.rank_routes_by_fuel_efficiency(
        *scan_tables(spark, data_dir, "routes", "trips")
    )


def maintenance_cost_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maintenance cost per kilometer for each vehicle type."""
    return reports.compute_maintenance_cost_per_km(
        *scan_tables(spark, data_dir, "trips", "routes", "maintenance", "vehicles")
    )


def driver_efficiency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 drivers, ranked by delivered weight multiplied by on-time rate."""
    return reports.rank_drivers_by_efficiency(
        *scan_tables(spark, data_dir, "drivers", "trips", "deliveries")
    )


def business_report_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Save all ten operational reports and return their row counts."""
    return reporting.run_business_reports(
        spark, Export(spark, data_dir), make_scratch_folder(spark, "reports"), as_of
    )


def vehicle_operating_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's fuel, toll and maintenance costs, in total and per kilometer."""
    return vehicles.compute_vehicle_operating_cost(
        *scan_tables(spark, data_dir, "vehicles", "trips", "routes", "maintenance")
    )


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly utilization per vehicle as the fraction of time spent on trips."""
    return vehicles.compute_vehicle_utilization(
        *scan_tables(spark, data_dir, "trips", "vehicles")
    )


def maintenance_overdue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find overdue maintenance and count the vehicle's trips since each due date."""
    return vehicles.find_overdue_maintenance(
        *scan_tables(spark, data_dir, "maintenance", "vehicles", "trips"), as_of
    )


def km_between_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance each vehicle drove between consecutive maintenance dates."""
    return vehicles.compute_km_between_services(
        *scan_tables(spark, data_dir, "maintenance", "trips", "routes")
    )


def fuel_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fuel consumption per 100 km is well above the vehicle's median."""
    return vehicles.find_fuel_outlier_trips(
        *scan_tables(spark, data_dir, "trips", "routes")
    )


def empty_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate empty vehicle moves between consecutive trips by city pair."""
    return dispatch.compute_empty_repositioning(
        *scan_tables(spark, data_dir, "trips", "routes")
    )


def driver_short_rests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that a driver started after less than eight hours of rest."""
    return dispatch.find_driver_short_rests(*scan_tables(spark, data_dir, "trips"))


def city_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between cities, weighted by observed trip durations."""
    return graph.find_city_fastest_paths(
        *scan_tables(spark, data_dir, "trips", "routes")
    )
