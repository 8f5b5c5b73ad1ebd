"""Jobs that run reports and data quality checks on the operational tables and save the results."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.clock import utc_now
from waybill.operators import quality, reports
from waybill.operators.relational import union_all
from waybill.session import checkpoint, run_in_parallel
from waybill.sources import files
from waybill.sources.fleet import Fleet
from waybill.sources.schemas import OPERATIONAL_TABLE_NAMES
from waybill.sources.table import Table

log = logging.getLogger(__name__)


def build_business_reports(fleet: Fleet, as_of: date) -> dict[str, DataFrame]:
    """Build the ten operational reports, keyed by name, from the same snapshot of the tables."""
    vehicles, drivers, routes, trips, deliveries, maintenance = (
        fleet[name] for name in OPERATIONAL_TABLE_NAMES
    )
    return {
        "vehicles_by_type": reports.count_vehicles_by_type(vehicles),
        "licenses_expiring": reports.find_expiring_licenses(drivers, as_of),
        "licenses_expired": reports.find_expired_licenses(drivers, as_of),
        "trips_by_status": reports.trips_by_status(trips),
        "deliveries_by_city": reports.summarize_deliveries_by_city(
            deliveries, trips, routes
        ),
        "active_driver_workload": reports.compute_active_driver_workload(
            drivers, trips
        ),
        "driver_monthly_deliveries": reports.compute_driver_monthly_deliveries(
            drivers, trips, deliveries
        ),
        "route_fuel_top": reports.rank_routes_by_fuel_efficiency(routes, trips),
        "maintenance_cost_per_km": reports.compute_maintenance_cost_per_km(
            trips, routes, maintenance, vehicles
        ),
        "driver_efficiency_rank": reports.rank_drivers_by_efficiency(
            drivers, trips, deliveries
        ),
    }


def run_business_reports(
    spark: SparkSession, fleet: Fleet, output_dir: str, as_of: date
) -> DataFrame:
    """Save each report as a table in ``output_dir``, overwriting the previous run, and return the row counts."""
    results = build_business_reports(fleet, as_of)

    def save_report(name: str) -> DataFrame:
        table = Table(
            spark,
            f"{output_dir}/{name}",
            ", ".join(" ".join(column) for column in results[name].dtypes),
        )
        table.replace(results[name])
        return table.read().selectExpr(f"'{name}' AS report", "count(*) AS row_count")

    return union_all(run_in_parallel(spark, save_report, results))


def check_quality(fleet: Fleet) -> DataFrame:
    """Run the five data quality checks, log a warning for each failure, and return all results."""
    report = checkpoint(quality.build_quality_report(fleet))
    for check in report.filter("NOT passed").collect():
        log.warning(
            "quality check %s failed for %d rows", check.check_name, check.violations
        )
    return report


def save_summary(
    fleet: Fleet, output_dir: str, run_at: datetime | None = None
) -> DataFrame:
    """Save the dataset summary as ``summary-<run time>.json`` and return it as a single-row DataFrame."""
    run_at = run_at or utc_now()
    summary = checkpoint(quality.build_dataset_summary(fleet))
    metrics = summary.first().asDict()
    counts = {
        table: metrics.pop(column)
        for table, column in quality.ROW_COUNT_COLUMNS.items()
    }
    document = {"run_at": run_at.isoformat(), "table_counts": counts, **metrics}
    files.write_json(
        summary.sparkSession,
        f"{output_dir}/summary-{run_at:%Y%m%dT%H%M%S%f}.json",
        document,
    )
    return summary
