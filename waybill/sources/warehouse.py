"""Table definitions and readers for the warehouse star schema."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.sources import files
from waybill.sources.table import TableLayout, Table, create_empty_df

SCHEMAS = {
    "dim_date": """date_key int, full_date date, day_of_week int, day_name string, day_of_month int,
        day_of_year int, week_of_year int, month_num int, month_name string, quarter int, year int,
        is_weekend boolean, is_holiday boolean, holiday_name string, fiscal_quarter int, fiscal_year int""",
    "dim_time": """time_key int, hour int, minute int, second int, time_of_day string, hour_24 string,
        hour_12 string, am_pm string, is_business_hour boolean, shift string""",
    "dim_vehicle": """vehicle_key bigint, vehicle_id bigint, license_plate string, vehicle_type string,
        capacity_kg decimal(10,2), fuel_type string, acquisition_date date, age_months int, status string,
        last_maintenance_date date, valid_from date, valid_to date, is_current boolean,
        last_change_id bigint, last_change_date date""",
    "dim_driver": """driver_key bigint, driver_id bigint, employee_code string, full_name string,
        license_number string, license_expiry date, phone string, hire_date date, experience_months int,
        status string, performance_category string, valid_from date, valid_to date, is_current boolean,
        last_change_id bigint""",
    "dim_route": """route_key bigint, route_id bigint, route_code string, origin_city string,
        destination_city string, distance_km decimal(10,2), estimated_duration_hours decimal(5,2),
        toll_cost decimal(10,2), difficulty_level string, route_type string""",
    "dim_customer": """customer_key bigint, customer_id bigint, customer_name string, customer_type string,
        city string, first_delivery_date date, total_deliveries int, customer_category string""",
    "fact_deliveries": """delivery_key bigint, date_key int, scheduled_time_key int, delivered_time_key int,
        vehicle_key bigint, driver_key bigint, route_key bigint, customer_key bigint, delivery_id bigint,
        trip_id bigint, tracking_number string, package_weight_kg decimal(10,2), distance_km decimal(10,2),
        fuel_consumed_liters decimal(10,2), delivery_time_minutes int, delay_minutes int,
        deliveries_per_hour decimal(5,2), fuel_efficiency_km_per_liter decimal(5,2),
        cost_per_delivery decimal(10,2), revenue_per_delivery decimal(10,2), is_on_time boolean,
        is_damaged boolean, has_signature boolean, delivery_status string, etl_batch_id bigint,
        etl_timestamp timestamp_ntz, loaded_without_vehicle boolean, loaded_without_driver boolean""",
    "daily_delivery_totals": """date_key int, total_deliveries bigint, total_distance_km decimal(20,2),
        total_fuel_liters decimal(20,2), on_time_deliveries bigint, total_delayed bigint,
        avg_delay_minutes decimal(20,2), total_revenue decimal(20,2), total_cost decimal(20,2),
        created_at timestamp_ntz""",
    "deliveries_left_out": "delivery_id bigint, reason string, package_weight_kg decimal(10,2)",
}

# Partition by month and sort by date, so date range filters prune partitions and skip most of each file.
# Facts loaded without a vehicle or driver get a separate partition per month, so repairs rewrite only those.
_UNMATCHED_SUFFIX = "-unmatched"
FACT_LAYOUT = TableLayout(
    period=f"concat(string(date_key div 100), if(loaded_without_vehicle OR loaded_without_driver, '{_UNMATCHED_SUFFIX}', ''))",
    sort_by=("date_key", "delivery_id"),
)

LOAD_RUNS_SCHEMA = """batch_id bigint, started_at timestamp_ntz, seconds double, records_extracted bigint,
    records_transformed bigint, records_loaded bigint, errors int, error string"""

_BATCH_PREFIX = "load-"


def format_batch_name(batch_id: int) -> str:
    return f"{_BATCH_PREFIX}{batch_id:d}"


def _to_date_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


class Warehouse:
    """A warehouse stored in a folder. ``warehouse["dim_route"]`` reads a table's latest snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.runs_folder = f"{folder}/load_runs"
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read().drop("period")

    def table(self, name: str) -> Table:
        if name not in self._tables:
            layout = FACT_LAYOUT if name == "fact_deliveries" else None
            self._tables[name] = Table(
                self.spark, f"{self.folder}/{name}", SCHEMAS[name], layout
            )
        return self._tables[name]

    @property
    def facts(self) -> Table:
        return self.table("fact_deliveries")

    def facts_of_months(self, month_filter: Callable[[int], bool]) -> DataFrame:
        """Read the facts for months (yyyyMM) that match ``month_filter``, pruning all other partitions."""
        return self.facts.read(
            lambda period: month_filter(int(period.removesuffix(_UNMATCHED_SUFFIX)))
        ).drop("period")

    def facts_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the facts scheduled between ``start_date`` and ``end_date``, inclusive."""
        start_key = _to_date_key(start_date)
        end_key = _to_date_key(end_date)
        facts_df = self.facts_of_months(
            lambda month: start_key // 100 <= month <= end_key // 100
        )
        return facts_df.filter(f"date_key BETWEEN {start_key} AND {end_key}")

    def unmatched_facts(self) -> DataFrame:
        """Read the facts loaded without a vehicle or driver, including repaired ones, with their ``period``."""
        return self.facts.read(lambda period: period.endswith(_UNMATCHED_SUFFIX))

    def facts_as_of(self, batch_id: int) -> DataFrame:
        """Read the fact table snapshot for the highest committed batch ID at or below ``batch_id``.

        Later loads and repairs only write new files, so earlier snapshots are immutable.
        """
        versions_by_batch = {
            int(write.batch.removeprefix(_BATCH_PREFIX)): write.version
            for write in self.facts.writes()
            if write.batch.startswith(_BATCH_PREFIX)
        }
        latest_batch_id = max(
            (loaded_id for loaded_id in versions_by_batch if loaded_id <= batch_id),
            default=None,
        )
        return self.facts.read(version=versions_by_batch.get(latest_batch_id, 0)).drop(
            "period"
        )

    def unused_folders(self, cutoff: datetime) -> list[str]:
        """Return the data folders unreferenced by any snapshot from ``cutoff`` (UTC) onward, for retention cleanup."""
        return [
            folder
            for table in map(self.table, SCHEMAS)
            for folder in table.unused_folders(table.version(cutoff))
        ]

    def driver_history(self) -> DataFrame:
        """Return each driver's SCD Type 2 history. ``valid_to`` is exclusive."""
        return self["dim_driver"].filter("valid_to IS NOT NULL").drop("last_change_id")

    def load_runs(self) -> DataFrame:
        """Return one row per load attempt, including failures."""
        if not files.exists(self.spark, self.runs_folder):
            return create_empty_df(self.spark, LOAD_RUNS_SCHEMA)
        return self.spark.read.json(self.runs_folder, LOAD_RUNS_SCHEMA)
