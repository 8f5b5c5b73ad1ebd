"""Running aggregates: each micro-batch is aggregated independently and appended to a stored table.

To avoid double counting, requests are first upserted into a deduplication table, and only the newly
stored rows are counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.operators import endpoints, etl, telemetry
from waybill.sources.fleet import Fleet
from waybill.sources.keyed import open_request_table
from waybill.sources.table import Table
from waybill.streaming.runner import Output

MAX_ERROR_PERCENT = 5
MAX_DURATION_MS = 3000


class RunningTotals(Table):
    """A table of partial aggregates, grouped by every column that has no aggregate function.

    Each micro-batch appends only the groups it affects. Reading the totals merges them; compaction persists the merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        **aggregates: Callable[[str], Column],
    ):
        super().__init__(spark, path, schema)
        self._aggregates = aggregates

    def add(self, df: DataFrame, batch: str) -> None:
        self.append(self._fold(self.conform(df)), batch)

    def totals(self) -> DataFrame:
        return self.conform(self._fold(self.read()))

    def compact(
        self,
        max_folders: int = 1,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        super().compact(max_folders, lambda df: transform(self._fold(df)))

    def _fold(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            *(name for name in self.columns if name not in self._aggregates)
        )
        return grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in self._aggregates.items())
        )


def endpoint_health(spark: SparkSession, folder: str, fleet: Fleet) -> Output:
    """Create the sink for hourly requests, errors and max latency per endpoint, with error and latency alarms."""
    dedup_table = open_request_table(
        spark,
        f"{folder}/request_outcomes",
        "endpoint string, status_code int, duration_ms int",
    )
    hourly_totals = RunningTotals(
        spark,
        f"{folder}/endpoint_health",
        "endpoint string, window_start timestamp_ntz, requests bigint, errors bigint, max_duration_ms int",
        requests=F.sum,
        errors=F.sum,
        max_duration_ms=F.max,
    )

    def update(requests: DataFrame, batch: str) -> None:
        dedup_table.upsert(
            endpoints.compute_status_codes(
                requests, fleet["deliveries_status"], fleet["routes_waypoints"]
            ),
            batch,
        )
        increments_df = dedup_table.log.read_batch(batch).select(
            "endpoint",
            clock.floor_time("received_at", 3600).alias("window_start"),
            F.expr("1 AS requests"),
            F.expr("int(status_code != 200) AS errors"),
            F.expr("duration_ms AS max_duration_ms"),
        )
        hourly_totals.add(increments_df, batch)

    def read() -> DataFrame:
        return hourly_totals.totals().selectExpr(
            "endpoint",
            "window_start",
            "requests",
            "errors",
            "errors / requests AS error_rate",
            "max_duration_ms",
            f"errors * 100 > requests * {MAX_ERROR_PERCENT} AS error_alarm",
            f"coalesce(max_duration_ms > {MAX_DURATION_MS}, false) AS latency_alarm",
        )

    return Output(update, read, [dedup_table, hourly_totals])


def latest_positions(spark: SparkSession, folder: str, fleet: Fleet) -> Output:
    """Create the sink for each vehicle's latest position. Late-arriving older positions never overwrite it."""
    dedup_table = open_request_table(
        spark, f"{folder}/positions", "vehicle_id string, lat double, lon double"
    )
    vehicle_totals = RunningTotals(
        spark,
        f"{folder}/latest_positions",
        """vehicle_id string, latest struct<last_seen_at:timestamp_ntz,request_id:bigint,lat:double,lon:double>,
        positions bigint""",
        latest=F.max,
        positions=F.sum,
    )

    def update(requests: DataFrame, batch: str) -> None:
        dedup_table.upsert(telemetry.extract_positions(requests), batch)
        increments_df = dedup_table.log.read_batch(batch).selectExpr(
            "vehicle_id",
            "struct(received_at, request_id, lat, lon) AS latest",
            "1 AS positions",
        )
        vehicle_totals.add(increments_df, batch)

    return Output(
        update,
        lambda: vehicle_totals.totals().select("vehicle_id", "latest.*", "positions"),
        [dedup_table, vehicle_totals],
    )


def city_daily_totals(spark: SparkSession, folder: str, fleet: Fleet) -> Output:
    """Create the sink for daily delivery totals per destination city. Assumes each delivery arrives only once."""
    daily_totals = RunningTotals(
        spark,
        f"{folder}/city_daily_totals",
        """destination_city string, full_date date, deliveries bigint, on_time_deliveries bigint,
        total_weight_kg decimal(20,2), total_revenue decimal(20,2)""",
        **dict.fromkeys(
            ["deliveries", "on_time_deliveries", "total_weight_kg", "total_revenue"],
            F.sum,
        ),
    )

    def update(deliveries: DataFrame, batch: str) -> None:
        facts_df = etl.build_delivery_facts(
            {
                "deliveries": deliveries,
                "trips": fleet["trips"],
                "routes": fleet["routes"],
            }
        )
        increments_df = facts_df.selectExpr(
            "destination_city",
            "full_date",
            "1 AS deliveries",
            "int(is_on_time) AS on_time_deliveries",
            "package_weight_kg AS total_weight_kg",
            "revenue_per_delivery AS total_revenue",
        )
        daily_totals.add(increments_df, batch)

    return Output(update, daily_totals.totals, [daily_totals])
