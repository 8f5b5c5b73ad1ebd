"""Commands that process app requests and maintain the serving tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from waybill.cli.arguments import MONITORS, save_or_show
from waybill.models.waypoints import upsert_learned_waypoints
from waybill.operators.decoding import decode_requests
from waybill.plans import operational
from waybill.plans.archive import RawHistory
from waybill.sources.fleet import Store, open_fleet
from waybill.streaming import runner, totals
from waybill.streaming.service import create_service_sinks


def serve(
    spark: SparkSession,
    landing: str,
    source: str,
    service: str,
    *,
    every: str | None,
    monitor: list[str],
) -> None:
    """Generate responses to logged requests and update the tracking and alert tables."""
    lookups = open_fleet(spark, source)
    sinks = list(create_service_sinks(spark, service, lookups).values())
    sinks += [MONITORS[name](spark, service, lookups) for name in set(monitor)]
    runner.start(
        runner.create_request_source(spark, landing),
        sinks,
        f"{service}/progress",
        every,
    ).awaitTermination()


def follow_deliveries(
    spark: SparkSession, landing: str, source: str, service: str, *, every: str | None
) -> None:
    """Update the daily totals per city as delivery files arrive."""
    sinks = [totals.city_daily_totals(spark, service, open_fleet(spark, source))]
    delivery_source = runner.create_delivery_source(spark, landing)
    runner.start(
        delivery_source, sinks, f"{service}/delivery_progress", every
    ).awaitTermination()


def sync_status(spark: SparkSession, store: str) -> None:
    """Upsert the store's delivery state from its deliveries table."""
    tables = Store(spark, store)
    save_or_show(
        operational.upsert_delivery_state(tables["deliveries"], tables)
        .groupBy("change")
        .count()
    )


def sweep(spark: SparkSession, store: str) -> None:
    """Verify the store's pending deliveries against its delivery state and save the responses."""
    save_or_show(
        operational.sweep_pending_deliveries(Store(spark, store))
        .groupBy("status_code", "is_completed")
        .count()
    )


def learn_waypoints(spark: SparkSession, source: str, store: str) -> None:
    """Seed the store's route waypoints from the source, then infer missing ones from reported positions."""
    tables = open_fleet(spark, source)
    target = Store(spark, store)
    target.table("routes_waypoints").load_if_empty(lambda: tables["routes_waypoints"])
    learned_waypoints = upsert_learned_waypoints(
        decode_requests(tables["app_requests"]), target
    )
    save_or_show(
        learned_waypoints.selectExpr(
            "route_id", "size(waypoints) AS waypoints", "positions"
        )
    )


def archive(
    spark: SparkSession, source: str, target: str, *, batch: str, as_of: date
) -> None:
    """Ingest the source's request log into the raw history and archive date partitions after 90 days."""
    history = RawHistory(spark, target)
    history.ingest(open_fleet(spark, source)["app_requests"], batch)
    print(f"archived {len(history.archive_by_age(as_of))} dates")


COMMANDS = (serve, follow_deliveries, sync_status, sweep, learn_waypoints, archive)
