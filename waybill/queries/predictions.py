"""Prediction queries that train models on the export and save them to a scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.models import demand, segments, trips, waypoints
from waybill.operators.decoding import decode_requests
from waybill.operators.relational import union_all, use_all_cores
from waybill.plans import prediction
from waybill.queries.storage import new_store
from waybill.session import make_scratch_folder
from waybill.sources.fleet import Export, scan_tables

HELD_OUT_FROM = date(2024, 7, 1)


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict, as of departure, the probability that each held-out delivery is over 30 minutes late."""
    return trips.backtest_lateness(
        Export(spark, data_dir), cutoff, make_scratch_folder(spark, "model")
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the duration in hours of each held-out trip, including open trips."""
    return trips.backtest_duration(
        Export(spark, data_dir), cutoff, make_scratch_folder(spark, "model")
    )


def fuel_use_model(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the fuel consumption of each held-out trip."""
    return trips.backtest_fuel(
        Export(spark, data_dir), cutoff, make_scratch_folder(spark, "model")
    )


def open_work_outlook(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Train and save the models, then predict duration and fuel for open trips and lateness for pending deliveries."""
    export = Export(spark, data_dir)
    scratch_dir = make_scratch_folder(spark, "outlook")
    prediction.train_models(spark, export, f"{scratch_dir}/models", cutoff)
    forecast_tables = prediction.save_forecasts(
        spark, export, f"{scratch_dir}/models", scratch_dir
    )
    forecasts = [
        forecast_tables["trips"]
        .read()
        .selectExpr("*", "'trip' AS item", "trip_id AS item_id"),
        forecast_tables["deliveries"]
        .read()
        .selectExpr("*", "'delivery' AS item", "delivery_id AS item_id"),
    ]
    prediction_columns = ["predicted_hours", "predicted_liters", "late_probability"]
    return union_all(forecasts).select(
        "item", "item_id", "trip_id", *prediction_columns
    )


def city_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 7, 1),
    last_day: date = date(2024, 7, 31),
) -> DataFrame:
    """Forecast daily deliveries per city for the four weeks after the training period."""
    return demand.backtest_demand(
        Export(spark, data_dir),
        first_day,
        last_day,
        make_scratch_folder(spark, "model"),
    )


def driver_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into four segments by workload, pace and fuel consumption."""
    tables = scan_tables(spark, data_dir, "drivers", "trips", "routes")
    return segments.driver_clusters(*tables, make_scratch_folder(spark, "model"))


def route_waypoints_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and upsert waypoints for routes with missing or sparse geometry, and return each with its index."""
    export = Export(spark, data_dir)
    store = new_store(export, "routes_waypoints")
    learned_routes = waypoints.upsert_learned_waypoints(
        decode_requests(use_all_cores(export["app_requests"])), store
    )
    return (
        store["routes_waypoints"]
        .join(learned_routes.select("route_id", "positions"), "route_id")
        .selectExpr(
            "route_id",
            "posexplode(waypoints) AS (waypoint_index, waypoint)",
            "positions",
        )
        .selectExpr(
            "route_id", "waypoint_index", "waypoint.*", "positions AS route_positions"
        )
    )
