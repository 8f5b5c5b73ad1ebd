"""Jobs that train the trip models and score in-progress trips and pending deliveries."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.models import trips
from waybill.models.effects import trips_with_features
from waybill.models.records import load_evaluation
from waybill.operators.relational import lookup, filter_by_batch_keys
from waybill.session import run_in_parallel, stage_as_parquet
from waybill.sources.fleet import Fleet
from waybill.sources.table import Table

BACKTESTS = {
    "duration": trips.backtest_duration,
    "fuel": trips.backtest_fuel,
    "lateness": trips.backtest_lateness,
}
TRIP_FORECAST_SCHEMA = "trip_id bigint, predicted_hours double, expected_arrival timestamp_ntz, predicted_liters double"
DELIVERY_FORECAST_SCHEMA = """delivery_id bigint, trip_id bigint, scheduled_datetime timestamp_ntz, predicted_hours double,
    predicted_liters double, late_probability double"""


def train_models(
    spark: SparkSession, source: Fleet, model_dir: str, cutoff: date
) -> dict[str, dict[str, Any]]:
    """Train the three models on data before ``cutoff``, save them to a new folder, and return holdout metrics."""
    run_in_parallel(
        spark,
        lambda name: BACKTESTS[name](source, cutoff, f"{model_dir}/{name}"),
        BACKTESTS,
    )
    return {name: load_evaluation(spark, f"{model_dir}/{name}") for name in BACKTESTS}


def _forecast_trips(source: Fleet, model_dir: str) -> DataFrame:
    """Predict duration, arrival and fuel use for each trip with a route; null where the route lacks the input."""
    durations = trips.predict_duration(
        trips.trips_with_duration(source), f"{model_dir}/duration"
    )
    fuel = trips.predict_fuel(trips.trips_with_distance(source), f"{model_dir}/fuel")
    arrival = clock.add_seconds(
        "departure_datetime", F.rint(F.col("predicted_hours") * 3600)
    )
    with_arrival = durations.select(
        "trip_id", "predicted_hours", arrival.alias("expected_arrival")
    )
    return with_arrival.join(
        fuel.select("trip_id", "predicted_liters"), "trip_id", "full"
    )


def save_forecasts(
    spark: SparkSession, source: Fleet, model_dir: str, output_dir: str
) -> dict[str, Table]:
    """Score every in-progress trip and pending delivery with the models saved by ``train_models``.

    Overwrites both forecast tables in ``output_dir``. Rows without a matching trip and route get null predictions.
    """
    in_progress = source["trips"].filter("status = 'in_progress'").select("trip_id")
    pending = source["deliveries"].filter("delivery_status = 'pending'")
    pending = stage_as_parquet(
        pending.select("delivery_id", "trip_id", "scheduled_datetime")
    )
    open_trips = stage_as_parquet(
        filter_by_batch_keys(
            source["trips"],
            stage_as_parquet(in_progress.union(pending.select("trip_id"))),
            "trip_id",
        )
    )
    scoring_tables = {
        "trips": open_trips,
        "routes": source["routes"],
        "vehicles": source["vehicles"],
    }
    forecasts = stage_as_parquet(_forecast_trips(scoring_tables, model_dir))
    lateness_scores = trips.predict_lateness(
        pending, trips_with_features(scoring_tables), f"{model_dir}/lateness"
    )
    lateness_scores = pending.join(
        lateness_scores.select("delivery_id", "late_probability"), "delivery_id", "left"
    )
    tables = {
        "trips": Table(spark, f"{output_dir}/trip_outlook", TRIP_FORECAST_SCHEMA),
        "deliveries": Table(
            spark, f"{output_dir}/delivery_outlook", DELIVERY_FORECAST_SCHEMA
        ),
    }
    tables["trips"].replace(in_progress.join(forecasts, "trip_id", "left"))
    tables["deliveries"].replace(lookup(lateness_scores, forecasts, "trip_id"))
    return tables
