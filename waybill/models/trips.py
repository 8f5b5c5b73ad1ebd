"""Models that predict trip duration, fuel consumption and late deliveries at departure time.

Each model has a ``train`` function that saves it in a new folder, a ``predict`` function that uses
only the saved artifacts, and a ``backtest`` function that trains on data before a cutoff, scores data
on or after it, and saves the evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.models.effects import TripRegression, clip, trips_with_features
from waybill.models.records import save_evaluation
from waybill.operators import etl
from waybill.operators.relational import lookup
from waybill.session import checkpoint
from waybill.sources import files
from waybill.sources.fleet import Fleet

_MODEL_METADATA_FILE = "model.json"
_PACE_ENTITIES = ("route_id", "driver_id")
_FUEL_ENTITIES = ("vehicle_id", "driver_id")


def _fit_log_ratio(
    model: TripRegression, trips: DataFrame, ratio: Column, limit: float
) -> int:
    """Fit the log of a positive ratio, clipped to limit the effect of faulty readings, and return the row count."""
    training_data = checkpoint(
        trips.select(*model.inputs, clip(F.log(ratio), limit).alias("label"))
    )
    if row_count := training_data.count():
        model.fit(training_data)
    return row_count


def _apply_predicted_ratio(
    model: TripRegression, trips: DataFrame, base_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: ``base_col`` times the predicted ratio, or unscaled if there were no training rows."""
    if not files.read_json(model.spark, f"{model.folder}/{_MODEL_METADATA_FILE}")[
        "training_rows"
    ]:
        return trips.withColumn(output_col, F.col(base_col).cast("double"))
    return model.predict(trips).withColumn(
        output_col, F.col(base_col) * F.exp(clip(F.col("prediction"), 5))
    )


def trips_with_duration(fleet: Fleet) -> DataFrame:
    """Return trips with features, positive ``planned_hours``, and ``actual_hours`` (null unless positive)."""
    hours = clock.hours_between("departure_datetime", "arrival_datetime")
    trips = trips_with_features(fleet).withColumnRenamed(
        "estimated_duration_hours", "planned_hours"
    )
    return trips.filter("planned_hours > 0").withColumn(
        "actual_hours", F.when(hours > 0, hours)
    )


def train_duration(trips: DataFrame, folder: str) -> None:
    """Train a model of the ratio of actual to planned duration on ``trips_with_duration`` output."""
    model = TripRegression(trips.sparkSession, folder, _PACE_ENTITIES)
    row_count = _fit_log_ratio(
        model,
        trips.filter("actual_hours IS NOT NULL"),
        F.expr("actual_hours / planned_hours"),
        1.5,
    )
    files.write_json(
        model.spark, f"{folder}/{_MODEL_METADATA_FILE}", {"training_rows": row_count}
    )


def predict_duration(trips: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_hours`` to ``trips_with_duration`` output."""
    return _apply_predicted_ratio(
        TripRegression(trips.sparkSession, folder, _PACE_ENTITIES),
        trips,
        "planned_hours",
        "predicted_hours",
    )


def backtest_duration(fleet: Fleet, cutoff: date, folder: str) -> DataFrame:
    """Backtest on trips departing on or after ``cutoff`` and return their planned, actual and predicted hours."""
    trips = trips_with_duration(fleet)
    before_cutoff = F.col("departure_datetime") < clock.timestamp_lit(cutoff)
    train_duration(trips.filter(before_cutoff), folder)
    scored = predict_duration(trips.filter(~before_cutoff), folder)
    scored = checkpoint(
        scored.select("trip_id", "planned_hours", "actual_hours", "predicted_hours")
    )
    save_evaluation(
        scored,
        folder,
        "mean_absolute_error",
        actual="actual_hours",
        model="predicted_hours",
        baseline="planned_hours",
    )
    return scored


def trips_with_distance(fleet: Fleet) -> DataFrame:
    """Return trips with features, filtered to routes with a positive distance."""
    return trips_with_features(fleet).filter("distance_km > 0")


def train_fuel(trips: DataFrame, folder: str) -> None:
    """Fit the fleet-wide litres per kilometre, and per-trip deviations from it, on ``trips_with_distance`` output."""
    model = TripRegression(trips.sparkSession, folder, _FUEL_ENTITIES)
    valid_trips = trips.filter("fuel_consumed_liters > 0")
    liters_per_km = valid_trips.selectExpr(
        "double(sum(fuel_consumed_liters)) / double(sum(distance_km))"
    ).first()[0]
    ratio = F.expr("double(fuel_consumed_liters) / double(distance_km)") / F.lit(
        liters_per_km
    )
    metadata = {
        "training_rows": _fit_log_ratio(model, valid_trips, ratio, 2.5),
        "liters_per_km": liters_per_km,
    }
    files.write_json(model.spark, f"{folder}/{_MODEL_METADATA_FILE}", metadata)


def predict_fuel(trips: DataFrame, folder: str) -> DataFrame:
    """Add ``baseline_liters`` (at the fleet-wide rate) and ``predicted_liters`` to ``trips_with_distance`` output."""
    model = TripRegression(trips.sparkSession, folder, _FUEL_ENTITIES)
    liters_per_km = files.read_json(model.spark, f"{folder}/{_MODEL_METADATA_FILE}")[
        "liters_per_km"
    ]
    with_baseline = trips.withColumn(
        "baseline_liters", F.col("distance_km") * F.lit(liters_per_km).cast("double")
    )
    return _apply_predicted_ratio(
        model, with_baseline, "baseline_liters", "predicted_liters"
    )


def backtest_fuel(fleet: Fleet, cutoff: date, folder: str) -> DataFrame:
    """Backtest on trips departing on or after ``cutoff`` and return their actual, baseline and predicted litres."""
    trips = trips_with_distance(fleet)
    before_cutoff = F.col("departure_datetime") < clock.timestamp_lit(cutoff)
    train_fuel(trips.filter(before_cutoff), folder)
    scored = predict_fuel(trips.filter(~before_cutoff), folder)
    scored = checkpoint(
        scored.select(
            "trip_id", "fuel_consumed_liters", "baseline_liters", "predicted_liters"
        )
    )
    save_evaluation(
        scored.filter("fuel_consumed_liters > 0"),
        folder,
        "mean_absolute_error",
        actual="fuel_consumed_liters",
        model="predicted_liters",
        baseline="baseline_liters",
    )
    return scored


def _with_stop_hours(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Join deliveries to trips and add the hours from departure to the scheduled stop, clipped to [0.25, 24]."""
    hours = clock.hours_between("departure_datetime", "scheduled_datetime")
    clipped_hours = F.least(F.greatest(hours, F.lit(0.25)), F.lit(24.0))
    return lookup(deliveries, trips, "trip_id", "inner").withColumn(
        "stop_hours", clipped_hours
    )


def _with_pace(
    deliveries: DataFrame, trips: DataFrame, pace_model: TripRegression
) -> DataFrame:
    trips_with_pace = pace_model.predict(trips).selectExpr(
        "trip_id", "departure_datetime", "prediction AS pace"
    )
    return _with_stop_hours(deliveries, trips_with_pace)


def _with_risk_features(stops: DataFrame) -> DataFrame:
    """Add the classifier's ``features``. Delay accumulates over a trip, so expected delay is pace times hours."""
    features = F.expr(
        "array(pace, pace * stop_hours, greatest(pace * stop_hours, 0), ln(stop_hours))"
    )
    return stops.withColumn("features", array_to_vector(features))


def _fit_lateness_classifier(stops: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on counts binned by pace and hours, so iteration cost is independent of row count."""
    counts = stops.groupBy(
        F.expr("rint(pace * 100) / 100 AS pace"),
        F.expr("rint(stop_hours * 4) / 4 AS stop_hours"),
        _is_late().cast("double").alias("label"),
    ).count()
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        predictionCol="late_probability",
        regParam=1e-3,
        tol=1e-3,
    )
    return regression.fit(checkpoint(_with_risk_features(counts)))


def _pace_model(spark: SparkSession, folder: str) -> TripRegression:
    return TripRegression(spark, f"{folder}/pace", _PACE_ENTITIES)


def _is_late() -> Column:
    return (
        clock.minutes_between("scheduled_datetime", "delivered_datetime")
        > etl.DEFAULT_BUSINESS_RULES.grace_minutes
    )


def train_lateness_model(deliveries: DataFrame, trips: DataFrame, folder: str) -> None:
    """Train a model of pace (delay per scheduled hour) on completed deliveries and ``trips_with_features`` output.

    A logistic regression then maps the predicted pace and the hours until a stop to a probability of being late.
    """
    pace_model = _pace_model(trips.sparkSession, folder)
    trips = checkpoint(
        trips.select("trip_id", "departure_datetime", *pace_model.inputs)
    )
    delay_hours = clock.hours_between("scheduled_datetime", "delivered_datetime")
    training_data = checkpoint(
        _with_stop_hours(deliveries, trips)
        .groupBy("trip_id", *pace_model.inputs)
        .agg(
            clip(F.sum(delay_hours) / F.sum("stop_hours"), 1.0).alias("label"),
            F.expr("count(*) AS packages"),
            F.count_if(_is_late()).alias("late"),
        )
    )
    row_count, late_count = (
        value or 0
        for value in training_data.selectExpr("sum(packages)", "sum(late)").first()
    )
    if is_fitted := 0 < late_count < row_count:
        pace_model.fit(training_data)
        _fit_lateness_classifier(_with_pace(deliveries, trips, pace_model)).save(
            f"{folder}/risk"
        )
    metadata = {
        "training_rows": row_count,
        "late_share": late_count / row_count if row_count else 0.5,
        "is_fitted": is_fitted,
    }
    files.write_json(pace_model.spark, f"{folder}/{_MODEL_METADATA_FILE}", metadata)


def predict_lateness(deliveries: DataFrame, trips: DataFrame, folder: str) -> DataFrame:
    """Add ``late_probability`` to the scheduled deliveries that match a trip in ``trips_with_features`` output."""
    spark = trips.sparkSession
    metadata = files.read_json(spark, f"{folder}/{_MODEL_METADATA_FILE}")
    if not metadata["is_fitted"]:
        return deliveries.join(trips, "trip_id", "left_semi").withColumn(
            "late_probability", F.lit(metadata["late_share"])
        )
    risk_model = GeneralizedLinearRegressionModel.load(f"{folder}/risk")
    scored = risk_model.transform(
        _with_risk_features(_with_pace(deliveries, trips, _pace_model(spark, folder)))
    )
    return scored.select(*deliveries.columns, "late_probability")


def backtest_lateness(fleet: Fleet, cutoff: date, folder: str) -> DataFrame:
    """Backtest on deliveries scheduled on or after ``cutoff`` and return their ``is_late`` and ``late_probability``."""
    deliveries = etl.filter_completed_deliveries(fleet["deliveries"]).filter(
        "delivered_datetime IS NOT NULL"
    )
    trips = trips_with_features(fleet)
    before_cutoff = F.col("scheduled_datetime") < clock.timestamp_lit(cutoff)
    train_lateness_model(deliveries.filter(before_cutoff), trips, folder)
    scored = predict_lateness(deliveries.filter(~before_cutoff), trips, folder)
    scored = checkpoint(
        scored.select("delivery_id", _is_late().alias("is_late"), "late_probability")
    )
    late_share = files.read_json(
        trips.sparkSession, f"{folder}/{_MODEL_METADATA_FILE}"
    )["late_share"]
    save_evaluation(
        scored,
        folder,
        "mean_squared_error",
        actual="is_late",
        model="late_probability",
        baseline=repr(late_share),
    )
    return scored
