"""Trip-level regression whose feature vector does not grow with the fleet.

Features common to all trips (hour, weekday, load) go into an ordinary linear regression. Route, driver
and vehicle ids are too high-cardinality for a coefficient vector, so each id, like each vehicle type,
gets an offset in a lookup table instead: its mean residual, shrunk towards 0 when it has few trips.
The offset tables are fitted with aggregations and applied with joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.relational import lookup
from waybill.session import checkpoint
from waybill.sources import files
from waybill.sources.fleet import Fleet

_FEATURE_COLUMNS = (
    "departure_hour",
    "departure_weekday",
    "load_share",
    "has_load_share",
)
_COEFFICIENTS_FILE = "coefficients.json"
# Shrinkage strength: each offset is averaged as if it had this many extra trips with zero residual.
_PRIOR_TRIPS = 3
_MAX_RESIDUAL = 0.4


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]`` so that a faulty reading cannot skew a mean."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def trips_with_features(fleet: Fleet) -> DataFrame:
    """Inner-join trips to their routes and add the features known at departure, which are never null."""
    vehicles = fleet["vehicles"].select("vehicle_id", "vehicle_type", "capacity_kg")
    load_share = "try_divide(double(total_weight_kg), double(capacity_kg))"
    return (
        fleet["trips"]
        .join(fleet["routes"], "route_id")
        .join(vehicles, "vehicle_id", "left")
        .selectExpr(
            "*",
            "hour(departure_datetime) AS departure_hour",
            "weekday(departure_datetime) AS departure_weekday",
            "coalesce(lower(trim(vehicle_type)), '') AS vehicle_kind",
            f"rint(least(greatest({load_share}, 0), 1.5) * 20) / 20 AS load_share",
            f"int({load_share} IS NOT NULL) AS has_load_share",
        )
    )


def _fit_coefficients(training_data: DataFrame, target: Column) -> dict[str, Any]:
    """Regress ``target`` on the load, hour and weekday features and return the coefficients.

    The fit uses one mean per feature combination, weighted by trip count, so its cost does not grow with the trips.
    """
    hour_indicators = [f"int(departure_hour = {hour})" for hour in range(24)]
    weekday_indicators = [f"int(departure_weekday = {day})" for day in range(7)]
    features = array_to_vector(
        F.expr(
            f"array(load_share, has_load_share, {', '.join(hour_indicators + weekday_indicators)})"
        )
    )
    means = checkpoint(
        training_data.groupBy(*_FEATURE_COLUMNS).agg(
            F.avg(target).alias("label"), F.expr("count(*) AS trips")
        )
    )
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="trips")
    model = regression.fit(means.withColumn("features", features))
    load, has_load, *time_coefs = model.coefficients.toArray().tolist()
    by_hour = time_coefs[: len(hour_indicators)]
    by_weekday = time_coefs[len(hour_indicators) :]
    return {
        "intercept": model.intercept,
        "load": load,
        "has_load": has_load,
        "hour": by_hour,
        "weekday": by_weekday,
    }


def _linear_predictor(coefficients: dict[str, Any]) -> Column:
    return (
        F.get(F.lit(coefficients["hour"]), F.col("departure_hour"))
        + F.get(F.lit(coefficients["weekday"]), F.col("departure_weekday"))
        + F.col("load_share") * coefficients["load"]
        + F.col("has_load_share") * coefficients["has_load"]
        + coefficients["intercept"]
    )


@dataclass(frozen=True)
class TripRegression:
    """A regression model saved in ``folder``, with one offset table per id column in ``entities``."""

    spark: SparkSession
    folder: str
    entities: Sequence[str]

    @property
    def inputs(self) -> list[str]:
        return [*_FEATURE_COLUMNS, "vehicle_kind", *self.entities]

    def fit(self, training_data: DataFrame) -> None:
        """Fit and save a model that predicts ``label``, a relative deviation, from the ``inputs`` columns.

        Each stage fits the residuals of the previous ones. Vehicle type has the largest effect, so it goes first.
        """
        residual = F.col("label") - F.col("prediction")
        mean = training_data.agg(F.avg("label")).first()[0]
        scored = self._fit_offsets(
            training_data.withColumn("prediction", F.lit(mean)),
            "vehicle_kind",
            residual,
        )
        coefficients = _fit_coefficients(scored, residual)
        scored = scored.withColumn(
            "prediction", F.col("prediction") + _linear_predictor(coefficients)
        )
        for entity in self.entities:
            scored = self._fit_offsets(scored, entity, clip(residual, _MAX_RESIDUAL))
        files.write_json(
            self.spark,
            f"{self.folder}/{_COEFFICIENTS_FILE}",
            {"mean": mean, **coefficients},
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the saved model's ``prediction``. Unseen vehicle types, routes, drivers and vehicles get a zero offset."""
        coefficients = files.read_json(
            self.spark, f"{self.folder}/{_COEFFICIENTS_FILE}"
        )
        scored = trips.withColumn(
            "prediction", _linear_predictor(coefficients) + coefficients["mean"]
        )
        for column in ("vehicle_kind", *self.entities):
            scored = self._add_offsets(scored, column)
        return scored

    def _fit_offsets(
        self, scored: DataFrame, column: str, residual: Column
    ) -> DataFrame:
        offset = F.sum(residual) / (F.count("*") + _PRIOR_TRIPS)
        scored.groupBy(column).agg(offset.alias("offset")).write.parquet(
            self._offsets_folder(column)
        )
        return self._add_offsets(scored, column)

    def _add_offsets(self, scored: DataFrame, column: str) -> DataFrame:
        reader = self.spark.read.schema(
            f"{column} {dict(scored.dtypes)[column]}, offset double"
        )
        joined = lookup(scored, reader.parquet(self._offsets_folder(column)), column)
        return joined.withColumn(
            "prediction", F.expr("prediction + coalesce(offset, 0)")
        ).drop("offset")

    def _offsets_folder(self, column: str) -> str:
        return f"{self.folder}/offsets_by_{column}"
