"""Save and load the evaluation metrics stored as JSON alongside a model."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from waybill.sources import files

_EVALUATION_FILE = "evaluation.json"
_METRICS = {
    "mean_absolute_error": "avg(abs({0}))",
    "mean_squared_error": "avg(pow({0}, 2))",
    "root_mean_squared_error": "sqrt(avg(pow({0}, 2)))",
}


def save_evaluation(
    scored: DataFrame,
    folder: str,
    metric: str,
    *,
    actual: str,
    model: str,
    baseline: str,
) -> None:
    """Compute and save the model and baseline errors on the held-out rows where ``actual`` is not null.

    ``actual``, ``model`` and ``baseline`` are SQL expressions.
    """
    errors = scored.filter(f"{actual} IS NOT NULL").selectExpr(
        "count(*) AS held_out_rows",
        f"{_METRICS[metric].format(f'double({model}) - double({actual})')} AS model_error",
        f"{_METRICS[metric].format(f'double({baseline}) - double({actual})')} AS baseline_error",
    )
    evaluation = {"metric": metric, **errors.first().asDict()}
    files.write_json(scored.sparkSession, f"{folder}/{_EVALUATION_FILE}", evaluation)


def load_evaluation(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Load the metrics written by ``save_evaluation`` for the model in ``folder``."""
    return files.read_json(spark, f"{folder}/{_EVALUATION_FILE}")
