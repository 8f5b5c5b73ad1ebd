"""Daily delivery demand forecast per city.

Per-city daily counts are too noisy to fit a trend, so the network total is forecast and then allocated
by each city's historical share. The total is modelled as weekday seasonality times a linear trend,
fitted on the full history with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.models.records import save_evaluation
from waybill.operators import etl
from waybill.session import checkpoint
from waybill.sources.fleet import Fleet

BASELINE_DAYS = 28


def daily_demand(fleet: Fleet, first_day: date, last_day: date) -> DataFrame:
    """Count ``deliveries`` of any status per destination and scheduled date. Days with none are omitted."""
    scheduled = F.col("scheduled_datetime")
    return (
        fleet["deliveries"]
        .filter(
            (scheduled >= clock.timestamp_lit(first_day))
            & (scheduled < clock.timestamp_lit(last_day + timedelta(days=1)))
        )
        .transform(etl.with_trip_and_route, fleet["trips"], fleet["routes"])
        .groupBy("destination_city", F.to_date(scheduled).alias("full_date"))
        .agg(F.expr("count(*) AS deliveries"))
    )


def _fit_trend(
    daily_totals: DataFrame, weekday_factor: Column, half_life_days: float
) -> tuple[float, float]:
    """Fit a weighted least-squares trend to ``deliveries`` and return its level on the last day and its slope."""
    decay = F.pow(0.5, F.col("age") / half_life_days)
    weight = decay * weekday_factor
    weighted_y = decay * F.col("deliveries")
    x = -F.col("age")
    sums = daily_totals.agg(
        *map(F.sum, (weight, weight * x, weight * x * x, weighted_y, weighted_y * x))
    ).first()
    if not sums[0]:
        return 0.0, 0.0
    _, mean_x, mean_xx, mean_y, mean_xy = (value / sums[0] for value in sums)
    variance = mean_xx - mean_x**2
    slope = (mean_xy - mean_y * mean_x) / variance if variance > 1e-9 else 0.0
    return mean_y - slope * mean_x, slope


def forecast_demand(
    history: DataFrame, last_day: date, days_ahead: int = 28, half_life_days: float = 42
) -> DataFrame:
    """Return a forecast and a baseline per city and day after ``last_day``, given ``daily_demand`` output.

    The baseline is the mean of the last four weeks. When fitting the trend, a day's weight halves for
    every ``half_life_days`` of age.
    """
    history_with_age = history.selectExpr(
        "*", f"datediff(DATE '{last_day}', full_date) AS age"
    )
    network_stats = history_with_age.selectExpr(
        "coalesce(sum(deliveries), 1) AS total",
        "coalesce(max(age), 0) AS oldest",
        *(
            f"coalesce(sum(deliveries) FILTER (WHERE weekday(full_date) = {day}), 0)"
            for day in range(7)
        ),
    )
    total, max_age, *weekday_totals = network_stats.first()
    weekday_factor = F.get(
        F.lit([7 * count / total for count in weekday_totals]), F.weekday("full_date")
    )
    zero_filled_days = history.sparkSession.range(max_age + 1).selectExpr(
        "int(id) AS age", "0L AS deliveries"
    )
    daily_totals = (
        history_with_age.select("age", "deliveries")
        .union(zero_filled_days)
        .groupBy("age")
        .agg(
            F.expr("sum(deliveries) AS deliveries"),
            F.expr(f"date_sub(DATE '{last_day}', age) AS full_date"),
        )
    )
    level, slope = _fit_trend(daily_totals, weekday_factor, half_life_days)
    network_forecast = (
        F.greatest(F.col("ahead") * slope + level, F.lit(0.0)) * weekday_factor
    )
    return (
        history_with_age.groupBy("destination_city")
        .agg(
            (F.sum("deliveries") / total).alias("share"),
            F.expr(
                f"sum(if(age < {BASELINE_DAYS}, deliveries, 0)) / {BASELINE_DAYS} AS baseline_deliveries"
            ),
        )
        .selectExpr("*", f"explode(sequence(1, {days_ahead:d})) AS ahead")
        .selectExpr("*", f"date_add(DATE '{last_day}', ahead) AS full_date")
        .select(
            "destination_city",
            "full_date",
            "baseline_deliveries",
            (F.col("share") * network_forecast).alias("forecast_deliveries"),
        )
    )


def backtest_demand(
    fleet: Fleet, first_day: date, last_day: date, folder: str, days_ahead: int = 28
) -> DataFrame:
    """Forecast from the history in the date range, compare with the actuals, and save the evaluation."""
    demand = checkpoint(
        daily_demand(fleet, first_day, last_day + timedelta(days=days_ahead))
    )
    scored = checkpoint(
        forecast_demand(
            demand.filter(F.col("full_date") <= last_day), last_day, days_ahead
        )
        .join(demand, ["destination_city", "full_date"], "left")
        .selectExpr(
            "destination_city",
            "full_date",
            "coalesce(deliveries, 0) AS actual_deliveries",
            "baseline_deliveries",
            "forecast_deliveries",
        )
    )
    save_evaluation(
        scored,
        folder,
        "root_mean_squared_error",
        actual="actual_deliveries",
        model="forecast_deliveries",
        baseline="baseline_deliveries",
    )
    return scored
