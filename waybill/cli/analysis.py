"""Commands for data quality checks, reporting and prediction. They never modify their input tables."""

from __future__ import annotations

import inspect
import json
from datetime import date, timedelta

from pyspark.sql import SparkSession

from waybill.cli.arguments import MONITORS, save_or_show
from waybill.models import demand
from waybill.operators import star
from waybill.plans import prediction, reporting
from waybill.queries.catalog import QUERIES
from waybill.session import checkpoint
from waybill.sources.fleet import open_fleet
from waybill.sources.schemas import OPERATIONAL_TABLE_NAMES
from waybill.sources.warehouse import SCHEMAS, Warehouse
from waybill.streaming import totals
from waybill.streaming.service import OUTPUT_HANDLERS


def check(spark: SparkSession, source: str) -> int:
    """Run the five data quality checks and exit with code 1 if any fails."""
    results = reporting.check_quality(open_fleet(spark, source))
    save_or_show(results)
    return 0 if results.first().all_passed else 1


def report(spark: SparkSession, source: str, target: str, *, as_of: date) -> None:
    """Save the ten operational reports and the dataset summary."""
    tables = open_fleet(spark, source)
    save_or_show(reporting.run_business_reports(spark, tables, target, as_of))
    save_or_show(reporting.save_summary(tables, target))


def queries(spark: SparkSession) -> None:
    """List the predefined queries."""
    for name, query_fn in sorted(QUERIES.items()):
        print(f"{name}: {inspect.getdoc(query_fn)}")


def query(spark: SparkSession, name: str, export: str, *, output: str | None) -> None:
    """Run a predefined query on an export."""
    save_or_show(QUERIES[name](spark, export), output)


def sql(
    spark: SparkSession,
    statement: str,
    *,
    source: str | None,
    warehouse: str | None,
    service: str | None,
    output: str | None,
) -> None:
    """Run a SQL statement against the operational tables, warehouse tables and views, or streaming output tables."""
    views = {}
    if source:
        tables = open_fleet(spark, source)
        views |= {name: tables[name] for name in OPERATIONAL_TABLE_NAMES}
    if warehouse:
        star_schema = Warehouse(spark, warehouse)
        views |= {name: star_schema[name] for name in SCHEMAS} | {
            name: view(star_schema) for name, view in star.VIEWS.items()
        }
        views |= {
            "driver_history": star_schema.driver_history(),
            "load_runs": star_schema.load_runs(),
        }
    if service:
        sink_factories = (
            *OUTPUT_HANDLERS,
            *MONITORS.values(),
            totals.city_daily_totals,
        )
        views |= {
            factory.__name__: factory(spark, service, {}).read()
            for factory in sink_factories
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    save_or_show(spark.sql(statement), output)


def train(
    spark: SparkSession, source: str, models: str, *, held_out_from: date
) -> None:
    """Train the duration, fuel and lateness models, save them to a new folder, and print their holdout errors."""
    print(
        json.dumps(
            prediction.train_models(
                spark, open_fleet(spark, source), models, held_out_from
            ),
            indent=2,
        )
    )


def predict(spark: SparkSession, source: str, models: str, target: str) -> None:
    """Save predicted duration and fuel use for open trips, and lateness risk for pending deliveries."""
    for prediction_table in prediction.save_forecasts(
        spark, open_fleet(spark, source), models, target
    ).values():
        save_or_show(prediction_table.read())


def forecast(
    spark: SparkSession, source: str, *, as_of: date, output: str | None
) -> None:
    """Forecast deliveries per city for four weeks from the as-of date, using the full history."""
    yesterday = as_of - timedelta(days=1)
    history = demand.daily_demand(open_fleet(spark, source), date.min, yesterday)
    save_or_show(demand.forecast_demand(checkpoint(history), yesterday), output)


COMMANDS = (check, report, queries, query, sql, train, predict, forecast)
