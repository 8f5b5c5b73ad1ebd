"""Jobs that keep a loaded warehouse up to date and reconcile it against the source."""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.numeric import coalesce_zero
from waybill.operators import analytics, dimensions, etl, history, star
from waybill.operators.relational import lookup
from waybill.plans.warehouse_load import load_dimension
from waybill.session import checkpoint, stage_as_parquet
from waybill.sources.fleet import Fleet
from waybill.sources.warehouse import Warehouse, format_batch_name


def refresh_daily_totals(warehouse: Warehouse, batch_id: int) -> None:
    """Recompute totals for the dates in a batch from all facts on those dates, leaving other dates unchanged."""
    date_keys = (
        warehouse.facts.read_batch(format_batch_name(batch_id))
        .agg(F.collect_set("date_key"))
        .first()[0]
    )
    if not date_keys:
        return
    is_affected = F.expr(f"date_key IN ({', '.join(map(str, date_keys))})")
    facts = warehouse.facts_of_months(
        {key // 100 for key in date_keys}.__contains__
    ).filter(is_affected)
    new_totals = star.daily_delivery_totals(facts).withColumn(
        "created_at", clock.timestamp_lit(clock.utc_now())
    )
    totals = warehouse.table("daily_delivery_totals")
    totals.replace(totals.read().filter(~is_affected).unionByName(new_totals))


def merge_vehicle_changes(
    warehouse: Warehouse, changes: DataFrame, as_of: date
) -> None:
    """Merge changes into the vehicle dimension (SCD Type 1); existing vehicles keep their surrogate keys."""
    vehicles = warehouse.table("dim_vehicle")
    vehicles.replace(history.merge_vehicle_changes(vehicles.read(), changes, as_of))


def merge_driver_changes(warehouse: Warehouse, changes: DataFrame, as_of: date) -> None:
    """Merge changes into the driver dimension (SCD Type 2); retained versions keep their surrogate keys."""
    drivers = warehouse.table("dim_driver")
    drivers.replace(history.merge_driver_changes(drivers.read(), changes, as_of))


def repair_late_arriving_keys(
    warehouse: Warehouse, trips: DataFrame, entity: Literal["vehicle", "driver"]
) -> list[str]:
    """Backfill null keys in facts loaded before their vehicle or driver, using the current dimension row.

    These facts are partitioned separately, so no others are read or rewritten. Returns the months that changed.
    """
    natural_key = f"{entity}_id"
    surrogate_key = f"{entity}_key"
    unmatched = warehouse.unmatched_facts()
    resolved = checkpoint(
        unmatched.filter(f"{surrogate_key} IS NULL")
        .groupBy("trip_id")
        .agg(F.collect_set("period").alias("periods"))
        .join(trips.select("trip_id", natural_key), "trip_id")
        .join(
            warehouse[f"dim_{entity}"]
            .filter("is_current")
            .selectExpr(natural_key, f"{surrogate_key} AS found_key"),
            natural_key,
        )
    )
    periods = (
        resolved.selectExpr("explode(periods) AS period")
        .agg(F.collect_set("period"))
        .first()[0]
    )
    if periods:
        facts = lookup(
            unmatched.filter(F.col("period").isin(periods)),
            resolved.select("trip_id", "found_key"),
            "trip_id",
        )
        warehouse.facts.replace_periods(
            facts.withColumn(surrogate_key, F.coalesce(surrogate_key, "found_key"))
        )
    return sorted(period.partition("-")[0] for period in periods)


def apply_changes(warehouse: Warehouse, source: Fleet, as_of: date) -> None:
    """Merge the vehicle and driver change feeds, initializing dimensions if needed, and backfill keys in the facts."""
    for entity, merge in (
        ("vehicle", merge_vehicle_changes),
        ("driver", merge_driver_changes),
    ):
        load_dimension(warehouse, f"dim_{entity}", source, as_of)
        merge(warehouse, source[f"{entity}_changes"], as_of)
        repair_late_arriving_keys(warehouse, source["trips"], entity)


def _overwrite_columns(warehouse: Warehouse, name: str, updates: DataFrame) -> None:
    """Update dimension columns from ``updates``, whose first column is the join key; unmatched rows are unchanged."""
    dimension, (join_key, *columns) = warehouse.table(name), updates.columns
    joined = lookup(
        dimension.read(),
        updates.select(join_key, F.struct(*columns).alias("fresh")),
        join_key,
    )
    update_exprs = {
        column: F.expr(f"if(fresh IS NULL, {column}, fresh.{column})")
        for column in columns
    }
    dimension.replace(joined.withColumns(update_exprs))


def refresh_vehicle_profiles(
    warehouse: Warehouse, maintenance: DataFrame, as_of: date
) -> None:
    """Populate each vehicle's age and last maintenance date, which the load leaves empty."""
    profiles = dimensions.build_vehicle_profiles(
        warehouse["dim_vehicle"], maintenance, as_of
    )
    _overwrite_columns(warehouse, "dim_vehicle", profiles)


def refresh_categories(warehouse: Warehouse) -> None:
    """Replace placeholders in the driver and customer dimensions with values derived from the stored facts."""
    facts = warehouse["fact_deliveries"]
    driver_facts = star.resolve_natural_keys(facts, warehouse, "driver")
    customer_facts = star.resolve_natural_keys(facts, warehouse, "route", "customer")
    drivers = warehouse["dim_driver"].filter("is_current")
    grades = analytics.driver_grades(driver_facts, drivers).select(
        "driver_id", "performance_category"
    )
    customers = analytics.customer_categories(customer_facts).select(
        "customer_name", "first_delivery_date", "total_deliveries", "customer_category"
    )
    _overwrite_columns(warehouse, "dim_driver", grades)
    _overwrite_columns(warehouse, "dim_customer", customers)


def reconcile(
    warehouse: Warehouse,
    source: Fleet,
    rules: etl.BusinessRules = etl.DEFAULT_BUSINESS_RULES,
) -> DataFrame:
    """Save excluded deliveries with their exclusion reason, and compare source and fact totals by reason.

    After a full load, the totals match for 'loaded' and no other reason has facts. Facts whose
    delivery no longer exists in the source are reported as 'not_in_source'.
    """
    reasons = stage_as_parquet(
        etl.with_load_reason(source, rules).select(
            "delivery_id", "reason", "package_weight_kg"
        )
    )
    warehouse.table("deliveries_left_out").replace(reasons.filter("reason != 'loaded'"))
    fact_totals = (
        warehouse["fact_deliveries"]
        .groupBy("delivery_id")
        .agg(
            F.expr("count(*) AS copies"), F.expr("sum(package_weight_kg) AS stored_kg")
        )
    )
    return (
        reasons.join(fact_totals, "delivery_id", "full")
        .groupBy(F.expr("coalesce(reason, 'not_in_source') AS reason"))
        .agg(
            F.expr("count(reason) AS source_rows"),
            F.expr("coalesce(sum(copies), 0) AS fact_rows"),
            coalesce_zero(F.sum("package_weight_kg")).alias("source_kg"),
            coalesce_zero(F.sum("stored_kg")).alias("fact_kg"),
        )
    )
