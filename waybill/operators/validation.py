"""Validation of incoming rows. Parquet enforces no constraints, so they are checked at load time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import blank_to_null, parse_decimal, parse_timestamp
from waybill.operators.ordered import get_max_key, number_rows
from waybill.operators.relational import lookup, filter_by_batch_keys
from waybill.sources.fleet import Fleet
from waybill.sources.schemas import AMOUNT_TYPE, DELIVERIES, Field, TableSpec


def _any_of(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")


def _exceeds_max_length(fields: Iterable[Field]) -> Column:
    return _any_of(
        f"length({field.name}) > {field.max_length}"
        for field in fields
        if field.max_length
    )


def find_rejected_rows(
    df: DataFrame, spec: TableSpec, parent_tables: Fleet
) -> DataFrame:
    """Return rows that violate the table's constraints, each with the first ``reason`` that applies.

    The reasons are 'too_long', 'duplicate' (shares a unique code with a row that has a lower key) and
    'unknown_parent' (foreign key missing from ``parent_tables``). The checks shuffle only keys and
    codes; the remaining columns are joined back to the rejected rows at the end.
    """
    fk_cols = [field.name for field in spec.foreign_keys]
    checks = df.select(
        spec.key,
        *spec.unique_codes,
        *fk_cols,
        _exceeds_max_length(spec.fields).alias("too_long"),
    )
    for code in spec.unique_codes:
        code_counts = df.groupBy(code).agg(
            F.min(spec.key).alias(f"first_{code}"), F.expr("count(*) AS holders")
        )
        checks = lookup(checks, code_counts.filter("holders > 1").drop("holders"), code)
    for field in spec.foreign_keys:
        parent_keys = parent_tables[field.parent].selectExpr(
            field.name, f"true AS known_{field.name}"
        )
        checks = checks.join(parent_keys, field.name, "left")
    reason = (
        F.when(F.col("too_long"), "too_long")
        .when(
            _any_of(f"first_{code} < {spec.key}" for code in spec.unique_codes),
            "duplicate",
        )
        .when(
            _any_of(f"({key} IS NOT NULL AND known_{key} IS NULL)" for key in fk_cols),
            "unknown_parent",
        )
    )
    return df.join(
        checks.select(spec.key, reason.alias("reason")).filter("reason IS NOT NULL"),
        spec.key,
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each intake line's weight and scheduled time, recording its first field-level error in ``fault``."""
    raw_weight = blank_to_null("package_weight_kg")
    raw_time = blank_to_null("scheduled_datetime")
    parsed = {
        "package_weight_kg": parse_decimal(raw_weight, AMOUNT_TYPE),
        "scheduled_datetime": parse_timestamp(raw_time),
    }
    fields = [field for field in DELIVERIES.fields if field.name in lines.columns]
    error_code = (
        F.when(
            _any_of(f"{field.name} IS NULL" for field in fields if field.required),
            "missing",
        )
        .when(_exceeds_max_length(fields), "too_long")
        .when(
            raw_weight.isNotNull() & parsed["package_weight_kg"].isNull(), "bad_weight"
        )
        .when(raw_time.isNotNull() & parsed["scheduled_datetime"].isNull(), "bad_time")
    )
    return lines.withColumns({**parsed, "fault": error_code})


def validate_intake(
    lines: DataFrame, deliveries: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each intake line, with a new ``delivery_id`` for 'loaded' lines.

    The first valid line for each tracking number not already in ``deliveries`` is loaded. New ids
    are assigned in line order, starting after the current maximum.
    """
    error_expr = "coalesce(fault, if(trip_id IS NOT NULL AND known IS NULL, 'unknown_trip', NULL)) AS fault"
    checked_lines = (
        _parse_lines(lines)
        .transform(
            lookup,
            filter_by_batch_keys(trips, lines, "trip_id").selectExpr(
                "trip_id", "true AS known"
            ),
            "trip_id",
        )
        .selectExpr("line_id", "tracking_number", error_expr)
    )
    valid_lines = checked_lines.filter("fault IS NULL").select(
        "tracking_number", "line_id"
    )
    existing_tracking_numbers = filter_by_batch_keys(
        deliveries.select("tracking_number"), lines, "tracking_number"
    )
    accepted_lines = (
        valid_lines.unionByName(existing_tracking_numbers, allowMissingColumns=True)
        .groupBy("tracking_number")
        .agg(
            F.expr("min(line_id) AS line_id"),
            F.expr("bool_or(line_id IS NULL) AS in_use"),
        )
        .filter("NOT in_use")
        .select("line_id")
    )
    new_ids = number_rows(
        accepted_lines,
        ["line_id"],
        "delivery_id",
        get_max_key(deliveries, "delivery_id") + 1,
    )
    return checked_lines.join(new_ids, "line_id", "left").selectExpr(
        "line_id",
        "coalesce(fault, if(delivery_id IS NULL, 'duplicate', 'loaded')) AS outcome",
        "delivery_id",
    )


def get_accepted_deliveries(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the parsed lines that ``validate_intake`` accepted, with their new delivery ids."""
    return (
        _parse_lines(lines)
        .join(outcomes.filter("outcome = 'loaded'"), "line_id")
        .drop("fault", "outcome")
    )
