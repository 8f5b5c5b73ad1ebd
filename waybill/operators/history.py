"""Slowly changing dimensions (SCD) that handle late, duplicate and out-of-order changes.

Changes are deduplicated to one per driver and day before any window function runs, so window
partition size is bounded by the number of calendar days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.operators import dimensions
from waybill.operators.ordered import assign_surrogate_keys, get_max_key
from waybill.operators.relational import get_latest_by_key, lookup, union_all

TRACKED_COLUMNS = ("full_name", "license_number", "license_expiry", "phone", "status")
_VERSION_KEY = ["driver_id", "valid_from"]


def _reuse_or_assign_keys(
    df: DataFrame, existing: DataFrame, natural_key: list[str], surrogate_key: str
) -> DataFrame:
    """Reuse the surrogate key in ``existing`` for each natural key, or assign a new one above the current maximum."""
    with_new_keys = assign_surrogate_keys(
        df.drop(surrogate_key),
        natural_key,
        "_new_key",
        get_max_key(existing, surrogate_key),
    )
    return (
        with_new_keys.join(
            existing.select(*natural_key, surrogate_key), natural_key, "left"
        )
        .withColumn(surrogate_key, F.coalesce(surrogate_key, "_new_key"))
        .drop("_new_key")
    )


def merge_vehicle_changes(
    existing: DataFrame, changes: DataFrame, as_of: date
) -> DataFrame:
    """Upsert each vehicle's latest change into the vehicle dimension (SCD Type 1).

    Each row records its last applied change, so a backdated or duplicate change never overwrites it.
    """
    order_cols = ["last_change_date", "last_change_id"]
    incoming = dimensions.dim_vehicle(changes, as_of).withColumns(
        {
            "last_change_date": F.col("effective_date"),
            "last_change_id": F.col("change_id"),
        }
    )
    latest = get_latest_by_key(
        union_all([existing, incoming]).select(*existing.columns),
        ["vehicle_id"],
        order_cols,
    )
    # Change records do not include these columns, so existing vehicles keep their current values.
    preserved_cols = ["valid_from", "age_months", "last_maintenance_date"]
    merged = latest.drop(*preserved_cols).join(
        existing.select("vehicle_id", *preserved_cols), "vehicle_id", "left"
    )
    merged = merged.withColumn("valid_from", F.coalesce("valid_from", F.lit(as_of)))
    return _reuse_or_assign_keys(merged, existing, ["vehicle_id"], "vehicle_key")


def _set_driver_validity_ranges(versions: DataFrame) -> DataFrame:
    """Set each version's validity range. Versions with no change in the tracked columns get a null ``valid_to``."""
    driver_window = Window.partitionBy("driver_id").orderBy("valid_from")
    lookahead_window = (
        Window.partitionBy("driver_id")
        .orderBy(F.desc("valid_from"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tracked_values = F.struct(*TRACKED_COLUMNS)
    visible_from = F.when(F.col("_shown"), F.col("valid_from"))
    return (
        versions.withColumn(
            "_shown",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(driver_window)),
        )
        .withColumns(
            {
                "_since": F.max(visible_from).over(driver_window),
                "_next": F.min(visible_from).over(lookahead_window),
            }
        )
        .withColumns(
            {
                "valid_to": F.expr(
                    f"if(_shown, coalesce(_next, DATE '{clock.END_OF_TIME}'), NULL)"
                ),
                "is_current": F.expr("_shown AND _next IS NULL"),
            }
        )
    )


def merge_driver_changes(
    existing: DataFrame, changes: DataFrame, as_of: date
) -> DataFrame:
    """Merge changes into the driver dimension as effective-dated versions (SCD Type 2).

    An initially loaded row is valid from the start of the calendar. A version identical to its
    predecessor is retained but hidden (null ``valid_to``), because a late-arriving change between the
    two would make it visible and facts may reference it. A change that only backdates an existing
    version inherits its surrogate key, and therefore its facts. All versions of a driver share the
    same performance category.
    """
    existing = existing.withColumn(
        "valid_from",
        F.nvl2("last_change_id", "valid_from", F.lit(dimensions.CALENDAR_START)),
    )
    incoming = dimensions.dim_driver(changes, as_of).withColumns(
        {"valid_from": F.col("effective_date"), "last_change_id": F.col("change_id")}
    )
    combined = union_all([existing, incoming]).select(*existing.columns)
    existing_keys = existing.selectExpr(
        *_VERSION_KEY,
        "driver_key",
        "if(valid_to IS NULL, NULL, driver_key) AS _shown_key",
    )
    categories = existing.groupBy("driver_id").agg(
        F.max("performance_category").alias("_grade")
    )
    latest = get_latest_by_key(
        combined, _VERSION_KEY, ["last_change_id", "driver_key"]
    ).drop("driver_key")
    island_window = Window.partitionBy("driver_id", "_since").orderBy("valid_from")
    island_window = island_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    inherited_key = F.when(
        F.first("driver_key").over(island_window).isNull(),
        F.first("_shown_key", ignorenulls=True).over(island_window),
    )
    versions = _set_driver_validity_ranges(
        latest.join(existing_keys, _VERSION_KEY, "left")
    ).withColumn("_passed", inherited_key)
    reused_key = F.expr(
        "if(_shown, coalesce(driver_key, _passed), nullif(driver_key, _passed))"
    )
    return (
        assign_surrogate_keys(
            versions, _VERSION_KEY, "_new_key", get_max_key(existing, "driver_key")
        )
        .join(categories, "driver_id", "left")
        .withColumn("driver_key", F.coalesce(reused_key, "_new_key"))
        .withColumn(
            "performance_category", F.coalesce("_grade", "performance_category")
        )
        .select(*existing.columns)
    )


def join_driver_as_of_departure(
    trips: DataFrame, drivers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each trip to its driver's status and licence as of the departure date.

    Trip dates and change dates are combined into one timeline per driver, and the latest change is
    forward-filled. Falls back to ``drivers`` if there is no change on or before that date.
    """
    trip_dates = trips.selectExpr(
        "trip_id", "driver_id", "to_date(departure_datetime) AS day"
    )
    record_sql = "struct(change_id, status AS driver_status, license_expiry) AS record"
    timeline = union_all(
        [
            trip_dates.filter("driver_id IS NOT NULL").select("driver_id", "day"),
            changes.selectExpr("driver_id", "effective_date AS day", record_sql),
            drivers.selectExpr("*", "bigint(NULL) AS change_id").selectExpr(
                "driver_id", record_sql
            ),
        ]
    )
    driver_window = Window.partitionBy("driver_id").orderBy(F.asc_nulls_first("day"))
    effective_records = (
        timeline.groupBy("driver_id", "day")
        .agg(F.max("record").alias("record"))
        .withColumn("record", F.last("record", ignorenulls=True).over(driver_window))
    )
    return lookup(trip_dates, effective_records, ["driver_id", "day"]).selectExpr(
        "trip_id",
        "driver_id",
        "record.*",
        "record.license_expiry >= day AS license_valid",
    )
