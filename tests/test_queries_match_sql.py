"""Check that each predefined query returns the same columns, types and rows as its reference SQL."""

import pytest

from tests.compare import assert_matches_sql
from waybill.queries import (
    analytics,
    analytics_sql,
    events,
    events_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    storage,
    storage_sql,
    warehouse,
    warehouse_sql,
)

MODULES = (
    (reports, reports_sql),
    (quality, quality_sql),
    (storage, storage_sql),
    (warehouse, warehouse_sql),
    (analytics, analytics_sql),
    (events, events_sql),
)

SQL_BY_QUERY = {
    getattr(query_module, name.lower()): sql
    for query_module, sql_module in MODULES
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
} | {
    events.verify_delivery_stream: events_sql.VERIFY_RESPONSES,
    events.estimate_eta_stream: events_sql.ETA_RESPONSES,
    events.route_deviation_stream: events_sql.DEVIATION_RESPONSES,
    events.vehicle_tracking_stream: events_sql.VEHICLE_TRACKING,
    events.deviation_alerts_stream: events_sql.ALERTS_HISTORY,
    events.endpoint_health_stream: events_sql.ENDPOINT_HEALTH,
    events.latest_position_stream: events_sql.LATEST_POSITIONS,
    events.city_daily_totals_stream: events_sql.CITY_DAILY_TOTALS,
    events.deviation_episodes_stream: events_sql.DEVIATION_EPISODES,
    events.silent_vehicles_stream: events_sql.SILENT_VEHICLES,
    events.alert_eta_join_stream: events_sql.ALERTS_WITH_ETA,
}

SURROGATE_KEYS = {
    warehouse.dim_vehicle: ["vehicle_key"],
    warehouse.dim_driver: ["driver_key"],
    warehouse.dim_route: ["route_key"],
    warehouse.dim_customer: ["customer_key", "customer_id"],
    warehouse.dim_vehicle_merge: ["vehicle_key"],
    warehouse.dim_driver_history: ["driver_key"],
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, export, query):
    assert_matches_sql(query(spark, export), SQL_BY_QUERY[query], export)


@pytest.mark.parametrize("query", SURROGATE_KEYS)
def test_dimension_matches_sql_and_has_unique_positive_keys(spark, export, query):
    dimension = query(spark, export)
    key_columns = SURROGATE_KEYS[query]
    assert_matches_sql(
        dimension.drop(*key_columns),
        getattr(warehouse_sql, f"{query.__name__.upper()}_WITHOUT_KEYS"),
        export,
    )
    for values in zip(*dimension.select(*key_columns).collect()):
        assert len(set(values)) == len(values) and min(values) > 0


def test_facts_reference_one_surrogate_key_per_driver_version(spark, export):
    facts = warehouse.warehouse_driver_versions(spark, export)
    assert_matches_sql(
        facts.drop("driver_key"),
        warehouse_sql.WAREHOUSE_DRIVER_VERSIONS_WITHOUT_KEYS,
        export,
    )
    versions = (
        facts.select("driver_key", "driver_id", "valid_from")
        .dropna("all")
        .distinct()
        .collect()
    )
    assert (
        len({row[0] for row in versions})
        == len({row[1:] for row in versions})
        == len(versions)
    )


def test_category_refresh_matches_sql_and_preserves_surrogate_keys(spark, export):
    refreshed = warehouse.dimension_category_refresh(spark, export)
    sql = warehouse_sql.DIMENSION_CATEGORY_REFRESH_WITHOUT_KEYS
    assert_matches_sql(
        refreshed.filter("old_key = new_key AND new_key > 0").drop(
            "old_key", "new_key"
        ),
        sql,
        export,
    )
