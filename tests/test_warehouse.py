from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    AS_OF,
    time_at,
    make_delivery,
    make_fleet,
    route,
    rows,
    table,
    make_trip,
)
from waybill.functions.clock import utc_now
from waybill.operators import analytics, etl, history, star
from waybill.plans import closeout
from waybill.plans import warehouse_load as load
from waybill.plans import warehouse_upkeep as upkeep
from waybill.queries.warehouse import warehouse_incremental_load
from waybill.session import checkpoint
from waybill.sources.fleet import Export, Store
from waybill.sources.warehouse import Warehouse

MINUTES_PER_DAY = 24 * 60
KEYED_TABLES = (
    "dim_vehicle",
    "dim_driver",
    "dim_route",
    "dim_customer",
    "fact_deliveries",
)


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, folder)


def source(*deliveries: dict) -> dict:
    """Build source tables where trip 1 goes to Cali and trip 2 goes to Pasto with an unknown vehicle."""
    trips = [make_trip(), make_trip(route_id=2, vehicle_id=7)]
    return make_fleet(
        vehicles=[{}],
        drivers=[{}],
        routes=[route(), route("Pasto")],
        trips=trips,
        deliveries=deliveries,
    )


def collect_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {name: rows(warehouse[name]) for name in KEYED_TABLES}


def test_batch_without_facts_loads_only_date_and_time_dimensions(warehouse):
    run = load.run_nightly_load(
        source(make_delivery(package_weight_kg=0)), warehouse, 1, AS_OF
    )
    assert (run.records_extracted, run.records_transformed, run.records_loaded) == (
        1,
        0,
        0,
    )
    assert rows(star.summarize_star_schema(warehouse)) == [
        (0, 0, 4018, 48, 0, 0, 0, 0, 0)
    ]


def test_incremental_load_inserts_only_new_rows_and_preserves_surrogate_keys(warehouse):
    initial_deliveries = [
        make_delivery(customer_name="a"),
        make_delivery(customer_name="a", trip_id=2),
        make_delivery(customer_name="b"),
    ]
    load.run_etl(source(*initial_deliveries), warehouse, 1, AS_OF)
    before = collect_tables(warehouse)

    rescheduled = make_delivery(-90 * MINUTES_PER_DAY, customer_name="b")
    updated_source = source(
        *initial_deliveries[:2],
        rescheduled,
        make_delivery(customer_name="b", trip_id=2),
        make_delivery(customer_name="c"),
    )
    load.run_etl(updated_source, warehouse, 1, AS_OF)
    assert collect_tables(warehouse) == before
    load.run_etl(updated_source, warehouse, 2, AS_OF)

    assert all(
        set(before[name]) <= set(stored_rows)
        for name, stored_rows in collect_tables(warehouse).items()
    )
    facts = star.resolve_natural_keys(warehouse["fact_deliveries"], warehouse)
    assert rows(
        facts, "delivery_id", "etl_batch_id", "customer_city", "vehicle_id"
    ) == [
        (1, 1, "Pasto", 1),
        (2, 1, "Pasto", None),
        (3, 1, "Cali", 1),
        (4, 2, "Cali", None),
        (5, 2, "Cali", 1),
    ]
    assert (
        rows(warehouse["dim_customer"], "customer_key", "customer_name")[-1][1] == "c"
    )
    assert rows(warehouse.load_runs(), "batch_id", "records_loaded") == [
        (1, 0),
        (1, 3),
        (2, 2),
    ]
    assert [warehouse.facts_as_of(batch_id).count() for batch_id in (0, 1, 2, 9)] == [
        0,
        3,
        5,
        5,
    ]


def test_failed_fact_write_is_recorded_and_can_be_retried(warehouse):
    tables = source(make_delivery(), make_delivery(-40 * MINUTES_PER_DAY))
    # Only the fact write reads tracking_number, so the injected error is raised at that step.
    failing_col = F.when(
        F.col("delivery_id") == 2, F.raise_error("disk full")
    ).otherwise(F.col("tracking_number"))
    failing_deliveries = checkpoint(tables["deliveries"]).withColumn(
        "tracking_number", failing_col
    )
    with pytest.raises(Exception, match="disk full"):
        load.run_etl({**tables, "deliveries": failing_deliveries}, warehouse, 1, AS_OF)
    after_failure = collect_tables(warehouse)
    assert after_failure.pop("fact_deliveries") == [] and all(after_failure.values())

    load.run_etl(tables, warehouse, 1, AS_OF)
    after_retry = collect_tables(warehouse)
    assert len(after_retry.pop("fact_deliveries")) == 2 and after_retry == after_failure
    assert rows(
        warehouse.load_runs(), "errors", "records_transformed", "records_loaded"
    ) == [(0, 2, 2), (1, 2, 0)]


def test_date_range_prunes_month_partitions(warehouse):
    load.run_etl(
        source(
            make_delivery(),
            make_delivery(-MINUTES_PER_DAY),
            make_delivery(-40 * MINUTES_PER_DAY),
        ),
        warehouse,
        1,
        AS_OF,
    )
    recent_facts = warehouse.facts_between(date(2024, 8, 30), date(2024, 9, 2))
    assert rows(recent_facts, "delivery_id") == [(1,)]
    assert all("period=202408" in path for path in recent_facts.inputFiles())


def test_daily_totals_include_late_arriving_facts_and_count_each_trip_once(warehouse):
    deliveries = [
        make_delivery(-MINUTES_PER_DAY),
        make_delivery(late=45),
        make_delivery(),
    ]
    for batch_id, batch in ((1, deliveries[:2]), (2, deliveries), (2, deliveries)):
        load.run_etl(source(*batch), warehouse, batch_id, AS_OF)
        upkeep.refresh_daily_totals(warehouse, batch_id)
    unchanged_day, refreshed_day = rows(warehouse["daily_delivery_totals"])
    assert refreshed_day[:7] == (20240830, 2, 100, 10, 1, 1, 22.5)
    assert unchanged_day[:2] == (20240829, 1) and unchanged_day[-1] < refreshed_day[-1]


def test_repair_backfills_only_late_arriving_vehicle_keys(warehouse):
    tables = source(
        make_delivery(), make_delivery(trip_id=2), make_delivery(-40 * MINUTES_PER_DAY)
    )
    load.run_etl(tables, warehouse, 1, AS_OF)
    original_facts = rows(warehouse["fact_deliveries"])
    upkeep.merge_vehicle_changes(
        warehouse, table("vehicle_changes", {"vehicle_id": 7}), AS_OF
    )

    assert upkeep.repair_late_arriving_keys(warehouse, tables["trips"], "vehicle") == [
        "202408"
    ]
    assert upkeep.repair_late_arriving_keys(warehouse, tables["trips"], "vehicle") == []
    rewritten_files = set(warehouse["fact_deliveries"].inputFiles()) - set(
        warehouse.facts_as_of(1).inputFiles()
    )
    assert rows(warehouse.spark.read.parquet(*rewritten_files), "delivery_id") == [(2,)]
    assert rows(warehouse.facts_as_of(1)) == original_facts
    assert rows(warehouse["fact_deliveries"].drop("vehicle_key")) == rows(
        warehouse.facts_as_of(1).drop("vehicle_key")
    )
    assert rows(
        star.resolve_natural_keys(warehouse["fact_deliveries"], warehouse), "vehicle_id"
    ) == [(1,), (1,), (7,)]


def test_category_refresh_updates_dimensions_and_preserves_surrogate_keys(warehouse):
    load.run_etl(
        source(
            make_delivery(-MINUTES_PER_DAY, late=31, customer_name="a"),
            make_delivery(customer_name="a"),
        ),
        warehouse,
        1,
        AS_OF,
    )
    keys = rows(warehouse["dim_customer"], "customer_key")
    upkeep.refresh_categories(warehouse)
    assert rows(warehouse["dim_driver"], "performance_category") == [("Bajo",)]
    profile = rows(
        warehouse["dim_customer"],
        "first_delivery_date",
        "total_deliveries",
        "customer_category",
    )
    assert profile == [(date(2024, 8, 29), 2, "Ocasional")]
    assert rows(warehouse["dim_customer"], "customer_key") == keys


def test_reconciliation_reports_missing_and_orphaned_facts(warehouse):
    load.run_etl(
        source(make_delivery(), make_delivery(delivery_id=9)), warehouse, 1, AS_OF
    )
    current_source = source(
        make_delivery(),
        make_delivery(),
        make_delivery(trip_id=None),
        make_delivery(delivery_status=None, package_weight_kg=None),
    )
    assert rows(upkeep.reconcile(warehouse, current_source)) == [
        ("loaded", 2, 1, 8, 4),
        ("no_trip", 1, 0, 4, 0),
        ("not_delivered", 1, 0, 0, 0),
        ("not_in_source", 0, 1, 0, 4),
    ]
    assert rows(warehouse["deliveries_left_out"], "delivery_id") == [(3,), (4,)]


def test_materialized_and_live_star_schemas_produce_same_reports(
    spark, small_export, warehouse
):
    export = Export(spark, small_export)
    load.run_etl(export, warehouse, 1, AS_OF)
    for view in star.VIEWS.values():
        assert rows(view(warehouse)) == rows(view(star.LiveStarSchema(export, AS_OF)))
    stored_facts = star.resolve_natural_keys(warehouse["fact_deliveries"], warehouse)
    live_facts = etl.build_delivery_facts(export)
    assert rows(analytics.customer_categories(stored_facts)) == rows(
        analytics.customer_categories(live_facts)
    )


def test_backdated_vehicle_change_does_not_overwrite_newer_change(warehouse):
    load.load_dimension(
        warehouse,
        "dim_vehicle",
        make_fleet(vehicles=[{"status": "active"}, {"status": "active"}]),
        AS_OF,
    )
    keys = dict(rows(warehouse["dim_vehicle"], "vehicle_id", "vehicle_key"))
    newer_change = {
        "change_id": 1,
        "vehicle_id": 1,
        "effective_date": "2024-05-01",
        "status": None,
    }
    backdated_change = {
        "change_id": 2,
        "vehicle_id": 1,
        "effective_date": "2024-04-01",
        "status": "inactive",
    }
    for batch in (
        [newer_change, newer_change],
        [backdated_change, {"change_id": 3, "vehicle_id": 5}],
        [newer_change],
    ):
        upkeep.merge_vehicle_changes(
            warehouse, table("vehicle_changes", *batch), date(2024, 9, 9)
        )
    merged = rows(
        warehouse["dim_vehicle"],
        "vehicle_id",
        "status",
        "last_change_id",
        "valid_from",
        "vehicle_key",
    )
    assert merged[:2] == [
        (1, None, 1, AS_OF, keys[1]),
        (2, "active", None, AS_OF, keys[2]),
    ]
    assert merged[2][:4] == (5, None, 3, date(2024, 9, 9)) and merged[2][4] > max(
        keys.values()
    )


def test_late_arriving_driver_change_turns_noop_change_into_scd2_version(warehouse):
    driver = {
        "driver_id": 1,
        "first_name": "Ana",
        "last_name": "Paz",
        "license_number": "1",
    }
    load.load_dimension(
        warehouse,
        "dim_driver",
        make_fleet(drivers=[{**driver, "status": "active"}]),
        AS_OF,
    )
    initial_keys = rows(warehouse.driver_history(), "driver_key")
    noop_change = {
        **driver,
        "change_id": 1,
        "effective_date": "2024-06-01",
        "status": "active",
    }
    late_change = {
        **driver,
        "change_id": 2,
        "effective_date": "2024-03-01",
        "status": None,
    }

    upkeep.merge_driver_changes(warehouse, table("driver_changes", noop_change), AS_OF)
    assert rows(warehouse.driver_history(), "driver_key") == initial_keys
    upkeep.merge_driver_changes(warehouse, table("driver_changes", late_change), AS_OF)
    versions = rows(
        warehouse.driver_history(),
        "valid_from",
        "valid_to",
        "status",
        "is_current",
        "driver_key",
    )
    assert [version[:4] for version in versions] == [
        (date(2020, 1, 1), date(2024, 3, 1), "active", False),
        (date(2024, 3, 1), date(2024, 6, 1), None, False),
        (date(2024, 6, 1), date(9999, 12, 31), "active", True),
    ]
    assert [versions[0][4:]] == initial_keys

    upkeep.merge_driver_changes(
        warehouse, table("driver_changes", late_change, noop_change), AS_OF
    )
    assert (
        rows(
            warehouse.driver_history(),
            "valid_from",
            "valid_to",
            "status",
            "is_current",
            "driver_key",
        )
        == versions
    )


def test_facts_and_history_share_one_driver_dimension(warehouse):
    driver = {
        "driver_id": 1,
        "first_name": "Ana",
        "last_name": "Paz",
        "license_number": "1",
        "status": "active",
    }
    changes = [
        {**driver, "effective_date": "2019-05-01"},
        {**driver, "effective_date": "2024-03-01", "status": "inactive"},
        {"driver_id": 8, "effective_date": "2024-04-01", "status": "inactive"},
        {"driver_id": 8, "effective_date": "2024-05-01", "status": "active"},
    ]
    tables = make_fleet(
        vehicles=[{}],
        drivers=[driver],
        routes=[route()],
        trips=[make_trip(), make_trip(driver_id=8), make_trip(driver_id=9)],
        deliveries=[
            make_delivery(),
            make_delivery(trip_id=2),
            make_delivery(trip_id=3),
            make_delivery(late=31),
        ],
        driver_changes=changes,
    )
    load.run_etl(tables, warehouse, 1, AS_OF, F.col("delivery_id") < 4)
    upkeep.refresh_categories(warehouse)
    upkeep.apply_changes(warehouse, tables, AS_OF)
    load.run_etl(tables, warehouse, 2, AS_OF)

    facts_with_driver = warehouse["fact_deliveries"].join(
        warehouse.driver_history(), "driver_key", "left"
    )
    assert rows(
        facts_with_driver,
        "delivery_id",
        "driver_id",
        "status",
        "valid_from",
        "performance_category",
    ) == [
        (1, 1, "active", date(2019, 5, 1), "Alto"),
        (2, 8, "active", date(2024, 5, 1), "Regular"),
        (3, None, None, None, None),
        (4, 1, "inactive", date(2024, 3, 1), "Alto"),
    ]
    assert star.operations_view(warehouse).count() == 3
    before_rerun = collect_tables(warehouse)
    upkeep.apply_changes(warehouse, tables, date(2025, 1, 1))
    assert collect_tables(warehouse) == before_rerun
    upkeep.refresh_categories(warehouse)
    grades = rows(warehouse.driver_history(), "driver_id", "performance_category")
    assert grades == [(1, "Bajo")] * 2 + [(8, "Alto")] * 2


@pytest.mark.parametrize(("clustered", "restart_as"), [(False, 2), (True, 3)])
def test_closeout_interrupted_before_load_recovers_without_data_loss(
    warehouse, monkeypatch, clustered, restart_as
):
    pending = make_delivery(-90 * MINUTES_PER_DAY, None, delivery_status="pending")
    tables = source(
        make_delivery(-91 * MINUTES_PER_DAY),
        pending,
        pending,
        {**pending, "package_weight_kg": 0},
        pending,
    )
    delivered_times = {
        "2": "2024-06-01 12:45:00+00:00",
        "3": "2024-02-30T00:00:00",
        "4": "2024-06-01T12:45:00 ",
    }
    status_rows = [
        {
            "delivery_id": delivery_id,
            "status": "delivered",
            "delivered_datetime": timestamp,
        }
        for delivery_id, timestamp in delivered_times.items()
    ]
    tables["deliveries_status"] = table(
        "deliveries_status", *status_rows, {"delivery_id": "5", "status": "Delivered"}
    )
    store = Store(warehouse.spark, f"{warehouse.folder}/store")
    (store.clustered_table if clustered else store.table)("deliveries").replace(
        tables["deliveries"]
    )
    load.run_etl(tables, warehouse, 1, AS_OF)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(closeout, "load_trips", raise_interrupted)
        closeout.close_pending_deliveries(store, tables, warehouse, 2, AS_OF)
    for batch_id in (restart_as, restart_as):
        closeout.close_pending_deliveries(store, tables, warehouse, batch_id, AS_OF)

    assert rows(
        store["deliveries"], "delivery_id", "delivery_status", "delivered_datetime"
    )[1:] == [
        (2, "delivered", time_at(-90 * MINUTES_PER_DAY + 45)),
        (3, "delivered", None),
        (4, "delivered", None),
        (5, "pending", None),
    ]
    facts = rows(
        warehouse["fact_deliveries"],
        "delivery_id",
        "etl_batch_id",
        "delay_minutes",
        "cost_per_delivery",
    )
    assert facts == [
        (1, 1, 0, 65000),
        (2, restart_as, 45, 16250),
        (3, restart_as, 0, 16250),
    ]


def test_as_of_join_uses_latest_driver_change_on_or_before_departure_date():
    drivers = table("drivers", {"status": "active", "license_expiry": "2024-08-29"})
    changes = table(
        "driver_changes",
        {
            "driver_id": 1,
            "effective_date": "2024-08-30",
            "status": "inactive",
            "license_expiry": "2030-01-01",
        },
        {"driver_id": 1, "effective_date": "2024-08-30"},
        {"driver_id": 2, "effective_date": "2024-08-31", "status": "active"},
    )
    trips = table(
        "trips",
        make_trip(-MINUTES_PER_DAY),
        make_trip(),
        make_trip(driver_id=2),
        make_trip(driver_id=None),
    )
    assert rows(history.join_driver_as_of_departure(trips, drivers, changes)) == [
        (1, 1, None, "active", date(2024, 8, 29), True),
        (2, 1, 2, None, None, None),
        (3, 2, None, None, None, None),
        (4, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "as_of", [date(2024, 8, 1), date(2024, 8, 31), date(2025, 1, 1)]
)
def test_nightly_window_ends_at_latest_scheduled_time_regardless_of_run_date(as_of):
    tables = source(
        make_delivery(-MINUTES_PER_DAY - 1),
        make_delivery(-MINUTES_PER_DAY),
        make_delivery(delivery_status="pending"),
    )
    window = load.scheduled_within(
        load.get_latest_scheduled_time(tables, as_of), hours=24
    )
    assert rows(load.Batch.of(tables, window).staged().deliveries, "delivery_id") == [
        (2,)
    ]


def test_unused_folders_excludes_versions_within_retention(warehouse):
    load.run_etl(source(make_delivery()), warehouse, 1, AS_OF)
    time_before_merge = utc_now()
    upkeep.merge_vehicle_changes(
        warehouse, table("vehicle_changes", {"license_plate": "NEW"}), AS_OF
    )

    assert warehouse.unused_folders(time_before_merge) == []
    [unused_folder] = warehouse.unused_folders(utc_now())
    assert "dim_vehicle" in unused_folder and not any(
        unused_folder in path for path in warehouse["dim_vehicle"].inputFiles()
    )


def test_retry_looks_up_only_customers_added_since_failure(warehouse, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    initial_deliveries = [
        make_delivery(customer_name="a"),
        make_delivery(customer_name="b", trip_id=2),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "append_facts", raise_interrupted)
        load.run_etl(source(*initial_deliveries), warehouse, 1, AS_OF)

    monkeypatch.setattr(
        load, "load_customers", load_customers_spy := Mock(wraps=load.load_customers)
    )
    invalid_deliveries = [
        make_delivery(customer_name="d", trip_id=9),
        make_delivery(customer_name="e", package_weight_kg=0),
    ]
    run = load.run_etl(
        source(
            *initial_deliveries, make_delivery(customer_name="c"), *invalid_deliveries
        ),
        warehouse,
        1,
        AS_OF,
    )
    assert rows(
        load_customers_spy.call_args.args[1], "customer_name", "destination_city"
    ) == [("c", "Cali")]
    assert (run.records_extracted, run.records_transformed, run.records_loaded) == (
        4,
        3,
        3,
    )
    facts = star.resolve_natural_keys(warehouse["fact_deliveries"], warehouse)
    assert rows(facts, "customer_name", "customer_city") == [
        ("a", "Cali"),
        ("b", "Pasto"),
        ("c", "Cali"),
    ]


def scanned_dimensions(df) -> set[str]:
    return {
        part
        for path in df.inputFiles()
        for part in path.split("/")
        if part.startswith("dim_")
    }


def test_category_refresh_joins_only_required_dimensions(warehouse, monkeypatch):
    load.run_etl(source(make_delivery()), warehouse, 1, AS_OF)
    monkeypatch.setattr(
        analytics, "driver_grades", grades_spy := Mock(wraps=analytics.driver_grades)
    )
    monkeypatch.setattr(
        analytics,
        "customer_categories",
        categories_spy := Mock(wraps=analytics.customer_categories),
    )
    upkeep.refresh_categories(warehouse)
    assert scanned_dimensions(grades_spy.call_args.args[0]) == {"dim_driver"}
    assert scanned_dimensions(categories_spy.call_args.args[0]) == {
        "dim_route",
        "dim_customer",
    }


def test_closeout_writes_all_files_with_zstd_compression(warehouse, tmp_path):
    tables = source(make_delivery(delivery_status="pending"))
    tables["deliveries_status"] = table(
        "deliveries_status", {"delivery_id": "1", "status": "delivered"}
    )
    store = Store(warehouse.spark, f"{warehouse.folder}/store")
    store.table("deliveries").replace(tables["deliveries"])
    closeout.close_pending_deliveries(store, tables, warehouse, 1, AS_OF)
    assert rows(warehouse["fact_deliveries"], "delivery_id") == [(1,)]
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_incremental_load_query_joins_only_customer_dimension(spark, monkeypatch):
    tables = source(make_delivery(-2 * MINUTES_PER_DAY), make_delivery(trip_id=2))
    monkeypatch.setattr("waybill.queries.warehouse.Export", lambda *_: tables)
    facts = warehouse_incremental_load(spark, "")
    assert rows(facts, "delivery_id", "etl_batch_id", "customer_city") == [
        (1, 1, "Cali"),
        (2, 2, "Pasto"),
    ]
    assert scanned_dimensions(facts) == {"dim_customer"}
