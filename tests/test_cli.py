import pytest

from tests.builders import rows
from waybill.cli import main
from waybill.plans import prediction
from waybill.plans.archive import RawHistory
from waybill.sources.fleet import Export, Store
from waybill.sources.table import Table
from waybill.sources.warehouse import Warehouse
from waybill.streaming import totals


def test_dirty_export_is_cleaned_and_loaded_into_warehouse(spark, small_export, folder):
    store = Store(spark, f"{folder}/store")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    assert main(["check", small_export]) == 1
    assert main(["load", small_export, store.folder]) == 0
    initial_count = store["deliveries"].count()
    assert main(["intake", small_export, store.folder, "--batch", "first"]) == 0
    assert store["deliveries"].count() > initial_count
    assert (
        main(
            [
                "load-warehouse",
                store.folder,
                warehouse.folder,
                "--batch-id",
                "1",
                "--as-of",
                "2024-09-01",
            ]
        )
        == 0
    )
    assert main(["merge-changes", small_export, warehouse.folder]) == 0
    [total_deliveries] = (
        warehouse["daily_delivery_totals"].selectExpr("sum(total_deliveries)").first()
    )
    assert total_deliveries == warehouse["fact_deliveries"].count() > 0
    assert not warehouse.driver_history().isEmpty()
    statement = "SELECT count(*) AS sales FROM v_sales_deliveries"
    assert (
        main(
            [
                "sql",
                statement,
                "--warehouse",
                warehouse.folder,
                "--output",
                f"{folder}/sales",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{folder}/sales")) == [(total_deliveries,)]


def test_serve_populates_requested_monitors(spark, small_export, folder):
    assert (
        main(
            [
                "serve",
                f"{small_export}/app_requests.parquet",
                small_export,
                folder,
                "--monitor",
                "positions",
            ]
        )
        == 0
    )
    assert not totals.latest_positions(spark, folder, {}).read().isEmpty()
    statement = "SELECT license_plate FROM latest_positions p JOIN vehicles v ON p.vehicle_id = string(v.vehicle_id)"
    assert (
        main(
            [
                "sql",
                statement,
                "--source",
                small_export,
                "--service",
                folder,
                "--output",
                f"{folder}/seen",
            ]
        )
        == 0
    )
    assert not spark.read.parquet(f"{folder}/seen").isEmpty()


def test_clustered_store_is_restored_from_snapshot_after_updates(
    spark, small_export, folder, capsys
):
    store = Store(spark, f"{folder}/store")
    assert main(["cluster", small_export, store.folder]) == 0
    assert main(["snapshot", store.folder, f"{folder}/snapshots"]) == 0
    snapshot_id = capsys.readouterr().out.strip()
    for command in ("sync-status", "sweep", "retire"):
        assert main([command, store.folder]) == 0
    assert "|        200|" in capsys.readouterr().out
    assert (
        main(["close-out", store.folder, f"{folder}/warehouse", "--batch-id", "1"]) == 0
    )
    assert "closed 0 deliveries" in capsys.readouterr().out
    assert (
        main(["restore", f"{folder}/snapshots", snapshot_id, f"{folder}/restored"]) == 0
    )
    assert rows(Store(spark, f"{folder}/restored")["deliveries"]) == rows(
        Export(spark, small_export)["deliveries"]
    )


def test_trained_models_score_in_progress_trips_and_pending_deliveries(
    spark, export, folder
):
    assert (
        main(["train", export, f"{folder}/models", "--held-out-from", "2024-07-01"])
        == 0
    )
    assert main(["predict", export, f"{folder}/models", folder]) == 0
    source = Export(spark, export)
    trip_forecasts = (
        Table(spark, f"{folder}/trip_outlook", prediction.TRIP_FORECAST_SCHEMA)
        .read()
        .join(source["trips"], "trip_id")
    )
    delivery_forecasts = Table(
        spark, f"{folder}/delivery_outlook", prediction.DELIVERY_FORECAST_SCHEMA
    ).read()
    delivery_forecasts = delivery_forecasts.join(source["deliveries"], "delivery_id")
    is_valid_forecast = "status = 'in_progress' AND expected_arrival > departure_datetime AND predicted_liters > 0"
    assert rows(trip_forecasts, f"every({is_valid_forecast})") == [(True,)]
    assert rows(
        delivery_forecasts,
        "every(delivery_status = 'pending' AND late_probability BETWEEN 0 AND 1)",
    ) == [(True,)]


def test_synthetic_dataset_is_migrated_reported_loaded_and_reconciled(
    spark, folder, capsys
):
    synthetic, store, warehouse = (
        f"{folder}/{name}" for name in ("invented", "store", "warehouse")
    )
    assert main(["synth", synthetic, "--trips", "30", "--as-of", "2024-09-01"]) == 0
    assert main(["migrate", synthetic, f"{folder}/dump", store]) == 0
    assert main(["check", store]) == 0
    assert main(["report", store, f"{folder}/reports"]) == 0
    assert (
        main(["load-warehouse", store, warehouse, "--batch-id", "1", "--backfill"]) == 0
    )
    assert main(["refresh-profiles", store, warehouse]) == 0
    capsys.readouterr()
    assert main(["reconcile", store, warehouse]) == 0
    delivered_count = (
        Store(spark, synthetic)["deliveries"]
        .filter("delivery_status = 'delivered'")
        .count()
    )
    assert (
        f"|loaded|{delivered_count}|{delivered_count}|"
        in capsys.readouterr().out.replace(" ", "")
    )
    assert main(["expired", warehouse]) == 0 and not capsys.readouterr().out
    assert (
        main(["expired", warehouse, "--keep-days", "0"]) == 0
        and "dim_driver" in capsys.readouterr().out
    )


def test_feeds_are_archived_aggregated_and_used_to_learn_waypoints(
    spark, small_export, folder
):
    source = Export(spark, small_export)
    assert (
        main(
            [
                "archive",
                small_export,
                f"{folder}/raw",
                "--batch",
                "first",
                "--as-of",
                "2024-09-01",
            ]
        )
        == 0
    )
    assert (
        RawHistory(spark, f"{folder}/raw").read().count()
        == source["app_requests"].count()
    )
    assert (
        main(["follow-deliveries", source.path("deliveries"), small_export, folder])
        == 0
    )
    assert not totals.city_daily_totals(spark, folder, {}).read().isEmpty()
    assert main(["learn-waypoints", small_export, f"{folder}/store"]) == 0
    assert (
        Store(spark, f"{folder}/store")["routes_waypoints"].count()
        >= source["routes_waypoints"].count()
    )


def test_forecast_starts_on_as_of_date(spark, export, folder):
    assert (
        main(
            [
                "forecast",
                export,
                "--as-of",
                "2024-09-01",
                "--output",
                f"{folder}/forecast",
            ]
        )
        == 0
    )
    date_range = rows(
        spark.read.parquet(f"{folder}/forecast"),
        "string(min(full_date))",
        "string(max(full_date))",
    )
    assert date_range == [("2024-09-01", "2024-09-28")]


def test_every_query_is_listed_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "trips_by_status" in descriptions and "None" not in descriptions.values()


def test_query_result_is_written_to_parquet(spark, small_export, folder):
    assert (
        main(["query", "trips_by_status", small_export, "--output", f"{folder}/result"])
        == 0
    )
    assert spark.read.parquet(f"{folder}/result").columns == ["trip_count", "status"]


def test_unknown_query_is_rejected(small_export):
    with pytest.raises(SystemExit):
        main(["query", "new_store", small_export])
