from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOON,
    time_at,
    make_delivery,
    make_fleet,
    route,
    rows,
    table,
    make_trip,
)
from waybill.operators import quality, validation
from waybill.plans import backup, clustering, operational
from waybill.plans.archive import RawHistory
from waybill.sources.fleet import Store
from waybill.sources.table import Table


@pytest.fixture
def store(spark, folder) -> Store:
    return Store(spark, f"{folder}/store")


def make_intake_row(**overrides: object) -> dict:
    return {
        "tracking_number": "new",
        "customer_name": "a",
        "delivery_address": "",
        **overrides,
    }


def test_load_cascades_rejections_and_is_idempotent(store):
    source = make_fleet(
        vehicles=[
            {"license_plate": "A", "status": "x" * 21},
            {"license_plate": "A"},
            {"license_plate": "a"},
        ],
        trips=[{"vehicle_id": 2}, {"vehicle_id": 3}, {}],
        deliveries=[
            {"trip_id": 1},
            {"trip_id": 2, "tracking_number": ""},
            {"tracking_number": ""},
        ],
    )
    expected = [
        ("deliveries", "duplicate", 1),
        ("deliveries", "loaded", 1),
        ("deliveries", "unknown_parent", 1),
        ("trips", "loaded", 2),
        ("trips", "unknown_parent", 1),
        ("vehicles", "duplicate", 1),
        ("vehicles", "loaded", 1),
        ("vehicles", "too_long", 1),
    ]
    assert rows(operational.load_operational_tables(source, store)) == expected
    assert rows(operational.load_operational_tables(source, store)) == expected
    assert rows(store["trips"], "trip_id", "status") == [(2, None), (3, None)]


def test_intake_validation_assigns_first_matching_outcome():
    weight_cases = {
        "": True,
        " -1.005 ": True,
        "99999999.994": True,
        "99999999.995": False,
        "1,5": False,
        ".5": False,
    }
    weight_cases |= {
        "1e2": False,
        "+1": False,
        "1\n": False,
        "\t1": False,
        "١٢": False,
        "0" * 50 + "1." + "0" * 50: True,
    }
    timestamp_cases = {
        "2024-02-29 23:59:59 ": True,
        "2023-02-29 10:00:00": False,
        "2024-8-30 14:05:00": False,
    }
    timestamp_cases |= {
        "2024-08-30T14:05:00": False,
        "2024-08-30 24:00:00": False,
        "0000-01-01 00:00:00": False,
    }
    cases = [
        ({"package_weight_kg": text}, "loaded" if is_valid else "bad_weight")
        for text, is_valid in weight_cases.items()
    ]
    cases += [
        ({"scheduled_datetime": text}, "loaded" if is_valid else "bad_time")
        for text, is_valid in timestamp_cases.items()
    ]
    cases += [
        ({"delivery_address": None, "customer_name": "x" * 201}, "missing"),
        ({"customer_name": "x" * 201, "package_weight_kg": "?"}, "too_long"),
        ({"tracking_number": "again", "trip_id": 9}, "unknown_trip"),
        ({"tracking_number": "again", "trip_id": 1}, "loaded"),
        ({"tracking_number": "again"}, "duplicate"),
        ({"tracking_number": ""}, "duplicate"),
    ]
    intake_df = table(
        "delivery_intake",
        *(
            make_intake_row(tracking_number=str(n)) | overrides
            for n, (overrides, _) in enumerate(cases)
        ),
    )
    validated_df = validation.validate_intake(
        intake_df, table("deliveries", {"tracking_number": ""}), table("trips", {})
    )
    assert [outcome for _, outcome in rows(validated_df, "line_id", "outcome")] == [
        outcome for _, outcome in cases
    ]


def test_intake_appends_idempotently_with_defaults_and_increasing_ids(store):
    store.append_rows("deliveries", table("deliveries", {"delivery_id": 2**40}))
    intake_df = table(
        "delivery_intake",
        make_intake_row(package_weight_kg="-1.005"),
        make_intake_row(),
    )
    for batch_id in ("monday", "monday", "sent-again"):
        operational.load_delivery_intake(intake_df, table("trips"), store, batch_id)
    stored_rows = rows(
        store["deliveries"],
        "delivery_id",
        "package_weight_kg",
        "delivery_status",
        "recipient_signature",
    )
    assert stored_rows == [
        (2**40, None, None, None),
        (2**40 + 1, Decimal("-1.01"), "pending", False),
    ]
    quarantined_df = store.quarantine("delivery_intake").read_batch("intake-monday")
    assert rows(quarantined_df, "line_id", "reason") == [(2, "duplicate")]


def test_delivery_state_is_upserted_by_exact_key(store):
    existing_rows = [
        {"delivery_id": "001", "status": "x"},
        {"delivery_id": "2", "tracking_number": "t", "status": "x"},
    ]
    store.append_rows("deliveries_status", table("deliveries_status", *existing_rows))
    deliveries_df = table(
        "deliveries",
        make_delivery(late=0.015, tracking_number="s"),
        {"tracking_number": "t"},
    )
    assert rows(operational.upsert_delivery_state(deliveries_df, store)) == [
        ("001", None, "x", None, "kept"),
        ("1", "s", "delivered", "2024-08-30T12:00:00", "inserted"),
        ("2", "t", None, None, "updated"),
    ]
    rerun_df = operational.upsert_delivery_state(deliveries_df, store)
    assert rows(rerun_df, "change") == [("kept",), ("unchanged",), ("unchanged",)]


def test_interrupted_cascade_delete_leaves_no_orphans_and_completes_on_retry(
    store, monkeypatch
):
    source = make_fleet(
        vehicles=[{"status": "inactive"}, {"status": "Inactive"}, {}],
        drivers=[{}],
        routes=[route()],
        trips=[make_trip(), make_trip(vehicle_id=2)],
        deliveries=[make_delivery(), make_delivery(trip_id=2)],
        maintenance=[{"vehicle_id": 1}],
    )
    operational.copy_tables(source, store)
    original_replace = Table.replace

    def fail_on_trips(self, *args):
        if self.path.endswith("trips"):
            raise InterruptedError
        original_replace(self, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_trips)
        operational.cascade_delete(store)
    assert rows(quality.audit_referential_integrity(store), "sum(orphans)") == [(0,)]

    remaining_counts = rows(
        operational.cascade_delete(store), "table_name", "rows_after"
    )
    assert remaining_counts == [
        ("deliveries", 1),
        ("maintenance", 0),
        ("trips", 1),
        ("vehicles", 2),
    ]
    assert rows(operational.cascade_delete(store), "sum(rows_deleted)") == [(0,)]


def test_dump_and_restore_is_lossless(spark, folder, store):
    # Synthetic strings that exercise serialization edge cases.
    texts = ["", " a ", "null", '"q",\\n\t\r\n', "📦 \x00", "é", "x" * 100_000]
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
        time_at(microseconds=10),
    ]
    source = make_fleet(
        deliveries=[
            {"delivery_address": text, "delivery_status": text} for text in texts
        ]
        + [
            {"scheduled_datetime": timestamp, "package_weight_kg": "-99999999.99"}
            for timestamp in timestamps
        ]
        + [{"delivery_id": 2**63 - 1}],
        drivers=[{"hire_date": date(1, 1, 1)}],
    )
    row_counts = backup.dump_and_restore(
        source, backup.Dump(spark, f"{folder}/dump"), store
    )
    assert row_counts["deliveries"] == 12 and row_counts["trips"] == 0
    assert store["deliveries"].exceptAll(source["deliveries"]).isEmpty()


def test_verify_copy_detects_value_moved_to_null_column(store):
    operational.copy_tables(make_fleet(trips=[{"vehicle_id": 5}]), store)
    with pytest.raises(backup.CopyMismatchError, match="trips"):
        backup.verify_copy(make_fleet(trips=[{"driver_id": 5}]), store)


def test_only_complete_snapshots_can_be_restored(spark, folder, store):
    operational.copy_tables(make_fleet(vehicles=[{}, {}]), store)
    snapshots = backup.Snapshots(spark, f"{folder}/snapshots")
    snapshot_id = snapshots.take(store, NOON)
    operational.copy_tables(
        store, Store(spark, f"{snapshots.folder}/20240831000000"), ["vehicles"]
    )
    store.table("vehicles").replace(table("vehicles"))

    assert snapshots.ids() == [snapshot_id] == ["20240830120000"]
    with pytest.raises(FileNotFoundError):
        snapshots.restore("20240831000000", store)
    snapshots.restore(snapshot_id, store)
    assert store["vehicles"].count() == 2


def test_old_partitions_are_archived_with_late_arriving_rows(spark, folder):
    history = RawHistory(spark, folder)
    assert history.read().isEmpty()
    old_row = {"request_id": 1, "logged_at": "2024-06-03 23:59"}
    recent_row = {"logged_at": "2024-06-04 00:00"}
    for batch_id, requests in (
        ("a", [old_row, old_row, recent_row]),
        ("a", [old_row, old_row, recent_row]),
        ("b", [old_row]),
    ):
        history.ingest(table("app_requests", *requests), batch_id)
        history.archive_by_age(date(2024, 9, 1))
    partition_counts = rows(history.read().groupBy("tier", "ingest_date").count())
    assert partition_counts == [
        ("archive", date(2024, 6, 3), 3),
        ("hot", date(2024, 6, 4), 1),
    ]


def test_clustered_partition_is_one_sorted_file_and_rerun_overwrites(store):
    statuses = ["pending", "delivered", "failed", "delivered"]
    deliveries = [
        make_delivery(-n, delivery_status=status) for n, status in enumerate(statuses)
    ] + [make_delivery(9999), {}]
    clustering.write_clustered(make_fleet(trips=[make_trip()]), store)
    tables = clustering.write_clustered(make_fleet(deliveries=deliveries), store)

    assert tables["trips"].read().isEmpty()
    assert rows(tables["deliveries"].read().drop("period")) == rows(
        table("deliveries", *deliveries)
    )
    [file_uri] = tables["deliveries"].read("2024-08-30".__eq__).inputFiles()
    assert pq.ParquetFile(Path(urlparse(file_uri).path)).read()[
        "delivery_id"
    ].to_pylist() == [4, 2, 3, 1]


def test_intake_preserves_clustered_store_layout(store):
    clustering.write_clustered(
        make_fleet(trips=[make_trip()], deliveries=[make_delivery()]), store
    )
    intake_df = table(
        "delivery_intake",
        make_intake_row(trip_id=1, scheduled_datetime="2024-09-02 08:00:00"),
    )
    operational.load_delivery_intake(intake_df, store["trips"], store, "monday")
    assert store["deliveries"].dtypes == table("deliveries").dtypes
    assert rows(store.table("deliveries").read(), "delivery_id", "period") == [
        (1, "2024-08-30"),
        (2, "2024-09-02"),
    ]


def test_clustering_unpartitioned_tables_in_place_raises(store):
    store.append_rows("trips", table("trips", make_trip()))
    with pytest.raises(ValueError, match="new store"):
        clustering.write_clustered(store, store)
