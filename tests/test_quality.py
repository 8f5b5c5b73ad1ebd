import json
from pathlib import Path

import pytest

from tests.builders import NOON, make_delivery, make_fleet, rows, table, make_trip
from waybill.operators import quality
from waybill.plans import reporting
from waybill.sources.fleet import Export
from waybill.sources.schemas import OPERATIONAL_SPECS, ROUTES


def test_empty_tables_pass_every_check():
    assert rows(quality.build_quality_report(make_fleet())) == sorted(
        (name, 0, True, True) for name in quality.CHECKS
    )
    assert rows(quality.build_dataset_summary(make_fleet())) == [
        (0, 0, 0, 0, 0, 0, 0, None, None, None, True)
    ]


def test_counts_violations_per_check_and_logs_failures(caplog):
    tables = make_fleet(
        vehicles=[{"capacity_kg": 100}],
        trips=[
            *(make_trip(total_weight_kg=kg) for kg in (100, 100.01)),
            make_trip(0, 0, vehicle_id=None),
            make_trip(vehicle_id=9),
        ],
        deliveries=[
            make_delivery(tracking_number=""),
            make_delivery(tracking_number=" "),
            *[make_delivery(trip_id=None)] * 3,
        ],
    )
    assert rows(reporting.check_quality(tables)) == [
        ("arrival_before_departure", 0, True, False),
        ("deliveries_without_trip", 3, False, False),
        ("missing_tracking", 1, False, False),
        ("over_capacity", 1, False, False),
        ("trips_without_vehicle", 2, False, False),
    ]
    assert caplog.text.count("failed") == 4


def test_null_keys_are_orphans_but_not_unknown_keys():
    child_df = table(
        "trips", *(make_trip(vehicle_id=vehicle_id) for vehicle_id in (99, 99, None, 1))
    )
    assert rows(
        quality.count_orphans(child_df, table("vehicles", {}), "vehicle_id")
    ) == [(4, 3, 1, 1)]


def test_constraints_count_code_points_and_treat_empty_strings_as_non_null():
    codes = ("", "", "", "📦" * 20, "x" * 20 + " ", None)
    violations = quality.count_table_violations(
        table("routes", *({"route_code": code} for code in codes)), ROUTES
    )
    assert rows(
        violations.filter("violations > 0"), "column_name", "rule", "violations"
    ) == [
        ("route_code", "max_length", 1),
        ("route_code", "not_null", 1),
        ("route_code", "unique", 2),
    ]


def test_trip_rules_allow_trips_on_hire_and_license_expiry_dates():
    tables = make_fleet(
        vehicles=[{"capacity_kg": 5}],
        drivers=[
            {"hire_date": "2024-08-30", "license_expiry": "2024-08-30"},
            {"hire_date": "2024-08-31"},
        ],
        trips=[make_trip(total_weight_kg=7), make_trip(0, -1, driver_id=2)],
        deliveries=[
            make_delivery(),
            make_delivery(),
            make_delivery(package_weight_kg=None),
        ],
    )
    assert rows(
        quality.find_trip_rule_violations(tables), "trip_id", "rule", "excess_kg"
    ) == [
        (1, "over_capacity", 2),
        (1, "packages_over_load", 1),
        (2, "arrival_before_departure", None),
        (2, "before_hire", None),
    ]


def test_summary_is_saved_as_single_json_document(folder):
    reporting.save_summary(
        make_fleet(
            vehicles=[{}], trips=[make_trip()], deliveries=[make_delivery()] * 2
        ),
        folder,
        NOON,
    )
    [document] = [json.loads(path.read_text()) for path in Path(folder).glob("*.json")]
    assert document["run_at"] == "2024-08-30T12:00:00"
    assert document["table_counts"]["deliveries"] == 2
    assert (document["total_records"], document["validations_passed"]) == (4, True)


def test_statistics_distinguish_empty_strings_from_nulls_and_handle_empty_columns():
    trips = table("trips", {"status": ""}, {"status": ""}, {"status": "📦📦"}, {})
    stats_by_column = {
        row[0]: row[1:] for row in rows(quality.compute_column_statistics(trips))
    }
    assert stats_by_column["status"] == ("string", 4, 1, 2, "0", "2")
    assert stats_by_column["route_id"] == ("bigint", 4, 4, 0, None, None)
    assert set(
        rows(
            quality.compute_column_statistics(table("trips")),
            "row_count",
            "distinct_values",
        )
    ) == {(0, 0)}


def test_export_statistics_match_brute_force(spark, export):
    source = Export(spark, export)
    stats_by_column = {
        row[:2]: row[2:] for row in rows(quality.compute_table_statistics(source))
    }
    for spec in OPERATIONAL_SPECS:
        for field, column in zip(
            spec.fields, zip(*source[spec.name].collect()), strict=True
        ):
            values = [value for value in column if value is not None]
            min_max_inputs = (
                list(map(len, values)) if field.type == "string" else values
            )
            expected_counts = (
                len(column),
                len(column) - len(values),
                pytest.approx(len(set(values)), rel=0.04),
            )
            data_type, *actual_counts, min_value, max_value = stats_by_column.pop(
                (spec.name, field.name)
            )
            assert (data_type, *actual_counts) == (field.type, *expected_counts)
            assert str(min(min_max_inputs)).lower().startswith(min_value) and str(
                max(min_max_inputs)
            ).lower().startswith(max_value)
    assert not stats_by_column
