from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import AS_OF, time_at, make_delivery, route, rows, table, make_trip
from waybill.operators import quality, synth
from waybill.plans.synthesis import DatasetSizes, generate_fleet_dataset
from waybill.sources.fleet import Store


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("synthetic")))
    summary = generate_fleet_dataset(
        store, DatasetSizes(vehicles=12000, drivers=12000, trips=40000), AS_OF
    ).first()
    assert summary.validations_passed and (summary.route_rows, summary.trip_rows) == (
        48,
        40000,
    )
    return store


def value_proportions(df, expression: str) -> dict:
    counts = dict(df.groupBy(F.expr(expression)).count().collect())
    return {value: count / sum(counts.values()) for value, count in counts.items()}


def all_rows_satisfy(df, *conditions: str) -> bool:
    return all(
        df.selectExpr(
            *(f"bool_and(coalesce({condition}, false))" for condition in conditions)
        ).first()
    )


def test_dataset_satisfies_constraints_and_referential_integrity(store):
    assert all_rows_satisfy(
        quality.count_constraint_violations(store), "violations = 0"
    )
    assert all_rows_satisfy(quality.audit_referential_integrity(store), "orphans = 0")
    assert rows(
        store["deliveries"], "min(delivery_id)", "max(delivery_id) - count(*)"
    ) == [(1, 0)]


def test_vehicles_and_drivers_match_expected_distributions_and_formats(store):
    vehicles = store["vehicles"]
    drivers = store["drivers"]
    expected_types = {
        (name, capacity, fuel): proportion
        for name, (capacity, fuel, proportion) in synth.VEHICLE_TYPES.items()
    }
    assert value_proportions(
        vehicles, "struct(vehicle_type, capacity_kg, fuel_type)"
    ) == pytest.approx(expected_types, abs=0.02)
    assert value_proportions(vehicles, "status") == pytest.approx(
        {"active": 0.9, "maintenance": 0.1}, abs=0.02
    )
    assert value_proportions(drivers, "status") == pytest.approx(
        {"active": 0.95, "inactive": 0.05}, abs=0.02
    )
    assert all_rows_satisfy(vehicles, "license_plate RLIKE '^[A-Z]{3}[1-9][0-9]{2}$'")
    assert all_rows_satisfy(
        drivers, "license_number RLIKE '^[0-9]{10}$'", "phone RLIKE '^3[0-9]{9}$'"
    )
    assert rows(drivers.filter("driver_id IN (7, 12000)"), "employee_code") == [
        ("EMP0007",),
        ("EMP12000",),
    ]


def test_routes_match_road_distances_in_both_directions(store):
    routes = store["routes"].collect()
    route_counts = Counter((row.origin_city, row.destination_city) for row in routes)
    assert len(route_counts) == 20 and all(
        count == 2 + ("Bogotá" in pair) for pair, count in route_counts.items()
    )
    for row in routes:
        [road_km] = [
            km
            for pair, km in synth.ROAD_KM.items()
            if set(pair) == {row.origin_city, row.destination_city}
        ]
        assert (
            abs(row.distance_km - road_km) <= 50
            and row.toll_cost == row.distance_km // 100 * 15000
        )
        assert 59.5 < row.distance_km / row.estimated_duration_hours < 80.5


def test_trips_use_active_vehicles_and_drivers_and_match_expected_distributions(store):
    trips = store["trips"]
    expected_hourly = {
        hour: weight / 116 for hour, weight in enumerate(synth.HOUR_WEIGHTS)
    }
    assert value_proportions(trips, "hour(departure_datetime)") == pytest.approx(
        expected_hourly, abs=0.005
    )
    daily_proportions = value_proportions(trips, "to_date(departure_datetime)")
    assert daily_proportions == pytest.approx(
        {AS_OF - timedelta(days=n): 1 / 730 for n in range(1, 731)}, rel=0.03
    )
    joined = (
        trips.join(
            store["vehicles"].withColumnRenamed("status", "vehicle_status"),
            "vehicle_id",
        )
        .join(
            store["drivers"].withColumnRenamed("status", "driver_status"), "driver_id"
        )
        .join(store["routes"], "route_id")
    )
    assert all_rows_satisfy(
        joined, "vehicle_status = 'active'", "driver_status = 'active'"
    )
    assert all_rows_satisfy(
        trips,
        f"if(status = 'completed', arrival_datetime < '{AS_OF}', arrival_datetime IS NULL)",
    )
    ratio_bounds = {
        "bigint(arrival_datetime - departure_datetime) / 3600 / estimated_duration_hours": (
            0.8,
            1.3,
        ),
        "double(fuel_consumed_liters / distance_km)": (0.08, 0.15),
        "double(total_weight_kg / capacity_kg)": (0.4, 0.9),
    }
    for ratio, (low, high) in ratio_bounds.items():
        [actual] = rows(joined, f"min({ratio})", f"avg({ratio})", f"max({ratio})")
        assert actual == pytest.approx((low, (low + high) / 2, high), rel=0.01)


def test_deliveries_match_expected_stop_delay_and_signature_distributions(store):
    deliveries = store["deliveries"]
    assert value_proportions(
        deliveries.groupBy("trip_id").count(), "count + 0"
    ) == pytest.approx(synth.STOP_COUNT_PROBABILITIES, abs=0.01)
    delivered = deliveries.filter("delivery_status = 'delivered'")
    delay_proportions = value_proportions(
        delivered, "bigint(delivered_datetime - scheduled_datetime) / 60"
    )
    assert set(delay_proportions) == {*range(-30, 31), *range(60, 181)}
    assert sum(
        proportion for minutes, proportion in delay_proportions.items() if minutes >= 60
    ) == pytest.approx(0.1, abs=0.01)
    assert value_proportions(delivered, "recipient_signature")[True] == pytest.approx(
        0.95, abs=0.01
    )


def test_package_weights_are_normalized_exponential_shares_of_trip_weight(store):
    allocated = synth.allocate_weight(store["deliveries"], store["trips"])
    assert all_rows_satisfy(
        allocated.join(store["deliveries"], "delivery_id"),
        "allocated_kg = package_weight_kg",
    )
    trip_totals = allocated.groupBy("trip_id").agg(
        F.expr("count(*) AS n"), F.expr("sum(share) AS whole")
    )
    assert all_rows_satisfy(trip_totals, "abs(whole - 1) < 1e-9")
    quartile_proportions = value_proportions(
        allocated.join(trip_totals, "trip_id"), "floor(4 * pow(1 - share, n - 1))"
    )
    assert quartile_proportions == pytest.approx(
        dict.fromkeys(range(4), 0.25), abs=0.01
    )


def test_weight_allocation_clamps_to_minimum_and_skips_zero_weight_trips():
    trips = table(
        "trips",
        make_trip(total_weight_kg=0.1),
        make_trip(total_weight_kg=0),
        make_trip(total_weight_kg=10),
    )
    deliveries = table(
        "deliveries", *(make_delivery(trip_id=trip_id) for trip_id in (1, 2, 3, None))
    )
    assert rows(synth.allocate_weight(deliveries, trips)) == [
        (1, 1, 1, 0.5),
        (3, 3, 1, 9.5),
    ]


def test_maintenance_cost_and_interval_match_service_type(store):
    maintenance = store["maintenance"]
    assert value_proportions(maintenance, "maintenance_type") == pytest.approx(
        dict.fromkeys(synth.SERVICES, 1 / 6), abs=0.02
    )
    days_to_next = "datediff(next_maintenance_date, maintenance_date)"
    for service_type, cost, days in rows(
        maintenance, "maintenance_type", "cost", days_to_next
    ):
        assert (
            0.8 <= float(cost) / synth.SERVICES[service_type][0] <= 1.2
            and days == synth.SERVICES[service_type][1]
        )


def test_stops_are_evenly_spaced_including_in_progress_and_negative_duration_trips():
    trips = table(
        "trips",
        make_trip(0, 120),
        make_trip(0, None),
        make_trip(0, -60),
        make_trip(route_id=None),
    )
    deliveries = (
        synth.generate_deliveries(trips, table("routes", route()), AS_OF)
        .orderBy("delivery_id")
        .collect()
    )
    assert {row.trip_id for row in deliveries} == {1, 2, 3}
    for trip_id, minutes in ((1, 120), (2, None), (3, -60)):
        stops = [row for row in deliveries if row.trip_id == trip_id]
        step = minutes / len(stops) if minutes else 30
        assert [row.scheduled_datetime for row in stops] == [
            time_at((n + 0.5) * step) for n in range(len(stops))
        ]
        assert all(row.delivery_address.endswith(", Cali") for row in stops)
    assert {row[-3:] for row in deliveries if row.trip_id == 2} == {
        (None, "pending", False)
    }


def test_maintenance_is_distributed_across_vehicle_usage_period():
    busy_vehicle_trips = [make_trip(0, 10.5 * 24 * 60), *[make_trip(0, None)] * 40]
    trips = table(
        "trips",
        *busy_vehicle_trips,
        make_trip(0, -1, vehicle_id=2),
        make_trip(0, None, vehicle_id=3),
    )
    vehicles = table("vehicles", {}, {}, {})
    expected = [
        (1, 1, date(2024, 9, 2)),
        (2, 1, date(2024, 9, 5)),
        (3, 2, date(2024, 8, 29)),
    ]
    assert [
        row[:3] for row in rows(synth.generate_maintenance(vehicles, trips))
    ] == expected


def test_maintenance_for_skewed_vehicle_key_spans_multiple_partitions():
    vehicles = table("vehicles", {})
    trips = table("trips", *[make_trip(0, 50_000)] * 1000)
    chunked = synth.generate_maintenance(vehicles, trips, run_length=3)
    assert rows(chunked) == rows(synth.generate_maintenance(vehicles, trips))
    assert chunked.select(F.spark_partition_id()).distinct().count() > 1


def test_generated_trips_depend_on_seed_but_not_partitioning(store):
    parent_dfs = [store[name] for name in ("vehicles", "drivers", "routes")]
    baseline = rows(synth.generate_trips(*parent_dfs, 200, AS_OF, seed=1))
    assert baseline == rows(
        synth.generate_trips(
            *(df.repartition(5) for df in parent_dfs), 200, AS_OF, seed=1
        )
    )
    assert baseline != rows(synth.generate_trips(*parent_dfs, 200, AS_OF, seed=2))


def test_generates_no_trips_without_active_drivers(store):
    assert synth.generate_trips(
        store["vehicles"], table("drivers", {}), store["routes"], 10, AS_OF
    ).isEmpty()
