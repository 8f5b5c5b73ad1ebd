from datetime import date, timedelta
from decimal import Decimal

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
from waybill.operators import reports, vehicles
from waybill.plans import reporting
from waybill.sources.table import Table


def test_license_expiry_cutoffs_are_exclusive_and_skip_nulls():
    expiries = [AS_OF + timedelta(days=days) for days in (-1, 0, 29, 30)]
    drivers = table("drivers", *({"license_expiry": day} for day in [*expiries, None]))
    assert rows(reports.find_expiring_licenses(drivers, AS_OF), "license_expiry") == [
        (day,) for day in expiries[:3]
    ]
    assert rows(reports.find_expired_licenses(drivers, AS_OF), "driver_id") == [(1,)]


def test_city_lookback_window_preserves_time_of_day_and_clamps_to_month_end():
    trips = table("trips", make_trip(departure_datetime="2024-04-30 10:00"))
    timestamps = (
        "2024-02-29 09:59:59.999999",
        "2024-02-29 10:00",
        "2025-01-01 00:00",
        None,
    )
    deliveries = table(
        "deliveries",
        *(make_delivery(delivered_datetime=timestamp) for timestamp in timestamps),
    )
    assert rows(
        reports.summarize_deliveries_by_city(
            deliveries, trips, table("routes", route())
        )
    ) == [(2, 8, "Cali")]


def test_workload_groups_by_first_and_last_name_not_full_name():
    records = [
        ("Ana", "Paz Rey", "active"),
        ("Ana", "Paz Rey", "active"),
        ("Ana Paz", "Rey", "active"),
        ("B", "C", None),
    ]
    drivers = table(
        "drivers",
        *(
            {"first_name": first, "last_name": last, "status": status}
            for first, last, status in records
        ),
    )
    trips = table(
        "trips",
        *(make_trip(driver_id=driver_id) for driver_id in (1, 1, 2, 2, 2, 3, 4, None)),
    )
    result = reports.compute_active_driver_workload(drivers, trips).collect()
    assert list(map(tuple, result)) == [(5, "Ana Paz Rey"), (1, "Ana Paz Rey")]


def test_monthly_average_uses_integer_division_and_excludes_idle_drivers():
    deliveries = table("deliveries", *[make_delivery()] * 11)
    result = reports.compute_driver_monthly_deliveries(
        table("drivers", {}, {}), table("trips", make_trip()), deliveries
    )
    assert rows(result, "total_deliveries", "monthly_avg") == [(11, 1)]


def test_fuel_rankings_count_distance_per_trip_and_sort_null_ratios_first():
    routes = table("routes", route(origin_city="A"), route(origin_city="B"))
    readings = ((1, 10), (1, 15), (2, 0))
    trips = table(
        "trips",
        *(
            make_trip(route_id=route_id, fuel_consumed_liters=liters)
            for route_id, liters in readings
        ),
    )
    assert rows(reports.rank_routes_by_fuel_efficiency(routes, trips)) == [
        ("km_per_100_liters", 1, "B a Cali", 100, 0, None),
        ("km_per_100_liters", 2, "A a Cali", 200, 25, 800),
        ("liters_per_100_km", 1, "A a Cali", 200, 25, 12.5),
        ("liters_per_100_km", 2, "B a Cali", 100, 0, 0),
    ]


def test_cost_per_km_avoids_join_fanout_and_rounds_half_up():
    maintenance = table(
        "maintenance",
        {"vehicle_id": 1, "cost": 300},
        {"vehicle_id": 1, "cost": 101},
        {"vehicle_id": 2},
    )
    vehicles_df = table(
        "vehicles", {"vehicle_type": "Van"}, {"vehicle_type": "Never driven"}
    )
    result = reports.compute_maintenance_cost_per_km(
        table("trips", make_trip(), make_trip()),
        table("routes", route()),
        maintenance,
        vehicles_df,
    )
    assert rows(result) == [("Van", Decimal("2.01"), 200, 401)]


def test_tied_scores_share_rank_without_floating_point_error():
    packages = [
        (1, 0.1, 0),
        (2, 0.1, 0),
        (2, 0.1, 1),
        (2, 0.1, 1),
        (3, 0.05, 0),
        (4, None, 0),
    ]
    deliveries = table(
        "deliveries",
        *(
            make_delivery(0, delay, trip_id=trip_id, package_weight_kg=kg)
            for trip_id, kg, delay in packages
        ),
    )
    trips = table(
        "trips", *(make_trip(driver_id=driver_id) for driver_id in (1, 2, 3, 4))
    )
    result = reports.rank_drivers_by_efficiency(
        table("drivers", {}, {}, {}, {}), trips, deliveries
    )
    expected = [(1, 4, 100), (2, 1, 100), (2, 2, Decimal("33.33")), (4, 3, 100)]
    assert rows(result, "rank", "driver_id", "on_time_pct") == expected


def test_rerun_overwrites_saved_reports(spark, folder):
    reporting.run_business_reports(spark, make_fleet(vehicles=[{}, {}]), folder, AS_OF)
    single_van_fleet = make_fleet(vehicles=[{"vehicle_type": "Van"}])
    counts = dict(
        reporting.run_business_reports(spark, single_van_fleet, folder, AS_OF).collect()
    )
    assert len(counts) == 10 and sum(counts.values()) == 1
    report_table = Table(
        spark, f"{folder}/vehicles_by_type", "vehicle_count bigint, vehicle_type string"
    )
    assert rows(report_table.read()) == [(1, "Van")]


def test_utilization_splits_at_month_boundaries_and_counts_overlaps_once(
    many_partitions,
):
    intervals = [
        ("2024-01-31 22:00", "2024-02-01 03:00"),
        ("2024-01-31 22:00", "2024-02-01 03:00"),
        ("2024-01-31 23:00", "2024-02-01 00:00"),
        ("2024-02-01 02:00", "2024-02-01 06:00"),
        ("2024-03-05 10:00", "2024-03-05 10:00"),
    ]
    trips = table(
        "trips",
        *(
            make_trip(departure_datetime=start, arrival_datetime=end)
            for start, end in intervals
        ),
    )
    assert rows(vehicles.compute_vehicle_utilization(trips, table("vehicles", {}))) == [
        (1, date(2024, 1, 1), 3, 2, 2 / (31 * 24)),
        (1, date(2024, 2, 1), 3, 6, 6 / (29 * 24)),
    ]


def test_only_latest_maintenance_per_type_can_be_overdue():
    services = [
        ("oil", "2024-01-01", "2024-02-01"),
        ("oil", "2024-03-01", None),
        ("tyres", "2024-01-01", "2024-08-30"),
    ]
    maintenance = table(
        "maintenance",
        *(
            {
                "vehicle_id": 1,
                "maintenance_type": service_type,
                "maintenance_date": service_date,
                "next_maintenance_date": due_date,
            }
            for service_type, service_date, due_date in services
        ),
    )
    trips = table("trips", make_trip(), make_trip(departure_datetime=time_at(days=1)))
    result = vehicles.find_overdue_maintenance(
        maintenance, table("vehicles", {}), trips, AS_OF
    )
    assert rows(result) == [(1, "tyres", 3, date(2024, 8, 30), 2, 1)]


def test_trip_on_service_date_counts_toward_next_service():
    maintenance = table(
        "maintenance",
        *(
            {"vehicle_id": 1, "maintenance_date": time_at(days=n).date()}
            for n in (0, 0, 5)
        ),
    )
    departures = ((-9, 1), (0, 1), (4, 7))
    trips = table(
        "trips",
        *(
            make_trip(departure_datetime=time_at(days=n), route_id=route_id)
            for n, route_id in departures
        ),
    )
    result = vehicles.compute_km_between_services(
        maintenance, trips, table("routes", route())
    )
    assert rows(result, "previous_date", "services", "trips", "total_km") == [
        (None, 2, 1, 100),
        (time_at().date(), 1, 2, 100),
    ]


def test_fuel_outliers_exceed_vehicle_threshold_and_require_min_trip_count():
    readings = [(1, liters) for liters in (8, 8, 9, 11, 15, 16)] + [
        (2, 1),
        (2, 1),
        (2, 90),
    ]
    trips = table(
        "trips",
        *(
            make_trip(vehicle_id=vehicle_id, fuel_consumed_liters=liters)
            for vehicle_id, liters in readings
        ),
    )
    assert rows(vehicles.find_fuel_outlier_trips(trips, table("routes", route()))) == [
        (6, 1, 16, 10, 6)
    ]
