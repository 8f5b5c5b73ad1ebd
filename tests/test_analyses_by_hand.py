"""Test reports on small inputs against hand-calculated results at business rule boundaries."""

from datetime import date

from pyspark.sql import functions as F

from tests.builders import (
    AS_OF,
    time_at,
    make_decoded_requests,
    make_delivery,
    eta_call,
    make_fleet,
    route,
    rows,
    table,
    make_trip,
)
from waybill.operators import (
    analytics,
    dimensions,
    dispatch,
    endpoints,
    etl,
    quality,
    reports,
    star,
    telemetry,
    vehicles,
)

MINUTES_PER_DAY = 24 * 60
AUGUST = date(2024, 8, 1)


def make_live_star(*deliveries: dict, **options) -> star.LiveStarSchema:
    """Build a star schema with one trip costing 65,000 and a default revenue of 22,000 per delivery."""
    return star.LiveStarSchema(
        make_fleet(trips=[make_trip()], routes=[route()], deliveries=deliveries),
        AS_OF,
        **options,
    )


def test_cube_distinguishes_null_vehicle_type_from_total():
    deliveries = [
        make_delivery(late=30),
        make_delivery(late=31),
        make_delivery(trip_id=2),
    ]
    tables = make_fleet(
        vehicles=[{"vehicle_type": "Van"}],
        routes=[route()],
        trips=[make_trip(), make_trip(vehicle_id=9)],
        deliveries=[{**delivery, "customer_name": "same"} for delivery in deliveries],
    )
    cube = rows(
        analytics.build_delivery_cube(
            etl.build_delivery_facts(tables), tables["vehicles"]
        )
    )
    assert len(cube) == 12 and cube[0] == (0, AUGUST, "Cali", None, 1, 1, 1, 22000)
    assert cube[-3:] == [
        (6, None, None, None, 1, 1, 1, 22000),
        (6, None, None, "Van", 2, 1, 1, 44000),
        (7, None, None, None, 3, 2, 1, 66000),
    ]


def test_tied_margins_share_rank_and_break_even_is_not_a_loss():
    tables = make_fleet(
        routes=[route()] * 4,
        trips=[
            make_trip(route_id=n, fuel_consumed_liters=fuel)
            for n, fuel in enumerate([1.4, 1.4, 2, None], start=1)
        ],
        deliveries=[make_delivery(trip_id=n) for n in (1, 2, 3, 4)],
    )
    assert rows(
        analytics.compute_route_profitability(etl.build_delivery_facts(tables))
    ) == [
        (1, AUGUST, 1, 1, 22000, 22000, 0, 0, 1),
        (2, AUGUST, 1, 1, 22000, 22000, 0, 0, 1),
        (3, AUGUST, 1, 1, 22000, 25000, -3000, 1, 3),
    ]


def test_monthly_delay_averages_non_negative_whole_minutes():
    delivery_before_dim_date = make_delivery(scheduled_datetime="2019-12-31 23:59")
    tables = make_live_star(
        make_delivery(late=2.5),
        make_delivery(late=-9),
        make_delivery(late=None),
        make_delivery(2 * MINUTES_PER_DAY, 7),
        delivery_before_dim_date,
    )
    assert star.compute_monthly_trend(
        tables["fact_deliveries"], tables["dim_date"]
    ).collect() == [
        (2024, 8, 3, 1),
        (2024, 9, 1, 7),
    ]


def test_shifts_start_at_6am_2pm_and_10pm():
    tables = make_live_star(
        make_delivery(-361, -4),
        make_delivery(-360, 10),
        make_delivery(119, 20),
        make_delivery(120, None),
        make_delivery(600, -8),
    )
    assert rows(
        star.compute_shift_performance(tables["fact_deliveries"], tables["dim_time"])
    ) == [
        ("Turno 1", 15, 26000, 44000),
        ("Turno 2", None, 13000, 22000),
        ("Turno 3", -6, 26000, 44000),
    ]


def test_weekly_punctuality_by_day_and_time_of_day():
    tables = make_live_star(
        make_delivery(-1),
        make_delivery(0, 30),
        make_delivery(479, 31),
        make_delivery(MINUTES_PER_DAY + 480, 5),
    )
    assert rows(
        star.compute_weekly_punctuality(
            tables["fact_deliveries"], tables["dim_date"], tables["dim_time"]
        )
    ) == [
        (4, "Friday", False, "Mañana", 1, 1, 0),
        (4, "Friday", False, "Tarde", 2, 0.5, 30.5),
        (5, "Saturday", True, "Noche", 1, 1, 5),
    ]


def test_live_sales_view_excludes_government_and_null_customer_types():
    deliveries = (
        make_delivery(customer_name=name) for name in ("Gobierno", "Empresa", "untyped")
    )
    tables = make_live_star(
        *deliveries, customer_type=F.expr("nullif(customer_name, 'untyped')")
    )
    assert rows(star.sales_view(tables), "customer_name", "customer_type") == [
        ("Empresa", "Empresa")
    ]


def test_eta_error_of_exactly_thirty_minutes_is_within_tolerance():
    one_hour_away = {"destination": (1, 0), "current_speed_kmh": 111}
    requests = [
        eta_call(n, minutes, **one_hour_away)
        for n, minutes in enumerate([0, 30, 91, 120])
    ]
    requests += [
        requests[0],
        eta_call(9, 60, destination=(2, 0), current_speed_kmh=222),
    ]
    assert rows(
        telemetry.compute_eta_accuracy(
            make_decoded_requests(*requests), table("trips", make_trip(0, 120))
        )
    ) == [
        ("from_200", 1, 1, 0, 0, 1),
        ("under_200", 3, 1, -59 / 3, 121 / 3, 1),
    ]


def test_vehicle_profile_counts_whole_months_and_ignores_future_maintenance():
    vehicles_df = table(
        "vehicles",
        {"acquisition_date": "2024-08-01"},
        {"acquisition_date": "2024-08-02"},
        {},
    )
    days = ["2024-01-01", "2024-09-01", "2024-09-02"]
    maintenance_df = table(
        "maintenance", *({"vehicle_id": 1, "maintenance_date": day} for day in days)
    )
    assert rows(
        dimensions.build_vehicle_profiles(vehicles_df, maintenance_df, AS_OF)
    ) == [(1, 1, AS_OF), (2, 0, None), (3, None, None)]


def test_operating_costs_are_not_inflated_by_join_fan_out():
    costs = vehicles.compute_vehicle_operating_cost(
        table("vehicles", {"vehicle_type": "Van"}, {"vehicle_type": "Idle"}),
        table(
            "trips",
            make_trip(),
            make_trip(fuel_consumed_liters=None),
            make_trip(route_id=9),
        ),
        table("routes", route()),
        table(
            "maintenance",
            {"vehicle_id": 1, "cost": 30000},
            {"vehicle_id": 1, "cost": -10000},
        ),
    )
    assert rows(costs) == [
        (1, "Van", 3, 200, 100000, 30000, 20000, 150000, 750),
        (2, "Idle", 0, 0, 0, 0, 0, 0, None),
    ]


def test_status_counts_are_case_sensitive_and_include_null():
    trips = table(
        "trips",
        *(
            {"status": status}
            for status in ("completed", "completed", "Completed", None)
        ),
    )
    assert rows(reports.trips_by_status(trips)) == [
        (1, None),
        (1, "Completed"),
        (2, "completed"),
    ]


def test_verification_looks_up_only_pending_deliveries_by_unpadded_id():
    deliveries = table(
        "deliveries",
        *[{"delivery_status": "pending"}] * 3,
        {"delivery_status": "pending "},
    )
    status_df = table(
        "deliveries_status",
        {
            "delivery_id": "1",
            "tracking_number": "T",
            "status": "delivered",
            "delivered_datetime": "soon",
        },
        *({"delivery_id": key} for key in ("2", "03", "4")),
    )
    assert rows(endpoints.verify_pending_deliveries(deliveries, status_df)) == [
        (1, 200, "T", True, "delivered", "soon"),
        (2, 200, None, False, None, ""),
        (3, 404, None, None, None, None),
    ]


def test_empty_repositioning_requires_known_origin_and_destination(many_partitions):
    routes = [
        route("B", origin_city="A"),
        route("A", 90, origin_city="B"),
        route("A", 80, origin_city="B"),
    ]
    trips = [
        make_trip(start, route_id=route_id)
        for start, route_id in enumerate([1, 1, 2, 1, None, 1, 4])
    ]
    trips.append(make_trip(0.5, route_id=2, status="cancelled"))
    repositioning_df = dispatch.compute_empty_repositioning(
        table("trips", *trips), table("routes", *routes, route("A", origin_city="C"))
    )
    assert rows(repositioning_df) == [("B", "A", 1, 1, 80), ("B", "C", 1, 1, None)]


def test_short_rests_exclude_eight_hour_gaps_and_overlapping_trips(many_partitions):
    trips = table(
        "trips",
        make_trip(0, 600),
        make_trip(60, 120),
        make_trip(1050, 1100),
        make_trip(1580, 1600),
        make_trip(1600, None),
    )
    assert rows(dispatch.find_driver_short_rests(trips)) == [
        (3, 1, time_at(600), time_at(1050), 7.5),
        (5, 1, time_at(1600), time_at(1600), 0),
    ]


def test_duplicate_detection_is_null_safe_but_skips_null_vehicle_ids():
    tables = make_fleet(
        trips=[
            make_trip(driver_id=None),
            make_trip(1),
            make_trip(0, None, driver_id=None),
            *[make_trip(vehicle_id=None)] * 2,
        ],
        maintenance=[
            {"vehicle_id": 1, "maintenance_type": "oil", "cost": cost}
            for cost in (5, 6, 5, 5)
        ],
    )
    assert rows(quality.find_duplicate_entries(tables)) == [
        ("maintenance", 3, 1, 3),
        ("maintenance", 4, 1, 3),
        ("trips", 3, 1, 2),
    ]


def test_cohort_counts_each_customer_once_per_month():
    customer_day_offsets = [("a", -70), ("b", -70), ("a", 0), ("a", 1), ("c", 0)]
    tables = make_fleet(
        trips=[make_trip()],
        routes=[route()],
        deliveries=[
            make_delivery(day * MINUTES_PER_DAY, customer_name=name)
            for name, day in customer_day_offsets
        ],
    )
    assert rows(
        analytics.compute_customer_retention(etl.build_delivery_facts(tables))
    ) == [
        (date(2024, 6, 1), 0, 2, 44000, 1),
        (date(2024, 6, 1), 2, 1, 44000, 0.5),
        (AUGUST, 0, 1, 22000, 1),
    ]
