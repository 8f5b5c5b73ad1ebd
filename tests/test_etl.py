from datetime import date

from tests.builders import (
    AS_OF,
    time_at,
    make_delivery,
    make_fleet,
    make_df,
    route,
    rows,
    table,
    make_trip,
)
from waybill.operators import analytics, dimensions, etl, star


def make_single_trip_fleet(*deliveries: dict, **trip_columns: object) -> dict:
    return make_fleet(
        vehicles=[{}],
        drivers=[{}],
        routes=[route()],
        trips=[make_trip(**trip_columns)],
        deliveries=deliveries,
    )


def test_daily_extract_window_is_derived_from_unfiltered_deliveries():
    tables = make_single_trip_fleet(
        make_delivery(-0.001),
        make_delivery(0),
        make_delivery(24 * 60, delivery_status="pending", trip_id=None),
    )
    assert rows(
        etl.extract_daily(tables["deliveries"], tables["trips"], tables["routes"]),
        "delivery_id",
    ) == [(2,)]


def test_delivery_is_late_only_when_delay_exceeds_thirty_minutes():
    tables = make_single_trip_fleet(
        *(make_delivery(late=delay) for delay in (-10, 30, 30 + 1 / 60, None))
    )
    transformed = etl.transform_deliveries(tables)
    result = rows(
        transformed,
        "delivery_id",
        "delivery_time_minutes",
        "delay_minutes",
        "is_on_time",
    )
    assert result == [
        (1, -10, 0, True),
        (2, 30, 30, True),
        (3, 30.02, 30.02, False),
        (4, None, 0, True),
    ]


def test_invalid_weight_delivery_shares_trip_cost_but_is_excluded_from_facts():
    tables = make_single_trip_fleet(
        make_delivery(),
        make_delivery(package_weight_kg=0),
        make_delivery(delivery_status="Delivered"),
    )
    measures = (
        "deliveries_per_hour",
        "fuel_efficiency_km_per_liter",
        "cost_per_delivery",
        "revenue_per_delivery",
    )
    assert rows(etl.transform_deliveries(tables), *measures) == [(1, 10, 32500, 22000)]


def test_prices_and_thresholds_are_configurable():
    rules = etl.BusinessRules(
        fuel_price_per_liter=100,
        base_fare=1,
        fare_per_kg=0.5,
        grace_minutes=5,
        max_weight_kg=5,
    )
    facts = etl.transform_deliveries(
        make_single_trip_fleet(
            make_delivery(late=6), make_delivery(package_weight_kg=5)
        ),
        rules,
    )
    assert rows(facts, "cost_per_delivery", "revenue_per_delivery", "is_on_time") == [
        (8000, 3, False)
    ]


def test_division_by_zero_and_overflow_return_null():
    tables = make_single_trip_fleet(make_delivery(), end=0, fuel_consumed_liters=0.01)
    assert rows(
        etl.build_delivery_facts(tables),
        "deliveries_per_hour",
        "fuel_efficiency_km_per_liter",
    ) == [(None, None)]


def test_minutes_round_half_away_from_zero_after_on_time_flag_is_set():
    tables = make_single_trip_fleet(
        *(make_delivery(late=delay) for delay in (-2.5, 0.49, 2.5, 30.4))
    )
    facts = rows(
        etl.build_delivery_facts(tables),
        "delivery_time_minutes",
        "delay_minutes",
        "is_on_time",
    )
    assert facts == [(-3, 0, True), (0, 0, True), (3, 3, True), (30, 30, False)]


def test_keys_and_durations_ignore_session_time_zone(configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_transition_delivery = make_delivery(
        scheduled_datetime="2024-03-09 23:59", delivered_datetime="2024-03-10 02:29"
    )
    columns = (
        "date_key",
        "scheduled_time_key",
        "delivered_time_key",
        "delivery_time_minutes",
    )
    assert rows(
        etl.build_delivery_facts(make_single_trip_fleet(dst_transition_delivery)),
        *columns
    ) == [(20240309, 2330, 200, 150)]


def test_dim_date_has_expected_row_count_and_attributes(spark):
    dim_date = dimensions.dim_date(spark)
    assert dim_date.count() == 4018
    assert rows(dim_date.filter("date_key = 20210101")) == [
        (
            20210101,
            date(2021, 1, 1),
            4,
            "Friday",
            1,
            1,
            53,
            1,
            "January",
            1,
            2021,
            False,
            False,
            None,
            1,
            2021,
        )
    ]


def test_dim_time_has_one_row_per_half_hour(spark):
    slots = {row[0]: row[4:] for row in rows(dimensions.dim_time(spark))}
    assert len(slots) == 48
    assert slots[0] == ("Noche", "00:00", "12:00", "AM", False, "Turno 3")
    assert slots[600] == ("Mañana", "06:00", "6:00", "AM", False, "Turno 1")
    assert slots[1200] == ("Tarde", "12:00", "12:00", "PM", True, "Turno 1")
    assert slots[1730] == ("Tarde", "17:30", "5:30", "PM", True, "Turno 2")
    assert slots[2200] == ("Noche", "22:00", "10:00", "PM", False, "Turno 3")


def test_experience_counts_completed_months_for_past_and_future_hire_dates():
    hire_dates = ("2024-08-01", "2024-08-02", "2024-09-30", "2024-10-01", None)
    drivers = dimensions.dim_driver(
        table("drivers", *({"hire_date": day} for day in hire_dates)), AS_OF
    )
    assert [
        months for _, months in rows(drivers, "driver_id", "experience_months")
    ] == [1, 0, 0, -1, None]
    month_end_drivers = dimensions.dim_driver(
        table("drivers", {"hire_date": "2024-01-31"}), date(2024, 2, 29)
    )
    assert rows(month_end_drivers, "experience_months") == [(0,)]


def test_boundary_distance_falls_in_higher_bucket():
    routes = dimensions.dim_route(
        table("routes", *(route(km=km) for km in (None, 49.99, 50, 100, 200, 300)))
    )
    assert [
        row[1:] for row in rows(routes, "distance_km", "difficulty_level", "route_type")
    ] == [
        (None, None),
        ("Fácil", "Urbana"),
        ("Fácil", "Interurbana"),
        ("Medio", "Interurbana"),
        ("Medio", "Rural"),
        ("Difícil", "Rural"),
    ]


def test_sales_view_excludes_government_and_null_customer_types(spark):
    live_star = star.LiveStarSchema(
        make_single_trip_fleet(*(make_delivery(customer_name=name) for name in "abc")),
        AS_OF,
    )
    customers = make_df(
        "customer_key string, customer_name string, customer_type string",
        [("a", "a", "Empresa"), ("b", "b", "Gobierno"), ("c", "c", None)],
    )
    tables = {
        "fact_deliveries": live_star["fact_deliveries"],
        "dim_date": live_star["dim_date"],
        "dim_customer": customers,
    }
    star.register_view(tables, star.SALES_VIEW)
    assert rows(spark.sql("SELECT customer_name FROM v_sales_deliveries")) == [("a",)]


def test_driver_grade_thresholds_are_inclusive():
    on_time_counts = {1: 19, 2: 16, 3: 15}
    facts = make_df(
        "driver_id bigint, is_on_time boolean, has_signature boolean",
        [
            (driver_id, n < count, None)
            for driver_id, count in on_time_counts.items()
            for n in range(20)
        ],
    )
    grades = rows(
        analytics.driver_grades(facts, table("drivers", {}, {}, {}, {})),
        "driver_id",
        "performance_category",
    )
    assert grades == [(1, "Alto"), (2, "Medio"), (3, "Bajo"), (4, "Regular")]


def test_rolling_seven_day_window_counts_days_without_facts():
    daily_outcomes = ((0, True), (6, False), (7, True), (21, True))
    facts = make_df(
        "destination_city string, full_date date, is_on_time boolean",
        [
            ("Cali", time_at(days=day).date(), is_on_time)
            for day, is_on_time in daily_outcomes
        ],
    )
    rolling_metrics = [
        row[3:] for row in rows(analytics.compute_rolling_on_time_rate(facts))
    ]
    assert rolling_metrics == [(1, 1, None), (2, 0.5, None), (2, 0.5, 1), (1, 1, None)]
