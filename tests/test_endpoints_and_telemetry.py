import pytest

from tests.builders import (
    time_at,
    make_deviation_request,
    make_decoded_requests,
    make_delivery,
    eta_call,
    make_waypoints_df,
    make_request,
    rows,
    table,
    make_trip,
)
from waybill.operators import endpoints, telemetry


def test_verification_looks_up_status_by_exact_id():
    status_df = table(
        "deliveries_status",
        {
            "delivery_id": "1",
            "tracking_number": "stored",
            "status": "delivered",
            "delivered_datetime": "noon",
        },
        {"delivery_id": "2"},
    )
    requests = [
        make_request(n, "verify", delivery_id=delivery_id, tracking_number="own")
        for n, delivery_id in enumerate(["1", 2, "01", ""])
    ]
    responses = endpoints.verify_delivery(
        make_decoded_requests(*requests, make_request(9, "Verify", delivery_id="1")),
        status_df,
    )
    assert rows(
        responses,
        "request_id",
        "status_code",
        "tracking_number",
        "is_completed",
        "delivered_datetime",
    ) == [
        (0, 200, "stored", True, "noon"),
        (1, 200, None, False, ""),
        (2, 404, None, None, None),
        (3, 400, None, None, None),
    ]


def test_eta_is_null_for_non_positive_speed_or_timestamp_overflow():
    speeds = [None, 7000, 0, -5, 1e-9, 5e-324]
    requests = [
        eta_call(n, current_speed_kmh=speed) for n, speed in enumerate(speeds)
    ] + [eta_call(9, vehicle_id="")]
    responses = endpoints.estimate_eta(make_decoded_requests(*requests))
    assert rows(
        responses,
        "request_id",
        "status_code",
        "distance_remaining_km",
        "eta",
        "estimated_minutes",
    ) == [
        (0, 200, 555, time_at(555), 555),
        (1, 200, 555, time_at(seconds=285), 5),
        *((n, 200, 555, None, None) for n in (2, 3, 4, 5)),
        (9, 400, None, None, None),
    ]
    assert endpoints.vehicle_tracking(make_decoded_requests(*requests)).count() == 6


def test_deviation_check_uses_unrounded_distance_to_nearest_waypoint():
    routes = make_waypoints_df(
        {"1": [None, (0, 0), (None, 0.5), (0, 1)], "empty": [], "null": None}
    )
    requests = [
        make_deviation_request(n, position=(0, lon))
        for n, lon in enumerate((0.04504, 0.04505, 0.5))
    ]
    requests += [
        make_deviation_request(n, route_id=route_id)
        for n, route_id in enumerate(("empty", "null", "unknown", None), start=3)
    ]
    responses = endpoints.check_route_deviation(
        make_decoded_requests(*requests, make_deviation_request(7, vehicle_id=None)),
        routes,
    )
    assert rows(
        responses,
        "request_id",
        "status_code",
        "is_deviated",
        "deviation_km",
        "threshold_km",
    ) == [
        (0, 200, False, 5, 5),
        (1, 200, True, 5, 5),
        (2, 200, True, 55.5, 5),
        (3, 200, True, None, 5),
        (4, 200, True, None, 5),
        (5, 404, None, None, None),
        (6, 400, None, None, None),
        (7, 400, None, None, None),
    ]


def test_corridor_check_flags_false_alarm_for_vehicle_between_waypoints():
    routes = make_waypoints_df({"1": [(0, 0), (0, 0), None, (0, 1)], "point": [(0, 0)]})
    requests = [
        make_deviation_request(n, position=position)
        for n, position in enumerate([(0, 0.5), (0.1, 0.5), (0, 2)])
    ]
    result = telemetry.compute_route_corridor_deviation(
        make_decoded_requests(
            *requests, requests[0], make_deviation_request(3, route_id="point")
        ),
        routes,
    )
    assert rows(result, "request_id", "round(line_km, 6)", "false_alarm") == [
        (0, 0, True),
        (1, 11.1, False),
        (2, 111, False),
        (3, 111, False),
    ]


def test_daily_distance_excludes_time_gaps_and_position_jumps(many_partitions):
    track = [(0, 5), (0, 0), (30, 0.5), (31, 5), (62, 5.1)]
    requests = [
        eta_call(n, minutes, (0, lon)) for n, (minutes, lon) in enumerate(track)
    ]
    [daily_row] = rows(
        telemetry.compute_vehicle_daily_distance(
            make_decoded_requests(*requests, *requests)
        )
    )
    assert daily_row == (
        "1",
        time_at().date(),
        4,
        1,
        pytest.approx(55.597, abs=0.001),
        30,
    )


def test_requests_match_latest_active_trip_and_open_trips_expire_after_one_day():
    trips = table("trips", make_trip(0, 100), make_trip(10, 20), make_trip(200, None))
    minutes = (0, 10, 20, 100, 200 + 24 * 60 - 1, 200 + 24 * 60)
    requests_df = make_decoded_requests(
        *(make_deviation_request(n, minute) for n, minute in enumerate(minutes)),
        make_deviation_request(9, vehicle_id="01")
    )
    deliveries = table("deliveries", make_delivery(late=30), make_delivery(late=30.001))
    summary = telemetry.summarize_trip_deviations(
        requests_df, make_waypoints_df({"1": [(0, 0)]}), trips, deliveries
    )
    assert rows(summary, "trip_id", "checks", "late_deliveries") == [
        (1, 2, 1),
        (2, 1, 0),
        (3, 1, 0),
    ]


def test_hotspots_merge_diagonally_adjacent_dense_cells():
    alerts_by_cell = {
        (-1, 20): 3,
        (0, 19): 4,
        (1, 20): 3,
        (2, 21): 2,
        (3, 22): 3,
        (1900, 0): 3,
    }
    positions = [
        ((y + 0.5) / 20, (x + 0.5) / 20)
        for (y, x), alert_count in alerts_by_cell.items()
        for _ in range(alert_count)
    ]
    requests = [
        make_deviation_request(n, position=position, vehicle_id=str(n % 2))
        for n, position in enumerate(positions)
    ]
    hotspots = telemetry.find_deviation_hotspots(
        make_decoded_requests(*requests, *requests), make_waypoints_df({"1": [(0, 0)]})
    )
    assert [row[:5] for row in rows(hotspots)] == [(-1, 20, 3, 10, 2), (3, 22, 1, 3, 2)]
