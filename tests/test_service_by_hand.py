"""Check endpoint responses and monitors against hand-computed results, using synthetic requests at boundary values."""

import pytest

from tests.builders import (
    time_at,
    make_deviation_request,
    make_decoded_requests,
    eta_call,
    make_fleet,
    make_request,
    rows,
)
from waybill.operators import endpoints
from waybill.streaming import incidents, service, totals

ONE_HOUR_AWAY = {"destination": (1, 0), "current_speed_kmh": 111}
ALL_OUTCOME_REQUESTS = [
    make_request(1, "verify", delivery_id="7"),
    make_request(2, "verify"),
    make_request(3, "verify", delivery_id="8"),
    eta_call(4, **ONE_HOUR_AWAY),
    eta_call(5, vehicle_id=None),
    make_deviation_request(6),
    make_deviation_request(7, route_id=None),
    make_deviation_request(8, route_id="2"),
]


@pytest.fixture(scope="module")
def lookups():
    delivery_status = {
        "delivery_id": "7",
        "tracking_number": "T",
        "status": "delivered",
    }
    return make_fleet(
        deliveries_status=[delivery_status],
        routes_waypoints=[{"route_id": "1", "waypoints": [(0, 0)]}],
    )


@pytest.fixture
def fed(spark, folder, lookups):
    """Return a factory that builds a sink and processes each list of requests as one micro-batch."""

    def process_batches(build_sink, *batches):
        sink = build_sink(spark, folder, lookups)
        for batch_id, requests in enumerate(batches):
            sink.update(make_decoded_requests(*requests), str(batch_id))
        return sink

    return process_batches


def test_response_body_for_each_endpoint_and_status_code(lookups):
    delivery_statuses = lookups["deliveries_status"]
    routes = lookups["routes_waypoints"]
    bodies = endpoints.build_response_bodies(
        make_decoded_requests(*ALL_OUTCOME_REQUESTS), delivery_statuses, routes
    )
    assert [row[2:] for row in rows(bodies)] == [
        (
            200,
            '{"delivery_id":"7","tracking_number":"T","is_completed":true,"status":"delivered",'
            '"delivered_datetime":""}',
        ),
        (400, '{"error":"delivery_id es requerido"}'),
        (404, '{"error":"Entrega no encontrada","delivery_id":"8"}'),
        (
            200,
            '{"vehicle_id":"1","distance_remaining_km":111.0,"eta":"2024-08-30T13:00:00","estimated_minutes":60}',
        ),
        (400, '{"error":"Faltan parámetros requeridos"}'),
        (
            200,
            '{"vehicle_id":"1","is_deviated":true,"deviation_km":111.0,"alert_sent":true,"threshold_km":5}',
        ),
        (400, '{"error":"Faltan parámetros requeridos"}'),
        (404, '{"error":"Ruta no encontrada"}'),
    ]


def test_service_row_counts_exclude_duplicate_requests(fed):
    requests = [
        *ALL_OUTCOME_REQUESTS,
        *ALL_OUTCOME_REQUESTS,
        eta_call(9),
        make_request(10, "ping"),
    ]
    counts = dict(
        rows(
            service.count_service_rows(
                {
                    build_sink.__name__: fed(build_sink, requests)
                    for build_sink in service.OUTPUT_HANDLERS
                }
            )
        )
    )
    single_row_metrics = """verify_200 verify_400 verify_404 eta_400 deviation_200 deviation_400 deviation_404 unrouted
        vehicle_tracking alerts_history"""
    assert counts == dict.fromkeys(single_row_metrics.split(), 1) | {"eta_200": 2}


def test_alarms_fire_only_above_five_percent_errors_or_three_second_latency(fed):
    def make_hourly_requests(
        hour: int, request_count: int, max_duration_ms: int
    ) -> list[dict]:
        valid_requests = [
            eta_call(100 * hour + n, 60 * hour + 59) for n in range(1, request_count)
        ]
        return [
            eta_call(100 * hour, 60 * hour, vehicle_id=None)
            | {"duration_ms": max_duration_ms},
            *valid_requests,
        ]

    requests = make_hourly_requests(0, 20, 3000) + make_hourly_requests(1, 19, 3001)
    assert rows(fed(totals.endpoint_health, requests[::2], requests).read()) == [
        ("eta", time_at(), 20, 1, 0.05, 3000, False, False),
        ("eta", time_at(60), 19, 1, 1 / 19, 3001, True, True),
    ]


def test_late_position_is_counted_without_replacing_latest_and_writes_only_affected_vehicle(
    fed,
):
    first_batch = [
        eta_call(1, 10, (1, 1)),
        make_deviation_request(2, 10, (2, 2)),
        eta_call(3, 0, (3, 3), vehicle_id="2"),
    ]
    sink = fed(
        totals.latest_positions, first_batch, [eta_call(4, 5, (4, 4)), first_batch[2]]
    )
    expected = [("1", time_at(10), 2, 2, 2, 3), ("2", time_at(), 3, 3, 3, 1)]
    _, positions_table = sink.tables
    assert rows(sink.read()) == expected and rows(
        positions_table.read_batch("1"), "vehicle_id"
    ) == [("1",)]
    positions_table.compact()
    assert rows(sink.read()) == expected and positions_table.read().count() == 2


def test_alerts_exactly_fifteen_minutes_apart_are_one_episode(fed):
    first_batch = [
        make_deviation_request(1, 0),
        make_deviation_request(2, 30),
        make_deviation_request(3, 40, (0, 0)),
        make_deviation_request(4, 45.5),
    ]
    assert rows(
        fed(
            incidents.deviation_episodes,
            first_batch,
            [make_deviation_request(5, 15, (2, 0))],
        ).read()
    ) == [
        ("1", "1", time_at(), time_at(30), 3, 222),
        ("1", "1", time_at(45.5), time_at(45.5), 1, 111),
    ]


def test_reporting_gap_of_exactly_twenty_minutes_is_not_flagged(fed):
    first_batch = [eta_call(n, minutes) for n, minutes in enumerate([0, 40, 60.5])]
    first_batch += [eta_call(3, 40, vehicle_id="2"), eta_call(4, 40.5, vehicle_id="3")]
    assert rows(
        fed(
            incidents.silent_vehicles, first_batch, [make_deviation_request(5, 20)]
        ).read()
    ) == [
        ("1", time_at(40), time_at(60.5), 20.5),
        ("2", time_at(40), None, 20.5),
    ]


def test_alert_joins_to_eta_exactly_five_minutes_old(fed):
    etas = [
        eta_call(4, 0),
        eta_call(5, 0, **ONE_HOUR_AWAY),
        eta_call(6, 9, **ONE_HOUR_AWAY),
    ]
    alerts = [
        make_deviation_request(1, 5),
        make_deviation_request(2, 5.5),
        make_deviation_request(3, 9),
    ]
    assert rows(fed(incidents.alerts_with_eta, alerts, etas).read()) == [
        (1, "1", time_at(5), 111, 5, 111, time_at(60), 111),
        (2, "1", time_at(5.5), 111, None, None, None, None),
        (3, "1", time_at(9), 111, 6, 111, time_at(69), 111),
    ]
