"""Check that final stream results match the reference SQL regardless of ordering, batching, duplicates or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_input_table,
    time_at,
    make_deviation_request,
    make_delivery,
    eta_call,
    make_fleet,
    make_request,
    route,
    rows,
    table,
    make_trip,
)
from tests.compare import assert_matches_sql
from waybill.operators import endpoints
from waybill.operators.decoding import decode_requests
from waybill.queries import events_sql
from waybill.sources.fleet import Export, Store
from waybill.sources.schemas import APP_REQUESTS
from waybill.sources.table import Table
from waybill.streaming import incidents, runner, service, totals

SQL_BY_QUERY = {
    service.verify_responses: events_sql.VERIFY_RESPONSES,
    service.eta_responses: events_sql.ETA_RESPONSES,
    service.deviation_responses: events_sql.DEVIATION_RESPONSES,
    service.vehicle_tracking: events_sql.VEHICLE_TRACKING,
    service.alerts_history: events_sql.ALERTS_HISTORY,
    service.unrouted_requests: "SELECT DISTINCT * EXCLUDE (received_at) FROM app_requests WHERE endpoint = 'ping'",
    totals.endpoint_health: events_sql.ENDPOINT_HEALTH,
    totals.latest_positions: events_sql.LATEST_POSITIONS,
    incidents.deviation_episodes: events_sql.DEVIATION_EPISODES,
    incidents.silent_vehicles: events_sql.SILENT_VEHICLES,
    incidents.alerts_with_eta: events_sql.ALERTS_WITH_ETA,
}

# Offset in minutes to Monday 00:00, which is both a day boundary and a weekly partition boundary.
WEEK_END = 60 * 60


def write_input_file(
    folder: str, file_stem: str, table_name: str, *records: dict
) -> None:
    Path(folder).mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_input_table(table_name, *records), f"{folder}/{file_stem}.parquet"
    )


def random_requests(rng: random.Random) -> list[dict]:
    """Generate requests on a five-minute grid so that many share a timestamp or fall exactly on a threshold."""
    requests = []
    for request_id in range(260):
        minutes = WEEK_END + 5 * rng.randrange(-50, 50)
        vehicle_id = rng.choice(["1", "1", "2", "3", None])
        position = (rng.choice([0, 0.5, 1]), 0)
        candidates = [
            eta_call(
                request_id,
                minutes,
                position,
                vehicle_id=vehicle_id,
                current_speed_kmh=rng.choice([None, 0, 80]),
            ),
            make_deviation_request(
                request_id,
                minutes,
                position,
                vehicle_id=vehicle_id,
                route_id=rng.choice("11123"),
            ),
            make_request(
                request_id,
                rng.choice(["verify", "verify", "ping"]),
                minutes,
                delivery_id=rng.choice("12"),
            ),
        ]
        log_fields = {
            "logged_at": time_at(minutes + rng.choice([0, 0, 7, 20_000])),
            "duration_ms": rng.choice([None, 20, 3000, 3001]),
        }
        requests.append(rng.choices(candidates, [3, 5, 1])[0] | log_fields)
    return requests


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory) -> tuple[str, dict]:
    """Stream a shuffled export in four batches with one injected failure, and return its path and all sinks."""
    export_dir = str(tmp_path_factory.mktemp("export"))
    output_dir = str(tmp_path_factory.mktemp("outputs"))
    write_input_file(
        export_dir,
        "deliveries_status",
        "deliveries_status",
        {"delivery_id": "1", "status": "delivered"},
    )
    write_input_file(
        export_dir,
        "routes_waypoints",
        "routes_waypoints",
        {"route_id": "1", "waypoints": [(0, 0)]},
        {"route_id": "2"},
    )
    export = Export(spark, export_dir)
    rng = random.Random(1)
    requests = random_requests(rng)
    requests += rng.sample(requests, 60)
    rng.shuffle(requests)

    def run_batch(batch_index: int) -> dict:
        write_input_file(
            export.path("app_requests"),
            f"part-{batch_index}",
            "app_requests",
            *requests[batch_index::4],
        )
        sinks = {
            build_sink: build_sink(spark, output_dir, export)
            for build_sink in SQL_BY_QUERY
        }
        source = runner.create_request_source(
            spark, export.path("app_requests"), max_files=1
        )
        runner.process_available_files(
            source, list(sinks.values()), f"{output_dir}/progress", compact_every=3
        )
        return sinks

    def simulate_crash(*_):
        raise InterruptedError

    run_batch(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        # Simulate a partial commit: the batch is written to the ledgers and logs, but not to the running totals.
        patch.setattr(Table, "replace", simulate_crash)
        patch.setattr(totals.RunningTotals, "add", simulate_crash)
        run_batch(1)
    run_batch(2)
    return export_dir, run_batch(3)


@pytest.mark.parametrize("build", SQL_BY_QUERY)
def test_final_stream_result_matches_sql(replayed, build):
    export_dir, sinks = replayed
    result = sinks[build].read().drop("received_at")
    assert not result.isEmpty()
    assert_matches_sql(result, SQL_BY_QUERY[build], export_dir)


def test_replayed_request_keeps_original_response_after_state_change(spark, folder):
    store = Store(spark, f"{folder}/state")
    landing_dir = f"{folder}/landing"
    sink = service.verify_responses(spark, folder, store)
    for index, status in enumerate(["pending", "delivered"]):
        store.table("deliveries_status").replace(
            table("deliveries_status", {"delivery_id": "7", "status": status})
        )
        write_input_file(
            landing_dir,
            status,
            "app_requests",
            make_request(index, "verify", delivery_id="7"),
        )
        # Each run uses a new checkpoint, so the second run reprocesses the first file.
        runner.process_available_files(
            runner.create_request_source(spark, landing_dir),
            [sink],
            f"{folder}/progress-{index}",
        )
    assert rows(sink.read(), "request_id", "is_completed") == [(0, False), (1, True)]


def test_endpoints_support_streaming_dataframes(spark, folder):
    write_input_file(
        f"{folder}/landing",
        "part",
        "app_requests",
        make_deviation_request(1),
        {"event_json": "{broken"},
    )
    routes = table("routes_waypoints", {"route_id": "1", "waypoints": [(0, 0)]})
    stream = runner.read_file_stream(spark, f"{folder}/landing", APP_REQUESTS)
    alerts = endpoints.build_deviation_alerts(decode_requests(stream), routes)
    writer = alerts.writeStream.option(
        "checkpointLocation", f"{folder}/progress"
    ).trigger(availableNow=True)
    writer.start(f"{folder}/alerts").awaitTermination()
    assert rows(
        spark.read.parquet(f"{folder}/alerts"), "request_id", "deviation_km"
    ) == [(1, 111)]


def test_city_totals_include_late_arriving_records(spark, folder):
    sink = totals.city_daily_totals(
        spark, folder, make_fleet(trips=[make_trip()], routes=[route()])
    )
    minutes_per_year = 365 * 24 * 60
    batches = [
        [make_delivery(), make_delivery(minutes_per_year, delivery_id=2)],
        [make_delivery(late=31, delivery_id=3), {"delivery_id": 4}],
    ]
    for batch_index, batch in enumerate(batches):
        write_input_file(
            f"{folder}/landing", f"part-{batch_index}", "deliveries", *batch
        )
        runner.process_available_files(
            runner.create_delivery_source(spark, f"{folder}/landing"),
            [sink],
            f"{folder}/progress",
        )
    assert rows(sink.read()) == [
        ("Cali", time_at().date(), 2, 1, 8, 44000),
        ("Cali", time_at(minutes_per_year).date(), 1, 1, 4, 22000),
    ]


def test_large_micro_batch_is_cached_with_bounded_partition_size(
    spark, folder, monkeypatch
):
    request_count = 30 * spark.sparkContext.defaultParallelism
    partition_sizes = []
    monkeypatch.setattr(runner, "CACHED_ROWS_PER_TASK", 10, raising=False)
    write_input_file(
        f"{folder}/landing",
        "part",
        "app_requests",
        *map(eta_call, range(request_count)),
    )

    def record_partition_sizes(requests, _):
        partition_counts = (
            requests.selectExpr("spark_partition_id() AS part").groupBy("part").count()
        )
        partition_sizes.extend(size for _, size in partition_counts.collect())

    sinks = [runner.Output(record_partition_sizes, lambda: None, [])] * 2
    runner.process_available_files(
        runner.create_request_source(spark, f"{folder}/landing"),
        sinks,
        f"{folder}/progress",
    )
    assert sum(partition_sizes) == 2 * request_count and max(partition_sizes) <= 10
