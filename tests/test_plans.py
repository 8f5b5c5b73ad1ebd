"""Regression tests for the query plan properties required to perform at scale."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    AS_OF,
    time_at,
    make_decoded_requests,
    make_delivery,
    eta_call,
    make_fleet,
    make_df,
    make_request,
    route,
    rows,
    make_trip,
)
from waybill.operators import dimensions, endpoints, star
from waybill.operators import reports as report_operators
from waybill.operators.analytics import build_delivery_cube
from waybill.operators.relational import lookup
from waybill.plans import warehouse_load, warehouse_upkeep
from waybill.plans.clustering import write_bucketed
from waybill.queries import analytics, events, reports, warehouse
from waybill.session import cached, run_in_parallel, get_shared_folder, stage_as_parquet
from waybill.sources.fleet import Catalog, Export, open_fleet, scan_tables
from waybill.sources.keyed import KeyedTable
from waybill.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return get_final_plan


def find_plan_nodes(df, node_name: str) -> list:
    """Execute the DataFrame and return the physical plan nodes with the given name."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    matches = []
    while stack:
        node = stack.pop()
        if node.nodeName() == node_name:
            matches.append(node)
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return matches


def max_shuffle_rows(df) -> int:
    """Execute the DataFrame and return the largest row count written by any single shuffle."""
    return max(
        (
            node.longMetric("shuffleRecordsWritten").value()
            for node in find_plan_nodes(df, "Exchange")
        ),
        default=0,
    )


def test_small_request_batch_does_not_shuffle_delivery_state(
    spark, large_export, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    state_df, waypoints_df = scan_tables(
        spark, large_export, "deliveries_status", "routes_waypoints"
    )
    requests_df = stage_as_parquet(
        make_decoded_requests(
            make_request(1, "verify", delivery_id="7"),
            make_request(2, "verify"),
            eta_call(3),
        ).coalesce(1)
    )
    assert max_shuffle_rows(lookup(requests_df, state_df, "delivery_id")) > 10_000
    assert max_shuffle_rows(endpoints.verify_delivery(requests_df, state_df)) <= 1
    assert (
        max_shuffle_rows(
            endpoints.compute_status_codes(requests_df, state_df, waypoints_df)
        )
        < 500
    )


def test_small_load_does_not_shuffle_customer_dimension(
    spark, small_export, folder, configure
):
    dwh = Warehouse(spark, folder)
    customers_df = spark.range(100_000).selectExpr(
        "sha1(string(id)) AS customer_name", "'Cali' AS destination_city"
    )
    warehouse_load.load_customers(dwh, customers_df, AS_OF)
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    batch = warehouse_load.Batch.of(Export(spark, small_export)).staged()
    assert max_shuffle_rows(warehouse_load.build_facts_with_keys(dwh, batch)) < 5000
    assert (
        max_shuffle_rows(
            dimensions.dim_customer(
                stage_as_parquet(customers_df.limit(5)), dwh["dim_customer"], AS_OF
            )
        )
        <= 5
    )


@pytest.mark.parametrize("view", star.VIEWS.values())
def test_live_view_scans_deliveries_once_and_does_not_shuffle_by_customer(
    spark, small_export, configure, plan_of, view
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(
        view(star.LiveStarSchema(Export(spark, small_export), AS_OF))
    ).partition("== Initial Plan ==")[0]
    assert (
        plan.count("deliveries.parquet") == 1
        and "hashpartitioning(customer" not in plan
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    maxima_df = skewed_df.groupBy("key").agg(F.expr("max(value) AS greatest"))
    counts_df = (
        lookup(skewed_df, maxima_df, "key")
        .groupBy("key")
        .agg(F.expr("count_if(value < greatest) AS others"))
    )
    assert "skew=true" in plan_of(counts_df.filter("others > 0"))


def test_nightly_date_filter_is_pushed_down_to_parquet_scan(
    spark, small_export, plan_of
):
    plan = plan_of(warehouse.extract_daily(spark, small_export))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(scheduled_datetime", plan)
    assert "delivery_address" not in plan


def test_report_without_costs_does_not_count_packages_per_trip(
    spark, small_export, plan_of
):
    plan = plan_of(analytics.rolling_on_time(spark, small_export))
    assert "deliveries_in_trip" not in plan and "customer_name" not in plan


def test_rankings_apply_top_n_limit_before_shuffle(spark, small_export, plan_of):
    assert "TakeOrderedAndProject(limit=20" in plan_of(
        reports.driver_efficiency_rank(spark, small_export)
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(reports.route_fuel_top(spark, small_export)),
    )


def test_events_are_filtered_by_endpoint_first_and_parsed_once_in_the_jvm(
    spark, small_export, plan_of
):
    plan = plan_of(events.route_corridor_deviation(spark, small_export)).partition(
        "== Initial Plan =="
    )[0]
    assert "EqualTo(endpoint,deviation)" in plan and "Python" not in plan
    # One parse for the event and one for a string-encoded body.
    assert plan.count("parseJson") == 2


def test_job_in_worker_thread_reads_its_cached_requests(spark, plan_of):
    def run_job(request: dict) -> str:
        with cached(
            requests_df.filter(F.col("request_id") == request["request_id"])
        ) as filtered_df:
            return plan_of(filtered_df.select("vehicle_id"))

    with cached(make_decoded_requests(eta_call(1), eta_call(2))) as requests_df:
        [plan] = run_in_parallel(spark, run_job, [eta_call(1)])
    assert "InMemoryTableScan" in plan


def test_bucketed_deliveries_join_trips_without_shuffle(
    spark, small_export, folder, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_bucketed(
        Export(spark, small_export), Catalog(spark, "bucketed"), folder, buckets=4
    )
    tables = open_fleet(spark, "catalog:bucketed")
    ranking_df = report_operators.rank_drivers_by_efficiency(
        tables["drivers"], tables["trips"], tables["deliveries"]
    )
    plan = plan_of(ranking_df)
    assert "Join [trip_id" in plan and "hashpartitioning(trip_id" not in plan
    assert rows(ranking_df) == rows(reports.driver_efficiency_rank(spark, small_export))


def test_compacted_keyed_table_is_read_without_shuffle(spark, folder, plan_of):
    schema = "id int, time timestamp_ntz, rank int"
    table = KeyedTable(
        spark, folder, schema, keys=["id"], time="time", precedence=["rank"]
    )
    table.upsert(make_df(schema, [(1, time_at(), 1), (2, time_at(days=-30), 1)]))
    table.upsert(make_df(schema, [(1, time_at(), 2)]))
    assert rows(table.read(), "id", "rank") == [(1, 2), (2, 1)]
    table.compact()
    assert rows(table.read(), "id", "rank") == [(1, 2), (2, 1)]
    assert "Exchange" not in plan_of(table.read())


def test_cube_counts_distinct_customers_exactly_and_explodes_only_aggregated_rows(
    spark,
):
    vehicles_df = make_df(
        "vehicle_id bigint, vehicle_type string", [(0, "van"), (1, "truck")]
    )
    facts_df = spark.range(3000).selectExpr(
        "pmod(hash(id, 1), 3) AS vehicle_id",
        "make_date(2024, 1 + pmod(hash(id, 2), 3), 1) AS full_date",
        "string(nullif(pmod(hash(id, 3), 3), 0)) AS destination_city",
        "string(pmod(hash(id, 4), 700)) AS customer_name",
        "id % 2 = 0 AS is_on_time",
        "cast(id AS decimal(10,2)) AS revenue_per_delivery",
    )
    dimension_cols = ("full_date", "destination_city", "vehicle_type")
    measures = (
        "count(*)",
        "count_if(is_on_time)",
        "count(DISTINCT customer_name)",
        "sum(revenue_per_delivery)",
    )
    expected_df = (
        facts_df.join(vehicles_df, "vehicle_id", "left")
        .cube(*dimension_cols)
        .agg(F.grouping_id(), *map(F.expr, measures))
    )
    cube_df = build_delivery_cube(facts_df, vehicles_df)
    assert rows(cube_df) == rows(
        expected_df.select(
            expected_df[3], *dimension_cols, *(expected_df[i] for i in range(4, 8))
        )
    )
    assert [
        node.longMetric("numOutputRows").value()
        for node in find_plan_nodes(cube_df, "Generate")
    ] == [8 * 27]


def make_skewed_fleet(spark, num_deliveries: int) -> dict:
    tables = make_fleet(
        vehicles=[{}],
        drivers=[{}],
        routes=[route()],
        trips=[make_trip()],
        deliveries=[make_delivery()],
    )
    ids_df = spark.range(num_deliveries, numPartitions=2).toDF("delivery_id")
    return tables | {
        "deliveries": stage_as_parquet(
            ids_df.crossJoin(tables["deliveries"].drop("delivery_id"))
        )
    }


def test_facts_resolve_keys_before_measures_and_are_not_sorted_by_customer(
    spark, folder, configure
):
    tables = make_skewed_fleet(spark, 50)
    dwh = Warehouse(spark, folder)
    warehouse_load.run_etl(tables, dwh, 1, AS_OF)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = find_plan_nodes(
        warehouse_load.build_facts_with_keys(dwh, warehouse_load.Batch.of(tables)),
        "Exchange",
    )
    assert shuffles and not any(
        "cost_per_delivery" in node.output().toString() for node in shuffles
    )
    sorts = find_plan_nodes(
        star.resolve_natural_keys(dwh["fact_deliveries"], dwh), "Sort"
    )
    assert not any("customer_key" in node.sortOrder().toString() for node in sorts)


def test_incremental_load_deduplicates_small_overlap_without_shuffle(
    spark, folder, configure, monkeypatch
):
    tables = make_skewed_fleet(spark, 20_000)
    dwh = Warehouse(spark, folder)
    warehouse_load.run_etl(
        tables, dwh, 1, AS_OF, F.expr("delivery_id % 10 != 0 OR delivery_id = 0")
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(
        warehouse_load,
        "append_facts",
        append_spy := Mock(wraps=warehouse_load.append_facts),
    )
    assert (
        warehouse_load.run_etl(
            tables, dwh, 2, AS_OF, F.expr("delivery_id % 10 = 0")
        ).records_loaded
        == 1999
    )
    shuffles = find_plan_nodes(append_spy.call_args.args[1], "Exchange")
    assert not any(
        "delivery_id" in node.outputPartitioning().toString() for node in shuffles
    )


def test_reconciliation_stages_under_ten_bytes_per_delivery(spark, folder):
    tables = make_skewed_fleet(spark, 20_000)
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    report_df = warehouse_upkeep.reconcile(Warehouse(spark, folder), tables)
    assert (
        0
        < sum(
            path.stat().st_size
            for path in set(shared_dir.rglob("part-*")) - existing_files
        )
        < 10 * 20_000
    )
    assert rows(report_df) == [("loaded", 20_000, 0, 80_000, 0)]
