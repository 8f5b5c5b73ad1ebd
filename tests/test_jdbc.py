"""JDBC tests against an in-memory Derby database embedded in the Spark JVM, so no server is required."""

import uuid

import pytest
from pyspark.sql import functions as F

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
from waybill.plans.operational import copy_to_database
from waybill.plans.warehouse_load import run_nightly_load
from waybill.sources.fleet import open_fleet
from waybill.sources.jdbc import Database
from waybill.sources.schemas import ROUTES
from waybill.sources.warehouse import Warehouse


@pytest.fixture
def database(spark) -> Database:
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        spark, f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=4
    )


def test_round_trip_preserves_values_and_types(database):
    trips_df = table(
        "trips",
        make_trip(
            trip_id=2**63 - 1,
            arrival_datetime=time_at(microseconds=1),
            fuel_consumed_liters="99999999.99",
            status="ñ📦 ",
        ),
        {"trip_id": -(2**63), "status": ""},
        {},
    )
    database.append_rows("trips", trips_df)
    assert database["trips"].dtypes == trips_df.dtypes
    assert rows(database["trips"]) == rows(trips_df)


def test_read_partitions_are_balanced_with_skewed_key_ranges(database):
    keys = [*range(-100, 800), *range(2**60, 2**60 + 100), None]
    database.append_rows("numbers", make_df("n bigint", zip(keys)))
    result_df = database.read_query("SELECT * FROM numbers", '"n"')
    assert rows(result_df) == [(None,), *zip(keys[:-1])]
    partition_sizes = [
        size for _, size in rows(result_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 400


def test_partitioned_read_includes_rows_outside_key_table_bounds(database):
    database.append_rows("numbers", make_df("n bigint", zip(range(40))))
    result_df = database.read_query(
        'SELECT "n" * 3 - 30 AS "n" FROM numbers', '"n"', key_table="numbers"
    )
    assert rows(result_df) == list(zip(range(-30, 90, 3)))


def test_read_query_handles_empty_result(database):
    database.append_rows("numbers", make_df("n bigint", []))
    assert database.read_query("SELECT * FROM numbers", '"n"').isEmpty()


def test_nightly_load_reads_incrementally_loaded_database(spark, database, folder):
    deliveries = [
        make_delivery(-3000),
        make_delivery(),
        make_delivery(delivery_status="pending"),
    ]
    # Spark cannot write a null to a Derby VARCHAR column, so the trip needs a status.
    trips = [make_trip(status="completed")]
    for snapshot in (deliveries[:2], deliveries):
        copy_to_database(
            make_fleet(routes=[route()], trips=trips, deliveries=snapshot), database
        )
    assert rows(database["deliveries"], "delivery_id") == [(1,), (2,), (3,)]
    warehouse = Warehouse(spark, folder)
    run_nightly_load(open_fleet(spark, database.url), warehouse, 1, AS_OF)
    assert rows(warehouse["fact_deliveries"], "delivery_id", "cost_per_delivery") == [
        (2, 65000)
    ]


def test_created_table_rejects_duplicate_keys(database):
    database.create_table(ROUTES)
    database.append_rows("routes", table("routes", route()))
    with pytest.raises(Exception, match="duplicate key"):
        database.append_rows("routes", table("routes", route()))
    assert database["routes"].count() == 1


def test_connection_properties_come_from_session_config_and_are_hidden_from_repr(
    spark, configure
):
    # Dummy password used only in this test.
    configure(
        {
            "spark.waybill.jdbc.password": "made-up",
            "spark.waybill.jdbc.connections": "3",
        }
    )
    database = open_fleet(spark, "jdbc:derby:memory:unused")
    assert (database.properties, database.connections) == ({"password": "made-up"}, 3)
    assert "made-up" not in repr(database)
