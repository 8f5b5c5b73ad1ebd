from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import time_at, make_df, rows
from waybill.session import make_scratch_folder, get_shared_folder
from waybill.sources.fleet import Export, Store, open_fleet
from waybill.sources.keyed import KeyedTable
from waybill.sources.table import TableLayout, Table

SCHEMA = "id int, day date"


def numbers(*row_ids: int):
    return make_df(
        SCHEMA, [(row_id, date(2024, 1, 1 + row_id // 10)) for row_id in row_ids]
    )


def ids(df) -> list[int]:
    return [row_id for (row_id,) in rows(df, "id")]


def test_writes_accumulate_and_earlier_versions_remain_readable(spark, folder):
    table = Table(spark, folder, SCHEMA)
    assert ids(table.read()) == []
    table.append(numbers(1), "a")
    table.append(numbers(9), "a")
    table.append(numbers(2))
    table.replace(table.read().filter("id = 2"))
    assert [ids(table.read(version=version)) for version in (1, 2, None)] == [
        [1],
        [1, 2],
        [2],
    ]
    assert [len(table.unused_folders(version)) for version in (2, 3)] == [0, 2]


def test_uncommitted_write_is_ignored_and_does_not_block_retry(spark, folder):
    table = Table(spark, folder, SCHEMA)
    table.append(numbers(1))
    uncommitted_writer = numbers(7).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{folder}/write=00000002-replace-b")
    assert ids(table.read()) == [1]
    table.replace(numbers(2), "b")
    assert ids(table.read()) == [2]


def test_load_if_empty_seeds_table_after_empty_write(spark, folder):
    table = Table(spark, folder, SCHEMA)
    table.append(numbers())
    assert [
        table.load_if_empty(lambda: numbers(1)),
        table.load_if_empty(lambda: numbers(2)),
    ] == [True, False]
    assert ids(table.read()) == [1]


def test_partitions_are_overwritten_and_compacted_independently(spark, folder):
    table = Table(spark, folder, SCHEMA, TableLayout("day"))
    for batch in ((1, 11), (2, 21), (), (22,)):
        table.append(numbers(*batch))
    table.replace_periods(numbers(3))
    table.compact()
    assert ids(table.read()) == [3, 11, 21, 22]
    assert len(table.read().inputFiles()) == 3
    assert ids(table.read("2024-01-03".__eq__)) == [21, 22]


def test_rejects_path_traversal_in_batch_name(spark, folder):
    with pytest.raises(ValueError, match="batch name"):
        Table(spark, folder, SCHEMA).append(numbers(1), "../elsewhere")


def test_upsert_keeps_highest_precedence_row_regardless_of_arrival_order(spark, folder):
    schema = "id int, time timestamp_ntz, rank int"
    table = KeyedTable(
        spark, folder, schema, keys=["id"], time="time", precedence=["rank"]
    )
    old_time = time_at(days=-400)
    batches = (
        [(1, time_at(), 5), (1, time_at(), 4), (2, old_time, None)],
        [(1, time_at(), 3), (2, old_time, 1)],
        [(1, time_at(), 5)],
        [],
    )
    for batch in batches:
        table.upsert(make_df(schema, batch))
    assert rows(table.read()) == [(1, time_at(), 5), (2, old_time, 1)]
    assert table.log.read().count() == 3
    table.compact()
    assert rows(table.log.read().drop("period")) == [
        (1, time_at(), 5),
        (2, old_time, 1),
    ]


def test_omitted_columns_use_defaults_and_explicit_nulls_are_preserved(spark, folder):
    store = Store(spark, folder)
    required_schema = "trip_id int, departure_datetime timestamp_ntz"
    store.append_rows("trips", make_df(required_schema, [(1, time_at())]))
    store.append_rows(
        "trips",
        make_df(required_schema, [(0, time_at())])
        .drop("trip_id")
        .withColumn("status", F.lit(None)),
    )
    assert rows(store["trips"], "trip_id", "status", "route_id") == [
        (1, "in_progress", None),
        (2, None, None),
    ]
    with pytest.raises(ValueError, match="departure_datetime"):
        store.append_rows("trips", make_df("trip_id int", [(3,)]))


def test_open_fleet_detects_export_or_store_layout(spark, folder, small_export):
    assert isinstance(open_fleet(spark, small_export), Export)
    with pytest.raises(FileNotFoundError):
        open_fleet(spark, folder)
    Path(folder, "trips").mkdir()
    assert isinstance(open_fleet(spark, folder), Store)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = make_scratch_folder(spark, "test")
    second = make_scratch_folder(spark, "test")
    assert first != second and second.startswith(f"{get_shared_folder(spark)}/")
