"""Builders for small test tables. All names, codes and events are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.operators.decoding import decode_requests
from waybill.sources.schemas import SPECS_BY_NAME

AS_OF = date(2024, 9, 1)
NOON = datetime(2024, 8, 30, 12)


def time_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


def make_arrow_table(schema: str, values: Iterable[Sequence]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {
            f.name: _coerce_value(value, f.type)
            for f, value in zip(fields, row, strict=True)
        }
        for row in values
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(schema: str, values: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples. Decimals may be given as numbers, and dates and timestamps as ISO strings."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, values), schema
    )


def _fill_defaults(name: str, records: Sequence[dict]) -> list[list]:
    spec = SPECS_BY_NAME[name]
    filled_rows = []
    for row_number, record in enumerate(records, start=1):
        assert set(record) <= set(spec.columns), set(record) - set(spec.columns)
        defaults = {
            "bigint": row_number,
            "string": f"text-{row_number}",
            "date": NOON.date(),
            "timestamp_ntz": NOON,
        }
        filled_rows.append(
            [
                record.get(f.name, defaults[f.type] if f.required else None)
                for f in spec.fields
            ]
        )
    return filled_rows


def table(name: str, *records: dict) -> DataFrame:
    """Build an input table from partial records.

    Unless specified, ids increment from 1, other required columns get defaults, and optional columns are null.
    """
    return make_df(SPECS_BY_NAME[name].schema, _fill_defaults(name, records))


def make_arrow_input_table(name: str, *records: dict) -> pa.Table:
    return make_arrow_table(SPECS_BY_NAME[name].schema, _fill_defaults(name, records))


def make_fleet(**tables: Sequence[dict]) -> dict[str, DataFrame]:
    """Build all input tables, leaving unspecified ones empty."""
    return {name: table(name, *tables.get(name, ())) for name in SPECS_BY_NAME}


def make_trip(start: float = 0, end: float | None = 120, **columns: object) -> dict:
    """Build a trip with vehicle, driver and route ids defaulting to 1. Times are in minutes from ``NOON``."""
    times = {
        "departure_datetime": time_at(start),
        "arrival_datetime": None if end is None else time_at(end),
    }
    return {
        "vehicle_id": 1,
        "driver_id": 1,
        "route_id": 1,
        "fuel_consumed_liters": 10,
        **times,
        **columns,
    }


def make_delivery(
    scheduled: float = 0, late: float | None = 0, **columns: object
) -> dict:
    """Build a delivery record, defaulting to a completed 4 kg delivery on trip 1."""
    times = {
        "scheduled_datetime": time_at(scheduled),
        "delivered_datetime": None if late is None else time_at(scheduled + late),
    }
    return {
        "trip_id": 1,
        "package_weight_kg": 4,
        "delivery_status": "delivered",
        **times,
        **columns,
    }


def route(city: str = "Cali", km: float | None = 100, **columns: object) -> dict:
    return {"destination_city": city, "distance_km": km, "toll_cost": 15000, **columns}


def make_request(
    request_id: int, endpoint: str, minutes: float = 0, **payload: object
) -> dict:
    """Build a request log record. Tuples in the payload are encoded as lat/lon points."""
    fields = {
        k: {"lat": v[0], "lon": v[1]} if isinstance(v, tuple) else v
        for k, v in payload.items()
    }
    event = json.dumps({"body": json.dumps(fields)})
    return {
        "request_id": request_id,
        "endpoint": endpoint,
        "received_at": time_at(minutes),
        "event_json": event,
    }


def eta_call(
    request_id: int, minutes: float = 0, position: tuple = (0, 0), **payload: object
) -> dict:
    defaults = {"vehicle_id": "1", "current_location": position, "destination": (3, 4)}
    return make_request(request_id, "eta", minutes, **{**defaults, **payload})


def make_deviation_request(
    request_id: int, minutes: float = 0, position: tuple = (1, 0), **payload: object
) -> dict:
    defaults = {"vehicle_id": "1", "current_location": position, "route_id": "1"}
    return make_request(request_id, "deviation", minutes, **{**defaults, **payload})


def make_decoded_requests(*requests: dict) -> DataFrame:
    return decode_requests(table("app_requests", *requests))


def make_waypoints_df(routes: dict[str, Sequence | None]) -> DataFrame:
    return make_df(SPECS_BY_NAME["routes_waypoints"].schema, routes.items())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or the selected columns, as sorted tuples with nulls first."""
    records = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
