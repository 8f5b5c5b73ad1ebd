"""Schemas for the fleet's input tables, including constraints that Parquet cannot enforce."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` is the referenced table, whose key has the same name."""

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: object = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def unique_codes(self) -> list[str]:
        """The columns with a unique constraint, excluding the primary key."""
        return [field.name for field in self.fields[1:] if field.unique]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema. Missing optional columns get their defaults; explicit nulls are preserved."""
        input_cols = set(df.columns)
        missing_fields = [
            field for field in self.fields if field.name not in input_cols
        ]
        if missing_required := [
            field.name for field in missing_fields if field.required
        ]:
            raise ValueError(
                f"rows for {self.name} lack the required columns {missing_required}"
            )
        filled_df = df.withColumns(
            {field.name: F.lit(field.default) for field in missing_fields}
        )
        return filled_df.select(
            *(F.col(field.name).cast(field.type) for field in self.fields)
        )


def _table(name: str, *fields: Field) -> TableSpec:
    return TableSpec(name, fields)


def _key(name: str, data_type: str = "bigint") -> Field:
    return Field(name, data_type, required=True, unique=True)


def _change_feed_spec(name: str, source_spec: TableSpec) -> TableSpec:
    """Build the spec for a change feed in which each record is a full source row with an effective date."""
    return _table(
        name,
        Field("change_id", "bigint", required=True),
        Field("effective_date", "date", required=True),
        *(
            Field(field.name, field.type, field.required)
            for field in source_spec.fields
        ),
    )


VEHICLES = _table(
    "vehicles",
    _key("vehicle_id"),
    Field("license_plate", "string", required=True, unique=True, max_length=20),
    Field("vehicle_type", "string", required=True, max_length=50),
    Field("capacity_kg", AMOUNT_TYPE),
    Field("fuel_type", "string", max_length=20),
    Field("acquisition_date", "date"),
    Field("status", "string", max_length=20, default="active"),
)

DRIVERS = _table(
    "drivers",
    _key("driver_id"),
    Field("employee_code", "string", required=True, unique=True, max_length=20),
    Field("first_name", "string", required=True, max_length=100),
    Field("last_name", "string", required=True, max_length=100),
    Field("license_number", "string", required=True, unique=True, max_length=50),
    Field("license_expiry", "date"),
    Field("phone", "string", max_length=20),
    Field("hire_date", "date"),
    Field("status", "string", max_length=20, default="active"),
)

ROUTES = _table(
    "routes",
    _key("route_id"),
    Field("route_code", "string", required=True, unique=True, max_length=20),
    Field("origin_city", "string", required=True, max_length=100),
    Field("destination_city", "string", required=True, max_length=100),
    Field("distance_km", AMOUNT_TYPE),
    Field("estimated_duration_hours", "decimal(5,2)"),
    Field("toll_cost", AMOUNT_TYPE, default=0),
)

TRIPS = _table(
    "trips",
    _key("trip_id"),
    Field("vehicle_id", "bigint", parent="vehicles"),
    Field("driver_id", "bigint", parent="drivers"),
    Field("route_id", "bigint", parent="routes"),
    Field("departure_datetime", "timestamp_ntz", required=True),
    Field("arrival_datetime", "timestamp_ntz"),
    Field("fuel_consumed_liters", AMOUNT_TYPE),
    Field("total_weight_kg", AMOUNT_TYPE),
    Field("status", "string", max_length=20, default="in_progress"),
)

DELIVERIES = _table(
    "deliveries",
    _key("delivery_id"),
    Field("trip_id", "bigint", parent="trips"),
    Field("tracking_number", "string", required=True, unique=True, max_length=50),
    Field("customer_name", "string", required=True, max_length=200),
    Field("delivery_address", "string", required=True),
    Field("package_weight_kg", AMOUNT_TYPE),
    Field("scheduled_datetime", "timestamp_ntz"),
    Field("delivered_datetime", "timestamp_ntz"),
    Field("delivery_status", "string", max_length=20, default="pending"),
    Field("recipient_signature", "boolean", default=False),
)

MAINTENANCE = _table(
    "maintenance",
    _key("maintenance_id"),
    Field("vehicle_id", "bigint", parent="vehicles"),
    Field("maintenance_date", "date", required=True),
    Field("maintenance_type", "string", required=True, max_length=50),
    Field("description", "string"),
    Field("cost", AMOUNT_TYPE),
    Field("next_maintenance_date", "date"),
    Field("performed_by", "string", max_length=200),
)

DELIVERIES_STATUS = _table(
    "deliveries_status",
    _key("delivery_id", "string"),
    Field("tracking_number", "string"),
    Field("status", "string"),
    Field("delivered_datetime", "string"),
)

ROUTES_WAYPOINTS = _table(
    "routes_waypoints",
    _key("route_id", "string"),
    Field("waypoints", "array<struct<lat:double,lon:double>>"),
)

APP_REQUESTS = _table(
    "app_requests",
    Field("request_id", "bigint", required=True),
    Field("received_at", "timestamp_ntz", required=True),
    Field("logged_at", "timestamp_ntz", required=True),
    Field("endpoint", "string", required=True),
    Field("event_json", "string"),
    Field("duration_ms", "int"),
)

DELIVERY_INTAKE = _table(
    "delivery_intake",
    _key("line_id"),
    Field("trip_id", "bigint"),
    Field("tracking_number", "string"),
    Field("customer_name", "string"),
    Field("delivery_address", "string"),
    Field("package_weight_kg", "string"),
    Field("scheduled_datetime", "string"),
)

VEHICLE_CHANGES = _change_feed_spec("vehicle_changes", VEHICLES)
DRIVER_CHANGES = _change_feed_spec("driver_changes", DRIVERS)

# Operational tables grouped by dependency level: foreign keys only reference tables in earlier levels.
TABLE_DEPENDENCY_LEVELS = (
    (VEHICLES, DRIVERS, ROUTES),
    (TRIPS, MAINTENANCE),
    (DELIVERIES,),
)
OPERATIONAL_SPECS = (VEHICLES, DRIVERS, ROUTES, TRIPS, DELIVERIES, MAINTENANCE)
FEED_SPECS = (
    DELIVERIES_STATUS,
    ROUTES_WAYPOINTS,
    APP_REQUESTS,
    DELIVERY_INTAKE,
    VEHICLE_CHANGES,
    DRIVER_CHANGES,
)

OPERATIONAL_TABLE_NAMES = tuple(spec.name for spec in OPERATIONAL_SPECS)
SPECS_BY_NAME = {spec.name: spec for spec in OPERATIONAL_SPECS + FEED_SPECS}
