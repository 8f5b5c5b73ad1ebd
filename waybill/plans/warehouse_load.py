"""Nightly incremental and full loads of the star schema.

There is no transaction across tables. Instead, dimensions are written before facts, each write
is atomic, and each step skips data that is already stored. An interrupted load can therefore
be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.operators import dimensions, etl
from waybill.operators.ordered import assign_surrogate_keys, get_max_key
from waybill.operators.relational import lookup, filter_by_batch_keys
from waybill.session import run_in_parallel, stage_as_parquet
from waybill.sources import files
from waybill.sources.fleet import Fleet
from waybill.sources.warehouse import Warehouse, format_batch_name

log = logging.getLogger(__name__)

CALENDAR_DIMENSIONS = ("dim_date", "dim_time")
FLEET_DIMENSIONS = ("dim_route", "dim_vehicle", "dim_driver")


@dataclass(frozen=True)
class Batch:
    """Inputs to one load: completed deliveries, the trips and routes to join them to, and the business rules."""

    deliveries: DataFrame
    trips: DataFrame
    routes: DataFrame
    terms: etl.BusinessRules
    is_sliver: bool = False

    @classmethod
    def of(
        cls,
        source: Fleet,
        predicate: Column | None = None,
        rules: etl.BusinessRules = etl.DEFAULT_BUSINESS_RULES,
    ) -> Batch:
        deliveries = etl.filter_completed_deliveries(source["deliveries"])
        return cls(
            deliveries if predicate is None else deliveries.filter(predicate),
            source["trips"],
            source["routes"],
            rules,
        )

    def staged(self) -> Batch:
        """Return a copy with the deliveries and their trips staged, for a batch much smaller than its source.

        The large tables are then scanned once, and every step sees the same snapshot of a live database.
        """
        deliveries = stage_as_parquet(self.deliveries.drop("delivery_address"))
        trips = stage_as_parquet(
            filter_by_batch_keys(self.trips, deliveries, "trip_id")
        )
        return replace(self, deliveries=deliveries, trips=trips, is_sliver=True)


@dataclass
class LoadRun:
    """Metrics and error details for one load attempt."""

    batch_id: int
    started_at: datetime = field(default_factory=clock.utc_now)
    seconds: float = 0.0
    records_extracted: int = 0
    records_transformed: int = 0
    records_loaded: int = 0
    errors: int = 0
    error: str | None = None


def load_dimension(warehouse: Warehouse, name: str, source: Fleet, as_of: date) -> bool:
    """Load a calendar or fleet dimension if it is empty, and return whether it was loaded."""

    def add_surrogate_keys(df: DataFrame, entity: str) -> DataFrame:
        return assign_surrogate_keys(df, [f"{entity}_id"], f"{entity}_key")

    builders = {
        "dim_date": lambda: dimensions.dim_date(warehouse.spark),
        "dim_time": lambda: dimensions.dim_time(warehouse.spark),
        "dim_route": lambda: add_surrogate_keys(
            dimensions.dim_route(source["routes"]), "route"
        ),
        "dim_vehicle": lambda: add_surrogate_keys(
            dimensions.dim_vehicle(source["vehicles"], as_of), "vehicle"
        ),
        "dim_driver": lambda: add_surrogate_keys(
            dimensions.dim_driver(source["drivers"], as_of), "driver"
        ),
    }
    return warehouse.table(name).load_if_empty(builders[name])


def load_customers(warehouse: Warehouse, batch: DataFrame, as_of: date) -> None:
    """Append the batch's customers with new names, assigning surrogate keys above the current maximum."""
    table = warehouse.table("dim_customer")
    existing = table.read()
    new_rows = dimensions.dim_customer(batch, existing, as_of)
    with_keys = assign_surrogate_keys(
        new_rows,
        ["customer_name", "city"],
        "customer_key",
        get_max_key(existing, "customer_key"),
    )
    table.append(with_keys.withColumn("customer_id", F.col("customer_key")))


def build_facts_with_keys(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Build the batch's facts with surrogate keys from the current dimensions; unmatched keys are null.

    Each delivery is stored once, so its ID is already a unique and stable fact key. Generating keys
    for the largest table would only add a shuffle.

    Customers are joined first, while the rows are narrow, using a hash join to avoid sorting the rows of
    a skewed customer key. The facts then come out ordered by trip, which compresses well.
    """
    trips = (
        etl.with_delivery_counts(batch.trips, batch.deliveries)
        .filter("deliveries_in_trip IS NOT NULL")
        .join(
            warehouse["dim_route"].select("route_id", "route_key"), "route_id", "left"
        )
        .join(
            warehouse["dim_vehicle"].select("vehicle_id", "vehicle_key"),
            "vehicle_id",
            "left",
        )
        .join(
            warehouse["dim_driver"]
            .filter("is_current")
            .select("driver_id", "driver_key"),
            "driver_id",
            "left",
        )
    )
    customers = warehouse["dim_customer"]
    if batch.is_sliver:
        customers = filter_by_batch_keys(customers, batch.deliveries, "customer_name")
    deliveries = lookup(
        batch.deliveries,
        dimensions.get_customer_keys(customers).hint("shuffle_hash"),
        "customer_name",
    )
    return etl.to_fact_rows(
        etl.transform(deliveries, trips, batch.routes, batch.terms)
    ).selectExpr(
        "*",
        "delivery_id AS delivery_key",
        "vehicle_key IS NULL AS loaded_without_vehicle",
        "driver_key IS NULL AS loaded_without_driver",
    )


def append_facts(
    warehouse: Warehouse,
    facts: DataFrame,
    batch_id: int,
    loaded_at: datetime | None = None,
) -> None:
    """Append keyed facts with audit columns as one batch, unless that batch is already stored."""
    audit_columns = {
        "etl_batch_id": F.lit(batch_id),
        "etl_timestamp": clock.timestamp_lit(loaded_at or clock.utc_now()),
    }
    warehouse.facts.append(
        facts.withColumns(audit_columns), format_batch_name(batch_id)
    )


def _get_candidate_customers(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Return customer names and cities from the batch's facts, covering at least all names not yet stored.

    Large batches filter out existing names before the city lookup, so a rerun has very little to process.
    """
    deliveries = batch.deliveries.filter(etl.is_valid_weight(batch.terms))

    def with_city(df: DataFrame) -> DataFrame:
        return etl.with_trip_and_route(df, batch.trips, batch.routes).select(
            "customer_name", "destination_city"
        )

    if not warehouse.table("dim_customer").writes():
        return with_city(deliveries)
    if not batch.is_sliver:
        new_names = stage_as_parquet(
            dimensions.find_new_customer_names(deliveries, warehouse["dim_customer"])
        ).toDF("unknown_name")
        deliveries = deliveries.join(
            new_names, F.expr("customer_name <=> unknown_name"), "left_semi"
        )
    return stage_as_parquet(with_city(deliveries).distinct())


def _load_batch(
    warehouse: Warehouse, source: Fleet, batch: Batch, as_of: date, run: LoadRun
) -> None:
    """Load the dimensions the batch needs and then its new facts, recording row counts in ``run``.

    Counts and customers come from column-pruned scans, so the wide fact rows are computed only once,
    at write time, and never cached.
    """
    trip_stats = batch.deliveries.groupBy("trip_id").agg(
        F.expr("count(*) AS extracted"),
        F.count_if(etl.is_valid_weight(batch.terms)).alias("transformed"),
        F.expr("min(delivery_id) AS low"),
        F.expr("max(delivery_id) AS high"),
    )
    with_routes = etl.with_trip_and_route(trip_stats, batch.trips, batch.routes)
    batch_stats = with_routes.selectExpr(
        "sum(extracted)", "sum(transformed)", "min(low)", "max(high)"
    ).first()
    run.records_extracted, run.records_transformed, min_id, max_id = (
        value or 0 for value in batch_stats
    )

    def load_table(name: str) -> None:
        if name == "dim_customer":
            load_customers(warehouse, _get_candidate_customers(warehouse, batch), as_of)
        else:
            load_dimension(warehouse, name, source, as_of)

    required_dimensions = (
        (*FLEET_DIMENSIONS, "dim_customer") if run.records_transformed else ()
    )
    run_in_parallel(
        warehouse.spark, load_table, CALENDAR_DIMENSIONS + required_dimensions
    )

    new_facts = build_facts_with_keys(warehouse, batch)
    if warehouse.facts.writes():
        # Filter by ID rather than date, so a delivery whose schedule was corrected is still deduplicated.
        existing_ids = (
            warehouse["fact_deliveries"]
            .select("delivery_id")
            .filter(f"delivery_id BETWEEN {min_id} AND {max_id}")
        )
        # Stage the duplicates so Spark knows how few there are and can avoid shuffling the batch for the anti join.
        duplicate_ids = stage_as_parquet(
            filter_by_batch_keys(existing_ids, batch.deliveries, "delivery_id")
        )
        new_facts = new_facts.join(duplicate_ids, "delivery_id", "left_anti")
    append_facts(warehouse, new_facts, run.batch_id, run.started_at)
    run.records_loaded = warehouse.facts.read_batch(
        format_batch_name(run.batch_id)
    ).count()


def _run_load_attempt(
    source: Fleet,
    warehouse: Warehouse,
    batch_id: int,
    as_of: date,
    extract: Callable[[], Batch],
) -> LoadRun:
    run = LoadRun(batch_id)
    try:
        if not warehouse.facts.has(format_batch_name(batch_id)):
            _load_batch(warehouse, source, extract(), as_of, run)
    except Exception as exc:
        run.errors, run.error = 1, f"{type(exc).__name__}: {exc}".partition("\n")[0]
        raise
    finally:
        run.seconds = (clock.utc_now() - run.started_at).total_seconds()
        log.info("warehouse load ended: %s", run)
        run_log_path = f"{warehouse.runs_folder}/{run.started_at:%Y%m%dT%H%M%S%f}-{format_batch_name(batch_id)}.json"
        files.write_json(warehouse.spark, run_log_path, asdict(run))
    return run


def run_etl(
    source: Fleet,
    warehouse: Warehouse,
    batch_id: int,
    as_of: date,
    predicate: Column | None = None,
    rules: etl.BusinessRules = etl.DEFAULT_BUSINESS_RULES,
) -> LoadRun:
    """Load completed deliveries, optionally filtered by ``predicate``, and record the attempt.

    A failed step aborts the run and its exception is re-raised. Rerunning a completed batch loads nothing.
    """
    return _run_load_attempt(
        source, warehouse, batch_id, as_of, lambda: Batch.of(source, predicate, rules)
    )


def run_nightly_load(
    source: Fleet,
    warehouse: Warehouse,
    batch_id: int,
    as_of: date,
    hours: int = 24,
    rules: etl.BusinessRules = etl.DEFAULT_BUSINESS_RULES,
) -> LoadRun:
    """Like ``run_etl``, but load only deliveries scheduled within ``hours`` of the latest scheduled time."""

    def extract() -> Batch:
        return Batch.of(
            source,
            scheduled_within(get_latest_scheduled_time(source, as_of), hours),
            rules,
        ).staged()

    return _run_load_attempt(source, warehouse, batch_id, as_of, extract)


def load_trips(
    source: Fleet, warehouse: Warehouse, batch_id: int, as_of: date, trip_ids: DataFrame
) -> LoadRun:
    """Like ``run_etl``, but load only deliveries for the given trips, regardless of age."""

    def extract() -> Batch:
        full_batch = Batch.of(source)
        return replace(
            full_batch,
            deliveries=filter_by_batch_keys(full_batch.deliveries, trip_ids, "trip_id"),
        ).staged()

    return _run_load_attempt(source, warehouse, batch_id, as_of, extract)


def get_latest_scheduled_time(source: Fleet, as_of: date) -> Column:
    """Return the latest scheduled delivery time as a literal, so all steps of a load use the same value.

    Rows from the day before ``as_of`` onward are searched first, which lets the source skip older data.
    """
    deliveries = source["deliveries"]
    max_expr = "string(max(scheduled_datetime))"
    recent = deliveries.filter(
        F.col("scheduled_datetime") >= clock.timestamp_lit(as_of - timedelta(days=1))
    )
    latest = (
        recent.selectExpr(max_expr).first()[0]
        or deliveries.selectExpr(max_expr).first()[0]
    )
    return F.lit(latest).cast("timestamp_ntz")


def scheduled_within(latest: Column, hours: int) -> Column:
    """Return the lookback predicate for a load: scheduled at most ``hours`` before ``latest``."""
    return F.col("scheduled_datetime") >= latest - clock.minutes_interval(60 * hours)
