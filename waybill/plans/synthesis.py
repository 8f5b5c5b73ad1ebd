"""Generate a complete, consistent synthetic dataset for load testing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from waybill.operators import synth
from waybill.plans.reporting import save_summary
from waybill.session import run_in_parallel
from waybill.sources.fleet import Store


@dataclass(frozen=True)
class DatasetSizes:
    """Row counts to generate. Deliveries and maintenance records are derived from the trips."""

    vehicles: int = 200
    drivers: int = 400
    routes: int | None = None
    trips: int = 100_000


def generate_fleet_dataset(
    store: Store, sizes: DatasetSizes, as_of: date, seed: int = synth.DEFAULT_SEED
) -> DataFrame:
    """Populate a store's empty tables in dependency order, validate them, and save and return the summary."""
    spark = store.spark
    builders = {
        "vehicles": lambda: synth.generate_vehicles(spark, sizes.vehicles, as_of, seed),
        "drivers": lambda: synth.generate_drivers(spark, sizes.drivers, as_of, seed),
        "routes": lambda: synth.generate_routes(spark, sizes.routes, seed),
        "trips": lambda: synth.generate_trips(
            store["vehicles"],
            store["drivers"],
            store["routes"],
            sizes.trips,
            as_of,
            seed,
        ),
        "deliveries": lambda: synth.generate_deliveries(
            store["trips"], store["routes"], as_of, seed
        ),
        "maintenance": lambda: synth.generate_maintenance(
            store["vehicles"], store["trips"], seed
        ),
    }
    for table_names in (
        ("vehicles", "drivers", "routes"),
        ("trips",),
        ("deliveries", "maintenance"),
    ):
        run_in_parallel(
            spark,
            lambda name: store.table(name).load_if_empty(builders[name]),
            table_names,
        )
    return save_summary(store, store.folder)
