"""Argument definitions and output helpers shared by the CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser
from datetime import date

from pyspark.sql import DataFrame

from waybill.functions.clock import utc_now
from waybill.operators.synth import DEFAULT_SEED
from waybill.plans.synthesis import DatasetSizes
from waybill.queries.catalog import QUERIES
from waybill.streaming import incidents, totals

MONITORS = {
    "health": totals.endpoint_health,
    "positions": totals.latest_positions,
    "episodes": incidents.deviation_episodes,
    "silences": incidents.silent_vehicles,
    "alert-etas": incidents.alerts_with_eta,
}

ARGUMENTS = {
    "source": {
        "help": "the fleet's tables: an export, a store, catalog:<database> or a jdbc: URL"
    },
    "export": {"help": "a folder with one Parquet file or folder per table"},
    "store": {"help": "the folder of the operational store"},
    "warehouse": {"help": "the folder of the warehouse"},
    "service": {"help": "the folder of the stream's tables and progress"},
    "models": {"help": "the folder of the trained models"},
    "target": {"help": "the folder to write to"},
    "url": {"help": "the jdbc: URL of a database"},
    "dump": {"help": "the folder for the text files"},
    "snapshots": {"help": "the folder of the snapshots"},
    "snapshot_id": {"help": "the snapshot's time as yyyyMMddHHmmss"},
    "landing": {"help": "the folder in which new Parquet files appear"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "a name that the command 'queries' lists",
    },
    "statement": {"help": "a statement in Spark SQL"},
    "as_of": {
        "type": date.fromisoformat,
        "default": utc_now().date(),
        "help": "stands in for today",
    },
    "held_out_from": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day not to train on",
    },
    "batch": {
        "required": True,
        "help": "a name for this input, by which a rerun is recognised",
    },
    "batch_id": {
        "type": int,
        "required": True,
        "help": "higher for each load; the same to finish a stopped one",
    },
    "hours": {
        "type": int,
        "default": 24,
        "help": "how far to reach back from the latest schedule",
    },
    "backfill": {
        "action": "store_true",
        "help": "load whatever is missing from all history, not just the last day",
    },
    "keep_days": {
        "type": int,
        "default": 30,
        "help": "how far back every state must stay readable",
    },
    "every": {
        "help": "keep running at an interval such as '1 minute', instead of catching up once"
    },
    "monitor": {
        "action": "append",
        "default": [],
        "choices": list(MONITORS),
        "help": "also keep this table",
    },
    "output": {
        "help": "a new folder for the result as Parquet, instead of showing its first rows"
    },
    "database": {
        "required": True,
        "help": "the name of the database in Spark's catalog",
    },
    "buckets": {
        "type": int,
        "required": True,
        "help": "enough for one task to read each",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the same seed gives the same rows",
    },
    "vehicles": {
        "type": int,
        "default": DatasetSizes.vehicles,
        "help": "how many to make",
    },
    "drivers": {
        "type": int,
        "default": DatasetSizes.drivers,
        "help": "how many to make",
    },
    "trips": {"type": int, "default": DatasetSizes.trips, "help": "how many to make"},
}


def add_argument(parser: ArgumentParser, name: str, is_option: bool) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}" if is_option else name, **ARGUMENTS[name]
    )


def save_or_show(df: DataFrame, output_path: str | None = None) -> None:
    """Write ``df`` as Parquet to a new folder at ``output_path``, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(60, truncate=60)
