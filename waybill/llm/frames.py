"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.session import stage_as_parquet

MAX_BROADCAST_ROWS = 1_000_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def add_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as columns, replacing any of the same name. The struct is evaluated only once."""
    temp_col = unique_column_name(df, "record")
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Adaptive query execution would only choose a broadcast join after shuffling the side with the texts.
    """
    df = stage_as_parquet(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for steps that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
