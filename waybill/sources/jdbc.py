"""Parallel JDBC reads and writes for the operational database."""

from __future__ import annotations

import math
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from waybill.sources.schemas import SPECS_BY_NAME, TableSpec
from waybill.sources.table import create_empty_df

CONFIG_PREFIX = "spark.waybill.jdbc."
_RANGES_PER_PARTITION = 16


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class Database:
    """A JDBC database with a limit on concurrent ``connections`` per job.

    ``properties``, such as ``user`` and ``password``, are passed to Spark's JDBC source. Implements
    ``Fleet`` by reading entire operational tables: ``database["trips"]``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str) -> Database:
        """Take ``connections`` and the properties from the session, as in ``spark.waybill.jdbc.password``."""
        settings = spark.conf.getAll.items()
        properties = {
            name.removeprefix(CONFIG_PREFIX): value
            for name, value in settings
            if name.startswith(CONFIG_PREFIX)
        }
        connections = int(properties.pop("connections", cls.connections))
        return cls(spark, url, properties, connections)

    def __getitem__(self, name: str) -> DataFrame:
        spec = SPECS_BY_NAME[name]
        return spec.with_defaults(
            self.read_query(f"SELECT * FROM {name}", f'"{spec.key}"')
        )

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows, such as ``CREATE INDEX``."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(statement)

    def create_table(self, spec: TableSpec) -> None:
        """Create a table with its declared types, VARCHAR lengths and a unique key, if it does not exist."""
        column_types = ", ".join(
            f"{col.name} VARCHAR({col.max_length})"
            for col in spec.fields
            if col.max_length
        )
        options = (
            {**self._options(), "createTableColumnTypes": column_types}
            if column_types
            else self._options()
        )
        try:
            create_empty_df(self.spark, spec.schema).write.jdbc(
                self.url, spec.name, properties=options
            )
        except AnalysisException as error:
            # Match on the message because Spark has no stable error condition name for this case.
            if "already exists" not in str(error):
                raise
        else:
            self.execute(
                f'CREATE UNIQUE INDEX {spec.name}_key ON {spec.name} ("{spec.key}")'
            )

    def append_rows(self, table_name: str, df: DataFrame) -> None:
        """Bulk insert rows, creating the table if needed.

        Each task runs in one transaction. Spark retries a task that is lost just after committing; with a
        unique key, such as the one ``create_table`` adds, the retry fails the job instead of inserting duplicates.
        """
        options = {
            **self._options(),
            "batchsize": "10000",
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table_name, "append", options)

    def read_query(
        self, query: str, partition_col: str, key_table: str | None = None
    ) -> DataFrame:
        """Read a query result in roughly equal partitions that cover every row exactly once.

        ``partition_col`` is an integer result column, ideally indexed, cased and quoted as the database expects.
        Computing the partition bounds runs the query a few extra times, unless ``key_table`` names the
        column's source table.
        """
        bounds = self._cuts(key_table or f"({query}) source_rows", partition_col)
        predicates = [
            f"{partition_col} >= {low} AND {partition_col} < {high}"
            for low, high in pairwise(bounds)
        ]
        if bounds:
            predicates += [
                f"{partition_col} < {bounds[0]} OR {partition_col} IS NULL",
                f"{partition_col} >= {bounds[-1]}",
            ]
        return self._read(query, predicates or None)

    def _options(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.properties}

    def _read(self, query: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            f"({query}) result_rows",
            predicates=predicates,
            properties=self._options(),
        )

    def _cuts(self, source: str, key_col: str) -> list[int]:
        """Compute partition lower bounds. IDs are unevenly distributed, so a fixed stride would cause skew."""
        keys_sql = f"SELECT {key_col} AS k FROM {source} WHERE {key_col} IS NOT NULL"
        pending = self._ranges(f"({keys_sql}) all_keys")
        rows_per_partition = math.ceil(
            sum(bucket.rows for bucket in pending) / self.connections
        )
        bounds, cumulative_rows = [], 0
        while pending:
            bucket = pending.pop()
            if bucket.rows > rows_per_partition and bucket.low < bucket.high:
                width = (bucket.high - bucket.low) // (
                    self.connections * _RANGES_PER_PARTITION
                ) + 1
                stride_sql = f"SELECT k, k - MOD(k, {width}) AS stride FROM ({keys_sql}) all_keys"
                pending += self._ranges(
                    f"({stride_sql} WHERE k BETWEEN {bucket.low} AND {bucket.high}) part GROUP BY stride"
                )
                continue
            if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
                bounds.append(bucket.low)
            cumulative_rows += bucket.rows
        return bounds

    def _ranges(self, source: str) -> list[_KeyRange]:
        """Return key ranges with row counts, highest first. The database aggregates, so few rows are collected."""
        stats = self._read(
            f"SELECT MIN(k) AS low_key, MAX(k) AS high_key, COUNT(*) AS n FROM {source}"
        ).collect()
        return sorted(
            (_KeyRange(*map(int, row)) for row in stats if row[2]), reverse=True
        )
