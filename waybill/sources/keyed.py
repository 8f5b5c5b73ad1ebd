"""Keyed, time-partitioned tables designed for frequent, small, out-of-order upserts."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.operators.relational import get_latest_by_key, filter_by_batch_keys
from waybill.session import cached
from waybill.sources.table import TableLayout, Table


def _week_partition_sql(time: str) -> str:
    """Return the SQL expression for a timestamp's partition value: the date of that week's Monday."""
    return f"string(trunc(to_date({time}), 'week'))"


class KeyedTable:
    """A merge-on-read table with one row per key. A key's ``time`` value must never change.

    With ``precedence``, the row that ranks highest on those columns is kept for each key. Otherwise the
    first row stored is kept, and rows that share a key within one write must be exact duplicates.
    Upserts append only new or higher-precedence rows, so they are idempotent and their cost scales with
    batch size rather than table size. Reads filter out superseded rows; ``compact`` drops them permanently.

    The table is partitioned by week, and files are sorted by time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        keys: Sequence[str],
        time: str,
        precedence: Sequence[str] = (),
    ):
        self.log = Table(
            spark, path, schema, TableLayout(_week_partition_sql(time), sort_by=(time,))
        )
        self.keys = list(dict.fromkeys([*keys, time]))
        self.time = time
        self.precedence = list(precedence)

    def read(self) -> DataFrame:
        """Read all current rows. Partitions from a single write are already deduplicated and need no shuffle."""
        if not self.precedence:
            return self._current(self.log.read())
        version = self.log.version()
        fragmented_weeks = self.log.scattered_periods(version=version)
        unfragmented_df = self.log.read(
            lambda week: week not in fragmented_weeks, version
        ).drop("period")
        return unfragmented_df.unionByName(
            self._current(self.log.read(fragmented_weeks.__contains__, version))
        )

    def since(self, start_date: date) -> DataFrame:
        """Read the current rows on or after ``start_date``."""
        week_start = str(start_date - timedelta(days=start_date.weekday()))
        recent_df = self.log.read(lambda week: week >= week_start)
        return self._current(
            recent_df.filter(F.col(self.time) >= clock.timestamp_lit(start_date))
        )

    def around(self, df: DataFrame, margin_minutes: int) -> DataFrame:
        """Read the current rows within ``margin_minutes`` of any timestamp in ``df``. May include extra rows."""
        return self._current(self._logged_around(df, margin_minutes))

    def upsert(self, df: DataFrame, batch_name: str = "") -> None:
        """Append the rows that have a new key or higher precedence than the stored row."""
        if self.log.has(batch_name):
            return
        df = self.log.conform(df)
        incoming_df = (
            get_latest_by_key(df, self.keys, self.precedence)
            if self.precedence
            else df.distinct()
        )
        if not self.log.writes():
            self.log.append(incoming_df, batch_name)
            return
        conditions = [f"new.{key} = old.{key}" for key in self.keys]
        if self.precedence:
            old_cols, new_cols = (
                ", ".join(f"{alias}.{name}" for name in self.precedence)
                for alias in ("old", "new")
            )
            conditions.append(f"struct({old_cols}) >= struct({new_cols})")
        with cached(incoming_df):
            existing_df = filter_by_batch_keys(
                self._logged_around(incoming_df), incoming_df, *self.keys
            )
            upserts_df = incoming_df.alias("new").join(
                existing_df.alias("old"), F.expr(" AND ".join(conditions)), "left_anti"
            )
            self.log.append(upserts_df, batch_name)

    def listed_once(self) -> AbstractContextManager[None]:
        return self.log.listed_once()

    def compact(self, max_folders: int = 1) -> None:
        self.log.compact(max_folders, self._current)

    def _logged_around(self, df: DataFrame, margin_minutes: int = 0) -> DataFrame:
        """Read the log, pruned to the weekly partitions and time range covered by ``df`` plus the margin."""
        lower_sql, upper_sql = (
            f"{self.time} + INTERVAL {offset:d} MINUTES"
            for offset in (-margin_minutes, margin_minutes)
        )
        week_ranges, *bounds = df.selectExpr(
            f"collect_set(struct({_week_partition_sql(lower_sql)}, {_week_partition_sql(upper_sql)}))",
            f"string(min({lower_sql}))",
            f"string(max({upper_sql}))",
        ).first()
        log_df = self.log.read(
            lambda week: any(start <= week <= end for start, end in week_ranges)
        )
        return log_df.filter(
            F.col(self.time).between(
                *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
            )
        )

    def _current(self, log_df: DataFrame) -> DataFrame:
        log_df = log_df.drop("period")
        return (
            get_latest_by_key(log_df, self.keys, self.precedence)
            if self.precedence
            else log_df
        )


def open_request_table(
    spark: SparkSession, path: str, extra_columns: str
) -> KeyedTable:
    """Open a deduplicated table of request IDs, timestamps and ``extra_columns``.

    The table is partitioned and sorted by ``logged_at``. Duplicates share that timestamp, and a micro-batch
    covers a narrow range of it even with late data, so deduplication reads about one batch's worth of rows.
    """
    schema = f"request_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz, {extra_columns}"
    return KeyedTable(spark, path, schema, keys=["request_id"], time="logged_at")
