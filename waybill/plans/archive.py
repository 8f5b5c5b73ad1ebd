"""Raw request history, partitioned by date and archived by age."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.sources import files
from waybill.sources.schemas import APP_REQUESTS
from waybill.sources.table import TableLayout, Table, create_empty_df

TIERS = ("hot", "archive")
_INGEST_DATE_LAYOUT = TableLayout("to_date(logged_at)")


@dataclass(frozen=True)
class RawHistory:
    """Raw requests stored under ``tier=<tier>/ingest_date=<date>/batch=<name>``.

    Rows are written once and then only moved, one directory at a time, so an interruption never loses
    or duplicates data. This requires atomic directory renames, which HDFS supports and plain object
    stores do not. A storage policy on the archive directory can reduce storage costs.
    """

    spark: SparkSession
    folder: str

    def ingest(self, request_log: DataFrame, batch: str) -> None:
        """Append rows partitioned by the date they were logged. Idempotent per ``batch``."""
        if not batch:
            raise ValueError(
                "an ingest needs a batch name, by which a rerun is recognised"
            )
        staging_table = Table(
            self.spark,
            f"{self.folder}/_incoming/{batch}",
            APP_REQUESTS.schema,
            _INGEST_DATE_LAYOUT,
        )
        staging_table.append(request_log, batch)
        for write in staging_table.writes():
            for day, path in write.folders.items():
                files.move(
                    self.spark, path, f"{self._day_folder('hot', day)}/batch={batch}"
                )

    def archive_by_age(self, as_of: date, days: int = 90) -> list[str]:
        """Archive partitions dated at least ``days`` days before ``as_of`` and return their dates."""
        days_to_archive = [
            day for day in self._days("hot") if day <= str(as_of - timedelta(days=days))
        ]
        archived_days = set(self._days("archive"))
        for day in days_to_archive:
            source = self._day_folder("hot", day)
            target = self._day_folder("archive", day)
            if day not in archived_days:
                files.move(self.spark, source, target)
                continue
            for late_batch in files.list_names(self.spark, source):
                files.move(
                    self.spark, f"{source}/{late_batch}", f"{target}/{late_batch}"
                )
        return days_to_archive

    def read(self) -> DataFrame:
        """Read all rows with their ``tier`` and ``ingest_date``; filtering on either prunes partitions."""
        schema = f"{APP_REQUESTS.schema}, tier string, ingest_date date"
        if not any(self._days(tier) for tier in TIERS):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(f"{schema}, batch string")
            .parquet(self.folder)
            .drop("batch")
        )

    def _days(self, tier: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.folder}/tier={tier}")
        return [
            name.removeprefix("ingest_date=")
            for name in names
            if name.startswith("ingest_date=")
        ]

    def _day_folder(self, tier: str, day: str) -> str:
        return f"{self.folder}/tier={tier}/ingest_date={day}"
