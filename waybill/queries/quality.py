"""Data quality checks and summaries for the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import identity, quality
from waybill.plans import reporting
from waybill.session import make_scratch_folder
from waybill.sources.fleet import Export, scan_tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five post-load quality checks and report whether they passed."""
    return reporting.check_quality(Export(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, deliveries per trip and validation status, and save the summary as JSON."""
    return reporting.save_summary(
        Export(spark, data_dir), make_scratch_folder(spark, "summary")
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data type, null count, approximate distinct count and value range."""
    return quality.compute_table_statistics(Export(spark, data_dir))


def referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and distinct unmatched keys for all five foreign keys."""
    return quality.audit_referential_integrity(Export(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of primary key, unique, not-null and maximum length constraints."""
    return quality.count_constraint_violations(Export(spark, data_dir))


def trip_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that violate timestamp order, load weight, hire date or license expiry rules."""
    return quality.find_trip_rule_violations(Export(spark, data_dir))


def double_booked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping trips that share a vehicle or driver."""
    return quality.find_double_booked_trips(*scan_tables(spark, data_dir, "trips"))


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip and maintenance records, which inflate distance and cost totals."""
    return quality.find_duplicate_entries(Export(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group name variants that resolve to the same customer."""
    return identity.resolve_customer_identities(
        *scan_tables(spark, data_dir, "deliveries")
    )
