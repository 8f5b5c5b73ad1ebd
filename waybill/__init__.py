"""Waybill: Spark jobs for delivery fleet data."""

__version__ = "0.1.0"
