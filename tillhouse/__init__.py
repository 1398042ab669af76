"""Tillhouse: a sales data warehouse on Spark, from raw data ingestion to dashboard reports."""

__version__ = "0.1.0"
