"""Sinks for atomically published Parquet tables, JSON and CSV exports, and database tables."""
