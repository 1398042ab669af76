"""Readers for Parquet tables, CSV drop folders, a REST API and relational databases."""
