"""Parsing of the ETL settings file, a JSON object in which only ``output_dir`` is required::

    {
      "output_dir": "s3a://sales/tillhouse",
      "opening_dir": "s3a://sales/previous-warehouse",
      "calendar": {"first_day": "2023-01-01", "last_day": "2026-12-31"},
      "batches_per_run": 4,
      "csv_folders": ["s3a://sales/drop/*"],
      "api": {"base_url": "https://api.example.com", "endpoints": ["/users"], "retry": {"attempts": 3}},
      "database": {
        "url": "jdbc:postgresql://db.example.com/shop",
        "properties": {"user": "etl", "password": "${SHOP_PASSWORD}"},
        "queries": [{"name": "returns", "sql": "SELECT * FROM returns", "split_column": "return_id"}]
      }
    }

Instead of ``csv_folders``, ``feeds_dir`` can point to a folder containing the four feeds as Parquet tables.
The ``start`` command does not accept ``feeds_dir``, ``database`` or ``batches_per_run``.
``${NAME}`` in any string value expands to that environment variable, which keeps secrets out of the file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Collection
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.model.calendar import Calendar
from tillhouse.plans.extraction import Sources
from tillhouse.plans.scheduled import ScheduledSources
from tillhouse.sinks.store import TableStore
from tillhouse.sources import http
from tillhouse.sources.csv_folders import scan_folders
from tillhouse.sources.database import Database, NamedQuery
from tillhouse.sources.drops import FolderFileSource

_SETTINGS_KEYS = {
    "output_dir",
    "opening_dir",
    "calendar",
    "batches_per_run",
    "feeds_dir",
    "csv_folders",
    "api",
    "database",
}
START_SETTINGS_KEYS = _SETTINGS_KEYS - {"batches_per_run", "feeds_dir", "database"}


def read_settings(
    path: str, allowed_keys: Collection[str] = frozenset(_SETTINGS_KEYS)
) -> dict[str, Any]:
    """Load and validate a settings file. Unknown keys are rejected, since a typo would silently disable a source."""
    settings = _expand_env_vars(json.loads(Path(path).read_text(encoding="utf-8")))
    if unknown_keys := settings.keys() - allowed_keys:
        raise ValueError(
            f"Unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
        )
    if not settings.get("output_dir"):
        raise ValueError(f"{path} names no output_dir")
    return settings


def build_etl_arguments(
    spark: SparkSession, settings: dict[str, Any]
) -> dict[str, Any]:
    """Build the keyword arguments for ``run_etl`` from the settings."""
    calendar_bounds = {
        name: date.fromisoformat(iso_date)
        for name, iso_date in settings.get("calendar", {}).items()
    }
    return {
        "sources": _sources(spark, settings),
        "calendar": Calendar(**calendar_bounds) if calendar_bounds else None,
        **{
            name: settings.get(name)
            for name in ("output_dir", "opening_dir", "batches_per_run")
        },
    }


def build_start_arguments(
    spark: SparkSession, settings: dict[str, Any]
) -> dict[str, Any]:
    """Build the keyword arguments for ``run_scheduled_load`` from settings limited to ``START_SETTINGS_KEYS``."""
    etl_arguments = build_etl_arguments(spark, settings)
    sources = etl_arguments["sources"]
    file_source = (
        FolderFileSource(spark, settings["csv_folders"])
        if "csv_folders" in settings
        else None
    )
    return {
        "store": TableStore(spark, settings["output_dir"]),
        "arrivals": ScheduledSources(
            file_source, sources.api_responses, sources.retry_policy, sources.live_api
        ),
        **{name: etl_arguments[name] for name in ("opening_dir", "calendar")},
    }


def _sources(spark: SparkSession, settings: dict[str, Any]) -> Sources:
    source_kwargs: dict[str, Any] = {}
    if "feeds_dir" in settings:
        source_kwargs["feeds"] = Sources.in_folder(spark, settings["feeds_dir"]).feeds
    if "csv_folders" in settings:
        source_kwargs["csv_pieces"] = lambda: scan_folders(
            spark, settings["csv_folders"]
        )
    if api_settings := settings.get("api"):
        retry_policy = http.RetryPolicy(**api_settings.get("retry", {}))
        requests = http.build_endpoint_requests(
            spark, api_settings["base_url"], api_settings["endpoints"]
        )
        source_kwargs |= {
            "retry_policy": retry_policy,
            "api_responses": lambda: http.fetch(requests, retry_policy),
            "live_api": True,
        }
    if database_settings := dict(settings.get("database", {})):
        source_kwargs["queries"] = [
            NamedQuery(**query) for query in database_settings.pop("queries", [])
        ]
        source_kwargs["database"] = Database(**database_settings)
    return Sources(**source_kwargs)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)}", lambda match: os.environ[match[1]], value)
    return value
