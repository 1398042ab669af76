"""Configure Spark's Python workers for text processing."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` and use small Arrow batches unless a size is already set.

    Adding the package root supports running from an uninstalled checkout; remote executors get the package through
    ``--py-files``. Several copies of each batch are held off-heap, so at Spark's default of 64 MB the batches would use
    more memory per core than the processing itself.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, _PACKAGE_ROOT]))
