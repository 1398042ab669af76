"""Export jobs over a data directory. Each job reads back and returns the output it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.dates import as_date
from tillhouse.model.feeds import CUSTOMERS, ORDERS, PRODUCTS, max_length_rule
from tillhouse.quality.validation import read_staged, read_valid
from tillhouse.sinks.store import TableStore
