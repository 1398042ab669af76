"""Run a corpus job from the command line: ``python -m tillhouse.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.catalogue import get_package_jobs
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_package_jobs("llm")
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs[arguments.job](spark, arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
