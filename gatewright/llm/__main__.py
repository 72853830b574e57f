"""Command-line entry point of the corpus reports, for ``python -m gatewright.llm`` and ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gatewright.cli import discover_jobs, add_job_arguments, run_command
from gatewright.llm import jobs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a corpus report, returning 0 on success and 1 on any error. Invalid arguments exit with status 2."""
    parser = argparse.ArgumentParser(
        prog="gatewright.llm", description="Report on a corpus of Parquet tables."
    )
    add_job_arguments(parser, discover_jobs(jobs))
    return run_command(parser.parse_args(argv), spark)


if __name__ == "__main__":
    sys.exit(main())
