"""Command-line interface for ``python -m gatewright`` and ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from gatewright.gate.run import gate_tables
from gatewright.plans.checks import KEY
from gatewright.session import build_session
from gatewright.sources.database import Database
from gatewright.sources.storage import StoragePath
from gatewright.sources.tables import FolderTable
from gatewright.streaming import jobs as streaming_jobs

logger = logging.getLogger("gatewright")

JOB_MODULES = (
    "gate.jobs",
    "gate.views",
    "insights.jobs",
    "checks.jobs",
    "monitors.jobs",
    "profiling.jobs",
    "audit.jobs",
    "matching.jobs",
    "learning.jobs",
)

_REQUIRED_NAMES = {
    "schema": "the schema that holds the tables",
    "rule_table": "the rules",
    "catalog_table": "the check templates",
    "source_table": "the rows to check",
    "quarantine_table": "replaced by the rows of keys that fail a hard rule",
    "passed_table": "replaced by all other rows",
    "log_table": "extended by one row per executed rule",
}
_RUN_OPTIONS = (
    "rule_set",
    "key",
    "dedup",
    "newest_by",
    "batch_id",
    "time_rules",
    "quoted_identifiers",
    "output_schema",
    "file_format",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Return 0 on success, even if rules FAIL, and 1 on any error. Invalid arguments exit with code 2."""
    return run_command(_build_parser().parse_args(argv), spark)


def run_command(
    arguments: argparse.Namespace, spark: SparkSession | None = None
) -> int:
    """Run the ``action`` selected by the parsed arguments and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.action(spark or build_session(), arguments)
    except Exception:
        logger.exception("The job did not complete")
        return 1
    return 0


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return discover_jobs(
        *(importlib.import_module(f"gatewright.{name}") for name in JOB_MODULES)
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Collect every public function defined in ``modules`` as a job, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def add_job_arguments(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
) -> None:
    """Configure ``parser`` to run one of ``jobs`` on a data directory."""
    parser.set_defaults(action=_job, jobs=jobs)
    parser.add_argument(
        "name", choices=sorted(jobs), metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output-dir",
        help="keep the job's tables and report here instead of showing the first rows",
    )


def _gate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: getattr(arguments, name) for name in (*_REQUIRED_NAMES, *_RUN_OPTIONS)
    }
    run = gate_tables(
        spark,
        database=_build_database(arguments),
        split_by=arguments.split_by,
        **options,
    )
    print(json.dumps(run.summary()))


def _build_database(arguments: argparse.Namespace) -> Database | None:
    if arguments.jdbc_url is None:
        return None
    options = dict(option.split("=", 1) for option in arguments.jdbc_option)
    if arguments.password_variable:
        options["password"] = os.environ[arguments.password_variable]
    return Database(arguments.jdbc_url, options, arguments.connections)


def _job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.name]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    report_df = job(
        spark, arguments.data_dir, *([arguments.output_dir] if writes_tables else [])
    )
    if arguments.output_dir:
        FolderTable(
            StoragePath(spark, arguments.output_dir) / "reports" / arguments.name
        ).replace(report_df)
    else:
        report_df.show(truncate=40)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs(streaming_jobs)[arguments.name]
    job(
        spark, arguments.data_dir, arguments.output_dir, arguments.interval
    ).query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatewright", description="A rule-driven data-quality gate for Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    gate_parser = subparsers.add_parser(
        "gate", help="gate one table and print the run's summary as JSON"
    )
    gate_parser.set_defaults(action=_gate)
    for name, help_text in _REQUIRED_NAMES.items():
        gate_parser.add_argument(
            f"--{name.replace('_', '-')}", required=True, metavar="NAME", help=help_text
        )
    gate_parser.add_argument("--rule-set", help="use only the rules of this set")
    gate_parser.add_argument(
        "--key", default=KEY, help="the source's key column (default: %(default)s)"
    )
    gate_parser.add_argument(
        "--dedup", action="store_true", help="check and write only one row per key"
    )
    gate_parser.add_argument(
        "--newest-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="which row --dedup keeps",
    )
    gate_parser.add_argument(
        "--batch-id",
        type=int,
        help="a fixed id, under which the run can safely be restarted",
    )
    gate_parser.add_argument(
        "--time-rules",
        action="store_true",
        help="run even plain filters alone, to log their own time",
    )
    gate_parser.add_argument(
        "--quoted-identifiers",
        action="store_true",
        help='in rules, "x" is a column and not a text',
    )
    gate_parser.add_argument(
        "--output-schema",
        help="write the targets to this [catalog.]schema of Spark's catalog",
    )
    gate_parser.add_argument(
        "--file-format",
        default="parquet",
        help="of catalog targets (default: %(default)s)",
    )
    jdbc_group = gate_parser.add_argument_group("for a schema in a SQL database")
    jdbc_group.add_argument("--jdbc-url")
    jdbc_group.add_argument(
        "--jdbc-option", action="append", default=[], metavar="NAME=VALUE"
    )
    jdbc_group.add_argument(
        "--password-variable", help="the environment variable that holds the password"
    )
    jdbc_group.add_argument("--connections", type=int, default=Database.connections)
    jdbc_group.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="read the source in parallel by ranges of this column",
    )

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job on a folder of Parquet tables"
    )
    add_job_arguments(job_parser, get_available_jobs())

    stream_parser = subparsers.add_parser(
        "stream", help="start or resume a streaming job on a folder that receives files"
    )
    stream_parser.set_defaults(action=_stream)
    stream_parser.add_argument(
        "name",
        choices=sorted(discover_jobs(streaming_jobs)),
        metavar="name",
        help="one of: %(choices)s",
    )
    stream_parser.add_argument("--data-dir", required=True)
    stream_parser.add_argument(
        "--output-dir",
        required=True,
        help="where the job keeps its checkpoint and its tables",
    )
    stream_parser.add_argument(
        "--interval",
        help='such as "1 minute"; without it the job stops once it has caught up',
    )
    return parser
