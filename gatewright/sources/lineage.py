"""Resolve a DataFrame's source locations from its logical plan."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def locations_read_by(frame: DataFrame) -> set[str]:
    """Return the files, folders and tables that ``frame`` reads, even if cached, in ``Table.locations`` format."""
    execution = frame._jdf.queryExecution()
    plans = [
        execution.analyzed(),
        *_iter_scala_seq(execution.analyzed().subqueriesAll()),
    ]
    return {
        location
        for plan in plans
        for leaf in _iter_scala_seq(plan.collectLeaves())
        for location in _get_source_locations(leaf)
    }


def overlap(left: str, right: str) -> bool:
    """Return whether two locations are equal or one contains the other."""
    left = f"{left.rstrip('/')}/"
    right = f"{right.rstrip('/')}/"
    return left.startswith(right) or right.startswith(left)


def database_location(url: str, table: str) -> str:
    """Return a location identifier for a JDBC table.

    The URL is hashed because it may contain a password and locations appear in messages.
    """
    return f"database {hash(url):x}: {table.lower()}"


def _get_source_locations(leaf: JavaObject) -> list[str]:
    match leaf.nodeName():
        case "LogicalRelation":
            relation = leaf.relation()
            match relation.getClass().getSimpleName():
                case "HadoopFsRelation":
                    return relation.location().rootPaths().mkString("\n").splitlines()
                case "JDBCRelation":
                    return [
                        database_location(
                            relation.jdbcOptions().url(),
                            relation.jdbcOptions().tableOrQuery(),
                        )
                    ]
        case "HiveTableRelation":
            return [leaf.tableMeta().location().toString()]
        case "DataSourceV2Relation":
            return [leaf.name()]
    return []


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))
