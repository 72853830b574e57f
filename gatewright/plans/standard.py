"""A starter catalog of common checks, with optimized rewrites for the expensive ones."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gatewright.operators.frames import create_local_dataframe


class Check(NamedTuple):
    check_id: int
    check_name: str
    row_level: bool
    query_template: str


_SELECT_KEYS_WHERE = "SELECT record_id FROM {table_name} WHERE "

_DUPLICATE_VALUES_CONDITION = "{column_name} IN (SELECT {column_name} FROM {table_name} GROUP BY {column_name} HAVING %s > 1)"
UNIQUE_AMONG_ROWS = _SELECT_KEYS_WHERE + _DUPLICATE_VALUES_CONDITION % "COUNT(*)"
UNIQUE_AMONG_RECORDS = (
    _SELECT_KEYS_WHERE + _DUPLICATE_VALUES_CONDITION % "COUNT(DISTINCT record_id)"
)
VERSION_CONSISTENCY = "SELECT record_id FROM {table_name} GROUP BY record_id HAVING COUNT(DISTINCT {column_name}) > 1"
REFERENTIAL_INTEGRITY = (
    "SELECT s.record_id FROM {table_name} s WHERE s.{column_name} IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM {ref_table} r WHERE r.{ref_column} = s.{column_name})"
)
GROUP_MEAN_OUTLIER = (
    "WITH g AS (SELECT {group_column} AS grp, COUNT({column_name}) AS n, SUM({column_name}) AS total "
    "FROM {table_name} GROUP BY {group_column})\n"
    "SELECT s.{column_name}, s.record_id FROM {table_name} s JOIN g ON s.{group_column} = g.grp\n"
    "WHERE s.{column_name} * g.n > {factor} * g.total"
)

STANDARD_CHECKS = (
    Check(1, "not_null", True, _SELECT_KEYS_WHERE + "{column_name} IS NULL"),
    Check(
        2,
        "range",
        True,
        _SELECT_KEYS_WHERE + "{column_name} < {min} OR {column_name} > {max}",
    ),
    Check(
        3,
        "allowed_values",
        True,
        _SELECT_KEYS_WHERE + "{column_name} NOT IN ({values})",
    ),
    Check(
        4,
        "pattern",
        True,
        _SELECT_KEYS_WHERE + "regexp_extract({column_name}, '{pattern}', 0) = ''",
    ),
    Check(5, "unique_among_rows", False, UNIQUE_AMONG_ROWS),
    Check(
        6,
        "castable",
        True,
        _SELECT_KEYS_WHERE
        + "{column_name} IS NOT NULL AND TRY_CAST({column_name} AS {type}) IS NULL",
    ),
    Check(7, "exists_elsewhere", False, REFERENTIAL_INTEGRITY),
    Check(
        8,
        "not_blank",
        True,
        _SELECT_KEYS_WHERE
        + "{column_name} IS NULL OR TRIM(BOTH ' ' FROM {column_name}) = ''",
    ),
    Check(
        9,
        "max_length",
        True,
        _SELECT_KEYS_WHERE + "LENGTH({column_name}) > {max_length}",
    ),
    Check(
        10,
        "comparison",
        True,
        _SELECT_KEYS_WHERE + "NOT ({column_name} {operator} {other})",
    ),
    Check(
        11,
        "required_when",
        True,
        _SELECT_KEYS_WHERE + "({condition}) AND {column_name} IS NULL",
    ),
    Check(12, "unique_among_records", False, UNIQUE_AMONG_RECORDS),
    Check(13, "versions_agree", False, VERSION_CONSISTENCY),
    Check(14, "far_above_group_mean", False, GROUP_MEAN_OUTLIER),
    Check(15, "free_predicate", True, "SELECT * FROM {table_name} WHERE {predicate}"),
)

# These rewrites return the same keys as the standard cross-row checks, but scale better.
# They replace templates with matching normalized tokens; all other templates run as written.
#
# Spark can only split a skewed join key if both sides come directly from a shuffle. Joining rows to
# an aggregate on its grouping column reuses the aggregate's shuffle, so all rows with the most
# common value would land in one task. Joining with <=> reshuffles the final aggregate, so Spark
# sees its actual size and either broadcasts it or splits the skewed partitions. Comparing a group's
# MIN and MAX detects multiple distinct values in one shuffle, whereas COUNT(DISTINCT) needs two.
_OPTIMIZED_DUPLICATES_TEMPLATE = """
    SELECT s.record_id
    FROM (SELECT record_id, {column_name} AS checked FROM {table_name}) s
    LEFT SEMI JOIN (
        SELECT checked FROM (SELECT record_id, {column_name} AS checked FROM {table_name})
        WHERE checked IS NOT NULL GROUP BY checked HAVING %s
    ) repeated ON s.checked <=> repeated.checked
    WHERE s.checked IS NOT NULL"""

_OPTIMIZED_TEMPLATES = {
    UNIQUE_AMONG_ROWS: _OPTIMIZED_DUPLICATES_TEMPLATE % "COUNT(*) > 1",
    UNIQUE_AMONG_RECORDS: _OPTIMIZED_DUPLICATES_TEMPLATE
    % "MIN(record_id) != MAX(record_id)",
    VERSION_CONSISTENCY: """
        SELECT record_id FROM {table_name} GROUP BY record_id HAVING MIN({column_name}) != MAX({column_name})""",
    REFERENTIAL_INTEGRITY: """
        SELECT s.record_id
        FROM {table_name} s
        LEFT ANTI JOIN (SELECT DISTINCT r.{ref_column} AS _known FROM {ref_table} r) k ON s.{column_name} <=> k._known
        WHERE s.{column_name} IS NOT NULL""",
    GROUP_MEAN_OUTLIER: GROUP_MEAN_OUTLIER.replace(
        "= g.grp", "<=> g.grp AND g.grp IS NOT NULL"
    ),
}

_COMMENT = r"--[^\n]*|/\*(?!\+).*?\*/"
_TOKEN = re.compile(
    rf"""{_COMMENT}|(\{{\w+\}})|["`](record_id)["`]|(\w+|\S)""", re.DOTALL
)


def get_optimized_template(template: str) -> str | None:
    """Return a standard check's rewrite, if any, ignoring case, whitespace, comments and optional keywords."""
    tokens = _tokenize_template(template)
    return next(
        (
            optimized
            for standard, optimized in _OPTIMIZED_TEMPLATES.items()
            if _tokenize_template(standard) == tokens
        ),
        None,
    )


def _tokenize_template(template: str) -> list[str]:
    tokens = (
        placeholder or key or other.lower()
        for placeholder, key, other in _TOKEN.findall(template)
    )
    return [token for token in tokens if token not in ("", ";", "as", "inner")]


def standard_catalog(spark: SparkSession) -> DataFrame:
    """Return the standard checks as a catalog DataFrame that can be saved and extended."""
    schema = (
        "check_id BIGINT, check_name STRING, row_level BOOLEAN, query_template STRING"
    )
    return create_local_dataframe(spark, STANDARD_CHECKS, schema).select(
        "check_id", "query_template", "check_name", "row_level"
    )
