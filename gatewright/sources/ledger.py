"""File-based tables with atomic commits that rewrite only the affected files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatewright.functions.columns import unique_column_name
from gatewright.session import forced_settings
from gatewright.sources.storage import StoragePath
from gatewright.sources.tables import Table, conform_to_schema

Splitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

# Spark sorts the rows of a partitioned write, unless a task may open more files than it has partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class TableChange(NamedTuple):
    """A pending change to a table: rows to add, files to retire, and already ``written`` files to add."""

    table: LedgerTable
    added: DataFrame | None
    retired: Sequence[str] = ()
    written: Sequence[str] = ()


class Ledger:
    """A folder of tables that share a transaction log of numbered commits.

    A commit writes its rows once, to new files, and then writes a small marker listing the files
    added to and removed from each table. Nothing is visible until the marker exists, so an
    interrupted job is safe to rerun. A ledger sees the snapshot at which it was opened plus its
    own commits, and a commit fails if another writer has committed in the meantime.
    """

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self._markers = folder / "_commits"
        commit_count = sum(name.isdecimal() for name in self._markers.children())
        self.commits = [
            json.loads((self._markers / str(version)).read_text())
            for version in range(1, commit_count + 1)
        ]

    def table(self, name: str) -> LedgerTable:
        return LedgerTable(self, name)

    def commit(self, *changes: TableChange, note: Any = None) -> None:
        """Commit ``changes`` atomically, storing ``note`` as JSON commit metadata."""

        def write_change(change: TableChange) -> dict[str, Any]:
            added_files = (
                []
                if change.added is None
                else _write_new_files(change.added, change.table.path)
            )
            added_files += change.written
            return {
                "table": change.table.entry_name,
                "added": added_files,
                "retired": list(change.retired),
            }

        # The writes are not visible until committed, so they can run concurrently in any order.
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.folder.spark)(write_change), change
                )
                for change in changes
            ]
        commit = {"changes": [future.result() for future in futures], "note": note}
        (self._markers / str(len(self.commits) + 1)).create_text(json.dumps(commit))
        self.commits.append(commit)

    def write_apart(
        self,
        rows: DataFrame,
        flag_column: str,
        false_table: LedgerTable,
        true_table: LedgerTable,
    ) -> list[TableChange]:
        """Split rows between two tables in a single write and return the uncommitted changes.

        The boolean ``flag_column`` routes each row to its table. It must not be null and is not stored.
        """
        write_id = uuid.uuid4().hex
        staging_path = self.folder / "_incoming" / write_id
        with forced_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            rows.write.parquet(str(staging_path), partitionBy=flag_column)
        changes = []
        for value, table in (("false", false_table), ("true", true_table)):
            partition_path = staging_path / f"{flag_column}={value}"
            if partition_path.exists():
                partition_path.move_to(table.path / write_id)
                changes.append(
                    TableChange(
                        table, None, written=_list_part_files(table.path, write_id)
                    )
                )
            else:
                # Write an empty file so that a table with no rows still has a schema.
                changes.append(TableChange(table, rows.drop(flag_column).limit(0)))
        return changes


class LedgerTable(Table):
    """A table in a ledger. Its folder also contains retired files, so always access it through ``read``."""

    def __init__(self, ledger: Ledger, name: str):
        self.ledger = ledger
        self.entry_name = name
        self.path = ledger.folder / name
        self.name = str(self.path)

    def exists(self) -> bool:
        return bool(self.files())

    def locations(self) -> set[str]:
        return {self.path.absolute()}

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. If it has no files and ``schema`` is given, return an empty DataFrame."""
        return self._read(self.files(), schema)

    def replace(self, rows: DataFrame) -> None:
        self.ledger.commit(TableChange(self, rows, self.files()))

    def append(self, rows: DataFrame) -> None:
        self.ledger.commit(
            TableChange(
                self,
                (
                    conform_to_schema(rows, self.read().schema, fill_absent=True)
                    if self.exists()
                    else rows
                ),
            )
        )

    def removal(
        self, splitter: Splitter, schema: StructType
    ) -> tuple[TableChange, DataFrame]:
        """Prepare a copy-on-write delete and return the uncommitted change and the rows it deletes.

        ``splitter`` returns the retained rows and the deleted rows. The search scans only the columns
        it needs, and only files that contain a deleted row are rewritten.
        """
        df, affected_files = self.read(schema), []
        if self.exists():
            file_column = unique_column_name("_file", df)
            file_path = df.metadataColumn("_metadata")["file_path"]
            _, matched_df = splitter(
                df.withColumn(file_column, F.substring_index(file_path, "/", -2))
            )
            affected_files = sorted(
                row[0] for row in matched_df.select(file_column).distinct().collect()
            )
        if not affected_files:
            return TableChange(self, None), df.limit(0)
        retained_df, deleted_df = splitter(self._read(affected_files, schema))
        return TableChange(self, retained_df, affected_files), deleted_df

    def files(self) -> list[str]:
        """Return the table's active data files, relative to its folder."""
        return sorted(self._named("added") - self._named("retired"))

    def retired_files(self) -> list[str]:
        """Return the logically deleted files. They are left for a retention job, as readers may still use them."""
        return sorted(self._named("retired"))

    def _named(self, action: str) -> set[str]:
        changes = (
            change for commit in self.ledger.commits for change in commit["changes"]
        )
        return {
            file
            for change in changes
            if change["table"] == self.entry_name
            for file in change[action]
        }

    def _read(self, files: Sequence[str], schema: StructType | str | None) -> DataFrame:
        if schema is not None and not files:
            return self.path.spark.createDataFrame([], schema).limit(0)
        return self.path.spark.read.load(
            [str(self.path / file) for file in files], format="parquet", schema=schema
        )


def _write_new_files(rows: DataFrame, table_folder: StoragePath) -> list[str]:
    write_id = uuid.uuid4().hex
    rows.write.parquet(str(table_folder / write_id))
    return _list_part_files(table_folder, write_id)


def _list_part_files(table_folder: StoragePath, name: str) -> list[str]:
    return [
        f"{name}/{file}"
        for file in (table_folder / name).children()
        if file.startswith("part-")
    ]
