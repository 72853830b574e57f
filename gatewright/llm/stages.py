"""Checkpoint pipeline stages so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.operators.frames import union_all
from gatewright.sources.ledger import TableChange, Ledger
from gatewright.sources.storage import StoragePath

logger = logging.getLogger(__name__)


class StageResults:
    """A ledger in ``folder`` with one Parquet checkpoint per stage, derived from the file-backed ``inputs``.

    Checkpoints are invalidated when the input files' paths, sizes or modification times change.
    Code and parameter changes are not detected and require a new folder.
    """

    def __init__(self, folder: StoragePath, inputs: Sequence[DataFrame]):
        self._ledger = Ledger(folder)
        self._origin = {"inputs": _hash_input_files(inputs)}
        valid_commits = takewhile(
            lambda commit: commit["note"] == self._origin,
            reversed(self._ledger.commits),
        )
        self._finished = {
            change["table"] for commit in valid_commits for change in commit["changes"]
        }

    def get(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's result, computing and checkpointing it unless a previous run already did."""
        table = self._ledger.table(name)
        if name in self._finished:
            logger.info("The stage %s is already finished", name)
        else:
            self._ledger.commit(
                TableChange(table, compute(), table.files()), note=self._origin
            )
        return table.read()


def _hash_input_files(dfs: Sequence[DataFrame]) -> int | None:
    """Fingerprint the metadata of all input files that contain rows, without reading any data columns."""
    files_df = union_all(
        df.select(df.metadataColumn("_metadata").alias("file")) for df in dfs
    )
    metadata_df = files_df.select(
        "file.file_path", "file.file_size", "file.file_modification_time"
    ).distinct()
    return metadata_df.agg(F.bit_xor(F.xxhash64(*metadata_df.columns))).first()[0]
