"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gatewright.session import default_settings
from gatewright.sources.storage import StoragePath

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

# Without this, the shuffle files of a finished query stay on disk until garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. Only local mode falls back to the system temp directory."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_CONF} to a folder that every machine of the cluster can reach."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> StoragePath:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _application_folders:
        folder = StoragePath(spark, cache_key[1]) / f"gatewright-{uuid.uuid4().hex}"
        folder.create_temporary_folder()
        _application_folders[cache_key] = str(folder)
    return (
        StoragePath(spark, _application_folders[cache_key])
        / f"{prefix}-{uuid.uuid4().hex[:12]}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> StoragePath:
    """Return ``output_dir`` as a path if given, otherwise a scratch folder for a trial run."""
    return (
        StoragePath(spark, output_dir)
        if output_dir
        else new_scratch_path(spark, "output")
    )


def materialize(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, makes later reads repeatable, and gives the planner size statistics.
    """
    path = str(new_scratch_path(df.sparkSession, prefix))
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
