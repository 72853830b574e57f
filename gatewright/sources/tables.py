"""File-based and catalog tables with a common interface for reading, overwriting and appending."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatewright.functions.columns import quote
from gatewright.sources.lineage import locations_read_by
from gatewright.sources.storage import StoragePath

logger = logging.getLogger(__name__)


def conform_to_schema(
    df: DataFrame, schema: StructType, *, fill_absent: bool = False
) -> DataFrame:
    """Reorder, rename and cast the columns of ``df`` to fit ``schema``, matching names case-insensitively.

    Columns missing from ``df``, such as a generated ID, are left for the target table to populate,
    or set to null with ``fill_absent``. Extra columns are dropped with a warning.
    """
    source_columns = {name.lower(): name for name in df.columns}
    columns = []
    for field in schema.fields:
        name = source_columns.pop(field.name.lower(), None)
        if name is not None or fill_absent:
            value = F.lit(None) if name is None else F.col(quote(name))
            columns.append(value.cast(field.dataType).alias(field.name))
    if source_columns:
        logger.warning(
            "The target has no place for the columns %s",
            sorted(source_columns.values()),
        )
    return df.select(columns)


class Table(ABC):
    """Base class for named tables. Writing creates the table if it does not exist."""

    name: str

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def locations(self) -> set[str]:
        """Return the canonical storage locations, regardless of how the table was referenced."""

    @abstractmethod
    def read(self) -> DataFrame: ...

    def require_replaceable(self) -> None:
        """Raise if the table's current contents would cause ``replace`` to be rejected."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, even if ``df`` is empty."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching its columns to the existing schema by name."""

    def snapshot(self) -> DataFrame:
        """Return the current contents as a DataFrame that yields the same rows on every scan."""
        return self.read()


class FolderTable(Table):
    """A table stored as a folder of files, optionally partitioned by the ``partition_by`` column."""

    def __init__(
        self,
        path: StoragePath,
        *,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.path = path
        self.name = str(path)
        self.file_format = file_format
        self.partition_by = partition_by
        self._written_layout: StructType | None = None

    def exists(self) -> bool:
        return any(self._visible_names())

    def locations(self) -> set[str]:
        return {self.path.absolute()}

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. With no files, the result is empty if the schema is given or known from a prior write."""
        spark = self.path.spark
        schema = schema or self._written_layout
        if schema is not None and not self.exists():
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.load(self.name, format=self.file_format, schema=schema)

    def replace(self, df: DataFrame) -> None:
        self.require_replaceable()
        self._write(df, "overwrite")

    def require_replaceable(self) -> None:
        """Raise if the folder contains files not written by Spark, since an overwrite would delete them."""
        partition_prefix = (f"{self.partition_by}=",) if self.partition_by else ()
        for name in self._visible_names():
            if not name.startswith(("part-", *partition_prefix)):
                raise FileExistsError(
                    f"{self.name} holds {name!r}, so it is not a table that may be replaced"
                )

    def append(self, df: DataFrame) -> None:
        self._write(
            (
                conform_to_schema(df, self.read().schema, fill_absent=True)
                if self.exists()
                else df
            ),
            "append",
        )

    def partition(self, value: object) -> FolderTable:
        """Return one partition as a table that can be overwritten independently, even with no rows."""
        if self.partition_by is None:
            raise ValueError(f"{self.name} is not partitioned")
        return FolderTable(
            self.path / f"{self.partition_by}={value}", file_format=self.file_format
        )

    def _visible_names(self) -> Iterator[str]:
        return (
            name for name in self.path.children() if not name.startswith(("_", "."))
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.save(
            self.name, format=self.file_format, mode=mode, partitionBy=self.partition_by
        )
        self._written_layout = df.schema


class CatalogTable(Table):
    """A table in the session's catalog, named ``[catalog.]schema.table``."""

    def __init__(self, spark: SparkSession, name: str, *, file_format: str = "parquet"):
        self.spark = spark
        self.name = name
        self.file_format = file_format

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def locations(self) -> set[str]:
        return locations_read_by(self.read()) if self.exists() else set()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.name, format=self.file_format, mode="overwrite")

    def append(self, df: DataFrame) -> None:
        if self.exists():
            conformed_df = conform_to_schema(df, self.read().schema)
            self.spark.sql(
                f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}",
                rows=conformed_df,
            )
        else:
            df.write.saveAsTable(self.name, format=self.file_format, mode="append")
