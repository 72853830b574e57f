"""Target tables for a gate run: passed, quarantine and audit log."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.errors import UnsafeTarget
from gatewright.sources.ledger import Ledger
from gatewright.sources.lineage import locations_read_by, overlap
from gatewright.sources.storage import StoragePath
from gatewright.sources.tables import CatalogTable, FolderTable, Table

PASSED = "passed"
QUARANTINE = "quarantine"
LOG = "log"


@dataclass(frozen=True)
class Targets:
    """Target tables for passed, quarantined and audit rows. Table types can be mixed."""

    passed: Table
    quarantine: Table
    log: Table

    def __post_init__(self) -> None:
        require_distinct_tables(self.passed, self.quarantine, self.log)

    @classmethod
    def in_folder(
        cls,
        folder: StoragePath,
        *,
        partition_by: str | None = None,
        log: Table | None = None,
    ) -> Targets:
        """Use the subfolders ``passed``, ``quarantine`` and, unless a shared log is given, ``log``."""
        outputs = (
            FolderTable(folder / name, partition_by=partition_by)
            for name in (PASSED, QUARANTINE)
        )
        return cls(*outputs, log or FolderTable(folder / LOG))

    @classmethod
    def in_ledger(cls, ledger: Ledger) -> Targets:
        """Use a ledger's ``passed``, ``quarantine`` and ``log`` tables, which support later file-level updates."""
        return cls(*map(ledger.table, (PASSED, QUARANTINE, LOG)))

    @classmethod
    def in_schema(
        cls, spark: SparkSession, schema: str, *, file_format: str = "parquet"
    ) -> Targets:
        """Use the catalog tables ``passed``, ``quarantine`` and ``log`` in ``[catalog.]schema``."""
        names = (PASSED, QUARANTINE, LOG)
        return cls(
            *(
                CatalogTable(spark, f"{schema}.{name}", file_format=file_format)
                for name in names
            )
        )

    def require_apart_from(
        self, *inputs: DataFrame, extra_targets: Sequence[Table] = ()
    ) -> None:
        """Raise ``UnsafeTarget`` if any target, including ``extra_targets``, overlaps an input or another target."""
        used_locations = set().union(*map(locations_read_by, inputs))
        for table in (self.passed, self.quarantine, self.log, *extra_targets):
            locations = table.locations()
            for location, used_location in product(locations, used_locations):
                if overlap(location, used_location):
                    raise UnsafeTarget(
                        f"The target {table.name} overlaps {used_location}, which the run also uses"
                    )
            used_locations |= locations

    def read_outputs(self) -> DataFrame:
        """Read the passed and quarantined rows, labelled with their ``destination``."""
        # An empty partitioned output has no files to infer a schema from.
        if not self.quarantine.exists():
            return self.passed.read().withColumn("destination", F.lit(PASSED))
        if not self.passed.exists():
            return self.quarantine.read().withColumn("destination", F.lit(QUARANTINE))
        return union_with_destination(self.passed.read(), self.quarantine.read())


def destination() -> Column:
    """Return an expression that routes each verdict row to the passed or quarantine output."""
    return F.when(F.col("hard_failures") > 0, QUARANTINE).otherwise(PASSED)


def union_with_destination(
    passed_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    labelled_df = passed_df.withColumn("destination", F.lit(PASSED))
    return labelled_df.unionByName(
        quarantined_df.withColumn("destination", F.lit(QUARANTINE))
    )


def require_distinct_tables(*tables: Table) -> None:
    """Raise ``ValueError`` if a table is given twice, since one write would overwrite the other."""
    if len({(type(table), table.name.lower()) for table in tables}) < len(tables):
        raise ValueError(
            f"These tables must all differ: {', '.join(table.name for table in tables)}"
        )


def create_schema(folder: StoragePath) -> str:
    """Create a catalog schema located at ``folder`` and return its qualified name."""
    spark = folder.spark
    schema = f"{spark.catalog.currentCatalog()}.gate_{uuid.uuid5(uuid.NAMESPACE_URL, folder.absolute()).hex[:16]}"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {{folder}}",
        folder=folder.absolute(),
    )
    return schema
