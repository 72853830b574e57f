"""Run vectorized functions over texts in bounded chunks, and join the results back to the documents.

Ids may be null or duplicated, so operator results use the composite key of ``doc_id`` and
``text_hash``. Rows with the same key are duplicates of one document and share its findings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatewright.functions.columns import unique_column_name
from gatewright.operators.joins import SparseLookup
from gatewright.sources.scratch import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")

# Vectorized code uses tens of bytes of memory per byte of text. A text above this size gets its own chunk.
CHUNK_BYTES = 2**19

TextBatchFunction = Callable[..., Sequence]


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select only the document key, ``text`` and ``columns``, to avoid collisions with operator columns."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        text,
        *columns,
    )


def encode_utf8(column: str) -> Column:
    """Encode a column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices that group consecutive texts of the given sizes into chunks of about ``CHUNK_BYTES``."""
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes + 1, dtype=np.int64) // CHUNK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(sizes)])


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in chunk_slices(pc.binary_length(batch["text"]).to_numpy()):
            yield batch[chunk_slice]


def map_texts(
    df: DataFrame,
    make_batch_fn: Callable[[], TextBatchFunction],
    schema_ddl: str,
    *,
    using: Sequence[str] = (),
) -> DataFrame:
    """Replace ``text`` and the ``using`` columns with those in ``schema_ddl``, one output row per input row.

    Each task calls ``make_batch_fn`` once. The resulting function receives a chunk's texts as a list
    of UTF-8 bytes, followed by one Arrow array per ``using`` column, and returns the new columns.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in ("text", *using)
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(schema_ddl)])
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = make_batch_fn()
        for chunk in iter_text_chunks(batches):
            new_columns = batch_fn(
                chunk["text"].to_pylist(), *(chunk[name] for name in using)
            )
            yield pa.record_batch(
                [*(chunk[name] for name in passthrough_names), *new_columns],
                schema=arrow_schema,
            )

    return df.withColumn("text", encode_utf8("text")).mapInArrow(map_partition, schema)


def numbered(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``row_id`` to every row and materialize the result so the ids stay stable."""
    return materialize(df.withColumn("row_id", F.monotonically_increasing_id()), label)


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str, *, copies: str | None = None
) -> DataFrame:
    """Join documents to ``findings``, which holds the document key plus any columns not in ``docs``.

    The join never fans out, and texts without a finding are not shuffled. Heavily duplicated
    documents are spread across tasks to avoid skew. To signal a document's frequency, either repeat
    its finding once per duplicate or put the count in the column named by ``copies``.
    """
    hash_col, count_col = (
        unique_column_name(prefix, docs, findings)
        for prefix in ("_text_hash", "_copies")
    )
    value_aggs = [
        F.first(name).alias(name)
        for name in findings.columns
        if name not in (*DOCUMENT_KEY, copies)
    ]
    join_keys = ["doc_id", hash_col]
    grouped = findings.withColumnRenamed("text_hash", hash_col).groupBy(*join_keys)
    deduplicated = materialize(
        grouped.agg(F.sum(copies or F.lit(1)).alias(count_col), *value_aggs), "findings"
    )
    lookup = SparseLookup(
        deduplicated.drop(count_col),
        join_keys,
        load=deduplicated.select(*join_keys, count_col),
    )
    return lookup.join(docs.withColumn(hash_col, F.xxhash64("text")), how).drop(
        hash_col
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the operator result ``exclusions``, unchanged."""
    return join_findings(docs, exclusions.select(*DOCUMENT_KEY), "left_anti")


def drop_surplus_rows(docs: DataFrame, surplus: DataFrame) -> DataFrame:
    """Drop all ``count`` rows of each document key in ``surplus``, retaining one where ``keep_one`` is true."""
    surplus = materialize(surplus.select(*DOCUMENT_KEY, "count", "keep_one"), "surplus")
    unmatched_docs = join_findings(
        docs, surplus.drop("keep_one"), "left_anti", copies="count"
    )
    retained_keys = surplus.where("keep_one").drop("keep_one")
    if retained_keys.isEmpty():
        return unmatched_docs
    return unmatched_docs.union(
        join_findings(docs, retained_keys, "left_semi", copies="count").dropDuplicates(
            ["doc_id", "text"]
        )
    )
