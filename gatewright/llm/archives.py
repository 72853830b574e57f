"""Write pages to WARC archives, convert archives to a seekable format, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. With one gzip member per record and an index of offsets, any task can fetch any record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatewright.llm.corpus import encode_utf8
from gatewright.llm.files import ensure_empty_folder, new_file, open_file
from gatewright.llm.warc import (
    CorruptArchiveError,
    Record,
    format_head,
    format_record,
    payload_digest,
    read_records,
)
from gatewright.operators.joins import SparseLookup
from gatewright.sources.scratch import materialize
from gatewright.sources.storage import StoragePath

RESPONSE = "response"
REVISIT = "revisit"
INDEX_SUFFIX = ".idx"
INDEX_LAYOUT = "archive STRING, offset LONG, length LONG, record_type STRING, record_id STRING, url STRING"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BYTES_PER_READER = 2**26
_BYTES_PER_BATCH = 2**22


def write_archives(
    pages: DataFrame, folder: StoragePath, *, level: int = 3
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each gzip file's ``path``.

    Payloads are deduplicated: among pages with the same payload, the lowest id is written as a
    response. The rest are revisit records that reference it and store only the length and digest.

    Null html is written as an empty payload, and a null or empty URL as ``about:blank``. Pages with
    a null id are never referenced. Duplicate rows each produce a record with the same record id.
    Other columns are ignored, and empty input writes no files. Raises if ``folder`` is not empty.
    """
    output_dir = ensure_empty_folder(folder)
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col("page_id").cast("long"),
        encode_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
    )
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    payload_stats = pages.groupBy("content").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = materialize(payload_stats.where("copies > 1"), "copied-pages")
    original_lookup = SparseLookup(
        duplicates.drop("copies"), ["content"], load=duplicates.drop("original")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            path = f"{output_dir}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            with new_file(path) as stream, gzip.GzipFile(
                "", "wb", level, stream, mtime=0
            ) as gzip_file:
                gzip_file.writelines(
                    _format_page_record(written_at, **row)
                    for row in chain([first_row], rows)
                )
            yield pa.record_batch({"path": [path]})

    return materialize(
        original_lookup.join(pages, "left")
        .drop("content")
        .mapInArrow(write_partition, "path STRING"),
        "archives",
    )


def normalize_archives(
    archives: DataFrame, folder: StoragePath, *, level: int = 3
) -> DataFrame:
    """Rewrite the gzipped archive at each ``path`` into ``folder``, one gzip member per record.

    Each archive is decompressed once by a single task that streams one record at a time and
    preserves its bytes. Each output gets a JSON Lines sidecar index with schema ``INDEX_LAYOUT``.
    Returns the input ``path``, output ``archive``, ``records`` count and ``problem``. The last is
    null on success, or the error message if only the records before a corruption were saved.

    Null paths are skipped and repeated paths are deduplicated. Files that already have one member per
    record are accepted, and an empty file produces an empty archive. Raises if ``folder`` is not empty.
    """
    output_dir = ensure_empty_folder(folder)
    schema = StructType.fromDDL(
        "path STRING, archive STRING, records LONG, problem STRING"
    )
    arrow_schema = to_arrow_schema(schema)

    def normalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalize_archive(path, output_dir, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    paths = archives.select("path").dropna().distinct()
    return materialize(
        paths.repartition(max(paths.count(), 1)).mapInArrow(
            normalize_partition, schema
        ),
        "normalized",
    )


def read_index(folder: StoragePath) -> DataFrame:
    """Read the sidecar indexes of a normalized folder, resolving each ``archive`` to a URI."""
    index = folder.spark.read.json(
        str(folder), INDEX_LAYOUT, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index.withColumn(
        "archive", F.concat(F.lit(f"{folder.absolute()}/"), "archive")
    )


def fetch_records(index: DataFrame) -> DataFrame:
    """Read only the records referenced by ``index``, which holds any rows from ``read_index``.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``url``, ``payload``, ``payload_bytes`` and
    ``payload_digest``. Revisit records have a null payload and take the original's length and digest
    from their headers; for all other records both are computed from the bytes read.
    """
    schema = StructType.fromDDL(
        "record_type STRING, record_id STRING, refers_to STRING, url STRING, "
        "payload BINARY, payload_bytes LONG, payload_digest STRING"
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in _read_gzip_members(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            rows.append(_record_to_row(record))
            buffered_bytes += len(record.head) + len(record.block)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Size partitions by record bytes. By default, Spark would size them by the much smaller index.
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_READER,
    )
    offset_bucket = F.expr(f"offset DIV {_BYTES_PER_BATCH}")
    entries = index.select("archive", "offset", "length").repartition(
        num_partitions, "archive", offset_bucket
    )
    return entries.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch_partition, schema
    )


def page_id_of(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``, or null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _format_page_record(
    written_at: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = payload_digest(payload)
    is_revisit = original is not None and original != page_id
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<urn:page:{'unknown' if page_id is None else page_id}:{digest}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": quote(url, safe=_URL_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = format_head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not is_revisit:
        return format_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}:{digest}>",
    }
    return format_record(
        {**headers, **revisit_headers, "WARC-Truncated": "length"}, http_head
    )


def _normalize_archive(path: str, output_dir: str, level: int) -> dict[str, object]:
    # Prefix a path hash: file names can collide across folders, and Spark skips names that start with "_" or ".".
    file_name = (
        f"{hashlib.sha1(path.encode()).hexdigest()[:16]}-{posixpath.basename(path)}"
    )
    archive, offset = f"{output_dir}/{file_name}", 0
    report = {"path": path, "archive": archive, "records": 0, "problem": None}
    # The archive is closed first, so an index never references a missing file.
    with open_file(path) as source, new_file(
        archive + INDEX_SUFFIX
    ) as index_file, new_file(archive) as archive_file:
        try:
            for record in read_records(gzip.GzipFile(fileobj=source, mode="rb")):
                member = gzip.compress(bytes(record), level, mtime=0)
                entry = {
                    "archive": file_name,
                    "offset": offset,
                    "length": len(member),
                    **_extract_record_identifiers(record),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                offset += len(member)
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["problem"] = str(error)
    return report


def _read_gzip_members(entries: Iterable[dict]) -> Iterator[Record]:
    for archive, archive_entries in groupby(entries, lambda entry: entry["archive"]):
        with open_file(archive) as source:
            for entry in archive_entries:
                yield from read_records(
                    io.BytesIO(
                        gzip.decompress(
                            source.read_at(entry["length"], entry["offset"])
                        )
                    )
                )


def _extract_record_identifiers(record: Record) -> dict[str, str | None]:
    header_by_column = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {
        column: record.headers.get(header)
        for column, header in header_by_column.items()
    }


def _record_to_row(record: Record) -> dict[str, object]:
    row = {
        **_extract_record_identifiers(record),
        "refers_to": record.headers.get("warc-refers-to"),
    }
    http_headers, payload = record.http_message()
    if row["record_type"] != REVISIT:
        return {
            **row,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        }
    length = http_headers.get("content-length", "")
    digest = record.headers.get("warc-payload-digest", "")
    payload_metadata = {
        "payload_bytes": int(length) if length.isdecimal() else None,
        "payload_digest": digest.partition(":")[2],
    }
    return {**row, **payload_metadata}
