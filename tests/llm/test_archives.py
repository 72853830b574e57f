"""Tests for WARC archives. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib

import pytest
from pyspark.sql import functions as F

from gatewright import StoragePath
from gatewright.llm.archives import (
    fetch_records,
    normalize_archives,
    page_id_of,
    read_index,
    write_archives,
)
from gatewright.llm.files import new_file
from gatewright.operators.frames import create_local_dataframe
from tests.llm.corpora import read_parquet_rows, with_conflicting_columns
from tests.support import collect_rows, sorted_rows

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\r\n\r\n"
EDGE_CASE_PAGES = [
    (-1, None, None),
    (1001, "", ""),
    (1002, "http://example.org/ä b\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (1002, "http://example.org/again", WARC_LIKE_PAYLOAD),
    (None, "http://example.org/", WARC_LIKE_PAYLOAD),
    (None, "http://example.org/", "alone"),
    (1003, "http://example.org/", "𝒳" * 2_000_000),
    *[(n, "http://example.org/hot", "<p>hot</p>") for n in range(2000, 2100)],
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id BIGINT, url STRING, html STRING")
    ).repartition(3)


def round_trip(spark, rows, folder):
    normalize_archives(
        write_archives(pages(spark, rows), folder / "whole 100%"), folder / "seekable"
    )
    return fetch_records(read_index(folder / "seekable"))


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def resource(record_id, block):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:%d>\r\ncontent-length:%d\r\n\r\n"
    return header % (record_id, len(block)) + block + b"\r\n\r\n"


def normalized(spark, tmp_path, contents):
    for name, content in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc.gz").write_bytes(content)
    paths = [(f"{tmp_path}/{name}/crawl.warc.gz",) for name in contents] * 2 + [(None,)]
    return normalize_archives(
        create_local_dataframe(spark, paths, "path STRING"),
        StoragePath(spark, tmp_path / "out"),
    )


def test_pages_round_trip_as_response_and_revisit_records(
    spark, sample_dir, folder, either_size
):
    rows = [
        *read_parquet_rows(sample_dir, "pages", "page_id", "url", "html"),
        *EDGE_CASE_PAGES,
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            (
                n
                for n, _, other in rows
                if (other or "") == (html or "") and n is not None
            ),
            default=None,
        )
        record_fields = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    page_id_col, refers_to_col = (
        page_id_of(F.col(name)) for name in ("record_id", "refers_to")
    )
    columns = (
        page_id_col,
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to_col,
        "payload",
    )
    assert collect_rows(round_trip(spark, rows, folder), *columns) == sorted_rows(
        expected
    )


def test_normalize_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, folder, tmp_path
):
    round_trip(spark, EDGE_CASE_PAGES, folder)
    sources = list((tmp_path / "whole 100%").iterdir())
    assert len(sources) > 1
    for source in sources:
        (source_bytes,) = iter_gzip_members(source.read_bytes())
        (archive,) = (tmp_path / "seekable").glob(f"*-{source.name}")
        data, members = archive.read_bytes(), list(
            iter_gzip_members(archive.read_bytes())
        )
        entries = map(
            json.loads,
            archive.with_name(f"{archive.name}.idx").read_text().splitlines(),
        )
        assert b"".join(members) == source_bytes and all(
            member.startswith(b"WARC/1.1\r\n") for member in members
        )
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == members


def test_fetches_individual_records_from_third_party_archives(spark, tmp_path):
    records = [resource(record_id, b"block %d" % record_id) for record_id in range(3)]
    contents = {
        "one": gzip.compress(b"".join(records)),
        "many": b"".join(map(gzip.compress, records)),
        "none": b"",
    }
    assert collect_rows(
        normalized(spark, tmp_path, contents), "records", "problem"
    ) == [(0, None), (3, None), (3, None)]
    selected_df = read_index(StoragePath(spark, tmp_path / "out")).where(
        "record_id = '<urn:1>'"
    )
    assert (
        collect_rows(fetch_records(selected_df), "record_type", "payload")
        == [("resource", b"block 1")] * 2
    )


def test_reports_corruption_and_recovers_preceding_records(spark, tmp_path):
    first = resource(1, b"whole")
    second = resource(2, random.Random(1).randbytes(500_000))
    contents = {
        "cut_stream": gzip.compress(first + second)[:-1000],
        "cut_record": gzip.compress(first + second[:-1000]),
        "cut_headers": gzip.compress(first + second[:25]),
        "no_length": gzip.compress(first + b"WARC/1.0\r\n\r\n"),
        "no_record": gzip.compress(first + b"<html>"),
        "no_gzip": b"plain text",
    }
    report_df = normalized(spark, tmp_path, contents)
    assert (
        collect_rows(report_df.where("problem IS NOT NULL"), "records")
        == [(0,)] + [(1,)] * 5
    )
    assert (
        collect_rows(
            fetch_records(read_index(StoragePath(spark, tmp_path / "out"))), "payload"
        )
        == [(b"whole",)] * 5
    )


def test_failed_write_leaves_no_visible_file_and_can_be_retried(tmp_path):
    with pytest.raises(ConnectionError), new_file(f"{tmp_path}/a.idx") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "a.idx").exists()
    for _ in range(2):
        with new_file(f"file:{tmp_path}/a.idx") as stream:
            stream.write(b"whole")
    assert (tmp_path / "a.idx").read_bytes() == b"whole"


def test_handles_empty_input_and_rejects_existing_output(spark, folder):
    assert round_trip(spark, [], folder).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, EDGE_CASE_PAGES), folder)
