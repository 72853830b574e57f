import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from gatewright import RuleSet
from gatewright.operators.frames import create_local_dataframe
from gatewright.sources.scratch import SHARED_FOLDER_CONF
from gatewright.streaming.alerts import AlertSessionizer
from gatewright.streaming.base import UpsertTable, deduplicate_stream
from gatewright.streaming.loads import LoadTracker
from gatewright.streaming.routing import ValidVersionUpserter, RowRouter
from tests.support import (
    at,
    interrupt_next_overwrite,
    collect_rows,
    standard_rule,
    table,
    collect_values,
)

ROWS = "ingest_id INT, record_id STRING, age INT, loaded_at TIMESTAMP_NTZ"
RULES = RuleSet(
    [
        standard_rule(1, "not_null", "age", threshold=40),
        standard_rule(2, "range", "age", '{"min": 0, "max": 120}', criticality=0),
    ]
)
OLD, NEW = at("1970-01-01"), at("2024-01-01")


class FileStreamSource:
    """Test source that appends Parquet files to a folder and reads them as a stream."""

    def __init__(self, path, schema):
        self.spark = path.spark
        self.path = str(path)
        self.layout = schema

    def after(self, *rows):
        create_local_dataframe(self.spark, rows, self.layout).coalesce(1).write.parquet(
            self.path, mode="append"
        )
        return self.stream()

    def stream(self):
        return self.spark.readStream.schema(self.layout).parquet(self.path)


@pytest.fixture
def inbox(folder):
    return FileStreamSource(folder / "inbox", ROWS)


def test_routes_rows_exactly_once_despite_redelivery_and_crash_between_writes(
    folder, inbox, monkeypatch
):
    RowRouter(folder).start(
        inbox.after((1, "a", 1, NEW), (1, "a", 1, NEW)), RULES
    ).awaitTermination()
    interrupt_next_overwrite(monkeypatch, "quarantine/micro_batch=1")
    stream_df = inbox.after((1, "a", 1, NEW), (2, "a", None, OLD), (3, None, 200, OLD))
    with pytest.raises(StreamingQueryException):
        RowRouter(folder).start(stream_df, RULES).awaitTermination()

    router = RowRouter(folder)
    router.start(inbox.stream(), RULES).awaitTermination()
    assert collect_rows(
        router.read(), "ingest_id", "destination", "hard_failures", "soft_failures"
    ) == [
        (1, "passed", 0, 0),
        (2, "quarantine", 1, 0),
        (3, "passed", 0, 1),
    ]
    log_rows = collect_rows(
        router.targets.log.read(),
        "micro_batch",
        "check_id",
        "total_rows",
        "failed_rows",
    )
    assert log_rows == [(0, 1, 1, 0), (0, 2, 1, 0), (1, 1, 2, 1), (1, 2, 2, 1)]


def test_state_stores_skip_disk_preallocation_and_deduplicate_nullable_ids(
    folder, inbox
):
    local_folder = Path(SparkFiles.getRootDirectory()).parent
    paths_before = set(local_folder.iterdir())
    router = RowRouter(folder, "1 second")
    query = router.start(
        inbox.after(*[(1, None, 1, NEW), (None, "a", None, None)] * 2), RULES
    )
    try:
        query.processAllAvailable()
        stores = set(local_folder.iterdir()) - paths_before
        allocated_bytes = [
            file.stat().st_blocks * 512
            for store in stores
            for file in store.rglob("MANIFEST-*")
        ]
    finally:
        query.stop()
    assert collect_rows(router.read(), "ingest_id", "destination") == [
        (None, "quarantine"),
        (1, "passed"),
    ]
    assert max(allocated_bytes) < 2**20


def test_stale_or_invalid_version_does_not_overwrite_valid_version(folder, inbox):
    job = ValidVersionUpserter(folder, ["loaded_at", "ingest_id"])
    job.start(
        inbox.after((1, "a", 1, NEW), (2, "b", 2, NEW), (3, None, 3, NEW)), RULES
    ).awaitTermination()
    job.start(
        inbox.after((4, "a", 4, OLD), (5, "a", None, NEW), (6, "b", 200, NEW)), RULES
    ).awaitTermination()
    assert collect_rows(job.read(), "record_id", "ingest_id") == [("a", 1), ("b", 6)]
    assert collect_values(job.quarantine.read(), "ingest_id") == [3, 5]


def test_load_tracker_accepts_rows_and_manifests_in_either_order(folder):
    rows = FileStreamSource(folder / "rows", "load_id INT, ingest_id INT")
    manifests = FileStreamSource(
        folder / "manifests",
        "load_id INT, manifest_id INT, sent_at TIMESTAMP_NTZ, declared_rows INT",
    )
    job = LoadTracker(folder)
    job.start(
        rows.after((1, 1), (3, 3)), manifests.after((2, 1, NEW, 1))
    ).awaitTermination()
    assert collect_rows(job.read(), "load_id", "load_state") == [
        (1, "undeclared"),
        (2, "waiting"),
        (3, "undeclared"),
    ]
    late_manifests_df = manifests.after((1, 2, OLD, 1), (2, 3, OLD, 9), (3, 4, OLD, 0))
    job.start(rows.after((1, 1), (2, 2)), late_manifests_df).awaitTermination()
    assert collect_rows(job.read()) == [
        (1, 1, 1, "complete"),
        (2, 1, 1, "complete"),
        (3, 0, 1, "excess"),
    ]


def test_late_arriving_failure_merges_two_alert_sessions(folder):
    def make_row(hours, batch_id, criticality=1, status="FAIL"):
        return "orders", batch_id, NEW + timedelta(hours=hours), criticality, status

    schema = "target_table STRING, batch_id INT, run_timestamp TIMESTAMP_NTZ, criticality INT, status STRING"
    log = FileStreamSource(folder / "log", schema)
    job = AlertSessionizer(folder, timedelta(hours=36))
    job.start(
        log.after(
            make_row(0, 1),
            make_row(72, 2),
            make_row(36, 3, 0),
            make_row(36, 3, 1, "PASS"),
        )
    ).awaitTermination()
    assert job.read().count() == 2
    job.start(
        log.after(make_row(36, 2), make_row(0, 1), make_row(108.001, 4))
    ).awaitTermination()
    just_past_session_gap = NEW + timedelta(hours=108.001)
    assert collect_rows(job.read()) == [
        ("orders", NEW, NEW + timedelta(hours=72), 4, 2),
        ("orders", just_past_session_gap, just_past_session_gap, 1, 1),
    ]


def test_duplicates_are_dropped_before_reaching_state_store(folder, inbox):
    stream_df = inbox.after(
        *[(1, None, 1, NEW)] * 5000, (2, None, 1, NEW), (None, "a", 1, NEW)
    )
    writer = (
        deduplicate_stream(stream_df, ["ingest_id", "record_id"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", str(folder / "checkpoint")).start()
    query.awaitTermination()
    dedup_operator, _ = query.lastProgress.stateOperators
    assert (
        dedup_operator.numRowsTotal,
        dedup_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (3, 0)
    assert not re.search("Arrow|Python|Pandas", query._jsq.explainInternal(False))


def test_alert_sessionizer_does_not_leak_scratch_tables_across_batches(
    spark, folder, as_if_large
):
    schema = "target_table STRING, batch_id INT, run_timestamp TIMESTAMP_NTZ, criticality INT, status STRING"
    log = FileStreamSource(folder / "log", schema)
    job = AlertSessionizer(folder, timedelta(hours=36))
    scratch_folder = Path(spark.conf.get(SHARED_FOLDER_CONF))
    paths_before = set(scratch_folder.glob("*/*"))
    for batch_id, status in enumerate(["PASS", "FAIL", "FAIL"]):
        job.start(log.after(("orders", batch_id, NEW, 1, status))).awaitTermination()
    assert (
        collect_rows(job.read()) == [("orders", NEW, NEW, 2, 2)]
        and set(scratch_folder.glob("*/*")) == paths_before
    )


def test_bucketed_table_reads_only_buckets_of_changed_keys(spark, folder, tmp_path):
    table = UpsertTable(folder, ["id"], fold_every=2, bucket_by="id", bucket_count=8)
    for batch_id in range(3):
        table.upsert(
            spark.range(100 - batch_id).selectExpr("id", f"{batch_id} AS version"),
            batch_id,
        )
    changes_df = spark.sql("SELECT 7L AS id, 3 AS version")
    bucket = changes_df.selectExpr("pmod(hash(id), 8)").first()[0]
    expected = collect_rows(table.read().where(f"pmod(hash(id), 8) = {bucket}"))
    # Corrupt the other buckets so that reading any of them raises an error.
    for file in set(tmp_path.glob("*/*/part-*")) - set(
        tmp_path.glob(f"*/bucket={bucket}/part-*")
    ):
        file.write_text("damaged")
    assert collect_rows(table.read_near(changes_df)) == expected and (7, 2) in expected


def test_upsert_table_stays_correct_and_bounded_when_reusing_partitions(spark, folder):
    table = UpsertTable(folder, ["id"], fold_every=2)
    expected = {}
    for batch_id, keys in enumerate([[0, 1, None], [1], [2], [], [1, 3], [None], [4]]):
        changes_df = create_local_dataframe(
            spark, [(key, batch_id) for key in keys], "id INT, version INT"
        ).coalesce(1)
        for _ in range(2 if batch_id == 5 else 1):
            table.upsert(changes_df, batch_id)
        expected |= dict.fromkeys(keys, batch_id)
    assert dict(table.read().collect()) == expected
    assert len(folder.child_names()) == 3
