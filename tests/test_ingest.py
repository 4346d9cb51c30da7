"""Tests for the ingest job on real directories. All file content is synthetic, and some is deliberately corrupt."""

import bz2
import gzip
import json
import logging
import os
import time
import zlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from milewright.plans.curation import upsert_landed_files
from milewright.plans.parsing.feeds import ARRIVAL_ORDER, parse_feeds, read_feeds
from milewright.plans.quality import file_ingest_manifest
from milewright.sources.landing import FileSource
from milewright.streaming import stream_first_seen_refs, stream_silent_senders
from milewright.streaming.ingest import IngestJob, NoFeedError
from milewright.streaming.monitoring import BatchMetrics, ConsolePreview
from tests.support import configured, collect_sorted_tuples

COMMIT_LOG = "checkpoints/parquet/commits"
SINK_LOG = "processed/_spark_metadata"

SAMPLE_LOG = """--- Loyalty Transaction Log Start ---
Customer ID : 0042
Flight No: ZZ17
Departure: OSL
Arrival: LIS
Date: 2024-03-09
Earned Points= 1250
Transaction Ref: TXN-17-AB
Channel: website
Additional Miles= 50
--- End of Transaction ---
*PARTIAL DATA*
Customer 77: Earned 300 points for flight ZZ9 from LIS to OSL on 2024-03-12.
TXREF=TXN-18-CD | Source=kiosk
"""
SAMPLE_DOCUMENT = {
    "customer_id": "88",
    "flight_details": {
        "flight_no": "ZZ3",
        "departure": "AMS",
        "arrival": "BOS",
        "date": "2024-04-01",
    },
    "transaction_info": {
        "earned_points": 900,
        "transaction_ref": "TXN-19-EF",
        "channel": "app",
    },
    "promo_details": {"code_used": None, "bonus_points": 10},
}


def land_file(root: Path, relative_path: str, content: str | bytes) -> Path:
    """Atomically write a file under ``raw/``."""
    path = root / "raw" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = root / "upload"
    staging_path.write_bytes(content.encode() if isinstance(content, str) else content)
    return staging_path.replace(path)


def read_customer_ids(job: IngestJob) -> list[str | None]:
    return [
        customer_id
        for (customer_id,) in collect_sorted_tuples(job.read(), "customer_id")
    ]


@pytest.fixture
def root(tmp_path):
    land_file(tmp_path, "text/first log+1.txt", SAMPLE_LOG)
    land_file(tmp_path, "json/first.json", json.dumps([SAMPLE_DOCUMENT], indent=2))
    return tmp_path


def test_text_and_json_feeds_share_output_schema(spark, root):
    job = IngestJob(spark, str(root))
    assert job.run(every=None) == {"text": "read", "json": "read"}
    miles_json = '{"additional_miles":"50"}'
    bonus_json = '{"promo_details":{"bonus_points":10}}'
    assert collect_sorted_tuples(spark.read.parquet(str(root / "processed"))) == [
        (
            "0042",
            "ZZ17",
            "OSL",
            "LIS",
            date(2024, 3, 9),
            1250,
            "TXN-17-AB",
            "website",
            miles_json,
            "text",
        ),
        (
            "77",
            "ZZ9",
            None,
            None,
            date(2024, 3, 12),
            300,
            "TXN-18-CD",
            "kiosk",
            "{}",
            "text",
        ),
        (
            "88",
            "ZZ3",
            "AMS",
            "BOS",
            date(2024, 4, 1),
            900,
            "TXN-19-EF",
            "app",
            bonus_json,
            "json",
        ),
    ]
    assert collect_sorted_tuples(job.dry_run()) == collect_sorted_tuples(job.read())


def test_malformed_content_does_not_fail_batch(spark, tmp_path):
    for feed in ("text", "json"):
        for index, content in enumerate(
            [b"", b"\xff\xfe\x00Customer 5", b"[" * 5000, b'{"customer_id": "\xc3']
        ):
            land_file(tmp_path, f"{feed}/{index}", content)
    job = IngestJob(spark, str(tmp_path))
    job.run(every=None)
    assert read_customer_ids(job) == [None] * 5 + ["5"]


def test_restart_ingests_only_new_file_names_regardless_of_age(spark, root):
    IngestJob(spark, str(root)).run(every=None)
    land_file(root, "text/first log+1.txt", "Customer 1")
    os.utime(land_file(root, "text/copy.txt", SAMPLE_LOG), (10**6, 10**6))
    job = IngestJob(spark, str(root))
    for _ in range(2):
        job.run(every=None)
        assert read_customer_ids(job) == ["0042", "0042", "77", "77", "88"]


@pytest.mark.parametrize(
    "unwritten",
    [[COMMIT_LOG], [COMMIT_LOG, SINK_LOG]],
    ids=["files_listed", "files_orphaned"],
)
def test_replaying_uncommitted_batch_does_not_duplicate_rows(spark, root, unwritten):
    job = IngestJob(spark, str(root))
    job.run(every=None)
    land_file(root, "text/second.txt", "Customer 9")
    job.run(every=None)
    for log_dir in unwritten:
        for name in ("1", ".1.crc"):
            (root / log_dir / name).unlink()
    land_file(root, "text/third.txt", "Customer 99")
    IngestJob(spark, str(root)).run(every=None)
    assert read_customer_ids(job) == ["0042", "77", "88", "9", "99"]


def test_missing_feed_is_reported_then_ingested_once_available(spark, tmp_path, caplog):
    job = IngestJob(spark, str(tmp_path))
    with pytest.raises(NoFeedError):
        job.run(every=None)
    land_file(tmp_path, "json/a.json", json.dumps(SAMPLE_DOCUMENT))
    assert job.run(every=None) == {"text": "skipped", "json": "read"}
    assert "Skipping the text feed" in caplog.text
    land_file(tmp_path, "text/a.txt", "Customer 9")
    job.run(every=None)
    assert read_customer_ids(job) == ["88", "9"]


def test_running_job_ingests_new_files_and_logs_status(spark, root, caplog):
    caplog.set_level(logging.INFO, "milewright")
    job = IngestJob(spark, str(root))

    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (root / COMMIT_LOG / str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, "200 milliseconds")
        try:
            wait_for_commit(0)
            land_file(root, "text/later.txt", "Customer 9")
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result() and read_customer_ids(job) == ["0042", "77", "88", "9"]
    assert "active=True" in caplog.text


def test_preview_prints_five_untruncated_rows_without_affecting_output(
    spark, root, capsys
):
    comment = "long " * 100 + "remark"
    land_file(
        root,
        "text/first log+1.txt",
        f"Customer 1 Agent Comment: {comment}*PARTIAL DATA*" * 7,
    )
    job = IngestJob(spark, str(root), feeds=["text"], preview=ConsolePreview())
    job.run(every=None)
    assert capsys.readouterr().out.count(comment) == 5
    assert (
        job.preview.rows_received,
        job.preview.rows_shown,
        read_customer_ids(job),
    ) == (7, 5, ["1"] * 7)


def test_sink_failure_stops_all_queries_and_propagates(spark, root, caplog):
    class FailingPreview(ConsolePreview):
        def show(self, batch_df, batch_id):
            raise OSError("the terminal is gone")

    with pytest.raises(StreamingQueryException, match="the terminal is gone"):
        IngestJob(spark, str(root), preview=FailingPreview()).run()
    assert not spark.streams.active and "Stopping after a failure" in caplog.text


def test_metrics_count_files_and_rows_per_batch(spark, root):
    job = IngestJob(spark, str(root), keep_metrics=True)
    job.run(every=None)
    land_file(root, "json/empty.json", "")
    land_file(root, "json/cut.json", "[{")
    IngestJob(spark, str(root), keep_metrics=True).run(every=None)
    metric_columns = (
        "batch_no",
        "source_type",
        "end_offset",
        "file_count",
        "row_count",
        "unreadable_rows",
        "files_so_far",
    )
    assert collect_sorted_tuples(job.metrics.read(), *metric_columns) == [
        (0, "json", 0, 1, 1, 0, 1),
        (0, "text", 0, 1, 2, 0, 1),
        (1, "json", 1, 2, 1, 1, 3),
        (1, "text", 0, 0, 0, 0, 1),
    ]


def test_backlog_is_split_into_batches_with_metrics_for_each(spark, tmp_path):
    for index in range(11):
        land_file(tmp_path, f"json/{index}.json", "{}")
    job = IngestJob(
        spark,
        str(tmp_path),
        ["json"],
        FileSource(max_files_per_batch=1),
        keep_metrics=True,
    )
    job.run(every=None)
    assert collect_sorted_tuples(
        job.metrics.read(), "batch_no", "file_count", "row_count"
    ) == [(n, 1, 1) for n in range(11)]


def test_monitoring_failure_does_not_stop_job(spark, root, monkeypatch, caplog):
    monkeypatch.setattr(BatchMetrics, "record", lambda *_: 1 / 0)
    job = IngestJob(spark, str(root), keep_metrics=True)
    job.run(every=None)
    assert (
        read_customer_ids(job) == ["0042", "77", "88"]
        and "Monitoring failed" in caplog.text
    )


def test_missing_metrics_are_backfilled_after_restart(spark, root):
    IngestJob(spark, str(root)).run(every=None)
    land_file(root, "text/second.txt", "Customer 9")
    job = IngestJob(spark, str(root), keep_metrics=True)
    job.run(every=None)
    metrics_df = job.metrics.read().where("source_type = 'text'")
    assert collect_sorted_tuples(metrics_df, "batch_no", "file_count", "row_count") == [
        (0, 1, 2),
        (1, 1, 1),
    ]


def test_compression_and_encoding_are_auto_detected(spark, tmp_path):
    compressors = {
        "": bytes,
        ".GZ": gzip.compress,
        ".bz2": bz2.compress,
        ".deflate": zlib.compress,
    }
    encodings = ["utf-8", "utf-16-le", "utf-16-be", "utf-32-le", "utf-32-be"]
    for extension, compress in compressors.items():
        land_file(tmp_path, f"text/log{extension}", compress(SAMPLE_LOG.encode()))
        land_file(tmp_path, f"text/empty{extension}", compress(b""))
        for index, (encoding, bom) in enumerate(product(encodings, ["", "\ufeff"])):
            land_file(
                tmp_path,
                f"json/{index}{extension}",
                compress(f'{bom}{{"customer_id": "Zoë😀"}}'.encode(encoding)),
            )
    job = IngestJob(spark, str(tmp_path))
    job.run(every=None)
    assert read_customer_ids(job) == ["0042"] * 4 + ["77"] * 4 + ["Zoë😀"] * 40


def test_corrupt_and_oversized_files_yield_unreadable_rows_without_failing(spark, root):
    land_file(root, "text/cut.gz", gzip.compress(SAMPLE_LOG.encode())[:-30])
    land_file(root, "text/false.bz2", SAMPLE_LOG)
    land_file(root, "text/swelling.gz", gzip.compress(SAMPLE_LOG.encode() * 1000))
    land_file(root, "json/oversized.json", json.dumps([SAMPLE_DOCUMENT] * 100))
    land_file(root, "text/large.txt", SAMPLE_LOG * 100)
    job = IngestJob(spark, str(root), source=FileSource(held_bytes=5000))
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "5000"}):
        job.run(every=None)
    assert read_customer_ids(job) == [None] * 4 + ["0042"] * 101 + ["77"] * 101 + ["88"]


@pytest.mark.parametrize(
    "source", [FileSource(), FileSource(shared_bytes=0)], ids=["whole", "shared"]
)
def test_json_lines_are_parsed_as_separate_documents(spark, tmp_path, source):
    land_file(
        tmp_path,
        "json/lines.json",
        '{"customer_id": "1"}\r\n\ncut{\n{"customer_id": "2"}\n',
    )
    job = IngestJob(spark, str(tmp_path), source=source, json_lines=True)
    job.run(every=None)
    assert read_customer_ids(job) == [None, "1", "2"]


def test_splitting_large_log_across_tasks_yields_same_rows(spark, tmp_path):
    markers = [
        "--- End of Transaction ---",
        "---end of transaction---",
        "----- End of Transaction ---\r\n",
    ]
    land_file(
        tmp_path,
        "text/huge.txt",
        "".join(
            SAMPLE_LOG.replace("0042", str(n)) + markers[n % 3] for n in range(300)
        ),
    )
    land_file(tmp_path, "text/only markers.txt", " ".join(markers[:2] * 300))
    land_file(tmp_path, "text/one marker.txt", markers[0])
    land_file(tmp_path, "text/packed.gz", gzip.compress(SAMPLE_LOG.encode()))
    job = IngestJob(spark, str(tmp_path), source=FileSource(shared_bytes=0))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5003"}):
        job.run(every=None)
    assert len(job.read().inputFiles()) > 20
    assert collect_sorted_tuples(job.read()) == collect_sorted_tuples(
        IngestJob(spark, str(tmp_path)).dry_run()
    )


def test_publish_separates_history_from_unprocessed_files(spark, tmp_path):
    arrivals = {
        "old_1.txt": (0, "TXN-1-A"),
        "north_2.txt": (2, "TXN-1-A"),
        "south_3+.txt": (5, "TXN-2-A"),
    }
    for name, (day, reference) in arrivals.items():
        os.utime(
            land_file(tmp_path, f"text/{name}", f"TXREF={reference}"),
            (86_400 * day + 1,) * 2,
        )
    tables_dir = tmp_path / "tables"
    IngestJob(spark, str(tmp_path)).publish(
        str(tables_dir), None, datetime(1970, 1, 2), sender_pattern="^([a-z]+)_"
    )
    for part_file in list(tables_dir.glob("*.parquet/part-*")):
        part_file.with_name(f"orphan-{part_file.name}").write_bytes(
            part_file.read_bytes()
        )

    assert collect_sorted_tuples(
        file_ingest_manifest(spark, tables_dir), "file_name"
    ) == [("north_2.txt",), ("south_3+.txt",)]
    assert collect_sorted_tuples(
        stream_first_seen_refs(spark, tables_dir), "transaction_ref"
    ) == [("TXN-2-A",)]
    merged_df = upsert_landed_files(spark, tables_dir)
    assert collect_sorted_tuples(merged_df, "transaction_ref", "action") == [
        ("TXN-1-A", "replaced"),
        ("TXN-2-A", "inserted"),
    ]
    assert collect_sorted_tuples(
        stream_silent_senders(spark, tables_dir), "sender"
    ) == [("north",)]


def test_publish_preserves_all_records_of_oversized_log_in_order(spark, tmp_path):
    land_file(
        tmp_path,
        "text/huge.txt",
        "".join(SAMPLE_LOG.replace("0042", str(n)) for n in range(100)),
    )
    land_file(tmp_path, "text/held.txt", SAMPLE_LOG * 5)
    land_file(
        tmp_path, "text/only markers.txt", f"{SAMPLE_LOG.splitlines()[0]}\n" * 300
    )
    job = IngestJob(
        spark, str(tmp_path), source=FileSource(shared_bytes=1000, held_bytes=5000)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "7003"}):
        job.publish(str(tmp_path / "tables"), None)
    feeds = read_feeds(spark, str(tmp_path / "tables"))
    rows = (
        parse_feeds(feeds)
        .orderBy(*ARRIVAL_ORDER)
        .select("file_name", "customer_id")
        .collect()
    )
    assert [customer_id for name, customer_id in rows if name == "huge.txt"] == [
        expected_id for n in range(100) for expected_id in (str(n), "77")
    ]
    assert [
        customer_id for name, customer_id in rows if name == "only markers.txt"
    ] == [None]
    ids, names = zip(*collect_sorted_tuples(feeds["text"], "file_id", "file_name"))
    assert (
        len(set(ids)) == len(ids)
        and names.count("held.txt") == 1
        and 1 < names.count("huge.txt") < 100
    )


def test_preview_evaluates_batch_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    preview = ConsolePreview()
    rdd = spark.sparkContext.parallelize(range(12), 4).map(
        lambda n: rows_read.add(1) or (n,)
    )
    preview.show(rdd.toDF("n int"), 0)
    assert (rows_read.value, preview.rows_received, preview.rows_shown) == (12, 12, 5)
