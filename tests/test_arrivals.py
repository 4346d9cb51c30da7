"""Tests for incremental file discovery in directories with many files. All file content is synthetic."""

import os
from pathlib import Path

import pytest

from milewright.sources import filesystem
from milewright.sources.arrivals import (
    FileArrivalLog,
    supports_arrival_log,
    list_files,
    with_content,
)
from milewright.sources.landing import FileSource
from milewright.streaming.ingest import IngestJob
from tests.support import collect_sorted_tuples

FILE_COUNT = 150


def land_files(
    root: Path, customer_ids: range, feeds: tuple[str, ...] = ("text", "json")
) -> None:
    """Write one single-record file per customer ID to each feed's landing directory."""
    for feed in feeds:
        (root / "raw" / feed).mkdir(parents=True, exist_ok=True)
        for customer_id in customer_ids:
            record = (
                f"Customer {customer_id}"
                if feed == "text"
                else f'{{"customer_id": "{customer_id}"}}'
            )
            (root / "raw" / feed / str(customer_id)).write_text(record)


def count_cached_file_names(root: Path) -> int:
    """Count the file names that streams checkpointed under ``root`` keep in driver memory."""
    return sum(
        log.read_text().count('"path"')
        for log in root.glob("checkpoints/*/sources/*/[0-9]*")
    )


def test_publish_does_not_cache_every_file_name(spark, tmp_path):
    land_files(tmp_path, range(FILE_COUNT))
    tables_dir = tmp_path / "tables"
    IngestJob(spark, str(tmp_path)).publish(str(tables_dir), None)
    for feed in ("text", "json"):
        names = collect_sorted_tuples(
            spark.read.parquet(str(tables_dir / f"{feed}_files.parquet")), "file_name"
        )
        assert sorted(int(name) for (name,) in names) == list(range(FILE_COUNT))
    assert 0 < count_cached_file_names(tables_dir) < 20


def test_list_files_matches_spark_reader(spark, tmp_path):
    source_dir = tmp_path / "a b+c"
    (source_dir / "below").mkdir(parents=True)
    for name in (
        "plain",
        "a b+%20.txt",
        "_day=1",
        "_SUCCESS",
        ".hidden",
        "half._COPYING_",
        "below/deep",
    ):
        (source_dir / name).write_text(name)
    expected_df = spark.read.load(str(source_dir), "binaryFile").selectExpr(
        "length", "unix_millis(modificationTime)"
    )
    listing_df = list_files(spark, str(source_dir))
    assert collect_sorted_tuples(listing_df, "path") == [
        ("_day=1",),
        ("a b+%20.txt",),
        ("plain",),
    ]
    assert collect_sorted_tuples(
        listing_df, "size", "modified_ms"
    ) == collect_sorted_tuples(expected_df)


def test_reads_each_chunk_once_for_any_block_size(spark, tmp_path):
    texts = {
        "a": "<cut>one<cut><cut>Zoë<cu<cut>a longer piece",
        "b": "no marker",
        "c": "one<cut>",
    }
    blocks, expected = [], []
    for name, text in texts.items():
        size = (tmp_path / name).write_bytes(text.encode())
        for block_size in range(1, size + 2):
            blocks += [
                (name, block_size, size, start, min(size, start + block_size))
                for start in range(0, size, block_size)
            ]
            expected += [(name, block_size, chunk) for chunk in text.split("<cut>")]
    blocks.append(("removed", 1, 1, 0, 1))
    blocks_df = spark.createDataFrame(
        blocks, "path string, step int, size bigint, position bigint, until bigint"
    )
    chunks = with_content(blocks_df, str(tmp_path), "<cut>").collect()
    assert [
        (chunk.path, chunk.step, chunk.content.decode()) for chunk in chunks
    ] == expected


def test_interrupted_discovery_does_not_lose_or_duplicate_files(
    spark, tmp_path, monkeypatch
):
    arrival_log = FileArrivalLog(
        spark, str(tmp_path / "raw/text"), str(tmp_path / "found")
    )
    land_files(tmp_path, range(2))
    arrival_log.search()
    land_files(tmp_path, range(4))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "rename", lambda *_: 1 / 0)
        arrival_log.search()
    arrival_log.search()
    assert collect_sorted_tuples(
        arrival_log.files_in([f"{tmp_path}/found/lists/*"]), "path"
    ) == [(str(n),) for n in range(4)]


def test_rate_limited_batches_process_oldest_files_first(spark, tmp_path):
    land_files(tmp_path, range(5))
    for number in range(5):
        os.utime(tmp_path / f"raw/text/{number}", (9 - number,) * 2)
    arrival_log = FileArrivalLog(
        spark, str(tmp_path / "raw/text"), str(tmp_path / "found"), max_files=2
    )
    batches = []
    arrival_log.search()
    writer = arrival_log.stream().writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df, "path"))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert batches == [[("3",), ("4",)], [("1",), ("2",)], [("0",)]]


def test_resumes_from_spark_file_source_checkpoint(spark, tmp_path, monkeypatch):
    land_files(tmp_path, range(1))
    with monkeypatch.context() as patch:
        patch.setattr(FileSource, "for_streams", lambda source, *_: source)
        IngestJob(spark, str(tmp_path), ["json"]).run(every=None)
    land_files(tmp_path, range(3))
    job = IngestJob(spark, str(tmp_path), ["json"], keep_metrics=True)
    job.run(every=None)
    assert collect_sorted_tuples(job.read(), "customer_id") == [("0",), ("1",), ("2",)]
    assert collect_sorted_tuples(job.metrics.read(), "batch_no", "file_count") == [
        (0, 1),
        (1, 2),
    ]


def test_ingests_from_filesystem_supported_only_by_spark(spark, tmp_path):
    land_files(tmp_path, range(2))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./root", tmp_path.as_uri()
    )
    job = IngestJob(spark, "viewfs://landing/root", ["json"])
    job.run(every=None)
    assert not supports_arrival_log(spark, job.root)
    assert collect_sorted_tuples(job.read(), "customer_id") == [("0",), ("1",)]
