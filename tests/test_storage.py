"""Tests for table storage: failure recovery, idempotent reruns and cleanup."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5
from pyspark.sql.types import StructType

from milewright.operators.joins import build_pushdown_filter
from milewright.plans import curation, parsing, quality
from milewright.sources import outputs
from milewright.sources.outputs import AppendTable, UpsertTable, OverwriteTable
from milewright.sources.scratch import materialize, resolve_output_folder, scratch_scope
from milewright.sources.tables import stream_table
from tests.support import configured, make_df, collect_sorted_tuples, write_tables

ROW_SCHEMA = "key string, value int"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        assert all(
            str(checkpoint_dir) in file
            for file in materialize(spark.range(5)).inputFiles()
        )
        raise ZeroDivisionError
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_scope_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_folder(
            SimpleNamespace(conf={}, sparkContext=context), None, "job"
        )


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "text_files")


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ROW_SCHEMA)
    for batch_id, row in [
        (0, ("a", 1)),
        (10, ("b", 2)),
        (10, ("b", 2)),
        (11, ("c", 3)),
    ]:
        table.append(make_df(spark, [row], ROW_SCHEMA), batch_id)
    next(tmp_path.rglob("1-from-11/_finished-0")).unlink()
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(table.read(before=10)) == [("a", 1)]
    table.append(make_df(spark, [("c", 3)], ROW_SCHEMA), 11)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 3)]


def test_overwrite_commits_only_complete_validated_versions(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.replace(spark.range(2))
    with pytest.raises(ZeroDivisionError):
        table.replace(spark.range(3), check=lambda _: 1 / 0)
    assert table.read().count() == 2
    table.replace(spark.range(4))
    assert (table.read().count(), first_version_df.count()) == (4, 2)


def test_compaction_preserves_all_rows_and_earlier_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "GENERATIONS", (4, 2, 1))
    table = AppendTable(spark, str(tmp_path), ROW_SCHEMA, "key")
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.append(make_df(spark, [("a", batch_id)], ROW_SCHEMA), batch_id)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert all(
        collect_sorted_tuples(table.read(before=end), "value") == [*zip(range(end))]
        for end in range(8)
    )


def test_compaction_bounds_read_and_write_amplification(spark, tmp_path, monkeypatch):
    class FakeDataFrame:
        """DataFrame stub that tracks only the number of batches it contains."""

        def __init__(self, batches):
            self.batches = batches

        def __getattr__(self, _):
            return lambda *_: self

    written_by_path, folders_per_read = {}, []

    def fake_read_folders(_, folders):
        folders_per_read.append(len(folders))
        return FakeDataFrame(
            sum(written_by_path[location].batches for location, _ in folders)
        )

    def fake_touch(_, path):
        Path(path).mkdir(parents=True)

    monkeypatch.setattr(
        outputs, "write_table", lambda df, path, _: written_by_path.setdefault(path, df)
    )
    monkeypatch.setattr(outputs.filesystem, "touch", fake_touch)
    monkeypatch.setattr(
        outputs.filesystem,
        "names_in",
        lambda _, folder: [entry.name for entry in Path(folder).glob("*")],
    )
    monkeypatch.setattr(AppendTable, "_read_folders", fake_read_folders)
    table = AppendTable(spark, str(tmp_path), StructType())
    for batch_id in range(1500):
        table.append(FakeDataFrame(1), batch_id)
        assert table.read().batches == batch_id + 1
    assert (
        max(folders_per_read) <= 27
        and sum(df.batches for df in written_by_path.values()) <= 4 * 1500
    )


def test_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    key = md5(F.hex("id")).alias("key")
    table.upsert(
        spark.range(10**6, numPartitions=1).select(key, lit(1).alias("value")), 0
    )
    lookup_keys_df = materialize(spark.range(2).select(key))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(narrow=build_pushdown_filter(lookup_keys_df, ["key"]))
        assert len(matched_df.collect()) == 2
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 10**6 / 20


def test_upsert_table_matches_dict_semantics_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "GENERATIONS", (4, 1))
    table = UpsertTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    batches = [
        ({"a": 1, None: 1}, []),
        ({"b": None, None: 2}, ["a"]),
        ({"a": 3}, ["z"]),
        ({}, [None]),
        ({"b": 5}, []),
    ]
    expected_states = [{}]
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        table.upsert(
            make_df(spark, upserts.items(), ROW_SCHEMA),
            batch_id,
            make_df(spark, zip(deleted_keys), "key string"),
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | upserts).items()
                if key not in deleted_keys
            }
        )
    for batch_id, expected in enumerate(expected_states):
        actual = table.read(before=batch_id).collect()
        assert dict(actual) == expected and len(actual) == len(expected)
    assert table.next_batch_id() == len(batches)


@pytest.mark.parametrize(
    "job, table",
    [
        (parsing.unified_backfill, "backfill"),
        (quality.quarantine_bad_records, "quarantine"),
        (curation.dedup_transactions, "current"),
        (curation.compact_output_by_month, "by_month"),
    ],
)
def test_rerun_is_idempotent_and_deletes_no_files(spark, odd_dir, tmp_path, job, table):
    first_run_df = job(spark, odd_dir, str(tmp_path))
    files = set(tmp_path.rglob("*"))
    job(spark, odd_dir, str(tmp_path))
    assert (
        collect_sorted_tuples(
            OverwriteTable(spark, str(tmp_path / table)).read(), *first_run_df.columns
        )
        == collect_sorted_tuples(first_run_df)
        != []
    )
    assert files < set(tmp_path.rglob("*"))


def test_upserting_same_files_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_sorted_tuples(
        curation.upsert_landed_files(spark, odd_dir, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(
            curation.upsert_landed_files(spark, odd_dir, str(tmp_path))
        )
        == first_run_rows
        != []
    )


def test_compaction_writes_one_file_per_small_month_partition(spark, odd_dir, tmp_path):
    files = curation.compact_output_by_month(spark, odd_dir, str(tmp_path)).inputFiles()
    partitions = [Path(file).parent.name for file in files]
    assert len(partitions) == len(set(partitions))
    assert {"txn_month=unknown", "txn_month=1970-01", "txn_month=2999-12"} <= set(
        partitions
    )


def test_every_landed_row_is_either_usable_or_quarantined(spark, odd_dir, tmp_path):
    lineage_columns = ("source_type", "file_id", "record_no")
    quarantined_rows = collect_sorted_tuples(
        quality.quarantine_bad_records(spark, odd_dir, str(tmp_path)), *lineage_columns
    )
    usable_rows = collect_sorted_tuples(
        OverwriteTable(spark, str(tmp_path / "usable")).read(), *lineage_columns
    )
    assert usable_rows and sorted(
        usable_rows + quarantined_rows
    ) == collect_sorted_tuples(
        parsing.unified_backfill(spark, odd_dir), *lineage_columns
    )


def test_interrupted_upsert_can_be_retried(spark, tmp_path, monkeypatch):
    def make_landed_file(day, reference, points):
        return {
            "arrived_at": datetime(2025, 1, day),
            "content": f"TXREF={reference} Earned Points: {points}",
        }

    stored_rows = [
        {
            "transaction_ref": f"TXN-{n}-A",
            "earned_points": 1,
            "loaded_at": datetime(2025, 1, 5),
        }
        for n in (1, 2)
    ]
    files = [
        make_landed_file(4, "TXN-1-A", 2),
        make_landed_file(5, "TXN-2-A", ""),
        make_landed_file(7, "TXN-3-A", 3),
        make_landed_file(6, "TXN-3-A", 4),
    ]
    tables = {
        "processed_txns": stored_rows,
        "text_files": [*files, make_landed_file(8, "none", 5)],
        "json_files": [],
    }
    tables_dir = write_tables(tmp_path / "tables", **tables)
    ledger_dir = str(tmp_path / "ledger")

    def fail_on_ledger_upsert(table, df, batch_id, original_upsert=UpsertTable.upsert):
        if "action" in df.columns:
            raise InterruptedError
        original_upsert(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_on_ledger_upsert)
        curation.upsert_landed_files(spark, tables_dir, ledger_dir)
    merged_df = curation.upsert_landed_files(spark, tables_dir, ledger_dir)
    assert collect_sorted_tuples(
        merged_df, "transaction_ref", "earned_points", "action"
    ) == [
        ("TXN-1-A", 1, "kept"),
        ("TXN-2-A", None, "replaced"),
        ("TXN-3-A", 3, "inserted"),
    ]
    assert collect_sorted_tuples(
        curation.ledger.Ledger(spark, ledger_dir).set_aside.read(), "earned_points"
    ) == [(5,)]
