"""Tests for the command-line interface. All log content is synthetic."""

from pathlib import Path

import pytest

from milewright.cli import main
from milewright.jobs import JOBS
from tests.support import collect_sorted_tuples, write_tables


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    )
    assert listed_jobs.keys() == JOBS.keys()


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_ingest_accepts_custom_rules(spark, tmp_path):
    (tmp_path / "raw/text").mkdir(parents=True)
    (tmp_path / "raw/text/log.txt").write_text("Member=7 Gate=B2")
    main(
        [
            "ingest",
            str(tmp_path),
            "--once",
            "--rule",
            r"customer_id=Member=(\d+)",
            "--rule",
            r"gate=Gate=(\w+)",
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "processed"))
    assert collect_sorted_tuples(output_df, "customer_id", "additional_data") == [
        ("7", '{"gate":"B2"}')
    ]


def test_run_accepts_job_options_and_writes_output(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, json_messages=[{"payload": '{"a": {"b": 1}}'}, {"payload": "{}"}]
    )
    output_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "json_path_lookup",
            tables_dir,
            "--path",
            "found=a.b",
            "--default",
            "?",
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir), "message_id", "found"
    ) == [(1, "1"), (2, "?")]


def test_published_file_is_backfilled_and_locate_prints_table_path(
    spark, tmp_path, capsys
):
    (tmp_path / "raw/text").mkdir(parents=True)
    (tmp_path / "raw/text/north_1.txt").write_text("Customer 7")
    tables_dir = str(tmp_path / "tables")
    state_dir = str(tmp_path / "kept")
    main(
        [
            "publish",
            str(tmp_path),
            tables_dir,
            "--once",
            "--history-until",
            "2001-01-01",
            "--sender",
            "^([a-z]+)_",
        ]
    )
    for _ in range(2):
        main(["run", "unified_backfill", tables_dir, "--folder", state_dir])
    main(["locate", f"{state_dir}/backfill"])
    assert collect_sorted_tuples(
        spark.read.parquet(capsys.readouterr().out.splitlines()[-1]), "customer_id"
    ) == [("7",)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tables_dir}/text_files.parquet"), "sender"
    ) == [("north",)]


@pytest.mark.parametrize(
    "arguments",
    [[], ["run", "no_such_job", "."], ["ingest", ".", "--rule", "nameless"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
