"""Ingest, curate and analyse frequent-flyer transactions."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from milewright.functions.grammar import STANDARD_GRAMMAR, Rule
from milewright.jobs import JOBS, TOPICS, get_description
from milewright.schema import FEEDS, FIELDS
from milewright.session import build_session
from milewright.sources.landing import FileSource
from milewright.sources.outputs import OverwriteTable
from milewright.streaming.ingest import DEFAULT_INTERVAL, IngestJob
from milewright.streaming.monitoring import ConsolePreview


class _KeyValueAction(argparse.Action):
    """Collect a repeated ``--option NAME=VALUE`` into a dictionary. ``const`` converts each value."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        name, _, value = values.partition("=")
        if not name or not value:
            parser.error(f"{option_string} takes {self.metavar}, not {values!r}")
        setattr(
            namespace,
            self.dest,
            {**(getattr(namespace, self.dest) or {}), name: self.const(value)},
        )


_RULE_OPTION = {
    "action": _KeyValueAction,
    "const": Rule,
    "metavar": "NAME=REGEX",
    "help": "a further text rule, whose group 1 is the value; can be repeated",
}

# Maps each job parameter after the session and the tables directory to its CLI option.
_JOB_OPTIONS = {
    "folder": (
        "--folder",
        {
            "help": "where the job keeps its tables and progress; give it again to resume or rerun"
        },
    ),
    "every": (
        "--every",
        {
            "metavar": "INTERVAL",
            "help": "keep running, with a batch every '1 minute' or so",
        },
    ),
    "as_of": (
        "--as-of",
        {
            "type": date.fromisoformat,
            "metavar": "DATE",
            "help": "the day on which history ends",
        },
    ),
    "cutoff": (
        "--cutoff",
        {
            "type": datetime.fromisoformat,
            "metavar": "TIME",
            "help": "the start of retention",
        },
    ),
    "seed": ("--seed", {"type": int, "help": "the seed of the random draw"}),
    "added_rules": ("--rule", _RULE_OPTION),
    "paths": (
        "--path",
        {
            "action": _KeyValueAction,
            "const": str,
            "metavar": "COLUMN=A.B",
            "help": "can be repeated",
        },
    ),
    "default": ("--default", {"help": "the value of a path that does not exist"}),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("milewright").setLevel(logging.INFO)
    options.command(options)


def _run_ingest(options: argparse.Namespace) -> None:
    preview = ConsolePreview() if options.preview else None
    _build_ingest_job(options, preview=preview, keep_metrics=options.metrics).run(
        options.every
    )


def _run_publish(options: argparse.Namespace) -> None:
    _build_ingest_job(options).publish(
        options.tables_dir, options.every, options.history_until, options.sender
    )


def _run_job(options: argparse.Namespace) -> None:
    kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in _JOB_OPTIONS and value is not None
    }
    spark = build_session(f"milewright {options.job}", options.conf)
    result_df = JOBS[options.job](spark, options.tables_dir, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for topic in TOPICS:
        print(
            get_description(topic),
            *[
                f"  {name:{width}}  {get_description(JOBS[name])}"
                for name in topic.__all__
            ],
            "",
            sep="\n",
        )


def _print_table_location(options: argparse.Namespace) -> None:
    print(
        OverwriteTable(
            build_session("milewright locate", options.conf), options.table
        ).location()
    )


def _build_ingest_job(options: argparse.Namespace, **sink_options) -> IngestJob:
    rules = options.rule or {}
    grammar = STANDARD_GRAMMAR.extended(
        fields={name: rule for name, rule in rules.items() if name in FIELDS},
        attributes={name: rule for name, rule in rules.items() if name not in FIELDS},
    )
    return IngestJob(
        build_session("milewright ingest", options.conf),
        options.root,
        feeds=[options.only] if options.only else FEEDS,
        source=FileSource(options.max_files, held_bytes=options.held_mb * 2**20),
        grammar=grammar,
        json_lines=options.json_lines,
        **sink_options,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milewright", description=__doc__)
    parser.add_argument(
        "--conf",
        action=_KeyValueAction,
        const=str,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    ingest = commands.add_parser(
        "ingest", help="append the transactions of new raw files to ROOT/processed"
    )
    _add_landing_options(ingest)
    ingest.add_argument(
        "--preview", action="store_true", help="also print five rows of each batch"
    )
    ingest.add_argument(
        "--metrics",
        action="store_true",
        help="keep the figures of each batch in ROOT/metrics",
    )
    ingest.set_defaults(command=_run_ingest)

    publish = commands.add_parser(
        "publish", help="keep the tables that jobs read up to date from the raw files"
    )
    _add_landing_options(publish)
    publish.add_argument("tables_dir", help="the folder of tables to fill")
    history_help = "files that arrived up to this time in UTC go to processed_txns; later ones count as unprocessed"
    publish.add_argument(
        "--history-until",
        type=datetime.fromisoformat,
        metavar="TIME",
        help=history_help,
    )
    publish.add_argument(
        "--sender",
        metavar="REGEX",
        help="a pattern whose group 1 finds the sender in a file's name",
    )
    publish.set_defaults(command=_run_publish)

    commands.add_parser("jobs", help="list the jobs and what each is for").set_defaults(
        command=_list_jobs
    )

    locate = commands.add_parser(
        "locate",
        help="print the plain Parquet folder of a replaced table's current version",
    )
    locate.add_argument("table", help="the table's folder, such as FOLDER/backfill")
    locate.set_defaults(command=_print_table_location)

    run = commands.add_parser("run", help="run one job on a folder of tables")
    run.set_defaults(command=_run_job)
    job_subparsers = run.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument(
            "tables_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it a few rows are printed",
        )
        for parameter in list(inspect.signature(job).parameters)[2:]:
            flag, settings = _JOB_OPTIONS[parameter]
            job_parser.add_argument(flag, dest=parameter, **settings)
    return parser


def _add_landing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "root",
        help="the location, such as s3a://bucket, that holds raw/text and raw/json",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        default=DEFAULT_INTERVAL,
        metavar="INTERVAL",
        help="default: %(default)s",
    )
    trigger_group.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="take what is there and stop",
    )
    parser.add_argument("--only", choices=FEEDS, help="watch just one feed")
    parser.add_argument("--rule", **_RULE_OPTION)
    parser.add_argument(
        "--json-lines",
        action="store_true",
        help="JSON files hold one document per line",
    )
    max_size_help = "a JSON document or unpacked file beyond this size shows as unreadable; default: %(default)s"
    parser.add_argument(
        "--held-mb",
        type=int,
        default=FileSource.held_bytes // 2**20,
        metavar="N",
        help=max_size_help,
    )
    parser.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="take at most N files per feed and batch",
    )
