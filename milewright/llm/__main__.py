"""Run one corpus job on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from milewright.llm.queries import JOBS
from milewright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="milewright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "tables_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument("output", help="a new folder for the result as Parquet")
        if "folder" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--folder", help="where the job keeps its model, archives or index"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(build_session(f"milewright {job.__name__}"), **options).write.parquet(output)


if __name__ == "__main__":
    main()
