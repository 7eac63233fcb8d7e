"""Command-line interface: ``python -m shelfcast.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from shelfcast.llm.jobs import JOBS
from shelfcast.session import build_session
from shelfcast.sources.scratch import temporary_tables
from shelfcast.sources.tables import ResultFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, save its result as Parquet under the job name, and print the first rows."""
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--input", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_tables(spark):
        result = ResultFolder(spark, args.output).save(
            args.name, args.job(spark, args.input)
        )
    result.show(truncate=40)


if __name__ == "__main__":
    main()
