"""Command-line interface: ``shelfcast JOB --input FOLDER [--output FOLDER]``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from shelfcast.catalog import all_jobs
from shelfcast.errors import ShelfcastError
from shelfcast.session import build_session
from shelfcast.sources.tables import TABLE_FORMATS, ResultFolder

# Job parameters exposed as CLI flags. Each job only gets the flags that match its signature.
JOB_OPTIONS = {
    "model_dir": {"help": "folder of a saved forest"},
    "plan_dir": {"help": "folder of a saved plan"},
    "active_weeks": {
        "type": int,
        "help": "a peer must have sold within this many weeks",
    },
    "sku": {"help": "show only this product"},
    "size": {"type": int, "help": "rows to draw"},
    "seed": {"type": int, "help": "seed of the draw"},
    "table": {"help": "the input that the files belong to, such as sku_master"},
    "required": {"nargs": "+", "help": "the columns that every file must have"},
    "budget": {"type": float, "help": "the money to spend"},
    "gap_minutes": {"type": int, "help": "a pause of this length ends a trip"},
    "files_per_batch": {
        "type": int,
        "help": "read at most this many new files in one batch",
    },
    "interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand forecasting and inventory risk."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in sorted(all_jobs().items()):
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="folder of Parquet or CSV extracts",
        )
        subparser.add_argument(
            "--output", dest="output_dir", help="folder for the results"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        parameters = inspect.signature(job_fn).parameters
        if "table_format" in parameters or "output_dir" not in parameters:
            subparser.add_argument(
                "--format",
                dest="table_format",
                choices=TABLE_FORMATS,
                default="parquet",
            )
        for parameter in parameters.values():
            if parameter.name in JOB_OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, **JOB_OPTIONS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its first rows. If the job writes no output itself, save the result under the job name."""
    args = build_parser().parse_args(argv)
    job_fn = all_jobs()[args.job]
    parameters = inspect.signature(job_fn).parameters
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and value is not None
    }
    spark = build_session()
    try:
        result = job_fn(spark, **job_kwargs)
        if args.output_dir and "output_dir" not in parameters:
            result = ResultFolder(spark, args.output_dir, args.table_format).save(
                args.job, result
            )
        if args.show:
            result.show(args.show, truncate=40)
    except ShelfcastError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0
