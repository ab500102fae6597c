"""Command-line interface: `varve JOB --input FOLDER`, with an option for each job parameter."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from varve.catalog import Job, discover_jobs
from varve.layout import Periods
from varve.operators.checks import ConstraintError
from varve.session import build_session
from varve.sources.published import NotPublishedError
from varve.sources.tables import SchemaError


def year_range(text: str) -> Periods:
    """Parse a year range like `1996:2022`."""
    start_year, end_year = text.split(":")
    return Periods(int(start_year), int(end_year))


CONVERTERS = {int: int, float: float, Periods: year_range, date: date.fromisoformat}


def build_parser(available: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the customer history jobs."""
    parser = argparse.ArgumentParser(prog="varve", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of tables, or several separated by commas",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="rows to print when not saving",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if parameter.annotation is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            option_kwargs = {"type": CONVERTERS.get(parameter.annotation, str)}
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **option_kwargs,
        )


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run one job, then save or show its result."""
    options = vars(build_parser(available).parse_args(argv))
    job, data_dir, save_path, num_rows = (
        options.pop(name) for name in ("job", "input", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"varve {job.__name__}"), data_dir, **options)
    except (NotPublishedError, SchemaError, ConstraintError) as error:
        raise SystemExit(f"varve {job.__name__}: {error}") from error
    if save_path:
        result_df.write.parquet(save_path)
    elif num_rows:
        result_df.show(num_rows)
