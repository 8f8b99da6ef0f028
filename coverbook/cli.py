"""Run health-plan market jobs on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coverbook.catalog import discover_jobs
from coverbook.errors import CoverbookError
from coverbook.jobs.landing import land_csv
from coverbook.plans.deliveries import LANDED_FORMATS
from coverbook.rules import Accounts, Layout, SizeBounds
from coverbook.session import build_session
from coverbook.sinks.workspace import Workspace
from coverbook.sources import mirror
from coverbook.streaming.runner import StreamOptions

log = logging.getLogger("coverbook")


def size_bounds(text: str) -> SizeBounds:
    """Parse size band thresholds from ``MEDIUM,LARGE``."""
    medium_from, large_from = map(int, text.split(","))
    return SizeBounds(medium_from, large_from)


def account_lists(text: str) -> Accounts:
    """Parse account codes from ``REVENUE,...:EXPENSE,...``."""
    revenue, expense = (tuple(codes.split(",")) for codes in text.split(":"))
    return Accounts(revenue, expense)


def site_layout(text: str) -> Layout:
    """Parse layout overrides from ``NAME=VALUE,...``; omitted fields keep their defaults."""
    return Layout(**dict(entry.split("=") for entry in text.split(",")))


# CLI flag definitions, keyed by job parameter. The month has no default, because a scheduled
# run would otherwise overwrite the same month every time.
_FLAGS = {
    "out_dir": {
        "required": True,
        "help": "folder for tables, reports and quarantined input",
    },
    "month": {
        "required": True,
        "metavar": "YYYY-MM",
        "help": "the month of the enrolment",
    },
    "months": {"nargs": "+", "metavar": "YYYY-MM", "help": "replace only these months"},
    "years": {"nargs": "+", "metavar": "YYYY", "help": "report only these years"},
    "strict": {
        "action": "store_true",
        "help": "fail on input that would be quarantined",
    },
    "fold_case": {"action": "store_true", "help": "ignore the case of modality labels"},
    "bounds": {
        "type": size_bounds,
        "metavar": "MEDIUM,LARGE",
        "help": "where size bands start",
    },
    "accounts": {
        "type": account_lists,
        "metavar": "REVENUE,...:EXPENSE,...",
        "help": "codes",
    },
    "unit": {"type": int, "help": "publish money in multiples of this amount"},
    "count": {"type": int, "help": "places per league table"},
    "groups": {"type": int, "help": "number of peer groups"},
    "points": {"type": int, "help": "sampling points per quarter"},
    "seed": {"type": int, "help": "another seed draws another sample"},
    "as_of": {
        "metavar": "YYYY-MM-DD",
        "help": "the last quarter that the model may see",
    },
    "layout": {
        "type": site_layout,
        "metavar": "NAME=VALUE,...",
        "help": f"other than {Layout()}",
    },
    "sheets_dir": {"help": "folder of the hand-kept and the accumulated history"},
    "bytes_per_commit": {"type": int, "help": "bytes of archives per commit"},
    "files_per_batch": {"type": int, "help": "most files in one batch"},
    "poll_every": {"metavar": "INTERVAL", "help": "keep watching, e.g. '5 minutes'"},
}
_TRIGGER_FLAGS = ("files_per_batch", "poll_every")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {name: value for name, value in vars(arguments).items() if name in _FLAGS}
    if trigger_options := {
        name: options.pop(name) for name in _TRIGGER_FLAGS if name in options
    }:
        options["pace"] = StreamOptions(**trigger_options)
    result = arguments.job(spark, arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    elif "out_dir" not in options:
        result.show(truncate=False)


def _land_mirror(spark: SparkSession, arguments: argparse.Namespace) -> None:
    readers = {
        "source_files": mirror.mirrored_files,
        "listing_pages": mirror.mirrored_pages,
    }
    for name, reader in readers.items():
        reader(spark, arguments.mirror).write.parquet(
            f"{arguments.data_dir}/{name}.parquet"
        )


def _land_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    land_csv(spark, arguments.files, arguments.table, arguments.data_dir)


def _print_report_path(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(Workspace(spark, arguments.out_dir).report_path(arguments.report))


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument("data_dir", help="folder of the landed tables")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    for parameter in list(inspect.signature(job).parameters)[2:]:
        for name in _TRIGGER_FLAGS if parameter == "pace" else [parameter]:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(flag, default=argparse.SUPPRESS, **_FLAGS[name])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each job's help from its docstring and signature."""
    parser = argparse.ArgumentParser(prog="coverbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    jobs = commands.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            jobs.add_parser(name, help=summary, description=description), job
        )

    land = commands.add_parser(
        "land-mirror", help="land a mirror's downloads and index pages"
    )
    land.set_defaults(command=_land_mirror)
    land.add_argument("mirror", help="folder that holds a copy of the regulator's site")
    land.add_argument("data_dir", help="folder of the landed tables")

    land = commands.add_parser(
        "land-csv", help="add unpacked CSV files to a landed table"
    )
    land.set_defaults(command=_land_csv)
    land.add_argument("table", choices=LANDED_FORMATS)
    land.add_argument("files", help="a file, a folder or a pattern")
    land.add_argument("data_dir", help="folder of the landed tables")

    locate = commands.add_parser(
        "locate", help="print where a report's current version lies"
    )
    locate.set_defaults(command=_print_report_path)
    locate.add_argument("out_dir")
    locate.add_argument("report")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a ``CoverbookError``."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(build_session(), arguments)
    except CoverbookError as error:
        log.error("%s", error)
        return 1
    return 0
