"""Command-line interface: ``python -m rentledger JOB --source FOLDER [--target FOLDER] ...``.

Each job's options are derived from its function's keyword arguments. The exit code is 1 if the job
is rejected, publishes nothing because of invalid rows, or is a check that finds violations.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from rentledger.errors import RentLedgerError
from rentledger.jobs import JOBS
from rentledger.period import Period
from rentledger.plans import checks
from rentledger.session import build_session
from rentledger.sources.database import Database
from rentledger.sources.scratch import materialize
from rentledger.streaming.deliveries import Pace

_log = logging.getLogger("rentledger")

_DATABASE_SOURCE = "database"
_PARSERS = {
    Period: Period.parse,
    Decimal: Decimal,
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show or save its result, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output")
    num_rows = options.pop("show")
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = build_session(settings=settings)
    if (
        "database" in options
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        _log.warning(
            "the catalog is in memory, so this job's views end with it; to keep them, pass"
            " --conf spark.sql.catalogImplementation=hive, or deploy a warehouse and open that"
        )
    try:
        result = job(spark, **_build_job_arguments(options))
    except RentLedgerError as error:
        _log.error("%s", error)
        return 1

    is_check = job.__module__ == checks.__name__
    if is_check:
        result = materialize(result)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
    return int(is_check and not result.isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rentledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., Any]
) -> None:
    add = subparser.add_argument
    add(
        "--source",
        action="append",
        required=True,
        help=f"a folder of tables, an earlier target, or '{_DATABASE_SOURCE}'; may be repeated",
    )
    add(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    add("--show", type=int, default=60, help="how many rows of the result to show")
    add(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "target":
            add("--target", required=True, help="the folder to publish to")
        elif name == "strict":
            subparser.set_defaults(strict=True)
        elif name == "reopen":
            add(
                "--reopen",
                action="store_true",
                help="post even into months that are closed",
            )
        elif name == "pace":
            add("--files-per-delivery", type=int, default=Pace.files_per_delivery)
            add(
                "--every",
                help="keep running, and look for files at this interval: '1 minute'",
            )
        elif name == "cutoffs":
            add("--cutoffs", type=datetime.fromisoformat, nargs="+", default=[None])
        elif parameter.annotation in _PARSERS:
            flag = "--" + name.replace("_", "-")
            parse = _PARSERS[parameter.annotation]
            add(
                flag, type=parse, default=parameter.default, help="default: %(default)s"
            )


def _build_job_arguments(options: dict[str, Any]) -> dict[str, Any]:
    sources = [
        Database.from_environment() if s == _DATABASE_SOURCE else s
        for s in options["source"]
    ]
    options["source"] = sources if len(sources) > 1 else sources[0]
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_delivery"), options.pop("every"))
    return options
