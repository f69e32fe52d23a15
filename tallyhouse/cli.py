"""Run any job from a shell or from spark-submit: ``tallyhouse JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.execution import build_session
from tallyhouse.functions.days import Period
from tallyhouse.operators.vouchers import DEFAULT_POLICY, BenefitPolicy
from tallyhouse.plans import (
    archives,
    audits,
    estimates,
    invoices,
    streams,
    totals,
    vouchers,
    workbooks,
)
from tallyhouse.sinks.delivery import HttpSender

Job = Callable[..., DataFrame]


def period(text: str) -> Period:
    """Parse a ``START..END`` date range, such as ``2025-04-15..2025-05-15``."""
    start, end = map(date.fromisoformat, text.split(".."))
    return Period(start, end)


def decimal(text: str) -> Decimal:
    """Parse a decimal. ``float`` raises the ``ValueError`` that argparse reports as a usage error."""
    float(text)
    return Decimal(text)


# Maps a job parameter's type annotation to its argparse converter and metavar.
_OPTION_TYPES = {
    "str": (str, "TEXT"),
    "int": (int, "N"),
    "float": (float, "NUMBER"),
    "Decimal": (decimal, "NUMBER"),
    "date": (date.fromisoformat, "DATE"),
    "datetime": (datetime.fromisoformat, "TIME"),
    "Period": (period, "START..END"),
    "Sender": (HttpSender, "URL"),
}


def discover_jobs() -> dict[str, Job]:
    """Find public ``tallyhouse.plans`` functions that take ``data_dir`` and return a DataFrame."""
    modules = (
        vouchers,
        workbooks,
        archives,
        invoices,
        totals,
        audits,
        estimates,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def _add_option(subparser: argparse.ArgumentParser, name: str, annotation: str) -> None:
    type_name = annotation.removesuffix(" | None")
    flag = f"--{name.replace('_', '-')}"
    if type_name == "BenefitPolicy":
        _add_option(subparser, "benefit_period", "Period")
        _add_option(subparser, "employer_share", "Decimal")
    elif type_name == "bool":
        subparser.add_argument(flag, action=argparse.BooleanOptionalAction)
    else:
        converter, metavar = _OPTION_TYPES[
            type_name.removeprefix("Sequence[").removesuffix("]")
        ]
        nargs = "*" if type_name.startswith("Sequence") else None
        subparser.add_argument(flag, type=converter, metavar=metavar, nargs=nargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job, save=None)
        subparser.add_argument(
            "data_dir", help="the folder of input tables or landed files"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter.name, parameter.annotation)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result as Parquet or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    if "policy" in job.__annotations__:
        share = options.pop("employer_share", DEFAULT_POLICY.employer_share)
        benefit_period = options.pop("benefit_period", DEFAULT_POLICY.period)
        options["policy"] = BenefitPolicy(
            benefit_period, employer_share=share, employee_share=1 - share
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = job(build_session(job.__name__), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
