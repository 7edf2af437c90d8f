"""Command-line interface: ``python -m gapwright <job> --data-dir ...``. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from gapwright.jobs import JOBS
from gapwright.session import build_session
from gapwright.sources.outputs import Outputs

OPTION_TYPES = {"int": int, "float": float}

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "gapwright", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--out-dir",
            help="folder for the job's tables; its result is stored there as 'result'",
        )
        command.add_argument(
            "--no-result",
            action="store_true",
            help="store only the job's own tables, not 'result'",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print N result rows (default: 20)",
        )
        _spark, _data_dir, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.name != "out_dir":
                _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    out_dir = options.pop("out_dir")
    n_preview_rows = options.pop("show")
    data_dir = options.pop("data_dir")
    no_result = options.pop("no_result")
    if "out_dir" in inspect.signature(jobs[name]).parameters:
        options["out_dir"] = out_dir
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gapwright").setLevel(logging.INFO)

    spark = build_session(f"gapwright {name}")
    result = jobs[name](spark, data_dir, **options)
    if out_dir and not no_result:
        result = Outputs(spark, name, out_dir).write("result", result)
    if n_preview_rows:
        result.show(n_preview_rows)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    required = parameter.default is parameter.empty
    type_name = getattr(parameter.annotation, "__name__", str(parameter.annotation))
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=OPTION_TYPES.get(type_name.removesuffix(" | None"), str),
        nargs="+" if isinstance(parameter.default, tuple) else None,
        required=required,
        default=None if required else parameter.default,
        help=None if required else "default: %(default)s",
    )
