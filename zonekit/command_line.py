"""Expose job functions as CLI subcommands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping
from types import ModuleType

from zonekit.session import build_session
from zonekit.streaming.batches import Pace


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the module's own functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def build_job_parser(
    prog: str,
    description: str,
    jobs: Mapping[str, Callable],
    options: Mapping[str, tuple[str, str]],
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job.

    ``options`` maps each string parameter to its flag and help text.
    """
    parser = argparse.ArgumentParser(prog, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = docstring.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
        for parameter, (flag, help_text) in options.items():
            if parameter in parameters:
                required = parameters[parameter].default is inspect.Parameter.empty
                subparser.add_argument(
                    flag, dest=parameter, required=required, help=help_text
                )
        if "pace" in parameters:
            subparser.add_argument(
                "--every",
                dest="pace",
                type=lambda interval: Pace(interval=interval),
                help="keep running and look for input at this interval, such as '1 minute'",
            )
    return parser


def run_job(args: argparse.Namespace) -> None:
    """Run the selected job, write its result to Parquet if requested, and show the first rows."""
    cli_args = dict(vars(args))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("zonekit").setLevel(logging.INFO)
    job = cli_args.pop("job")
    num_rows = cli_args.pop("show")
    output_dir = cli_args.pop("save")
    job_kwargs = {name: value for name, value in cli_args.items() if value is not None}
    result_df = job(build_session(), **job_kwargs)
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = result_df.sparkSession.read.parquet(output_dir)
    result_df.show(num_rows, truncate=60)
