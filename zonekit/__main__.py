"""Run one job: ``python -m zonekit JOB --data FOLDER [--work FOLDER]``."""

import argparse
import importlib
import pkgutil
from collections.abc import Callable, Sequence

from zonekit import plans, streaming
from zonekit.command_line import build_job_parser, get_module_jobs, run_job

_TEXT_OPTIONS = {
    "data_dir": ("--data", "the folder of input tables"),
    "work_dir": ("--work", "the folder for state and output"),
    "user": ("--user", "whose grants apply"),
    "tenant": ("--tenant", "whose tables are queried"),
    "sql": ("--sql", "the query to run"),
    "table": ("--table", "the input table to look at"),
    "model_dir": ("--models", "the folder of model descriptions"),
    "export_dir": ("--export", "a folder for the new objects as real files"),
}


def discover_jobs() -> dict[str, Callable]:
    """Return the job functions in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser() -> argparse.ArgumentParser:
    return build_job_parser(
        "zonekit", "Run one job of the data lake.", discover_jobs(), _TEXT_OPTIONS
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_job(build_parser().parse_args(argv))


if __name__ == "__main__":
    main()
