"""Run one corpus job: ``python -m zonekit.llm JOB --data FOLDER [--save FOLDER]``."""

from collections.abc import Sequence

from zonekit.command_line import build_job_parser, get_module_jobs, run_job
from zonekit.llm import jobs

_TEXT_OPTIONS = {
    "data_dir": ("--data", "the folder of corpus tables"),
    "export_dir": ("--export", "a folder in which to keep the written files"),
    "tokenizer_dir": (
        "--tokenizers",
        "the folder of vocabulary files, if not TOKENIZER_DIR",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser(
        "zonekit.llm", "Run one job on a corpus.", get_module_jobs(jobs), _TEXT_OPTIONS
    )
    run_job(parser.parse_args(argv))


if __name__ == "__main__":
    main()
