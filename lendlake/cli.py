"""Command-line interface: ``python -m lendlake JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from lendlake.registry import Job, all_jobs
from lendlake.session import build_session

_DESCRIPTION = "Catalogue, loan and restocking jobs for lending libraries."


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of ``jobs`` (default: all registered jobs), then preview or save its result."""
    options = vars(_build_parser(jobs or all_jobs()).parse_args(argv))
    job, master, result_dir, num_rows = map(
        options.pop, ("job", "master", "result", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)

    result = job(build_session(master), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(num_rows, truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendlake", description=_DESCRIPTION)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder with one NAME.parquet for each table"
        )
        _add_parameters(command, job)
        command.add_argument(
            "--result", metavar="DIR", help="save all rows in this new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
    return parser


def _add_parameters(command: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each optional job parameter, inferring its type from the default."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        match default:
            case None:
                kwargs = {
                    "help": "the store to save to; name the same one again to resume"
                }
            case bool():
                kwargs = {"action": "store_true"}
            case tuple():
                kwargs = {"type": type(default[0]), "nargs": "+"}
            case date():
                kwargs = {"type": date.fromisoformat}
            case _:
                kwargs = {"type": type(default)}
        command.add_argument(
            flag, default=default, **{"help": f"default: {default}", **kwargs}
        )
