"""Run a job from the command line, locally or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from tripleloom.plans import catalogue
from tripleloom.session import build_session
from tripleloom.sinks.results import write_table
from tripleloom.storage.outputs import Outputs


def _build_parser(program: str, jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "out_dir", help="where the result and the job's other outputs go"
        )
        for option, default in _get_job_options(job).items():
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                default=default,
                type=str if isinstance(default, str) else json.loads,
                help="default: %(default)s",
                metavar="TEXT" if isinstance(default, str) else "JSON",
            )
    return parser


def _get_job_options(job: Callable) -> dict[str, Any]:
    """Return the job parameters that can be set as CLI options, mapped to their defaults."""
    extra_params = list(inspect.signature(job).parameters.values())[2:]
    return {
        p.name: p.default
        for p in extra_params
        if p.name != "out_dir" and not callable(p.default)
    }


def main(argv: Sequence[str] | None = None) -> None:
    run_job_cli("tripleloom", catalogue.discover_jobs(), argv)


def run_job_cli(
    program: str, jobs: dict[str, Callable], argv: Sequence[str] | None = None
) -> None:
    """Run the named job, write its result to ``OUT_DIR/result`` as Parquet, and print a preview."""
    args = _build_parser(program, jobs).parse_args(argv)
    job = jobs[args.job]
    options = {name: getattr(args, name) for name in _get_job_options(job)}
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = args.out_dir

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripleloom").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, args.data_dir, **options)
    write_table(result_df, Outputs(spark, args.out_dir).folder("result")).show(
        truncate=80
    )
