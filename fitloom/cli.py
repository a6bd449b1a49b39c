"""Run a job on a directory of input tables, or a study on a user-supplied table."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from fitloom.catalog import JOBS
from fitloom.plans import own_tables
from fitloom.session import build_session
from fitloom.sources.csv_files import DELIMITERS
from fitloom.streaming.runtime import Pace

_USER_TABLE_COMMANDS = {
    "load": own_tables.load,
    "describe": own_tables.describe,
    "profile": own_tables.profile,
    "classify": own_tables.classify,
    "regress": own_tables.regress,
    "predict": own_tables.predict,
}

# Maps each job keyword argument to its CLI flag.
_FLAGS = {
    "output_dir": "--output",
    "settings": "--settings",
    "pace": "--every",
    "label": "--label",
    "features": "--features",
    "key": "--key",
    "multiline": "--single-line",
    "delimiter": "--delimiter",
    "study_dir": "--study",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<31}{_get_job_summary(job)}")
        return

    job = (
        JOBS[args.job] if args.command == "run" else _USER_TABLE_COMMANDS[args.command]
    )
    job_kwargs = {
        name: value for name in _FLAGS if (value := vars(args).get(name)) is not None
    }
    for name in job_kwargs:
        if name not in inspect.signature(job).parameters:
            parser.error(f"{_FLAGS[name]} does not apply to {job.__name__}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)

    spark = build_session(args.master)
    result = job(spark, args.data, **job_kwargs)
    if args.result:
        result.write.parquet(args.result)
        result = spark.read.parquet(args.result)
    result.show(args.show, truncate=40)


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    def add_flag(
        parser: argparse.ArgumentParser, name: str, help_text: str, **kwargs
    ) -> None:
        parser.add_argument(_FLAGS[name], dest=name, help=help_text, **kwargs)

    common = argparse.ArgumentParser(add_help=False)
    add_flag(common, "output_dir", "where to store tables; give it again to resume")
    add_flag(
        common,
        "settings",
        'for a study, as in {"forest": {"trees": 50}}',
        type=json.loads,
    )
    common.add_argument(
        "--result", help="a new folder for the whole result, as Parquet"
    )
    common.add_argument("--show", type=int, default=20, help="how many rows to print")
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(prog="fitloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Say what each job does.")
    run_parser = commands.add_parser(
        "run", parents=[common], help="Run one job and show its result."
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'fitloom list'"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    add_flag(
        run_parser,
        "pace",
        "keep a stream running at this interval, e.g. '1 minute'",
        type=Pace,
    )
    for name, job in _USER_TABLE_COMMANDS.items():
        subparser = commands.add_parser(
            name, parents=[common], help=_get_job_summary(job)
        )
        if name == "load":
            subparser.add_argument(
                "data", metavar="FILES", help="a headed CSV file or a folder of them"
            )
            add_flag(
                subparser,
                "delimiter",
                "a comma (the default), ';', '|' or a tab",
                choices=DELIMITERS,
            )
            continue
        subparser.add_argument(
            "data", metavar="TABLE", help="a file or folder: *.csv, or else Parquet"
        )
        add_flag(
            subparser,
            "multiline",
            "no CSV field has a line break",
            action="store_const",
            const=False,
        )
        if name == "predict":
            add_flag(
                subparser,
                "study_dir",
                "the output of classify or regress",
                required=True,
            )
        elif name != "describe":
            add_flag(
                subparser,
                "label",
                "the class or target column",
                required=name != "profile",
            )
            add_flag(
                subparser,
                "features",
                "by default, all other numeric columns",
                nargs="+",
            )
            add_flag(
                subparser, "key", "a unique column to split by; else rows are numbered"
            )
    return parser
