"""Command-line interface: `python -m playmart.llm <job or query> <source> <output> [options]`."""

import argparse
import inspect
import json
from collections.abc import Sequence

from playmart.llm import jobs, queries
from playmart.session import build_session

JOBS = dict(inspect.getmembers(jobs, inspect.isfunction))
QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "location"]
}

_PARSERS = {"int": int, "float": float, "dict": json.loads}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("name")
    spark = build_session(f"playmart {name}")
    if name in JOBS:
        JOBS[name](spark, **args)
    else:
        QUERIES[name](spark, args["source"]).write.parquet(args["output"])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playmart.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in (JOBS | QUERIES).items():
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(function), description=inspect.getdoc(function)
        )
        job_parser.add_argument(
            "source", help="what to read" if name in JOBS else "the folder of a corpus"
        )
        job_parser.add_argument("output", help="a new folder for the result")
        for parameter in list(inspect.signature(function).parameters.values())[3:]:
            is_required = parameter.default is parameter.empty
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS.get(parameter.annotation, str),
                required=is_required,
                default=None if is_required else parameter.default,
                help="required" if is_required else "default: %(default)s",
            )
    return parser


if __name__ == "__main__":
    main()
