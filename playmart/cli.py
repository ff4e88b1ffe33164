"""Command-line interface: `python -m playmart --config <file> <command>`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from playmart.learning import lapse, recommendations, segments, song_flow
from playmart.operators.constraints import MissingValueError
from playmart.plans import (
    aggregates,
    archiving,
    audit,
    erasure,
    exports,
    layout,
    previews,
    repairs,
    replays,
    retraction,
    runs,
    small_files,
)
from playmart.plans.known_tables import KNOWN_TABLES
from playmart.plans.staging import RejectedLineError
from playmart.quality import (
    catalog,
    completeness,
    constraints,
    events,
    feeds,
    matching,
    users,
)
from playmart.reports import activity, capacity, estimates, listeners, music, sessions
from playmart.session import build_session
from playmart.settings import Settings, SettingsError
from playmart.sources.table import ConcurrentChangeError, MissingTableError, Table
from playmart.sources.warehouse import Warehouse
from playmart.streaming import previews as stream_previews
from playmart.streaming.jobs import STREAMS, start_stream


def _discover_functions(
    leading_params: Sequence[str], *modules: ModuleType
) -> dict[str, Callable]:
    """Return the modules' public functions whose signatures start with `leading_params`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[: len(leading_params)]
        == list(leading_params)
    }


RUNS = _discover_functions(["spark", "settings"], runs)
MAINTENANCE_JOBS = _discover_functions(
    ["warehouse"],
    repairs,
    layout,
    exports,
    aggregates,
    archiving,
    erasure,
    retraction,
    small_files,
)
QUERIES = _discover_functions(
    ["spark", "location"],
    *(activity, capacity, estimates, listeners, music, sessions),
    *(audit, catalog, completeness, constraints, events, feeds, matching, users),
    *(lapse, recommendations, segments, song_flow),
    *(previews, replays, stream_previews),
)

_PARSERS = {
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "str": str,
    "str | None": str,
}
_EXPECTED_ERRORS = (
    ConcurrentChangeError,
    MissingTableError,
    MissingValueError,
    RejectedLineError,
    SettingsError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for an expected warehouse error and 2 for a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_file(args.config)
        if "jobs" in args:
            args.parameters = _parse_job_params(
                args.jobs[args.name], dict(args.parameters)
            )
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    spark = build_session(f"playmart {args.command}", dict(args.conf))
    try:
        result = _run(spark, settings, args)
    except _EXPECTED_ERRORS as error:
        print(f"playmart: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _run(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame | None:
    warehouse = Warehouse(spark, settings.warehouse)
    match args.command:
        case "query":
            return QUERIES[args.name](spark, settings.warehouse, **args.parameters)
        case "upkeep":
            written = MAINTENANCE_JOBS[args.name](warehouse, **args.parameters)
            return audit.count_rows_by_version(
                rows_after=[written] if isinstance(written, Table) else written
            )
        case "sql":
            warehouse.register_views(KNOWN_TABLES)
            return spark.sql(args.statement)
        case "follow":
            start_stream(spark, settings, args.name, args.every).awaitTermination()
        case "unused":
            for path in audit.unused_paths(warehouse):
                print(path)
        case run_name:
            return RUNS[run_name](spark, settings)
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A star-schema warehouse of song plays."
    )
    parser.add_argument(
        "--config", default="playmart.toml", help="settings file (default: %(default)s)"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json", "csv"],
        help="format of --output",
    )
    parser.add_argument(
        "--rows",
        default=40,
        type=int,
        help="how many rows to show (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, run in RUNS.items():
        subparsers.add_parser(
            name, help=_docstring_summary(run), description=inspect.getdoc(run)
        )
    for name, jobs, help_text in (
        (
            "query",
            QUERIES,
            "Run a report, an audit, a model or a dry run. The warehouse is only read.",
        ),
        (
            "upkeep",
            MAINTENANCE_JOBS,
            "Repair or rearrange tables, or refresh a derived one.",
        ),
    ):
        epilog = "\n".join(
            f"{job:33}{_docstring_summary(jobs[job])}" for job in sorted(jobs)
        )
        job_parser = subparsers.add_parser(
            name,
            help=help_text,
            epilog=epilog,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        job_parser.add_argument("name", choices=sorted(jobs), metavar="NAME")
        job_parser.add_argument(
            "parameters", nargs="*", type=_pair, metavar="PARAMETER=VALUE"
        )
        job_parser.set_defaults(jobs=jobs)

    follow_parser = subparsers.add_parser(
        "follow", help="Run a streaming job from where it last stopped."
    )
    follow_parser.add_argument("name", choices=STREAMS)
    follow_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute', instead of catching up once",
    )
    subparsers.add_parser(
        "sql", help="Run a Spark SQL statement over the tables."
    ).add_argument("statement")
    subparsers.add_parser("unused", help=_docstring_summary(audit.unused_paths))
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return key, value


def _parse_job_params(job: Callable, raw_params: dict[str, str]) -> dict[str, object]:
    """Validate parameters against the job's signature and convert them to their annotated types."""
    declared = {
        name: p
        for name, p in inspect.signature(job).parameters.items()
        if p.annotation in _PARSERS
    }
    declared.pop("location", None)
    required = {
        name
        for name, parameter in declared.items()
        if parameter.default is parameter.empty
    }
    if not required <= raw_params.keys() <= declared.keys():
        raise ValueError(
            f"{job.__name__} takes these parameters: {', '.join(declared) or 'none'}"
        )
    return {
        name: _PARSERS[declared[name].annotation](value)
        for name, value in raw_params.items()
    }
