"""Run any job from the command line.

python -m fleetgauge --list
python -m fleetgauge top_queries --data /data/telemetry top=5 database=ledger
python -m fleetgauge root_blockers --data /data/telemetry --server db01 --since "2024-01-30 14:00"
python -m fleetgauge blocking_monitor --data /data/telemetry --store ops pace.interval="1 minute"
python -m fleetgauge purge_store --store ops now=2024-03-01 retention_days=30
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from fleetgauge import plans, streaming
from fleetgauge.session import build_session
from fleetgauge.sources.store import Store, append_to_table, table_identifier
from fleetgauge.sources.telemetry import DataDir, Excerpt

Job = Callable[..., DataFrame]

_SUPPLIED = ("spark", "data_dir", "store")


def is_table_job(job: Job) -> bool:
    """Return whether a job takes a SparkSession and a data directory. Other jobs operate only on a store."""
    return list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return the public ``plans`` and ``streaming`` functions that read source tables or take a store first, by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and (
            is_table_job(function)
            or list(inspect.signature(function).parameters)[:1] == ["store"]
        )
    }


def _parse_value(text: str, kind: type) -> object:
    if isinstance(kind, UnionType):
        kind = next(member for member in get_args(kind) if member is not NoneType)
    if kind in (str, int, float):
        return kind(text)
    if kind is datetime:
        return datetime.fromisoformat(text)
    if kind is bool and text in ("true", "false"):
        return text == "true"
    if get_origin(kind) is Collection:
        return text.split(",") if text else []
    raise ValueError(f"{text!r} is not a {kind.__name__}")


def _resolve_settings(
    raw_values: dict[str, str], types: dict[str, type], defaults: dict[str, object]
) -> dict[str, object]:
    """Parse raw settings into typed values. Dotted names override fields of the default options dataclass."""
    values = {}
    for name in {path.partition(".")[0] for path in raw_values}:
        nested = {
            path.removeprefix(f"{name}."): text
            for path, text in raw_values.items()
            if path.startswith(f"{name}.")
        }
        if name not in types or (
            nested and not dataclasses.is_dataclass(defaults[name])
        ):
            raise ValueError(
                f"Unknown option {name!r}; choose from {', '.join(types) or 'none'}"
            )
        if nested:
            field_types = {
                field.name: field.type for field in dataclasses.fields(defaults[name])
            }
            values[name] = dataclasses.replace(
                defaults[name],
                **_resolve_settings(nested, field_types, vars(defaults[name])),
            )
        else:
            values[name] = _parse_value(raw_values[name], types[name])
    return values


def parse_job_arguments(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` settings into keyword arguments for the job."""
    if not all("=" in setting for setting in settings):
        raise ValueError("Options are written name=value")
    parameters = [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name not in _SUPPLIED
    ]
    types = {param.name: param.annotation for param in parameters}
    defaults = {param.name: param.default for param in parameters}
    values = _resolve_settings(
        dict(setting.split("=", 1) for setting in settings), types, defaults
    )
    if missing := [
        name
        for name in types
        if defaults[name] is inspect.Parameter.empty and name not in values
    ]:
        raise ValueError(f"Give a value for {', '.join(missing)}")
    return values


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetgauge", description=__doc__, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's own parameters"
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    parser.add_argument("--data", metavar="FOLDER", help="the folder of landed tables")
    parser.add_argument(
        "--server",
        action="append",
        default=[],
        help="read only this server; may be repeated",
    )
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="read no earlier samples",
    )
    parser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="read no later samples",
    )
    parser.add_argument(
        "--bucketed-in",
        metavar="STORE",
        help="read the copies that bucket_samples has made there",
    )
    parser.add_argument(
        "--store", help="the database in which the job keeps its tables and progress"
    )
    parser.add_argument(
        "--store-location", help="where to create that database if it is missing"
    )
    parser.add_argument(
        "--append-to",
        type=table_identifier,
        metavar="TABLE",
        help="append the result to a table",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to show",
    )
    return parser


def _has_input_filters(args: argparse.Namespace) -> bool:
    return any((args.server, args.since, args.until, args.bucketed_in))


def _validate_io_args(job: Job, args: argparse.Namespace) -> None:
    """Raise ValueError if a required input or output argument is missing, or the job does not support one passed."""
    data_dir_param, store_param = map(
        inspect.signature(job).parameters.get, ("data_dir", "store")
    )
    if data_dir_param and not args.data:
        raise ValueError(f"{args.job} needs --data")
    if _has_input_filters(args) and not (
        data_dir_param and data_dir_param.annotation == DataDir
    ):
        raise ValueError(f"{args.job} cannot be narrowed")
    if store_param and store_param.default is not None and not args.store:
        raise ValueError(f"{args.job} needs --store")
    if args.store and not store_param:
        raise ValueError(
            f"{args.job} keeps no tables; use --append-to to save its result"
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_intermixed_args(argv)
    if args.list:
        for name, job in sorted(jobs.items()):
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error("name a job; --list shows them")
    job = jobs[args.job]
    try:
        _validate_io_args(job, args)
        job_kwargs = parse_job_arguments(job, args.settings)
    except ValueError as error:
        parser.error(str(error))

    # Enable logging so that stores can report their output locations.
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    spark = build_session(f"fleetgauge {args.job}")
    if args.store:
        job_kwargs["store"] = Store.open(spark, args.store, args.store_location)
    if is_table_job(job):
        bucketed_store = args.bucketed_in and Store(spark, args.bucketed_in)
        subset = Excerpt(args.data, args.server, args.since, args.until, bucketed_store)
        job_kwargs |= {
            "spark": spark,
            "data_dir": subset if _has_input_filters(args) else args.data,
        }
    result_df = job(**job_kwargs)
    if args.append_to:
        append_to_table(result_df, args.append_to)
    else:
        result_df.show(args.show, truncate=60)
