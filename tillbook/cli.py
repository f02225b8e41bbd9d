"""Command-line interface: ``python -m tillbook JOB DATA_DIR [options]``.

Each job is a subcommand, with its parameters exposed as options. Unlike in the library API, default dates come
from the system clock, and tables are updated in place in ``DATA_DIR`` unless ``--warehouse-dir`` is set.
"""

import argparse
import inspect
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from tillbook import plans, streaming
from tillbook.functions.clock import utc_now
from tillbook.plans.publishing import PUBLISH_MODES, Destination
from tillbook.session import build_session
from tillbook.sources.feed_tasks import FeedLimits, HttpTransport
from tillbook.streaming.runner import StreamOptions

# Credentials come from the environment, as a JSON object of HTTP headers, to keep them off the command line.
FEED_HEADERS_ENV_VAR = "TILLBOOK_FEED_HEADERS"

_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a function that takes ``spark`` and ``data_dir`` and returns a DataFrame."""
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    logging.basicConfig(stream=sys.stderr)
    logging.getLogger("tillbook").setLevel(logging.INFO)
    result = job(build_session(), **build_job_kwargs(options))
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="a warehouse, or a folder of Parquet tables"
        )
        subparser.add_argument(
            "--save-to",
            help="write the whole result as Parquet instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def build_job_kwargs(options: dict) -> dict:
    """Convert parsed CLI options to the job's keyword arguments."""
    options = dict(options)
    if "warehouse_dir" in options:
        options["warehouse_dir"] = options["warehouse_dir"] or options["data_dir"]
    if "publish" in options:
        mode = options.pop("publish")
        root = options.pop("publish_root")
        options["destination"] = (
            None if options.pop("no_reports", False) else Destination(mode, root)
        )
    if "feed_url" in options:
        url = options.pop("feed_url")
        options["transport"] = url and HttpTransport(
            url, json.loads(os.environ.get(FEED_HEADERS_ENV_VAR, "{}"))
        )
        options["limits"] = FeedLimits(
            **{limit.name: options.pop(limit.name) for limit in fields(FeedLimits)}
        )
    if "source_dir" in options:
        options["options"] = StreamOptions(
            options.pop("source_dir"), options.pop("interval")
        )
    return options


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    kind, *other_kinds = get_args(parameter.annotation) or [parameter.annotation]
    match parameter.name:
        case "destination":
            parser.add_argument("--publish", choices=PUBLISH_MODES, default="local")
            parser.add_argument("--publish-root", help="folder or URI to publish under")
            if other_kinds:
                parser.add_argument("--no-reports", action="store_true")
        case "transport":
            parser.add_argument(
                "--feed-url",
                required=parameter.default is parameter.empty,
                help=f"headers come from {FEED_HEADERS_ENV_VAR}",
            )
            for limit in fields(FeedLimits):
                _add_typed_argument(parser, limit.name, limit.type, limit.default)
        case "options":
            parser.add_argument(
                "--source-dir", help="folder in which new Parquet files arrive"
            )
            parser.add_argument(
                "--interval",
                help="keep running, with an increment every so often, as in '1 minute'",
            )
        case "period_types":
            parser.add_argument(flag, nargs="+", default=parameter.default)
        case "from_date":
            parser.add_argument(flag, type=date.fromisoformat, required=True)
        case _ if kind is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        case _ if kind in _PARSERS:
            _add_typed_argument(
                parser, parameter.name, kind, _get_live_default(parameter)
            )


def _add_typed_argument(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    help_text = None if default is None else "default: %(default)s"
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=_PARSERS[kind],
        default=default,
        help=help_text,
    )


def _get_live_default(parameter: inspect.Parameter) -> object:
    """Return the CLI default for a job parameter.

    Datetime defaults become the current UTC time, date defaults become yesterday, and ``passes`` becomes
    None so the scheduler runs indefinitely. Other defaults are unchanged.
    """
    if isinstance(parameter.default, datetime):
        return utc_now()
    if isinstance(parameter.default, date):
        return date.today() - timedelta(days=1)
    return None if parameter.name == "passes" else parameter.default
