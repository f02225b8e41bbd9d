"""Tests for the command-line interface."""

import inspect
import json
from datetime import date
from pathlib import Path

import pytest

from tests.support.compare import collect_rows
from tillbook import cli


def parse_job_arguments(*argv: str) -> dict:
    options = vars(cli.build_parser().parse_args(argv))
    del options["job"], options["save_to"]
    return cli.build_job_kwargs(options)


def test_command_arguments_match_job_signatures():
    required_args = {
        "from_date": ["--from-date", "2025-01-01"],
        "transport": ["--feed-url", "https://feed.invalid"],
    }
    for name, job in cli.discover_jobs().items():
        signature = inspect.signature(job)
        argv = [
            arg
            for parameter in signature.parameters
            for arg in required_args.get(parameter, [])
        ]
        signature.bind(
            "session", **parse_job_arguments(name.replace("_", "-"), "data", *argv)
        )


def test_scheduler_service_runs_indefinitely_and_hides_credentials(monkeypatch):
    # Dummy API key for this test.
    monkeypatch.setenv(cli.FEED_HEADERS_ENV_VAR, '{"x-key": "made-up"}')
    arguments = parse_job_arguments(
        "scheduler-service",
        "data",
        "--feed-url",
        "https://feed.invalid",
        "--no-catch-up",
        "--no-reports",
    )
    assert (arguments["passes"], arguments["catch_up"], arguments["destination"]) == (
        None,
        False,
        None,
    )
    assert arguments["transport"].headers == {
        "x-key": "made-up"
    } and "made-up" not in repr(arguments)


def test_backfill_requires_from_date():
    with pytest.raises(SystemExit):
        parse_job_arguments("range-backfill", "data")


def test_builds_business_windows_end_to_end(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    config = tmp_path / "merchants.json"
    config.write_text(
        json.dumps(
            [
                {
                    "merchant_id": 1,
                    "merchant_name": "Bar",
                    "business_open_time": "18:00",
                    "business_close_time": "02:00",
                }
            ],
            indent=2,
        )
    )

    cli.main(["store-init", warehouse_dir])
    cli.main(["merchant-config-sync", warehouse_dir, "--config-file", str(config)])
    cli.main(
        [
            "business-windows",
            warehouse_dir,
            "--from-date",
            "2025-05-01",
            "--to-date",
            "2025-05-01",
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    (window,) = collect_rows(spark.read.parquet(str(tmp_path / "out")))
    assert (str(window["start_local"]), str(window["end_local"])) == (
        "2025-05-01 18:00:00",
        "2025-05-02 03:00:00",
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
