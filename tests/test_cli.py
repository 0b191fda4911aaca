"""Tests for the command-line interface."""

from datetime import date, datetime, time

import pytest

from skyledger import cli, defaults
from skyledger.plans import reporting
from tests.builders import (
    make_timestamp,
    make_forecast,
    make_single_subscriber_tables,
    write_tables,
)
from tests.comparing import collect_sorted_rows


def test_passes_options_to_job_and_saves_result(spark, tmp_path, out_dir):
    history = [make_forecast(), make_forecast(dates=make_timestamp("10:00", 21))]
    data_dir = write_tables(
        tmp_path, forecast_history=history, **make_single_subscriber_tables()
    )
    save_path = str(tmp_path / "saved")

    cli.main(
        [
            "today_detail",
            data_dir,
            "--day",
            "2024-01-21",
            "--user-name",
            "Ash",
            "--out-dir",
            out_dir,
            "--save",
            save_path,
        ]
    )

    assert collect_sorted_rows(spark.read.parquet(save_path), "user_id", "dates") == [
        (1, make_timestamp("10:00", 21))
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_live_service_requires_api_key(monkeypatch, capsys):
    monkeypatch.delenv(cli.API_KEY_ENV_VAR, raising=False)

    with pytest.raises(SystemExit):
        cli.main(["fetch_slot_feed", "tables", "--service", "https://weather.example"])

    assert cli.API_KEY_ENV_VAR in capsys.readouterr().err


def test_reports_default_to_today_and_have_no_default_user(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delenv(defaults.DAY_ENV_VAR)
    monkeypatch.delenv(defaults.USER_ENV_VAR)
    this_morning = datetime.combine(date.today(), time(7))
    history = [make_forecast(), make_forecast(dates=this_morning)]
    data_dir = write_tables(
        tmp_path, forecast_history=history, **make_single_subscriber_tables()
    )

    assert collect_sorted_rows(reporting.today_detail(spark, data_dir), "dates") == [
        (this_morning,)
    ]
    with pytest.raises(ValueError, match=defaults.USER_ENV_VAR):
        reporting.named_user_outlook(spark, data_dir)
