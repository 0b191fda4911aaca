"""Tests for digest rendering, outbox storage and backfills."""

import re
from datetime import date

from skyledger import intake
from skyledger.plans import digests, maintenance, reporting
from skyledger.sources.archive import RawArchive
from skyledger.sources.mailer import TableMailer
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    make_timestamp,
    make_forecast,
    make_single_subscriber_tables,
    make_response,
    slot_payload,
    write_tables,
)
from tests.comparing import collect_sorted_rows


def parse_table_rows(html: str) -> dict[str, list[str]]:
    """Return the cells of each HTML table row, keyed by row heading."""
    matches = re.findall(r"<tr><th>([^<]*)</th>(<td>.*)</tr>", html)
    return {heading: re.findall(r"<td>(.*?)</td>", cells) for heading, cells in matches}


def test_digest_renders_latest_values_in_correct_fields(spark, tmp_path):
    history = [
        make_forecast(
            temperature=295.65,
            pop=0.57,
            visibility=2500,
            weather_description="<b>hail</b> & 100%s",
        ),
        make_forecast(
            temperature=250.0, temp_min=200.0, retrieval_time=make_timestamp("00:29")
        ),
        make_forecast(dates=make_timestamp("02:30"), temp_min=270.15),
        make_forecast(
            dates=make_timestamp("22:00"),
            temperature=None,
            weather_description="",
            humidity=0,
        ),
        make_forecast(dates=make_timestamp("07:00", 22), cloudiness=None),
        make_forecast(dates=make_timestamp("13:00", 23), temp_min=None),
        make_forecast(dates=make_timestamp("07:00", 25)),
    ]
    data_dir = write_tables(
        tmp_path, forecast_history=history, **make_single_subscriber_tables()
    )

    [digest] = digests.render_digests(spark, data_dir).collect()

    escaped = "&lt;B&gt;Hail&lt;/B&gt; &amp; 100%S"
    assert "<h1>Forecast for 2024-01-20</h1>" in digest.html
    assert re.findall(r"<p>(.*)</p>", digest.html) == [
        "Low / high: -3°C / 19°C",
        escaped,
    ]
    assert re.findall(r"<dd>(.*)</dd>", digest.html) == [
        "57%",
        "60%",
        "3.25 m/s",
        "40%",
        "2 km",
    ]
    assert list(parse_table_rows(digest.html).items()) == [
        ("01:00", ["n/a"] * 3),
        ("04:00", ["n/a"] * 3),
        ("07:00", ["22°C", escaped, "60%"]),
        *((f"{hour}:00", ["n/a"] * 3) for hour in (10, 13, 16, 19)),
        ("22:00", ["n/a", "n/a", "0%"]),
        ("2024-01-21", ["n/a / n/a", "n/a", "n/a", "n/a"]),
        ("2024-01-22", ["15°C / 19°C", "Patchy Cloud", "60%", "n/a"]),
        ("2024-01-23", ["n/a / 19°C", "n/a", "n/a", "n/a"]),
        ("2024-01-24", ["n/a / n/a", "n/a", "n/a", "n/a"]),
    ]


def test_messages_have_stable_unique_ids_and_matching_location_html(spark, awkward):
    html_by_location = dict(
        collect_sorted_rows(
            digests.render_digests(spark, awkward), "location_id", "html"
        )
    )

    first_run, second_run = (
        collect_sorted_rows(
            digests.build_outbox(spark, awkward), "message_id", "location_id", "html"
        )
        for _ in range(2)
    )

    assert first_run == second_run
    assert len({message_id for message_id, _, _ in first_run}) == len(first_run)
    assert all(
        html == html_by_location[location_id] for _, location_id, html in first_run
    )


def test_backfill_overwrites_only_requested_dates(spark, tmp_path, out_dir):
    def make_history(temperature: float, retrieval_day: int) -> list[dict]:
        retrieval_time = make_timestamp("12:00", retrieval_day)
        return [
            make_forecast(
                dates=make_timestamp("07:00", day),
                temperature=temperature,
                retrieval_time=retrieval_time,
            )
            for day in (18, 19, 20)
        ]

    def run_backfill(first_day: int, last_day: int, **options) -> dict[int, str]:
        date_range = {
            "first_day": date(2024, 1, first_day),
            "last_day": date(2024, 1, last_day),
        }
        digests_df = digests.digest_catch_up(
            spark, str(tmp_path), out_dir=out_dir, **date_range, **options
        )
        rows = collect_sorted_rows(digests_df, "report_date", "html")
        assert len(rows) == last_day - first_day + 1
        return {
            report_date.day: parse_table_rows(html)["07:00"][0]
            for report_date, html in rows
        }

    write_tables(
        tmp_path,
        forecast_history=make_history(274.15, 16) + make_history(276.15, 20),
        **make_single_subscriber_tables(),
    )
    assert run_backfill(18, 19) == {18: "1°C", 19: "1°C"}

    write_tables(tmp_path, forecast_history=make_history(275.15, 17))
    assert run_backfill(19, 19) == {19: "2°C"}
    assert run_backfill(18, 20, only_missing=True) == {18: "1°C", 19: "2°C", 20: "3°C"}


def test_loads_late_arriving_response_without_reprocessing_bodies(
    spark, tmp_path, out_dir, monkeypatch
):
    on_time_response = make_response(
        1, slot_payload(2), retrieval_time=make_timestamp("00:30")
    )
    late_response = make_response(
        2,
        slot_payload(1),
        retrieval_time=make_timestamp("00:30", 17),
        landed_at=make_timestamp("09:00"),
    )
    data_dir = write_tables(
        tmp_path, slot_responses=[on_time_response], **make_single_subscriber_tables()
    )
    assert digests.daily_digest_run(spark, data_dir, out_dir=out_dir).isEmpty()

    write_tables(tmp_path, slot_responses=[late_response])
    messages = collect_sorted_rows(
        digests.daily_digest_run(spark, data_dir, out_dir=out_dir), "newest_retrieval"
    )
    assert messages == [(make_timestamp("00:30", 17),)]

    monkeypatch.delattr(RawArchive, "read")
    monkeypatch.delattr(intake, "judge")
    assert (
        collect_sorted_rows(
            digests.daily_digest_run(spark, data_dir, out_dir=out_dir),
            "newest_retrieval",
        )
        == messages
    )


def test_incremental_load_updates_reports_and_unsent_messages(spark, tmp_path, out_dir):
    tables = make_single_subscriber_tables()
    tables["user_detail"].append({"user_id": 2, "email": "birch@mail.example"})
    tables["user_location"].append({"user_id": 2, "location_id": 1, "is_activated": 1})
    data_dir = write_tables(
        tmp_path,
        forecast_history=[
            make_forecast(temperature=274.15, retrieval_time=make_timestamp())
        ],
        **tables,
    )
    digests.build_outbox(spark, data_dir, out_dir=out_dir)
    first_user_only_mailer = TableMailer(
        spark, str(tmp_path / "mailbox"), refusals="user_id - 1"
    )
    digests.send_outbox(
        spark, data_dir, mailer=first_user_only_mailer, retries=0, out_dir=out_dir
    )

    write_tables(tmp_path, slot_responses=[make_response(1, slot_payload())])
    messages = collect_sorted_rows(
        digests.daily_digest_run(spark, data_dir, out_dir=out_dir), "user_id", "html"
    )

    assert messages == collect_sorted_rows(
        Warehouse(spark, out_dir).outbox.read(), "user_id", "html"
    )
    assert [parse_table_rows(html)["07:00"][0] for _, html in messages] == [
        "1°C",
        "17°C",
    ]
    assert (
        collect_sorted_rows(
            reporting.today_detail(spark, data_dir, out_dir=out_dir), "temperature"
        )
        == [(290.0,)] * 16
    )
    assert maintenance.compact_history(spark, data_dir, out_dir=out_dir).count() == 41
