"""Tests for fetching through the HTTP service, using a stub transport with no network access."""

from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from skyledger.plans import digests, fetching
from skyledger.sources.mailer import TableMailer
from skyledger.sources.service import HttpService, ForecastRequest
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    make_timestamp,
    make_df,
    make_location,
    make_single_subscriber_tables,
    make_probe,
    make_response,
    slot_payload,
    write_tables,
)
from tests.comparing import collect_sorted_rows

# Dummy key for tests only.
API_KEY = "not-a-real key"


def make_scripted_service(
    log_path: Path, responses_by_lat: dict[int, list]
) -> HttpService:
    """Build a stub service that returns each latitude's responses in order. None simulates a timeout."""

    def stub_transport(url: str, timeout: float) -> tuple[int, str]:
        with log_path.open("a") as file:
            file.write(url + "\n")
        responses = responses_by_lat[int(url.split("lat=")[1].split(".")[0])]
        response = responses[min(log_path.read_text().count(url), len(responses)) - 1]
        if response is None:
            raise TimeoutError
        return response

    return HttpService(
        "https://weather.example/v1/",
        API_KEY,
        2,
        retry_pause_seconds=0,
        transport=stub_transport,
    )


def test_fetches_only_ready_locations_and_skips_successful_fetches_on_rerun(
    spark, tmp_path, out_dir
):
    locations = [
        make_location(location_id, lat=location_id) for location_id in (1, 2, 3, 4)
    ] + [make_location(5, lat=-999)]
    probes = [
        make_probe(location_id, make_timestamp("06:00"), location_id=location_id)
        for location_id in (1, 2, 3, 5)
    ]
    probes += [
        make_probe(6, make_timestamp("06:00", 19), location_id=4),
        make_probe(7, make_timestamp("06:00"), location_id=4, status=503),
    ]
    data_dir = write_tables(tmp_path, locations=locations, feed_probes=probes)
    log_path = tmp_path / "calls.log"
    responses_by_lat = {
        1: [(200, '{"é":\n1}')],
        2: [None, (200, "{"), (200, "[]")],
        3: [(500, "")] * 3 + [(200, "3")],
    }
    service = make_scripted_service(log_path, responses_by_lat)

    def fetch(**options) -> list[tuple]:
        outcomes_df = fetching.fetch_slot_feed(
            spark, data_dir, service=service, out_dir=out_dir, **options
        )
        return collect_sorted_rows(
            outcomes_df, "location_id", "outcome", "attempts", "status"
        )

    landed = [(1, "landed", 1, 200), (2, "landed", 3, 200)]
    skipped = [(4, "not_ready", 0, None), (5, "no_coordinates", 0, None)]
    assert fetch(retries=0)[1:3] == [(2, "failed", 1, None), (3, "failed", 1, 500)]
    assert fetch() == fetch() == [*landed, (3, "failed", 3, 500), *skipped]
    assert len(log_path.read_text().splitlines()) == 7

    assert fetch(retries=3) == [*landed, (3, "landed", 4, 200), *skipped]
    assert len(log_path.read_text().splitlines()) == 8
    raw_df = Warehouse(spark, out_dir).raw.read()
    assert collect_sorted_rows(raw_df, "location_id", "body") == [
        (1, '{"é":\n1}'),
        (2, "[]"),
        (3, "3"),
    ]
    assert not any(
        b"not-a-real" in path.read_bytes() for path in Path(out_dir).rglob("part-*")
    )


def test_live_probes_enable_daily_fetch_that_stores_unparsed_body(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path, locations=[make_location(1, lat=1, lon=-0.00001)])
    log_path = tmp_path / "calls.log"
    options = {
        "service": make_scripted_service(log_path, {1: [(200, "no JSON")]}),
        "out_dir": out_dir,
    }

    probe_times = dict(
        collect_sorted_rows(
            fetching.probe_feeds(spark, data_dir, **options), "feed", "probed_at"
        )
    )
    outcomes_df = fetching.fetch_daily_feed(
        spark, data_dir, day=probe_times["daily"].date(), days=16, **options
    )

    assert abs((probe_times["slot"].date() - date.today()).days) <= 1
    assert collect_sorted_rows(outcomes_df, "outcome", "attempts") == [("landed", 1)]
    assert (
        collect_sorted_rows(
            fetching.ready_feeds(spark, data_dir, out_dir=out_dir), "ready"
        )
        == [(True,)] * 2
    )
    assert log_path.read_text().splitlines()[-1] == (
        "https://weather.example/v1/forecast/daily?lat=1.000000&lon=-0.000010&cnt=16&appid=not-a-real+key"
    )


def test_unreachable_service_returns_rows_with_null_status(spark, tmp_path):
    service = HttpService((tmp_path / "nowhere").as_uri(), API_KEY, connections=2)

    responses_df = service.answer(
        make_df(spark, "locations", [make_location(utc_offset=None)]),
        ForecastRequest("slot"),
    )

    assert collect_sorted_rows(responses_df, "location_id", "status", "body") == [
        (1, None, None)
    ]


def test_daily_run_builds_outbox_from_fetched_responses(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        feed_probes=[make_probe(1, make_timestamp("06:00"))],
        **make_single_subscriber_tables()
    )
    service = make_scripted_service(
        tmp_path / "calls.log", {10: [(200, make_response(1, slot_payload())["body"])]}
    )

    fetching.fetch_slot_feed(spark, data_dir, service=service, out_dir=out_dir)
    messages_df = digests.daily_digest_run(spark, data_dir, out_dir=out_dir)

    assert collect_sorted_rows(messages_df, "recipient", "headline", "days_shown") == [
        ("ash@mail.example", "patchy cloud", 5)
    ]
    outbox_df = Warehouse(spark, out_dir).outbox.read()
    assert collect_sorted_rows(outbox_df, "message_id", "html") == collect_sorted_rows(
        messages_df, "message_id", "html"
    )
    assert {path.name for path in Path(out_dir, "exports").iterdir()} == {
        "today_detail",
        "five_day_outlook",
    }


def test_end_to_end_run_sends_mail_and_rerun_only_probes(spark, tmp_path, out_dir):
    # Choose a UTC offset that makes the local time noon, so the date cannot roll over during the test.
    now = datetime.now(UTC).replace(tzinfo=None)
    day = now.date()
    utc_offset = (datetime.combine(now.date(), time(12)) - now) // timedelta(seconds=1)
    data_dir = write_tables(
        tmp_path,
        **make_single_subscriber_tables()
        | {"locations": [make_location(utc_offset=utc_offset)]}
    )
    body = make_response(1, slot_payload(first=datetime.combine(day, time(1))))["body"]
    log_path = tmp_path / "calls.log"
    mailer = TableMailer(spark, str(tmp_path / "mailbox"))
    options = {
        "service": make_scripted_service(log_path, {10: [(200, body)]}),
        "mailer": mailer,
        "out_dir": out_dir,
    }

    for _ in range(2):
        result_df = digests.probe_to_mail_run(spark, data_dir, day=day, **options)

    assert collect_sorted_rows(
        result_df, "fetch_outcome", "rows_loaded", "low_c", "mailed"
    ) == [("landed", 40, 15, True)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "mailbox")), "recipient", "html"
    ) == collect_sorted_rows(result_df, "recipient", "html")
    assert len(log_path.read_text().splitlines()) == 3
