"""Tests for response validation and flattening. Malformed bodies are synthetic test data."""

import json
import os

import pytest

from skyledger.operators import payloads
from skyledger.schemas import DAILY_FORECASTS_SCHEMA, HISTORY_SCHEMA
from tests.builders import (
    make_timestamp,
    daily_payload,
    make_forecast,
    make_df,
    make_response,
    slot_payload,
)
from tests.comparing import collect_sorted_rows


def with_item_fields(payload: dict, index: int, **fields) -> dict:
    payload["list"][index].update(fields)
    return payload


def responses(spark, *bodies):
    return make_df(
        spark,
        "slot_responses",
        [make_response(response_id, body) for response_id, body in enumerate(bodies)],
    )


def test_slot_validation_reports_first_failing_check(spark):
    cases = [
        ("ok", slot_payload()),
        ("ok", with_item_fields(slot_payload(slots=41), 40, weather=[], pop="none")),
        (
            "ok",
            with_item_fields(
                slot_payload(),
                0,
                weather=[{"main": "", "description": ""}, 5],
                rain="wet",
            ),
        ),
        ("ok", '{"list": [], ' + json.dumps(slot_payload())[1:]),
        ("bad_json", None),
        ("bad_json", json.dumps(slot_payload())[:-1]),
        ("bad_json", json.dumps(slot_payload()) + " trailing"),
        ("bad_json", json.dumps(json.dumps(slot_payload()))),
        ("bad_json", [slot_payload()]),
        ("too_few_slots", {"cod": 401}),
        ("too_few_slots", slot_payload() | {"list": {}}),
        ("too_few_slots", with_item_fields(slot_payload(slots=39), 0, weather=[])),
        (
            "empty_weather",
            with_item_fields(
                with_item_fields(slot_payload(), 0, pop=None), 39, weather=[]
            ),
        ),
        (
            "bad_field",
            with_item_fields(slot_payload(), 39, wind={"speed": 1, "deg": 2}),
        ),
        ("bad_field", with_item_fields(slot_payload(), 3, visibility=10000.0)),
        ("bad_field", with_item_fields(slot_payload(), 3, visibility=2**31)),
        ("bad_field", with_item_fields(slot_payload(), 3, dt=2**63 - 1)),
        (
            "bad_field",
            with_item_fields(
                slot_payload(), 3, weather=[{"main": 1, "description": "x"}]
            ),
        ),
        ("bad_field", slot_payload() | {"list": [7] * 40}),
        ("bad_field", slot_payload() | {"city": {"id": "1", "timezone": 0}}),
        ("bad_field", slot_payload() | {"city": {"id": 1}}),
    ]
    validated_df = payloads.judge_slot_responses(
        responses(spark, *(body for _, body in cases))
    )

    assert collect_sorted_rows(validated_df, "response_id", "verdict") == list(
        enumerate(verdict for verdict, _ in cases)
    )


def test_accepts_utc_offset_beyond_int32_when_timestamps_are_valid(spark):
    validated_df = payloads.judge_slot_responses(
        responses(spark, slot_payload() | {"city": {"id": 1, "timezone": 2**31}})
    )

    assert {
        forecast_time.year
        for (forecast_time,) in collect_sorted_rows(
            payloads.flatten_slots(validated_df), "dates"
        )
    } == {2092}


def test_flatten_truncates_to_40_slots_and_uses_payload_city_id(spark):
    flattened_df = payloads.flatten_slots(
        payloads.judge_slot_responses(responses(spark, slot_payload(77, slots=41)))
    )

    rows = collect_sorted_rows(flattened_df, *HISTORY_SCHEMA.names)

    assert len(rows) == 40
    assert rows[0] == tuple(
        make_forecast(location_id=77, dates=make_timestamp("01:00")).values()
    )


def test_explicit_utc_offset_overrides_payload_offset(spark):
    validated_df = payloads.judge_slot_responses(responses(spark, slot_payload()))

    assert collect_sorted_rows(
        payloads.flatten_slots(validated_df, utc_offset=0), "dates"
    )[0] == (
        make_timestamp("18:00", 19),
    )


def test_rain_defaults_to_zero_when_missing_or_non_numeric(spark):
    payload = slot_payload()
    for index, rain in enumerate(
        [None, {}, {"3h": None}, {"3h": "2"}, {"1h": 2}, {"3h": 0.5}, {"3h": 2}]
    ):
        with_item_fields(payload, index, rain=rain)

    flattened_df = payloads.flatten_slots(
        payloads.judge_slot_responses(responses(spark, payload))
    )

    assert [
        rain for _, rain in collect_sorted_rows(flattened_df, "slot_no", "rain_3h")[:8]
    ] == [0, 0, 0, 0, 0, 0.5, 2, 0]


def test_single_and_double_encoded_daily_payloads_produce_same_rows(spark):
    single_encoded = json.dumps(daily_payload(days=1))
    double_encoded = json.dumps(single_encoded)
    validated_df = payloads.judge_daily_responses(
        responses(
            spark, single_encoded, f"\n{double_encoded} ", json.dumps(double_encoded)
        )
    )

    expected_row = (
        1,
        make_timestamp("11:00"),
        295.5,
        285.0,
        70,
        2.5,
        "soft rain",
        1.0,
        make_timestamp("00:30"),
    )
    assert collect_sorted_rows(validated_df, "response_id", "verdict", "encodings") == [
        (0, "ok", 1),
        (1, "ok", 2),
        (2, "bad_json", None),
    ]
    assert collect_sorted_rows(
        payloads.flatten_daily(validated_df), *DAILY_FORECASTS_SCHEMA.names
    ) == [expected_row, expected_row]
