"""Synthetic input tables consisting mostly of edge cases.

Values are sampled from short lists so that ties and boundary values occur often. Malformed response
bodies and CSV lines are intentional.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from skyledger.schemas import MEASURES
from tests.builders import (
    make_timestamp,
    make_csv_line,
    daily_payload,
    make_forecast,
    make_location,
    make_probe,
    make_response,
    slot_payload,
    write_tables,
)

MAX_LONG = 2**63 - 1
LOCATIONS = [
    make_location(1, 0.0, 179.97, country="Varn Oshel"),
    make_location(2, 0.0, -179.97, country="Varn Oshel"),
    make_location(-3, 0.0, -179.97, country="varn oshel ", utc_offset=-12600),
    make_location(MAX_LONG, -0.5, -179.9, country=None),
    make_location(5, 89.99, 0.0, country="", utc_offset=None),
    make_location(6, 90.0, 180.0),
    make_location(7, -999.0, 10.0),
    make_location(8, None, None),
    make_location(9, 0.01, 180.0),
]
FETCHED_LOCATION_IDS = [1, 1, 1, 2, 2, -3, MAX_LONG, 5, 7, 404]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "soft rain",
    " SOFT  rain ",
    'hail, "sleet"',
    '"',
    '""',
    "two\nlines",
    "two\r\nlines\r",
    "\n",
    "back\\",
    '\\"',
    "#1 %s",
    "<b>gale</b> & spray",
    "éclair雲veil",
    "￮",
    "\U0001f326",
]
EDGE_CASE_VALUES = {
    "temperature": [
        None,
        12.5,
        180.0,
        255.65,
        293.65,
        295.65,
        295.66,
        296.65,
        340.0,
        340.01,
    ],
    "feels_like": [None, 308.14, 308.15],
    "temp_min": [None, -1.0, 280.65],
    "temp_max": [None, 299.65, 999.9],
    "humidity": [None, -1, 0, 55, 100],
    "weather_main": [None, "", " ", "Rain", "rain ", "Snow", "Clouds"],
    "weather_description": EDGE_CASE_TEXTS,
    "wind_speed": [None, 0.0, 7.07, 999.9],
    "wind_direction": [None, -1, 0, 22, 23, 337, 338, 360, 361],
    "gust_speed": [None, 16.99, 17.0],
    "visibility": [None, -1, 500, 2500, 3500, 2**31 - 1],
    "pop": [None, -0.01, 0.0, 0.1, 0.27, 0.29, 0.57, 0.7, 1.0, 37.0],
    "rain_3h": [None, -1.0, 0.0, 0.0, 0.1, 0.1, 0.2, 9.99, 10.0],
}
STATUSES = [200, 200, 200, 200, 200, 200, 204, 299, 300, 429, None]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables, with each append-only table shuffled and split across three files."""
    rng = Random(seed)
    append_only_tables = {
        "forecast_history": _history(rng),
        "slot_responses": _responses(rng, "slot"),
        "daily_responses": _responses(rng, "daily"),
        "feed_probes": _generate_probes(rng),
    }
    for rows in append_only_tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    write_tables(
        data_dir,
        locations=LOCATIONS,
        clean_csv_lines=_generate_csv_lines(rng),
        **_audience(rng),
        **{name: rows[0::3] for name, rows in append_only_tables.items()},
    )
    for part in (1, 2):
        write_tables(
            data_dir,
            **{name: rows[part::3] for name, rows in append_only_tables.items()},
        )
    return str(data_dir)


def _random_time_near_midnight(rng: Random) -> datetime:
    seconds = rng.choice(
        [-3601, -600, -301, -300, -1, 0, 0, 1, 299, 300, 601, 3600, 25200]
    )
    return make_timestamp(day=rng.randint(16, 21)) + timedelta(seconds=seconds)


def _history(rng: Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        jitter = timedelta(seconds=rng.choice([0] * 12 + [1, -1, 1800, -3600]))
        slot_time = (
            make_timestamp("01:00", 16)
            + timedelta(hours=3 * rng.randrange(80))
            + jitter
        )
        measures = {
            name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()
        }
        row = make_forecast(
            location_id=rng.choice(FETCHED_LOCATION_IDS),
            dates=slot_time,
            retrieval_time=_random_time_near_midnight(rng),
        )
        rows.append(row | measures)
        if rng.random() < 0.3:
            rows.append(row | measures | {rng.choice(MEASURES): None})
    for location_id, num_slots, split_index in [
        (11, 40, 40),
        (12, 41, 41),
        (13, 40, 15),
        (14, 39, 15),
    ]:
        for slot_index in range(num_slots):
            retrieval_time = make_timestamp("23:59:59", 19) + timedelta(
                seconds=slot_index >= split_index
            )
            slot_time = make_timestamp("01:00") + timedelta(hours=3 * slot_index)
            rows.append(
                make_forecast(
                    location_id=location_id,
                    dates=slot_time,
                    retrieval_time=retrieval_time,
                )
            )
    return rows


def _responses(rng: Random, feed: str) -> list[dict]:
    make_payload = slot_payload if feed == "slot" else daily_payload
    rows = [
        make_response(
            -1,
            make_payload(13),
            location_id=13,
            retrieval_time=make_timestamp("23:59:59", 19),
        )
    ]
    for response_id in range(60):
        location_id = rng.choice(FETCHED_LOCATION_IDS)
        retrieval_time = _random_time_near_midnight(rng)
        num_items = rng.choice(
            [40, 40, 40, 40, 42, 39] if feed == "slot" else [8, 8, 8, 1, 16, 0]
        )
        payload = make_payload(
            rng.choice([location_id, location_id, 2]),
            num_items,
            make_timestamp("01:00", retrieval_time.day),
        )
        payload["city"].update(
            name=rng.choice([*EDGE_CASE_TEXTS, 7]),
            coord=rng.choice([{"lat": 1}, [], None]),
        )
        for item in payload["list"]:
            item["dt"] -= rng.choice([0] * 9 + [10800])
            item["pop"] = rng.choice(EDGE_CASE_VALUES["pop"][1:])
            item["rain"] = rng.choice(
                [None, {}, 3, {"3h": "1"}, {"3h": 0.5}, {"3h": 12}]
            )
            item["weather"][0]["description"] = rng.choice(EDGE_CASE_TEXTS[1:])
            item["weather"] += rng.choice(
                [[], [], [None], [4, {"id": "5", "main": 6, "icon": "x"}]]
            )
        if payload["list"] and rng.random() < 0.3:
            field, invalid_value = rng.choice(
                [
                    ("pop", "1"),
                    ("pop", True),
                    ("dt", 1.5),
                    ("weather", []),
                    ("weather", {}),
                ]
            )
            rng.choice(payload["list"])[field] = invalid_value
        body = json.dumps(
            payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        if feed == "daily" and rng.random() < 0.6:
            body = json.dumps(body)
        body = rng.choice(
            [body] * 20
            + [None, "", body[:-1], body + "}", f"[{body}]", json.dumps(body)]
        )
        landed_at = retrieval_time + timedelta(seconds=rng.choice([0, 7, 3600, 3601]))
        overrides = {
            "location_id": location_id,
            "retrieval_time": retrieval_time,
            "landed_at": landed_at,
        }
        rows.append(
            make_response(response_id, body, status=rng.choice(STATUSES), **overrides)
        )
    return rows


def _generate_probes(rng: Random) -> list[dict]:
    return [
        make_probe(
            probe_id,
            _random_time_near_midnight(rng),
            location_id=rng.choice(FETCHED_LOCATION_IDS),
            feed=rng.choice(["slot", "slot", "daily"]),
            status=rng.choice(STATUSES[4:]),
        )
        for probe_id in range(500)
    ]


def _audience(rng: Random) -> dict[str, list[dict]]:
    emails = [None, "", "  ", " A@mail.example ", "a@mail.example", "a@mail.example"]
    users = [
        {"user_id": user_id, "user_name": name, "email": rng.choice(emails)}
        for user_id, name in zip(
            [MAX_LONG, -1, *range(20)],
            ["Orlivane", "Orlivane", "orlivane", *EDGE_CASE_TEXTS],
        )
    ]
    subscriptions = [
        {
            "user_id": rng.choice([MAX_LONG, -1, *range(22)]),
            "location_id": rng.choice([*FETCHED_LOCATION_IDS, 6, 8]),
            "is_activated": rng.choice([1, 1, 1, 0, 2, None]),
        }
        for _ in range(150)
    ]
    return {"user_detail": users, "user_location": subscriptions}


def _generate_csv_lines(rng: Random) -> list[dict]:
    valid_lines = [
        make_csv_line(),
        make_csv_line(
            weather_description='"a, ""b"""', humidity='"+07"', pop="", rain_3h='""'
        ),
        make_csv_line(
            weather_description=" back\\", location_id=MAX_LONG, temperature="2.5e2"
        ),
    ]
    malformed_lines = [
        make_csv_line(humidity="60.0"),
        make_csv_line(weather_main='"open'),
        make_csv_line() + ",",
        "",
    ]
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "line_text": rng.choice(valid_lines * 8 + malformed_lines),
        }
        for file_id in range(-2, 20)
        for line_no in range(1, rng.randint(2, 7))
    ]
