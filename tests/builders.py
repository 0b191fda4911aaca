"""Builders for synthetic test rows and payloads. Each applies the given overrides to valid defaults."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import TABLE_SCHEMAS

UTC_OFFSET = 25200


def make_timestamp(time_of_day: str = "00:00", day: int = 20) -> datetime:
    """Build a timestamp in January 2024, defaulting to the report date."""
    return datetime.fromisoformat(f"2024-01-{day:02d} {time_of_day}")


def to_epoch_seconds(local_time: datetime) -> int:
    """Convert a local time at `UTC_OFFSET` to epoch seconds."""
    return (local_time - datetime(1970, 1, 1)) // timedelta(seconds=1) - UTC_OFFSET


def make_forecast(**overrides) -> dict:
    """Build a forecast history row."""
    return {
        "location_id": 1,
        "dates": make_timestamp("07:00"),
        "temperature": 290.0,
        "feels_like": 289.5,
        "temp_min": 288.0,
        "temp_max": 292.0,
        "pressure": 1010,
        "sea_level": 1011,
        "grnd_level": 950,
        "humidity": 60,
        "weather_main": "Clouds",
        "weather_description": "patchy cloud",
        "cloudiness": 40,
        "wind_speed": 3.25,
        "wind_direction": 90,
        "gust_speed": 5.5,
        "visibility": 10000,
        "pop": 0.2,
        "rain_3h": 0.0,
        "retrieval_time": make_timestamp("00:30"),
        **overrides,
    }


def slot_payload(
    city_id: int = 1, slots: int = 40, first: datetime = make_timestamp("01:00")
) -> dict:
    """Build a three-hour payload whose slots flatten to the measures of `make_forecast()`."""
    items = [
        {
            "dt": to_epoch_seconds(first) + 10800 * slot_index,
            "main": {
                "temp": 290,
                "feels_like": 289.5,
                "temp_min": 288,
                "temp_max": 292,
                "pressure": 1010,
                "sea_level": 1011,
                "grnd_level": 950,
                "humidity": 60,
            },
            "weather": [
                {
                    "id": 802,
                    "main": "Clouds",
                    "description": "patchy cloud",
                    "icon": "03d",
                }
            ],
            "clouds": {"all": 40},
            "wind": {"speed": 3.25, "deg": 90, "gust": 5.5},
            "visibility": 10000,
            "pop": 0.2,
        }
        for slot_index in range(slots)
    ]
    return {
        "cnt": 40,
        "list": items,
        "city": {"id": city_id, "name": "Aldmoor", "timezone": UTC_OFFSET},
    }


def daily_payload(
    city_id: int = 1, days: int = 8, first: datetime = make_timestamp("11:00")
) -> dict:
    """Build a daily forecast payload."""
    items = [
        {
            "dt": to_epoch_seconds(first) + 86400 * day_index,
            "temp": {"day": 295.5, "night": 285},
            "humidity": 70,
            "weather": [{"description": "soft rain"}],
            "speed": 2.5,
            "pop": 1,
        }
        for day_index in range(days)
    ]
    return {"city": {"id": city_id, "timezone": UTC_OFFSET}, "list": items}


def make_response(response_id: int, body: object, **overrides) -> dict:
    """Build a successful response row. The body is JSON-encoded unless it is a string or None."""
    return {
        "response_id": response_id,
        "location_id": 1,
        "status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "retrieval_time": make_timestamp("00:30"),
        "landed_at": make_timestamp("00:31"),
        **overrides,
    }


def make_probe(probe_id: int, probed_at: datetime, **overrides) -> dict:
    """Build a successful probe row for the three-hour feed."""
    return {
        "probe_id": probe_id,
        "location_id": 1,
        "feed": "slot",
        "probed_at": probed_at,
        "status": 200,
        **overrides,
    }


def make_location(
    location_id: int = 1,
    lat: float | None = 10.0,
    lon: float | None = 100.0,
    **overrides,
) -> dict:
    """Build a location row."""
    return {
        "location_id": location_id,
        "country": "Norland",
        "lat": lat,
        "lon": lon,
        "utc_offset": UTC_OFFSET,
        **overrides,
    }


def make_single_subscriber_tables() -> dict[str, list[dict]]:
    """Build the tables that subscribe user 1 to location 1."""
    return {
        "locations": [make_location()],
        "user_detail": [
            {"user_id": 1, "user_name": "Ash", "email": "ash@mail.example"}
        ],
        "user_location": [{"user_id": 1, "location_id": 1, "is_activated": 1}],
    }


def make_csv_line(**overrides) -> str:
    """Build a clean CSV record, with overrides inserted verbatim."""
    return ",".join(str(value) for value in make_forecast(**overrides).values())


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Append one Parquet file to each given table, and create any missing input tables as empty."""
    for name in TABLE_SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(name, rows_by_table.get(name, [])), part_path
            )
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
