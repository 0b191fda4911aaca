"""Schemas of the input tables, the feed payloads and the flattened forecast rows.

A *slot* is a (location, forecast time) pair. Every fetch adds a *revision* of 40 slots, identified
by `retrieval_time`. All timestamps are in the location's local time, with second precision.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `base_schemas`, followed by the named fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


SLOT_KEY = ("location_id", "dates")
FETCH_KEY = ("location_id", "retrieval_time")
REVISION_KEY = ("location_id", "dates", "retrieval_time")
DAY_KEY = ("location_id", "forecast_date")
SUBSCRIPTION_KEY = ("user_id", "location_id")

FEEDS = ("slot", "daily")
SLOTS_PER_FETCH = 40

# The order matters: it is the column order of the CSV files and breaks ties between revisions.
MEASURES_SCHEMA = build_struct(
    temperature=DOUBLE,
    feels_like=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    pressure=INT,
    sea_level=INT,
    grnd_level=INT,
    humidity=INT,
    weather_main=STRING,
    weather_description=STRING,
    cloudiness=INT,
    wind_speed=DOUBLE,
    wind_direction=INT,
    gust_speed=DOUBLE,
    visibility=INT,
    pop=DOUBLE,
    rain_3h=DOUBLE,
)
MEASURES = tuple(MEASURES_SCHEMA.names)

HISTORY_SCHEMA = build_struct(
    build_struct(location_id=LONG, dates=TIME), MEASURES_SCHEMA, retrieval_time=TIME
)

DAILY_FORECASTS_SCHEMA = build_struct(
    location_id=LONG,
    dates=TIME,
    temperature_day=DOUBLE,
    temperature_night=DOUBLE,
    humidity=INT,
    wind=DOUBLE,
    weather_description=STRING,
    pop=DOUBLE,
    retrieval_time=TIME,
)

RESPONSES_SCHEMA = build_struct(
    response_id=LONG,
    location_id=LONG,
    status=INT,
    body=STRING,
    retrieval_time=TIME,
    landed_at=TIME,
)
PROBES_SCHEMA = build_struct(
    probe_id=LONG, location_id=LONG, feed=STRING, probed_at=TIME, status=INT
)

TABLE_SCHEMAS = {
    "locations": build_struct(
        location_id=LONG, country=STRING, lat=DOUBLE, lon=DOUBLE, utc_offset=INT
    ),
    "user_detail": build_struct(user_id=LONG, user_name=STRING, email=STRING),
    "user_location": build_struct(user_id=LONG, location_id=LONG, is_activated=INT),
    "forecast_history": HISTORY_SCHEMA,
    "slot_responses": RESPONSES_SCHEMA,
    "daily_responses": RESPONSES_SCHEMA,
    "clean_csv_lines": build_struct(file_id=LONG, line_no=INT, line_text=STRING),
    "feed_probes": PROBES_SCHEMA,
}


def _build_payload_schema(element_schema: StructType) -> StructType:
    return build_struct(
        city=build_struct(id=LONG, timezone=LONG), list=ArrayType(element_schema)
    )


def _build_slot_schema(condition_schema: StructType) -> StructType:
    return build_struct(
        dt=LONG,
        main=build_struct(
            temp=DOUBLE,
            feels_like=DOUBLE,
            temp_min=DOUBLE,
            temp_max=DOUBLE,
            pressure=INT,
            sea_level=INT,
            grnd_level=INT,
            humidity=INT,
        ),
        weather=ArrayType(condition_schema),
        clouds=build_struct(all=INT),
        wind=build_struct(speed=DOUBLE, deg=INT, gust=DOUBLE),
        visibility=INT,
        pop=DOUBLE,
        rain=build_struct(**{"3h": DOUBLE}),
    )


# Each payload schema declares only the fields used downstream; the parser skips the others.
SLOT_PAYLOAD_SCHEMA = _build_payload_schema(
    _build_slot_schema(build_struct(main=STRING, description=STRING))
)
SLOT_CONDITIONS_PAYLOAD_SCHEMA = _build_payload_schema(
    _build_slot_schema(
        build_struct(id=INT, main=STRING, description=STRING, icon=STRING)
    )
)
DAILY_PAYLOAD_SCHEMA = _build_payload_schema(
    build_struct(
        dt=LONG,
        temp=build_struct(day=DOUBLE, night=DOUBLE),
        humidity=INT,
        weather=ArrayType(build_struct(description=STRING)),
        speed=DOUBLE,
        pop=DOUBLE,
    )
)
CITY_PAYLOAD_SCHEMA = build_struct(
    city=build_struct(
        id=LONG,
        name=STRING,
        country=STRING,
        coord=build_struct(lat=DOUBLE, lon=DOUBLE),
        population=LONG,
        timezone=INT,
    )
)
