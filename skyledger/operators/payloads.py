"""Parse, validate and flatten response bodies into forecast rows. Raw bodies are never shuffled."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from skyledger.functions.clock import epoch_to_local_time
from skyledger.functions.status import is_success
from skyledger.functions.strict_json import allow_duplicate_keys, parse_object, unquote
from skyledger.schemas import (
    CITY_PAYLOAD_SCHEMA,
    DAILY_PAYLOAD_SCHEMA,
    SLOT_CONDITIONS_PAYLOAD_SCHEMA,
    SLOT_PAYLOAD_SCHEMA,
    SLOTS_PER_FETCH,
)

OK = "ok"
# Verdict for a daily payload that is complete but has a timestamp outside the storable range.
BAD_TIME = "bad_time"

# Path of each required column within `item`, an element of the payload's list. If there are several
# weather conditions, the first is the primary one.
SLOT_FIELDS = {
    "temperature": "item.main.temp",
    "feels_like": "item.main.feels_like",
    "temp_min": "item.main.temp_min",
    "temp_max": "item.main.temp_max",
    "pressure": "item.main.pressure",
    "sea_level": "item.main.sea_level",
    "grnd_level": "item.main.grnd_level",
    "humidity": "item.main.humidity",
    "weather_main": "get(item.weather, 0).main",
    "weather_description": "get(item.weather, 0).description",
    "cloudiness": "item.clouds.`all`",
    "wind_speed": "item.wind.speed",
    "wind_direction": "item.wind.deg",
    "gust_speed": "item.wind.gust",
    "visibility": "item.visibility",
    "pop": "item.pop",
}
DAILY_FIELDS = {
    "temperature_day": "item.temp.day",
    "temperature_night": "item.temp.night",
    "humidity": "item.humidity",
    "wind": "item.speed",
    "weather_description": "get(item.weather, 0).description",
    "pop": "item.pop",
}
RAIN_OR_ZERO = "coalesce(item.rain.`3h`, 0D)"

_FETCHED_SLOTS = f"slice(payload.list, 1, {SLOTS_PER_FETCH})"
# Epoch seconds for the years 1 to 9999. A `dt` outside this range cannot be stored as a timestamp.
_IS_VALID_TIMESTAMP = (
    "try_add(item.dt, payload.city.timezone) BETWEEN -62135596800 AND 253402300799"
)


def parse_payloads(
    responses: DataFrame, schema: StructType, unwrap: bool = False
) -> DataFrame:
    """Add `payload`: a successful response's body parsed with `schema`, or null if it is not a JSON object.

    With `unwrap`, double-encoded bodies (a JSON string containing the object) are also accepted.
    `encodings` is 1 for a plain payload and 2 for a double-encoded one.
    """
    allow_duplicate_keys(responses.sparkSession)
    text = col("body")
    is_double_encoded = lit(False)
    if unwrap:
        is_double_encoded = text.rlike(r'\A\s*"')
        text = when(is_double_encoded, unquote("body")).otherwise(text)
    # Exploding a one-element array ensures the JSON is parsed only once. With a plain projection, the
    # optimizer would inline the parse into every downstream filter, once per reference to `payload`.
    return (
        responses.withColumn("text", when(is_success(), text))
        .select(
            *responses.columns,
            explode(array(parse_object("text", schema))).alias("payload"),
        )
        .withColumn(
            "encodings",
            when(col("payload").isNotNull(), is_double_encoded.cast("int") + 1),
        )
    )


def judge_slot_responses(
    responses: DataFrame, schema: StructType = SLOT_PAYLOAD_SCHEMA
) -> DataFrame:
    """Parse and validate three-hour responses, adding a `verdict`. Only the first 40 slots are validated."""
    verdict = _validation_status(
        _FETCHED_SLOTS,
        SLOT_FIELDS.values(),
        SLOTS_PER_FETCH,
        "too_few_slots",
        "bad_field",
    )
    return parse_payloads(responses, schema).withColumn("verdict", verdict)


def judge_daily_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate daily responses, which may be double-encoded, adding a `verdict`."""
    verdict = _validation_status(
        "payload.list", DAILY_FIELDS.values(), 1, "no_days", BAD_TIME
    )
    return parse_payloads(responses, DAILY_PAYLOAD_SCHEMA, unwrap=True).withColumn(
        "verdict", verdict
    )


def _validation_status(
    items: str,
    required: Iterable[str],
    min_items: int,
    too_few_status: str,
    bad_time_status: str,
) -> Column:
    """Return the status of the first check that a parsed response fails, or 'ok'."""
    paths = ("payload.city.id", "payload.city.timezone", "item.dt", *required)
    has_missing_field = " OR ".join(f"{path} IS NULL" for path in paths)
    return (
        when(~is_success(), "http_error")
        .when(col("payload").isNull(), "bad_json")
        .when(
            expr(f"coalesce(array_size(payload.list), 0) < {min_items}"), too_few_status
        )
        .when(
            expr(f"exists({items}, item -> array_size(item.weather) = 0)"),
            "empty_weather",
        )
        .when(expr(f"exists({items}, item -> {has_missing_field})"), "bad_field")
        .when(expr(f"forall({items}, item -> {_IS_VALID_TIMESTAMP})"), OK)
        .otherwise(bad_time_status)
    )


def find_invalid_fields(validated: DataFrame, feed: str) -> DataFrame:
    """Return one row per 'bad_field' response and missing or invalid `field`, identified by column name."""
    items, fields = (
        (_FETCHED_SLOTS, SLOT_FIELDS)
        if feed == "slot"
        else ("payload.list", DAILY_FIELDS)
    )
    checks = {
        "location_id": "payload.city.id IS NULL",
        "dates": f"exists({items}, item -> ({_IS_VALID_TIMESTAMP}) IS NOT TRUE)",
        **{
            name: f"exists({items}, item -> {path} IS NULL)"
            for name, path in fields.items()
        },
    }
    invalid_fields_sql = ", ".join(
        f"IF({check}, '{name}', NULL)" for name, check in checks.items()
    )
    return validated.filter("verdict = 'bad_field'").selectExpr(
        f"'{feed}' AS feed",
        "response_id",
        "retrieval_time",
        f"explode(array_compact(array({invalid_fields_sql}))) AS field",
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return validated.filter(col("verdict") == OK)


def explode_items(
    validated: DataFrame, items: str, position_column: str, utc_offset: int | None
) -> DataFrame:
    """Explode accepted responses into one row per item, taking `location_id` from the payload.

    `dates` is in the local time of the payload's city, unless a `utc_offset` in seconds is given.
    """
    offset = col("timezone") if utc_offset is None else utc_offset
    return (
        filter_accepted(validated)
        .selectExpr(
            "response_id",
            "retrieval_time",
            "landed_at",
            "payload.city.id AS location_id",
            "payload.city.timezone",
            f"{items} AS items",
        )
        .selectExpr("*", f"posexplode(items) AS ({position_column}, item)")
        .withColumn("dates", epoch_to_local_time(col("item.dt"), offset))
    )


def flatten_slots(validated: DataFrame, utc_offset: int | None = None) -> DataFrame:
    """Flatten each accepted three-hour response into 40 history rows, with lineage columns first.

    All 40 share the response's retrieval time, so a fetch cannot be split across two timestamps.
    """
    return explode_items(validated, _FETCHED_SLOTS, "slot_no", utc_offset).selectExpr(
        "response_id",
        "landed_at",
        "slot_no",
        "location_id",
        "dates",
        *(f"{path} AS {name}" for name, path in SLOT_FIELDS.items()),
        f"{RAIN_OR_ZERO} AS rain_3h",
        "retrieval_time",
    )


def flatten_daily(validated: DataFrame, utc_offset: int | None = None) -> DataFrame:
    """Flatten each accepted daily response into one row per day, with `response_id` and `day_no` first."""
    return explode_items(validated, "payload.list", "day_no", utc_offset).selectExpr(
        "response_id",
        "day_no",
        "location_id",
        "dates",
        *(f"{path} AS {name}" for name, path in DAILY_FIELDS.items()),
        "retrieval_time",
    )


def explode_slot_conditions(responses: DataFrame) -> DataFrame:
    """Deduplicate accepted three-hour responses and explode them into one row per slot and weather condition."""
    conditions_only = filter_accepted(
        judge_slot_responses(responses, SLOT_CONDITIONS_PAYLOAD_SCHEMA)
    ).selectExpr(
        "response_id",
        "payload.city",
        f"transform({_FETCHED_SLOTS}, item -> named_struct('dt', item.dt, 'weather', item.weather)) AS slots",
    )
    return (
        conditions_only.dropDuplicates(["response_id"])
        .selectExpr("response_id", "city", "posexplode(slots) AS (slot_no, slot)")
        .selectExpr("*", "posexplode(slot.weather) AS (condition_no, condition)")
        .select(
            "response_id",
            "slot_no",
            "condition_no",
            col("city.id").alias("location_id"),
            epoch_to_local_time(col("slot.dt"), col("city.timezone")).alias("dates"),
            col("condition.id").alias("condition_id"),
            col("condition.main").alias("weather_main"),
            col("condition.description").alias("weather_description"),
            "condition.icon",
        )
    )


def build_city_catalog(
    slot_responses: DataFrame, daily_responses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per city found in the payloads, with attributes from its latest response."""
    slot = parse_payloads(slot_responses, CITY_PAYLOAD_SCHEMA).withColumn(
        "is_slot", lit(True)
    )
    daily = parse_payloads(
        daily_responses, CITY_PAYLOAD_SCHEMA, unwrap=True
    ).withColumn("is_slot", lit(False))
    city_records = (
        slot.unionByName(daily)
        .select(
            "is_slot", "response_id", "location_id", "retrieval_time", "payload.city"
        )
        .filter(col("city.id").isNotNull())
        .dropDuplicates(["is_slot", "response_id"])
    )
    cities = city_records.groupBy(col("city.id").alias("city_id")).agg(
        max_by("city", struct("retrieval_time", "is_slot", "response_id")).alias(
            "city"
        ),
        F.max("retrieval_time").alias("last_seen"),
        count("*").alias("responses"),
        count_if(col("location_id") != col("city.id")).alias("redirected"),
    )
    return cities.join(
        locations.select("location_id"), expr("city_id = location_id"), "left"
    ).selectExpr(
        "city_id",
        "city.name AS city_name",
        "city.country AS country_code",
        "city.coord.lat",
        "city.coord.lon",
        "city.population",
        "city.timezone AS utc_offset",
        "last_seen",
        "responses",
        "redirected",
        "location_id IS NOT NULL AS listed",
    )
