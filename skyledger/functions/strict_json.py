"""Strict JSON parsing that detects malformed documents and per-field type mismatches.

`from_json` alone is not enough for validation. It ignores content after the first value, coerces any
value into a string field, and may drop valid fields along with a mistyped one. These functions take
the name of a string column and handle those cases.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, build_struct

# The input is wrapped in a two-element array that ends with this sentinel. The sentinel is random and
# cannot be forged, so it is parsed in that position only if the input is exactly one JSON value.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt'
)"""

# Predicate that `schema_of_variant` must satisfy before a value is cast to each type. The double
# predicate need not exclude objects, arrays or nulls, because they cast to null anyway.
_TYPE_PREDICATES = {
    INT: "= 'BIGINT'",
    LONG: "= 'BIGINT'",
    DOUBLE: "NOT IN ('STRING', 'BOOLEAN')",
    STRING: "= 'STRING'",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, which are valid JSON, when parsing VARIANT. The last value is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json(json_col: str) -> Column:
    """Check whether the entire string is exactly one JSON value of any type."""
    return F.expr(f"{_with_sentinel_sql(json_col)} IS NOT NULL")


def unquote(json_col: str) -> Column:
    """Decode a JSON string literal, returning null for invalid JSON."""
    return F.expr(f"get({_with_sentinel_sql(json_col)}, 0)")


def parse_object(json_col: str, schema: StructType) -> Column:
    """Parse a single JSON object using `schema`, returning null for any other input.

    Types are not coerced: "60" and 60.0 are not integers, and 60 is not a string. A missing or
    mistyped value sets only that field to null.

    Most documents match the schema and take the fast path. The rest are reparsed as VARIANT,
    which is several times slower but preserves the JSON type of every value. This fallback
    requires `allow_duplicate_keys`.
    """
    wrapper_type = ArrayType(build_struct(schema, **{_SENTINEL: BOOLEAN}))
    parse_sql = f"""from_json(
        concat('{{"{_SENTINEL}": [', {json_col}, ', {{"{_SENTINEL}": true}}]}}'),
        '{_SENTINEL} {_variant_type_sql(wrapper_type, [STRING])}, corrupt STRING',
        {_PARSER_OPTIONS}
    )"""
    matches_schema = f"read.corrupt IS NULL AND array_size(read.{_SENTINEL}) = 2 AND get(read.{_SENTINEL}, 1).{_SENTINEL}"
    fast_path_sql = _strict_cast_sql(f"get(read.{_SENTINEL}, 0)", schema, [STRING])

    variant_sql = (
        f"IF({_with_sentinel_sql(json_col)} IS NULL, NULL, try_parse_json({json_col}))"
    )
    lenient_cast_sql = (
        f"try_cast({variant_sql} AS {_variant_type_sql(schema, _TYPE_PREDICATES)})"
    )
    fallback_sql = _bind_once_sql(
        "loose", lenient_cast_sql, _strict_cast_sql("loose", schema, _TYPE_PREDICATES)
    )
    return F.expr(
        _bind_once_sql(
            "read", parse_sql, f"IF({matches_schema}, {fast_path_sql}, {fallback_sql})"
        )
    )


def _bind_once_sql(name: str, expr: str, body: str) -> str:
    """Build SQL that evaluates `expr` once and binds it to `name` for reuse in `body`."""
    return f"transform(array({expr}), {name} -> {body})[0]"


def _with_sentinel_sql(json_col: str) -> str:
    """Build SQL that returns [value, sentinel], or null unless the input is exactly one JSON value."""
    parse_sql = f"""from_json(concat('[', {json_col}, ', "{_SENTINEL}"]'), 'ARRAY<STRING>', {_PARSER_OPTIONS})"""
    return _bind_once_sql(
        "parts",
        parse_sql,
        f"IF(array_size(parts) = 2 AND get(parts, 1) = '{_SENTINEL}', parts, NULL)",
    )


def _variant_type_sql(data_type: DataType, variant_types: Collection[DataType]) -> str:
    """Return the DDL for `data_type`, replacing the leaf types in `variant_types` with VARIANT."""
    if isinstance(data_type, StructType):
        fields = (
            f"`{field.name}`: {_variant_type_sql(field.dataType, variant_types)}"
            for field in data_type
        )
        return f"STRUCT<{', '.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_variant_type_sql(data_type.elementType, variant_types)}>"
    return "VARIANT" if data_type in variant_types else data_type.simpleString()


def _strict_cast_sql(
    expr: str, data_type: DataType, variant_types: Collection[DataType]
) -> str:
    """Build SQL that casts `expr` from `_variant_type_sql(data_type, variant_types)` to `data_type`."""
    if isinstance(data_type, StructType):
        fields = (
            f"{_strict_cast_sql(f'{expr}.`{field.name}`', field.dataType, variant_types)} AS `{field.name}`"
            for field in data_type
        )
        return f"IF({expr} IS NULL, NULL, struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item -> {_strict_cast_sql('item', data_type.elementType, variant_types)})"
    if data_type not in variant_types:
        return expr
    cast_sql = f"try_cast({expr} AS {data_type.simpleString()})"
    return (
        f"IF(schema_of_variant({expr}) {_TYPE_PREDICATES[data_type]}, {cast_sql}, NULL)"
    )
