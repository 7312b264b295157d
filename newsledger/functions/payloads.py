"""Strict parsing of feature rows from JSON payloads."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsledger.schemas import FEATURE_COLUMNS, ID, NEWS_UPDATED, TEXT_COLUMNS

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def _feature_struct_type(data_type: str) -> str:
    return "struct<" + ",".join(f"{name}:{data_type}" for name in FEATURE_COLUMNS) + ">"


def parse_fields(payload: Column) -> Column:
    """Parse the feature fields as variants to preserve their JSON types."""
    return F.from_json(payload, _feature_struct_type("variant"), _STRICT_JSON)


def decode_fields(variants: Column, strings: Column) -> Column:
    """Build a typed feature struct from ``parse_fields`` and ``parse_single_object``. Type mismatches become null.

    Duplicate JSON keys resolve to the last value. If that value cannot be represented as a variant, ``variants``
    retains an earlier one, so each field is checked against its counterpart in ``strings``.
    """

    def cast_field(name: str, data_type: str) -> Column:
        value = strings[name].try_cast(data_type)
        return F.when(
            (F.schema_of_variant(variants[name]) == data_type)
            & (variants[name].try_cast(data_type) == value),
            value,
        )

    timestamp_str = cast_field(NEWS_UPDATED, "STRING")
    return F.struct(
        cast_field(ID, "BIGINT").alias(ID),
        *(cast_field(name, "STRING").alias(name) for name in TEXT_COLUMNS),
        F.when(
            strings[NEWS_UPDATED].rlike(_ISO_TIME),
            timestamp_str.try_cast("timestamp_ntz"),
        ).alias(NEWS_UPDATED),
    )


def parse_single_object(payload: Column) -> Column:
    """Parse feature fields of any JSON type as strings. Return null unless the payload is exactly one JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the payload is wrapped in an array
    whose second and final element must be a sentinel. The sentinel is the payload's own SHA-256 digest, which
    the payload cannot contain.
    """
    sentinel = F.sha2(payload, 256)
    json_array = F.concat(
        F.lit("["), payload, F.lit(f',{{"{ID}":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(
        json_array, f"array<{_feature_struct_type('string')}>", _STRICT_JSON
    )
    return F.when(
        (F.size(items) == 2) & (F.get(items, 1)[ID] == sentinel), F.get(items, 0)
    )


def has_required_fields(fields: Column) -> Column:
    """Return whether all seven feature fields in the struct are non-null."""
    return reduce(and_, (fields[name].isNotNull() for name in FEATURE_COLUMNS))
