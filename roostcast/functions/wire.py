"""The wire format of both topics: encoding and decoding of message keys and values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roostcast.functions.json_sql import (
    INTEGER,
    NUMBER,
    TEXT,
    Field,
    FieldType,
    decode_object,
    decode_utf8,
)
from roostcast.schemas import (
    AVERAGES,
    WINDOW_BOUNDS,
    NUMERIC_FIELDS,
    READING_FIELDS,
    UNKNOWN_CITY,
    WINDOW_VALUES,
)

# A windowed key is the city in UTF-8 followed by the window start as big-endian epoch milliseconds.
WINDOW_SUFFIX_BYTES = 8

VALUE_TEXT = decode_utf8("msg_value")


def decode_key_city(key: str = "msg_key") -> Column:
    """Decode the city from a raw-topic key; null if the key is missing or invalid UTF-8."""
    return F.expr(decode_utf8(key))


def decode_windowed_key_city(key: str = "msg_key", min_city_bytes: int = 1) -> Column:
    """Decode the city from a windowed key; 'unknown' if the key is too short, null if the city is invalid UTF-8."""
    city_bytes = f"length({key}) - {WINDOW_SUFFIX_BYTES}"
    city = decode_utf8(f"substring({key}, 1, {city_bytes})")
    return F.expr(f"IF({city_bytes} >= {min_city_bytes}, {city}, '{UNKNOWN_CITY}')")


def encode_windowed_key(city: str, window_start: str) -> Column:
    suffix = F.unhex(
        F.lpad(F.hex(F.unix_millis(window_start)), 2 * WINDOW_SUFFIX_BYTES, "0")
    )
    return F.concat(F.col(city).cast("binary"), suffix)


def encode_json_value(*fields: str | Column) -> Column:
    """Serialize a message value as UTF-8 JSON. Nulls are included because consumers require every field."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def reading_body(
    text: str, names: Sequence[str] = READING_FIELDS, with_faults: bool = False
) -> str:
    """Build SQL that decodes the named fields of a reading; see ``decode_object``."""
    fields = [
        Field(name, NUMBER if name in NUMERIC_FIELDS else TEXT, [name])
        for name in names
    ]
    return decode_object(text, fields, with_faults=with_faults)


def update_body(
    text: str,
    lower_case_bounds: bool = True,
    count: FieldType = INTEGER,
    if_absent: str = "NULL",
    with_faults: bool = False,
) -> str:
    """Build SQL that decodes a window update, with bounds in epoch milliseconds; see ``decode_object``.

    Each value is read from its upper-case field if present, falling back to the lower-case one, then ``if_absent``.
    """
    bound_fields = [
        Field(
            name, INTEGER, [name.upper(), name] if lower_case_bounds else [name.upper()]
        )
        for name in WINDOW_BOUNDS
    ]
    value_fields = [
        Field(
            name, NUMBER if name in AVERAGES else count, [name.upper(), name], if_absent
        )
        for name in WINDOW_VALUES
    ]
    return decode_object(text, [*bound_fields, *value_fields], with_faults=with_faults)
