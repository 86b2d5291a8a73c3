"""Strict JSON decoding, built as SQL strings so that DataFrames and catalog views share one definition.

Most messages match their schema and need only one typed ``from_json`` call. That call cannot distinguish a
missing field from a null one or ``12`` from ``"12"``, and it cannot parse quoted numbers. Ambiguous rows are
therefore reparsed with VARIANT fields, which preserve these distinctions but cost twice as much.
"""

from collections.abc import Callable, Sequence
from secrets import token_hex
from typing import NamedTuple

DECIMAL_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
# Matches text that may be a non-string JSON value coerced to a string.
NON_STRING_PATTERN = r'\A([\[{"]|(true|false|[-+.\deE]++)\z)'
STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
# The key is random so that a message cannot break out of or spoof the wrapper it is parsed in.
WRAPPER_KEY = f"s{token_hex(8)}"


class FieldType(NamedTuple):
    """A SQL type, a predicate for whether its parsed value is unambiguous, and a fallback VARIANT decoder."""

    sql_type: str
    is_certain: Callable[[str], str]
    from_variant: Callable[[str], str]


class Field(NamedTuple):
    """A column to decode from the first JSON key in ``names`` that is present, even if its value is null."""

    column: str
    kind: FieldType
    names: Sequence[str]
    if_absent: str = "NULL"


def decode_utf8(binary: str) -> str:
    """Build SQL that decodes bytes to a string; null for invalid UTF-8."""
    return f"try_validate_utf8(CAST({binary} AS STRING))"


def decode_object(
    text: str,
    fields: Sequence[Field],
    within: str | None = None,
    with_faults: bool = False,
) -> str:
    """Build SQL for the ``body`` column: a struct of ``fields``, or null unless ``text`` is exactly one JSON object.

    A field of the wrong type is null. ``within`` names a nested object that contains the fields. ``with_faults``
    adds two flags: ``missing_field``, true if a field is absent, and ``bad_number``, true if a numeric field
    has an invalid non-null value.

    The struct is emitted by a single-row generator to block predicate pushdown; a pushed-down filter would
    reparse the text for each field it references.
    """
    parsed = _parse_json_sql(
        text, {field.names[0]: field.kind.sql_type for field in fields}, within
    )
    is_unambiguous = " AND ".join(
        [
            "typed IS NOT NULL",
            *(field.kind.is_certain(_typed_field_sql(field)) for field in fields),
        ]
    )
    values = {field.column: _typed_field_sql(field) for field in fields}
    if with_faults:
        values |= {"missing_field": "false", "bad_number": "false"}
    body = f"IF({is_unambiguous}, {_struct_sql(values)}, {_decode_with_variant_fallback(text, fields, within, with_faults)})"
    return f"explode(transform(array({parsed}), typed -> {body})) AS body"


def _is_finite(number: str) -> str:
    return f"abs({number}) < double('Infinity')"


def _make_variant_decoder(sql_type: str) -> Callable[[str], str]:
    return (
        lambda variant: f"IF(schema_of_variant({variant}) = '{sql_type}', try_cast({variant} AS {sql_type}), NULL)"
    )


def _variant_to_number(variant: str) -> str:
    as_string = f"try_cast({variant} AS STRING)"
    as_double = f"try_cast({variant} AS DOUBLE)"
    return f"IF({as_string} RLIKE r'{DECIMAL_PATTERN}' AND {_is_finite(as_double)}, {as_double}, NULL)"


def _variant_to_whole_number(variant: str) -> str:
    return f"IF({_variant_to_number(variant)} % 1 = 0, bigint(try_cast(try_cast({variant} AS DOUBLE) AS INT)), NULL)"


# A JSON string, unchanged.
TEXT = FieldType(
    "STRING",
    lambda text: f"{text} NOT RLIKE r'{NON_STRING_PATTERN}'",
    _make_variant_decoder("STRING"),
)
# A finite JSON number or a quoted decimal.
NUMBER = FieldType("DOUBLE", _is_finite, _variant_to_number)
# A 64-bit JSON integer, without fraction, exponent or quotes.
INTEGER = FieldType(
    "BIGINT", lambda integer: f"{integer} IS NOT NULL", _make_variant_decoder("BIGINT")
)
# A whole number that fits in 32 bits, in any notation: 5, 5.0 or "5".
WHOLE_NUMBER = FieldType(
    "BIGINT",
    lambda integer: f"try_cast({integer} AS INT) IS NOT NULL",
    _variant_to_whole_number,
)


def _typed_field_sql(field: Field) -> str:
    return f"typed.`{field.names[0]}`"


def _decode_with_variant_fallback(
    text: str, fields: Sequence[Field], within: str | None, with_faults: bool
) -> str:
    # SQL identifiers are case-insensitive, so the parsed fields get positional aliases.
    names = [name for field in fields for name in field.names]
    aliases = {name: f"field_{position}" for position, name in enumerate(names)}
    parsed = _parse_json_sql(text, dict.fromkeys(names, "VARIANT"), within)
    sentinel_field = {} if within else {WRAPPER_KEY: "BOOLEAN"}
    renamed = f"CAST({parsed} AS {_struct_type_sql(dict.fromkeys(aliases.values(), 'VARIANT') | sentinel_field)})"

    values = {}
    missing_checks = ["false"]
    bad_number_checks = ["false"]
    for field in fields:
        variant = (
            f"coalesce({', '.join(f'item.{aliases[name]}' for name in field.names)})"
        )
        is_unambiguous = field.kind.is_certain(_typed_field_sql(field))
        value = field.kind.from_variant(variant)
        values[field.column] = (
            f"IF({is_unambiguous}, {_typed_field_sql(field)}, IF({variant} IS NULL, {field.if_absent}, {value}))"
        )
        missing_checks.append(f"{variant} IS NULL")
        if field.kind is not TEXT:
            bad_number_checks.append(
                f"IF({is_unambiguous}, false, try_cast({variant} AS STRING) IS NOT NULL AND {value} IS NULL)"
            )
    if with_faults:
        values |= {
            "missing_field": " OR ".join(missing_checks),
            "bad_number": " OR ".join(bad_number_checks),
        }
    return _let("item", renamed, f"IF(item IS NULL, NULL, {_struct_sql(values)})")


def _parse_json_sql(text: str, field_types: dict[str, str], within: str | None) -> str:
    # from_json ignores trailing content after the first value, so the text is parsed as the first of two array
    # elements. The second is a sentinel, which parses correctly only if exactly one value precedes it.
    field_types, path = (
        ({within: _struct_type_sql(field_types)}, f".`{within}`")
        if within
        else (field_types, "")
    )
    wrapped = (
        f"""concat('{{"{WRAPPER_KEY}":[', {text}, ',{{"{WRAPPER_KEY}":true}}]}}')"""
    )
    item_type = _struct_type_sql(field_types | {WRAPPER_KEY: "BOOLEAN"})
    parsed = f"from_json({wrapped}, '{WRAPPER_KEY} ARRAY<{item_type}>, corrupt STRING', {STRICT_OPTIONS})"
    is_valid = f"json.corrupt IS NULL AND size(json.{WRAPPER_KEY}) = 2 AND get(json.{WRAPPER_KEY}, 1).{WRAPPER_KEY}"
    return _let(
        "json", parsed, f"IF({is_valid}, get(json.{WRAPPER_KEY}, 0){path}, NULL)"
    )


def _let(name: str, value: str, expression: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``expression``."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _struct_sql(values: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in values.items())})"
    )


def _struct_type_sql(field_types: dict[str, str]) -> str:
    return f"STRUCT<{', '.join(f'`{name}`: {sql_type}' for name, sql_type in field_types.items())}>"
