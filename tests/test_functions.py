import json
import math
from random import Random

import pytest
from pyspark.sql import functions as F

from roostcast.functions import clock, json_sql, wire
from roostcast.functions.labels import label
from roostcast.functions.lake_hours import partition_hour_sql, hour_partition_values
from roostcast.operators.reports import with_alerts, with_observed_utc
from tests.compare import collect_rows
from tests.tables import at, make_dataframe


def evaluate(spark, data_type, values, expression) -> dict:
    return dict(
        collect_rows(
            make_dataframe(
                spark, f"value {data_type}", [(value,) for value in values]
            ).select("value", expression)
        )
    )


def decode_field(spark, texts, field_type) -> dict:
    df = make_dataframe(spark, "value STRING", [(text,) for text in texts])
    body = json_sql.decode_object(
        """concat('{"a":', value, '}')""", [json_sql.Field("a", field_type, ["a"])]
    )
    return dict(collect_rows(df.selectExpr("value", body).select("value", "body.a")))


def test_decode_object_accepts_only_a_single_complete_json_object(spark):
    valid_texts = [
        "{}",
        ' {"a": 1}\r\n',
        '{"a": 1, "a": 2}',
        '{"corrupt": "x", "items": 1}',
    ]
    # Synthetic, intentionally invalid inputs.
    invalid_texts = [
        "",
        "null",
        "1",
        '""',
        "[{}]",
        '{"a":1,}',
        '{"a":NaN}',
        "{'a':1}",
        None,
    ]
    invalid_texts += ["{} {}", '{"a":1} x', "{},{}", "{}]", "{},null"]
    invalid_texts += ["{},null]} x", '{},null],"items":[{}', '{},null],"x":[1']
    df = make_dataframe(
        spark, "value STRING", [(text,) for text in valid_texts + invalid_texts]
    )
    parsed = df.selectExpr(
        "value",
        json_sql.decode_object("value", [json_sql.Field("a", json_sql.NUMBER, ["a"])]),
    )
    assert sorted(
        collect_rows(parsed.filter("body IS NOT NULL").select("value"))
    ) == sorted((text,) for text in valid_texts)


def test_decode_object_matches_strict_parser_on_fuzzed_input(spark):
    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Synthetic inputs, intentionally corrupted with random edits.
    rng, texts = Random(3), set()
    fragments = [
        "",
        *'{}[],:" \\1-e',
        "null",
        ",null]",
        "]}",
        ',"items":[',
        ',"x":[1',
        "{}",
        "true",
    ]
    for _ in range(4000):
        text = rng.choice(['{"a":1,"b":[2,{"c":"d"}]}', '{"a":{"b":1,"b":2}}', "{}"])
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([len(text), rng.randint(0, len(text))])
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    body = json_sql.decode_object(
        "value", [json_sql.Field("a", json_sql.NUMBER, ["a"])]
    )
    parsed = make_dataframe(
        spark, "value STRING", [(text,) for text in texts]
    ).selectExpr("value", body)
    assert dict(collect_rows(parsed.selectExpr("value", "body IS NOT NULL"))) == {
        text: is_object(text) for text in texts
    }


def test_number_fields_accept_only_finite_numbers_or_decimal_strings(spark):
    expected = {
        "12": 12.0,
        "-0.5": -0.5,
        "1e2": 100.0,
        "21.177777777777777": 21.177777777777777,
        '"-1.5"': -1.5,
    }
    expected |= dict.fromkeys(
        [
            "null",
            "true",
            "[1]",
            "1e999",
            '"1e999"',
            '"NaN"',
            '" 1"',
            '"1\\n"',
            '"1d"',
            '""',
        ]
    )
    assert decode_field(spark, expected, json_sql.NUMBER) == expected


def test_integers_and_strings_are_not_coerced(spark):
    integers = {
        "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "5.0": None,
        "5e0": None,
        '"5"': None,
    }
    assert decode_field(spark, integers, json_sql.INTEGER) == integers
    strings = {
        '"\\u014c "': "Ō ",
        '"12"': "12",
        '""': "",
        '"true"': "true",
        '"[1]"': "[1]",
    }
    strings |= dict.fromkeys(["12", "-1.5E-7", "1e999", "true", "{}", '["a"]', "null"])
    assert decode_field(spark, strings, json_sql.TEXT) == strings


def test_windowed_key_encoding_and_decoding(spark):
    rows = [("Ō", at("2024-01-01")), ("A", at("1969-12-31 23:59:59.9995"))]
    windows = make_dataframe(spark, "city STRING, start TIMESTAMP", rows)
    assert collect_rows(
        windows.select(F.hex(wire.encode_windowed_key("city", "start")))
    ) == [
        ("C58C0000018CC251F400",),
        ("41FFFFFFFFFFFFFFFF",),
    ]
    city_by_key = {
        "Ō".encode() + b"\xff" * 8: "Ō",
        b"12345678": "unknown",
        None: "unknown",
        b"\xc5" + bytes(8): None,
    }
    assert (
        evaluate(spark, "BINARY", city_by_key, wire.decode_windowed_key_city("value"))
        == city_by_key
    )


def test_parse_local_datetime(spark):
    expected = {
        "2024-02-29T23:59": at("2024-02-29 23:59"),
        "2025-03-09T02:30:07": at("2025-03-09 02:30:07"),
    }
    expected |= dict.fromkeys(
        [
            "2025-02-29T10:00",
            "2025-01-01T24:00",
            "2025-01-01T10:00:60",
            "2025-1-01T10:00",
            "2025-01-01T10:00\n",
            "",
        ]
    )
    assert (
        evaluate(spark, "STRING", expected, clock.parse_local_datetime("value"))
        == expected
    )


def test_pre_epoch_timestamps_are_floored(spark):
    timestamp = at("1969-12-31 23:59:59.999999")
    floored = make_dataframe(spark, "time TIMESTAMP", [(timestamp,)]).select(
        clock.floor_time("time", clock.HOUR),
        clock.utc_date("time"),
        F.concat_ws("/", *hour_partition_values("time").values()),
    )
    assert collect_rows(floored) == [
        (at("1969-12-31 23:00"), timestamp.date(), "1969/12/31/23")
    ]


def test_utc_conversion_handles_dst_transitions(spark):
    expected = [
        (at("2024-01-01 13:15"), at("2024-01-01 00:15"), "normal"),
        (at("2024-04-07 01:59"), at("2024-04-06 12:59"), "normal"),
        (at("2024-04-07 02:00"), at("2024-04-06 13:00"), "repeated"),
        (at("2024-04-07 03:00"), at("2024-04-06 15:00"), "normal"),
        (at("2024-09-29 02:30"), at("2024-09-28 14:30"), "skipped"),
        (at("2024-09-29 03:00"), at("2024-09-28 14:00"), "normal"),
        (at("1990-03-18 02:30"), at("1990-03-17 13:30"), "repeated"),
        (at("2100-04-04 02:30"), at("2100-04-03 13:30"), "repeated"),
    ]
    assert (
        collect_rows(
            with_observed_utc(
                make_dataframe(
                    spark, "observed_at TIMESTAMP", [row[:1] for row in expected]
                )
            )
        )
        == expected
    )


def test_partition_values_must_form_a_valid_zero_padded_hour(spark):
    expected = {
        "2024/01/01/00": at("2024-01-01"),
        "2030/12/31/23": at("2030-12-31 23:00"),
    }
    expected |= dict.fromkeys(
        [
            "2023/12/31/23",
            "2031/01/01/00",
            "2025/1/01/00",
            "2025/04/31/00",
            "2025/04/01/24",
        ]
    )
    hour_sql = partition_hour_sql(
        *(f"split(value, '/')[{level}]" for level in range(4))
    )
    assert evaluate(spark, "STRING", expected, F.expr(hour_sql)) == expected


def test_alert_thresholds_are_exclusive(spark):
    expected = [
        (1.9, 80.0, "freezing", "error", False),
        (2.0, 80.1, "cold", "warning", True),
        (8.0, None, "comfortable", "success", None),
        (25.0, math.inf, "comfortable", "success", None),
        (30.0, 0.0, "warm", "warning", False),
        (30.1, 0.0, "heat_stress", "error", False),
        (math.inf, 90.0, None, None, True),
    ]
    readings = make_dataframe(
        spark,
        "temperature_c DOUBLE, humidity_pct DOUBLE",
        [row[:2] for row in expected],
    )
    assert collect_rows(with_alerts(readings)) == expected


@pytest.mark.parametrize(
    ("measure", "style"), [("temperature_c", "{:.1f}°C"), ("humidity_pct", "{:.0f}%")]
)
def test_labels_match_python_float_formatting(spark, measure, style):
    rng = Random(1)
    values = [
        20.25,
        70.5,
        0.5,
        0.05,
        -0.04,
        1e-300,
        1e15 + 0.5,
        *(rng.randint(1, 40_000) / 20 for _ in range(500)),
    ]
    values += [
        2.0**53 - 1,
        2.0**53,
        2.0**55 - 4,
        2.0**60,
        -1e23,
        1.7976931348623157e308,
    ]
    expected = {value: style.format(value) for value in values} | {
        None: None,
        math.inf: None,
    }
    assert evaluate(spark, "DOUBLE", expected, label("value", measure)) == expected
