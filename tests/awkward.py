"""Small input tables full of edge cases: ties, boundary values, DST transitions and malformed messages.

All names and values, including the corrupted ones, are synthetic.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from roostcast.schemas import AGGREGATE_TOPIC, MEASURES, RAW_TOPIC, SERVICE_FIELDS
from tests.tables import (
    ABSENT,
    at,
    to_epoch_millis,
    drop_absent_fields,
    make_reading,
    to_json,
    make_window_update,
)

CITIES = [
    "Ōrere",
    "ōrere",
    "Ōrere ",
    "O\u0304rere",
    'Hen\'s "Run", East/2',
    "",
    "unknown",
    "🐔" * 50,
]
TOO_LONG_CITY = "x" * 51
TEMPERATURES = [-3.0, 1.9, 2.0, 7.9, 8.0, 12.25, 25.0, 25.1, 30.0, 30.1, 36.5]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -300.0, -0.04, 0.0, 100.5]
EDGE_CASE_NUMBERS = [
    None,
    ABSENT,
    "12.5",
    "-3",
    "n/a",
    "",
    " 1",
    "1d",
    "NaN",
    True,
    [1],
    {"value": 1},
    1e3,
]
EDGE_CASE_TIMES = [
    None,
    ABSENT,
    7,
    "",
    "2025-02-30T10:00",
    "2025-04-06T24:00",
    "2025-04-06 02:30",
    "2025-04-06T02:30Z",
]
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    '"ping"',
    "[{}]",
    '{"city": "cut',
    "{}{}",
    "{} x",
    "{'city': 1}",
]
UNREADABLE_PAYLOADS = [None, *map(str.encode, NON_OBJECT_PAYLOADS), b'{"unit":"\xb0"}']
MINUTE = timedelta(minutes=1)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "stations": _make_stations(),
        "api_responses": _make_responses(rng),
        "topic_messages": _make_messages(rng),
        "lake_lines": _make_lake_lines(rng),
        "stored_readings": _make_stored_readings(rng),
        "stored_aggregates": _make_stored_aggregates(rng),
        "egg_counts": _make_egg_counts(rng),
    }


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_city(rng: Random) -> str:
    return _maybe_edge_case(rng, CITIES[0], CITIES, 0.7)


def _make_stations() -> list[dict]:
    coords = [
        (-40.0, 179.95),
        (-40.0, -179.95),
        (-40.0, 179.95),
        (-40.1, 180.0),
        (-40.2, -179.9),
        (-40.4, -179.9),
    ]
    stations = [
        *zip(CITIES, coords, strict=False),
        (CITIES[-1], (90.0, 0.0)),
        (TOO_LONG_CITY, (0.0, 0.0)),
    ]
    return [{"city": city, "lat": lat, "lon": lon} for city, (lat, lon) in stations]


def _make_responses(rng: Random) -> list[dict]:
    rows = []
    for poll_id in range(-5, 120):
        city = _maybe_edge_case(rng, _random_city(rng), [TOO_LONG_CITY])
        for attempt in rng.sample(range(6), rng.randint(1, 4)):
            current = {
                name: _maybe_edge_case(rng, rng.choice(TEMPERATURES), EDGE_CASE_NUMBERS)
                for name in SERVICE_FIELDS.values()
            }
            current["time"] = _maybe_edge_case(rng, "2025-04-07T15:00", EDGE_CASE_TIMES)
            current = _maybe_edge_case(
                rng,
                drop_absent_fields(current),
                [None, ABSENT, [drop_absent_fields(current)], "soon"],
            )
            body = _maybe_edge_case(
                rng,
                to_json({"latitude": 1, "current": current}),
                UNREADABLE_PAYLOADS[:-1],
            )
            row = {
                "poll_id": poll_id * 10**15,
                "attempt": attempt,
                "city": city,
                "requested_at": at("2025-04-07 03:50")
                + poll_id * MINUTE
                + timedelta(seconds=25 * attempt),
                "http_status": _maybe_edge_case(
                    rng, 200, [None, 304, 399, 400, 499, 500, 501, 502, 503, 504], 0.5
                ),
                "elapsed_ms": (
                    _maybe_edge_case(rng, rng.randint(0, 5000), [None, -1])
                    if poll_id > 10
                    else None
                ),
                "response_body": None if body is None else body.decode(),
            }
            rows += [row] * _maybe_edge_case(rng, 1, [2, 3])
    return rows


def _make_reading_payload(rng: Random, city: str, observed_at: datetime) -> bytes:
    fields = make_reading(
        city=_maybe_edge_case(rng, city, [None, ABSENT, 12, TOO_LONG_CITY, CITIES[1]]),
        temperature_c=rng.choice(TEMPERATURES),
        humidity_pct=rng.choice([55, 80, 80.1]),
        observed_at=_maybe_edge_case(
            rng,
            observed_at.isoformat("T", rng.choice(["minutes", "seconds"])),
            EDGE_CASE_TIMES,
        ),
        housing=_maybe_edge_case(rng, ABSENT, [{"city": "Inner", "temperature_c": 99}]),
        CITY=_maybe_edge_case(rng, ABSENT, ["Loud"]),
    )
    fields |= {
        name: _maybe_edge_case(rng, fields[name], EDGE_CASE_NUMBERS, 0.06)
        for name in MEASURES
    }
    return to_json(
        fields, indent=_maybe_edge_case(rng, None, [2]), ensure_ascii=rng.random() < 0.5
    )


def _make_update_payload(rng: Random, window_start: datetime) -> bytes:
    fields = make_window_update(
        window_start,
        AVG_TEMPERATURE=rng.choice(TEMPERATURES[:3]),
        READING_COUNT=rng.randint(1, 3),
    )
    for name, value in list(fields.items()):
        edge_cases = [
            None,
            ABSENT,
            str(value),
            float(value),
            value + 0.5,
            -1,
            2**63 - 1 if "WINDOW" in name else "n/a",
        ]
        fields[name] = _maybe_edge_case(rng, value, edge_cases)
        fields[name.lower()] = _maybe_edge_case(
            rng, ABSENT, [value], 0.7 if fields[name] in (ABSENT, None) else 0.1
        )
    return to_json(fields)


def _random_window_start(rng: Random) -> datetime:
    return (
        rng.choice([at("2025-04-04 11:50"), at("2025-04-05 12:00")])
        + rng.randint(0, 4) * 5 * MINUTE
    )


def _make_messages(rng: Random) -> list[dict]:
    rows, stream_time = [], at("2025-04-05 12:00")
    for i in range(900):
        city = _random_city(rng)
        topic = rng.choice([RAW_TOPIC, RAW_TOPIC, AGGREGATE_TOPIC])
        if topic == RAW_TOPIC:
            stream_time += (
                rng.choice([0, 0, 0.5, 1, 5] if i < 40 else [0, 0, 0.5, 1, 5, 30])
                * MINUTE
            )
            record_ts = (
                stream_time
                - _maybe_edge_case(rng, 0, [1e-3, 5, 60, 1440, 1445, 1500]) * MINUTE
            )
            key = city.encode()
            value = _make_reading_payload(
                rng,
                city,
                record_ts.replace(minute=0, second=0, microsecond=0) + 750 * MINUTE,
            )
        else:
            record_ts = _random_window_start(rng)
            key = city.encode() + to_epoch_millis(record_ts).to_bytes(8)
            value = _make_update_payload(rng, record_ts)
        rows.append(
            {
                "topic": _maybe_edge_case(rng, topic, ["Weather-Raw"], 0.02),
                # Offsets repeat across partitions, and a city's messages span multiple partitions.
                "partition_no": i % 3,
                "msg_offset": 5 * 10**9 + i // 3 * 20_000,
                "msg_key": _maybe_edge_case(
                    rng,
                    key,
                    [None, bytes(8), b"\xff" * 12, TOO_LONG_CITY.encode() + bytes(8)],
                ),
                "msg_value": _maybe_edge_case(
                    rng, value, [*UNREADABLE_PAYLOADS, b"{}"]
                ),
                "record_ts": record_ts,
            }
        )
    return rows


def _make_lake_lines(rng: Random) -> list[dict]:
    hourly_paths = [
        "2025/03/31/20",
        "2025/03/31/21",
        "2025/03/31/23",
        "2025/04/01/00",
        "2025/04/01/03",
        "2025/04/01/04",
    ]
    edge_case_paths = [
        "1970/01/01/00",
        "2031/01/01/00",
        "2025/4/01/02",
        "2025/02/30/01",
        "2025/03/31/24",
    ]
    edge_case_paths += ["2025/04/01/ 1", "2025/04//00"]
    rows = []
    for _ in range(300):
        topic = rng.choice([RAW_TOPIC, AGGREGATE_TOPIC])
        if topic == RAW_TOPIC:
            payload = _make_reading_payload(
                rng,
                _random_city(rng),
                at("2025-04-01 00:00") + rng.randint(0, 8) * 15 * MINUTE,
            )
        else:
            payload = _make_update_payload(rng, _random_window_start(rng))
        partition_values = _maybe_edge_case(
            rng, rng.choice(hourly_paths), edge_case_paths
        ).split("/")
        row = {
            "file_name": f"part-{rng.randint(0, 3)}.json",
            "topic": _maybe_edge_case(rng, topic, ["other"], 0.02),
            **dict(
                zip(
                    ("dir_year", "dir_month", "dir_day", "dir_hour"),
                    partition_values,
                    strict=True,
                )
            ),
            "json_text": _maybe_edge_case(
                rng, payload, [*UNREADABLE_PAYLOADS[1:-1], b"{}"]
            ).decode(),
        }
        rows += [row] * _maybe_edge_case(rng, 1, [2])
    return rows


def _make_stored_readings(rng: Random) -> list[dict]:
    rows = []
    for city in CITIES:
        # The three time ranges cross midnight, the DST overlap and the DST gap in the stations' time zone.
        for timestamp, count in (
            (at("2025-03-31 18:00"), 110),
            (at("2025-04-06 01:00"), 12),
            (at("2024-09-29 01:30"), 6),
        ):
            values = {}
            for _ in range(count):
                if not values or rng.random() < (0.1 if city in CITIES[:2] else 0.9):
                    typical_values = [70.5, 80.0, 80.1]
                    values = {
                        name: _maybe_edge_case(
                            rng, rng.choice(typical_values), EDGE_CASE_DOUBLES
                        )
                        for name in MEASURES
                    }
                    values["temperature_c"] = _maybe_edge_case(
                        rng, rng.choice(TEMPERATURES), EDGE_CASE_DOUBLES
                    )
                timestamp += (
                    _maybe_edge_case(rng, 15, [0, 0, 0, 30, 45, 120, 135], 0.3) * MINUTE
                )
                timestamp += _maybe_edge_case(rng, 0, [1440, 3000], 0.01) * MINUTE
                observed_at = (
                    timestamp + _maybe_edge_case(rng, 0, [0.5, 7], 0.05) * MINUTE
                )
                ingested_at = _maybe_edge_case(
                    rng,
                    timestamp,
                    [None, at("2025-04-02 00:00"), at("2025-04-09 00:00")],
                )
                rows.append(
                    {
                        "city": city,
                        "observed_at": observed_at,
                        "ingested_at": ingested_at,
                        **values,
                    }
                )
    rng.shuffle(rows)
    return [{"id": i * 10_001 - 50_000, **row} for i, row in enumerate(rows)]


def _make_stored_aggregates(rng: Random) -> list[dict]:
    rows = []
    for i in range(250):
        unaligned_starts = [
            at("1969-12-31 23:59:59.9995"),
            at("2025-04-05 12:00:00.0004"),
        ]
        window_start = _maybe_edge_case(
            rng, _random_window_start(rng), unaligned_starts
        )
        rows.append(
            {
                "id": i * 10_001 - 50_000,
                "city": _random_city(rng),
                "window_start": window_start,
                "window_end": window_start + _maybe_edge_case(rng, 5, [0, 6]) * MINUTE,
                "avg_temperature": _maybe_edge_case(
                    rng, rng.choice(TEMPERATURES[:3]), [*EDGE_CASE_DOUBLES, 20.25]
                ),
                "avg_humidity": _maybe_edge_case(rng, 70.0, EDGE_CASE_DOUBLES),
                "avg_wind_speed": _maybe_edge_case(rng, 12.5, EDGE_CASE_DOUBLES),
                "reading_count": _maybe_edge_case(
                    rng, rng.randint(1, 2), [None, 0, -1, 3], 0.2
                ),
            }
        )
    return rows


def _make_egg_counts(rng: Random) -> list[dict]:
    rows = []
    for entry_id in range(300):
        row = {
            "entry_id": entry_id,
            "hen_id": rng.randint(0, 25),
            "city": _maybe_edge_case(rng, _random_city(rng), [None, "Nowhere"]),
            "lay_date": date(2025, 3, 31) + timedelta(days=rng.randint(0, 7)),
            "eggs": _maybe_edge_case(rng, rng.randint(0, 1), [None, -1, 11]),
        }
        rows += [row] * _maybe_edge_case(rng, 1, [2])
    return rows
