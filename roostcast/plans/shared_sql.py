"""Shared SQL fragments for the DuckDB reference queries used to test the plans. Timestamps are naive UTC."""

from roostcast.schemas import (
    AVERAGES,
    MEASURES,
    NUMERIC_FIELDS,
    READING_FIELDS,
    SERVICE_FIELDS,
    WINDOW_VALUES,
)

MEASURE_LIST = ", ".join(MEASURES)
AVERAGE_LIST = ", ".join(AVERAGES)
READING_LIST = ", ".join(READING_FIELDS)


def json_object(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text}::JSON END"


def json_field(name: str) -> str:
    return f"json_extract(body, '$.{name}')"


def upper_or_lower_field(name: str) -> str:
    return f"coalesce({json_field(name.upper())}, {json_field(name)})"


def string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value} ->> '$') END"


def integer(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast(({value} ->> '$') AS BIGINT) END"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(value: str) -> str:
    numeric_text = (
        rf"regexp_extract(({value} ->> '$'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return finite_or_null(f"try_cast({numeric_text} AS DOUBLE)")


def millis_to_timestamp(millis: str) -> str:
    return (
        f"CASE WHEN {millis} BETWEEN 0 AND 253402300799999 THEN epoch_ms({millis}) END"
    )


def parse_local_time(text: str) -> str:
    matches_format = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d(:\d\d)?') AND {text} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_strptime({text}, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) END"


def utc_to_local(utc_ts: str) -> str:
    return f"timezone('Pacific/Auckland', timezone('UTC', {utc_ts}))"


def to_utc_with_nearby_offset(local_ts: str, days: int) -> str:
    """Build SQL that converts a local timestamp to UTC using the offset in effect `days` days from it."""
    reference_ts = f"({local_ts} + INTERVAL ({days}) DAY)"
    return f"({local_ts} - ({utc_to_local(reference_ts)} - {reference_ts}))"


def local_to_utc(local_ts: str) -> str:
    before = to_utc_with_nearby_offset(local_ts, -2)
    after = to_utc_with_nearby_offset(local_ts, 2)
    return f"CASE WHEN {utc_to_local(before)} != {local_ts} AND {utc_to_local(after)} = {local_ts} THEN {after} ELSE {before} END"


def status(min_temp: str = "temperature_c", max_temp: str = "temperature_c") -> str:
    return f"""CASE WHEN {max_temp} > 30 THEN 'heat_stress' WHEN {max_temp} > 25 THEN 'warm'
                    WHEN {min_temp} < 2 THEN 'freezing' WHEN {min_temp} < 8 THEN 'cold'
                    WHEN {min_temp} IS NOT NULL THEN 'comfortable' END"""


def any_invalid_number(values: list[str]) -> str:
    return " OR ".join(
        f"json_type({value}) != 'NULL' AND {number(value)} IS NULL" for value in values
    )


READING_REJECTION_CASES = f"""
    WHEN NOT list_has_all(json_keys(body), {list(READING_FIELDS)}) THEN 'missing_field'
    WHEN city IS NULL OR length(city) > 50 THEN 'bad_city'
    WHEN {any_invalid_number([json_field(name) for name in NUMERIC_FIELDS])} THEN 'bad_number'
    WHEN observed_time IS NULL THEN 'bad_time'"""

ALERTS = f"""
    {status()} AS status,
    CASE WHEN temperature_c > 30 OR temperature_c < 2 THEN 'error'
         WHEN temperature_c > 25 OR temperature_c < 8 THEN 'warning'
         WHEN temperature_c IS NOT NULL THEN 'success' END AS severity,
    humidity_pct > 80 AS humidity_alert"""

WINDOW_AVERAGES = ", ".join(
    f"avg({measure}) AS {average}" for average, measure in AVERAGES.items()
)

_READING_COLUMNS = ", ".join(
    f"{(number if name in NUMERIC_FIELDS else string)(json_field(name))} AS {name}"
    for name in READING_FIELDS
)
_UPDATE_VALUES = ", ".join(
    f"{(number if name in AVERAGES else integer)(upper_or_lower_field(name))} AS {name}"
    for name in WINDOW_VALUES
)

MESSAGES = f"""(
    SELECT * REPLACE (timezone('UTC', record_ts) AS record_ts), try(decode(msg_key)) AS key_city,
           try(decode(msg_value)) AS value_text, {json_object("value_text")} AS body
    FROM topic_messages)"""
RAW_MESSAGES = f"""(
    SELECT *, {_READING_COLUMNS}, {parse_local_time("observed_at")} AS observed_time
    FROM {MESSAGES} WHERE topic = 'weather-raw')"""
KEYED_READINGS = f"""(
    SELECT * REPLACE (key_city AS city), time_bucket(INTERVAL 5 MINUTE, record_ts) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end
    FROM {RAW_MESSAGES} WHERE body IS NOT NULL AND key_city IS NOT NULL)"""
READINGS_WITH_CITY = f"(SELECT * FROM {RAW_MESSAGES} WHERE city IS NOT NULL)"
AGGREGATE_MESSAGES = f"""(
    SELECT *, CASE WHEN octet_length(msg_key) > 8 THEN try(decode(msg_key[:-9])) ELSE 'unknown' END AS city,
           {millis_to_timestamp(integer(json_field("WINDOW_START")))} AS window_start,
           {millis_to_timestamp(integer(json_field("WINDOW_END")))} AS window_end, {_UPDATE_VALUES}
    FROM {MESSAGES} WHERE topic = 'weather-aggregated')"""
UPDATES = (
    f"(SELECT * FROM {AGGREGATE_MESSAGES} WHERE body IS NOT NULL AND city IS NOT NULL)"
)

LAKE_LINES = f"""(
    SELECT *, {json_object("json_text")} AS body,
           dir_year || '-' || dir_month || '-' || dir_day || 'T' || dir_hour || ':00' AS folder,
           {parse_local_time("folder")} AS folder_hour
    FROM lake_lines WHERE year(folder_hour) BETWEEN 2024 AND 2030)"""
RAW_LINES = (
    f"(SELECT *, {_READING_COLUMNS} FROM {LAKE_LINES} WHERE topic = 'weather-raw')"
)
LAKE_UPDATES = f"""(
    SELECT {integer(upper_or_lower_field("window_start"))} AS window_start,
           {integer(upper_or_lower_field("window_end"))} AS window_end, {_UPDATE_VALUES}
    FROM {LAKE_LINES} WHERE topic = 'weather-aggregated' AND body IS NOT NULL)"""

READINGS = "(SELECT * REPLACE (timezone('UTC', observed_at) AS observed_at) FROM stored_readings)"
FINITE_READINGS = f"""(
    SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in MEASURES)}),
           observed_at::DATE AS local_date
    FROM {READINGS})"""
OBSERVATIONS = f"""(
    SELECT * FROM {FINITE_READINGS} QUALIFY id = max(id) OVER (PARTITION BY city, observed_at))"""
TEMPERATURES = f"(SELECT * FROM {OBSERVATIONS} WHERE temperature_c IS NOT NULL)"
STORED_UPDATES = """(
    SELECT * REPLACE (timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end)
    FROM stored_aggregates)"""

HEN_DAYS = """(
    SELECT hen_id, lay_date, city, eggs
    FROM (FROM egg_counts QUALIFY row_number() OVER (PARTITION BY hen_id, lay_date ORDER BY entry_id DESC) = 1)
    WHERE city IS NOT NULL AND eggs >= 0)"""

_HAS_CURRENT_FIELDS = " AND ".join(
    f"{json_field(f'current.{name}')} IS NOT NULL"
    for name in ("time", *SERVICE_FIELDS.values())
)
RESOLVED_POLLS = f"""(
    SELECT *, {json_object("response_body")} AS body,
           CASE WHEN http_status >= 400 THEN 'http_error' WHEN {_HAS_CURRENT_FIELDS} THEN 'ok'
                ELSE 'bad_payload' END AS outcome
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 4 AND http_status NOT IN (500, 502, 503, 504)
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY attempt) = 1)"""
POLLED_READINGS = f"""(
    SELECT poll_id, city, lat AS latitude, lon AS longitude,
           {", ".join(f"{number(json_field(f'current.{name}'))} AS {measure}" for measure, name in SERVICE_FIELDS.items())},
           {string(json_field("current.time"))} AS observed_at, timezone('UTC', requested_at) AS record_ts
    FROM {RESOLVED_POLLS} JOIN stations USING (city) WHERE outcome = 'ok')"""

STATION_PAIRS = """(
    SELECT a.city, b.city AS neighbour
    FROM stations a JOIN stations b ON a.city != b.city AND 2 * 6371 * asin(sqrt(least(1,
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) <= 25)"""
