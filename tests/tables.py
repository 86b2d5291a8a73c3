"""Helpers for building small input tables and messages in tests."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roostcast.functions.clock import to_micros
from roostcast.schemas import AGGREGATE_TOPIC, MESSAGE_SCHEMA, RAW_TOPIC, TABLE_SCHEMAS
from roostcast.sources.folders import Folder
from roostcast.sources.topics import ArchivedLog

ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
ABSENT = object()


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime, matching the output of ``compare.collect_rows``."""
    return datetime.fromisoformat(text)


def to_epoch_millis(time: datetime) -> int:
    return to_micros(time.replace(tzinfo=UTC)) // 1000


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    columns = {
        name: ARROW_TYPES[data_type]
        for name, data_type in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_to_log(folder: Folder, messages: list[dict]) -> ArchivedLog:
    """Append messages to the folder's log as a new Parquet file."""
    log_dir = Path((folder / "log").create().path)
    pq.write_table(
        make_arrow_table(MESSAGE_SCHEMA, messages),
        log_dir / f"part-{len(list(log_dir.iterdir()))}.parquet",
    )
    return ArchivedLog(folder / "log")


def drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def to_json(fields: dict, **json_options) -> bytes:
    return json.dumps(drop_absent_fields(fields), **json_options).encode()


def make_reading(**overrides) -> dict:
    return {
        "city": "Ōrere",
        "latitude": -40.5,
        "longitude": 175.25,
        "temperature_c": 10.0,
        "humidity_pct": 70,
        "wind_speed_kmh": 12.5,
        "precipitation_mm": 0.0,
        "pressure_hpa": 1013.2,
        "cloud_cover_pct": 40,
        "observed_at": "2025-04-05T13:00",
        **overrides,
    }


def make_window_update(start: datetime = at("2025-04-05 00:00"), **overrides) -> dict:
    return {
        "WINDOW_START": to_epoch_millis(start),
        "WINDOW_END": to_epoch_millis(start) + 300_000,
        "AVG_TEMPERATURE": 10.5,
        "AVG_HUMIDITY": 70.0,
        "AVG_WIND_SPEED": 12.5,
        "READING_COUNT": 1,
        **overrides,
    }


def make_raw_message(
    offset: int, value: dict | bytes | None, time: str = "2025-04-05 00:00", **overrides
) -> dict:
    return {
        "topic": RAW_TOPIC,
        "partition_no": 0,
        "msg_offset": offset,
        "msg_key": "Ōrere".encode(),
        "msg_value": to_json(value) if isinstance(value, dict) else value,
        "record_ts": at(time),
        **overrides,
    }


def make_update_message(offset: int, value: dict | bytes | None, **overrides) -> dict:
    return make_raw_message(
        offset,
        value,
        **{
            "topic": AGGREGATE_TOPIC,
            "msg_key": "Ōrere".encode() + bytes(8),
            **overrides,
        },
    )
