"""Decode the raw topic into a typed table."""

from pyspark.sql import DataFrame

from roostcast.operators.messages import typed_readings
from roostcast.schemas import POSITION_DDL, READING_SCHEMA
from roostcast.sources.folders import Folder
from roostcast.sources.tables import AppendTable
from roostcast.streaming.job import StreamJob


class TypedReadings(StreamJob):
    """Appends every parseable raw message using the declared schema, taking the city from the message key."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = f"{POSITION_DDL}, record_ts TIMESTAMP, {READING_SCHEMA}, key_matches BOOLEAN"
        self.table = AppendTable(folder / "readings", schema)

    def transform(self, messages: DataFrame) -> DataFrame:
        return typed_readings(messages)

    def write(self, batch: DataFrame, label: str) -> None:
        self.table.append(batch, label)

    def result(self) -> DataFrame:
        return self.table.read()
