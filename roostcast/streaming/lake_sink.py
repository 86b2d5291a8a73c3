"""Data lake sink that writes one topic's message values as JSON Lines, partitioned by message time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.operators import validation
from roostcast.sources.folders import Folder, cached
from roostcast.sources.lake import Lake
from roostcast.sources.tables import Quarantine
from roostcast.streaming.job import StreamJob


class LakeSink(StreamJob):
    """Writes every message value that is a JSON object, without its key and without validating its fields."""

    def __init__(self, folder: Folder, lake: Lake, topic: str):
        super().__init__(folder)
        self.lake, self.topics = lake, (topic,)
        self.rejects = Quarantine(
            folder / "rejects", validation.REJECTED_MESSAGE_SCHEMA
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return validation.check_readable(messages)

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(batch) as checked:
            lines = validation.filter_accepted(checked).withColumn(
                "json_text", F.col("msg_value").cast("string")
            )
            self.lake.land(self.topics[0], lines, label)
            self.rejects.append(validation.filter_rejected(checked), label)

    def output(self, topic: str) -> DataFrame:
        return self.lake.lines(topic)
