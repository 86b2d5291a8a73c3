"""Test deduplication of readings into observations, where most are unique but a stuck feed creates a hot key."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roostcast.operators.observations import deduplicate_readings
from roostcast.plans.quality import DEDUP_OBSERVATIONS_SQL, dedup_observations
from roostcast.sources.inputs import read_table
from tests.compare import assert_matches_sql
from tests.tables import at, write_tables
from tests.traffic import count_shuffled_rows

SHARD_SIZE = 200


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr("roostcast.sources.shards.ROWS_PER_SHARD", SHARD_SIZE)


def make_unique_readings() -> list[dict]:
    times = [at("2025-04-01") + timedelta(hours=hour) for hour in range(30)]
    return [
        {
            "id": n,
            "city": f"S{n // 30}",
            "observed_at": times[n % 30],
            "temperature_c": n / 8,
        }
        for n in range(3000)
    ]


def test_readings_are_shuffled_once_into_balanced_partitions(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, stored_readings=make_unique_readings())
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    assert (
        assert_matches_sql(
            dedup_observations(spark, data_dir), DEDUP_OBSERVATIONS_SQL, data_dir
        )
        == 3000
    )
    (written_df,) = written_dfs
    assert count_shuffled_rows(written_df) == 3000
    file_row_counts = (
        written_df.groupBy(F.spark_partition_id(), "day").count().collect()
    )
    assert (
        len(file_row_counts) <= 3000 / SHARD_SIZE + 1
        and max(row["count"] for row in file_row_counts) < 2 * SHARD_SIZE
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    duplicate_readings = [
        {
            "id": -n,
            "city": "Stuck",
            "observed_at": at("2025-04-01"),
            "temperature_c": float(n % 3),
        }
        for n in range(1, 5000)
    ]
    data_dir = write_tables(
        tmp_path, stored_readings=make_unique_readings() + duplicate_readings
    )
    observations_df = deduplicate_readings(
        read_table(spark, data_dir, "stored_readings")
    )
    assert count_shuffled_rows(observations_df) < 3000 + 3 * SHARD_SIZE
    assert assert_matches_sql(observations_df, DEDUP_OBSERVATIONS_SQL, data_dir) == 3001
