"""Deployment settings for the topics, store and lake, read from environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

from roostcast.sources.database import JdbcStore
from roostcast.sources.folders import Folder
from roostcast.sources.lake import Lake
from roostcast.sources.service import SERVICE_URL
from roostcast.sources.store import ParquetStore, Store
from roostcast.sources.topics import FolderLog, KafkaLog, MessageLog

ENV_VARS = {
    "home": "ROOSTCAST_HOME",
    "lake_root": "ROOSTCAST_LAKE",
    "state_store": "ROOSTCAST_STATE_STORE",
    "service_url": "ROOSTCAST_SERVICE_URL",
    "jdbc_url": "ROOSTCAST_JDBC_URL",
    "jdbc_user": "ROOSTCAST_JDBC_USER",
    "jdbc_password": "ROOSTCAST_JDBC_PASSWORD",
    "kafka_servers": "KAFKA_BOOTSTRAP_SERVERS",
    "kafka_api_key": "KAFKA_API_KEY",
    "kafka_api_secret": "KAFKA_API_SECRET",
}
# Session options for each streaming state store: off-heap (RocksDB) or on-heap.
STATE_STORES = {
    "rocksdb": {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    },
    "heap": {},
}


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Only ``home`` is required; the topics, store and lake default to folders under it."""

    home: str
    lake_root: str | None = None
    state_store: str = "rocksdb"
    service_url: str = SERVICE_URL
    jdbc_url: str | None = None
    jdbc_user: str | None = None
    jdbc_password: str | None = field(default=None, repr=False)
    kafka_servers: str | None = None
    kafka_api_key: str | None = None
    kafka_api_secret: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        config = {
            name: environment[env_var]
            for name, env_var in ENV_VARS.items()
            if environment.get(env_var)
        }
        if "home" not in config:
            raise ValueError(
                f"Set {ENV_VARS['home']} to the folder for checkpoints and outputs"
            )
        if config.get("state_store", cls.state_store) not in STATE_STORES:
            raise ValueError(
                f"Set {ENV_VARS['state_store']} to one of {', '.join(STATE_STORES)}"
            )
        return cls(**config)

    def session_options(self) -> dict[str, str]:
        return STATE_STORES[self.state_store]

    def jobs(self, spark: SparkSession) -> Folder:
        return Folder(spark, self.home) / "jobs"

    def log(
        self, spark: SparkSession, start: str | datetime = "earliest"
    ) -> MessageLog:
        """Return the message log. New Kafka consumers begin at ``start``; for folders, see ``StartingOffsetsJob``."""
        if self.kafka_servers:
            return KafkaLog(
                spark,
                self.kafka_servers,
                self.kafka_api_key,
                self.kafka_api_secret,
                start,
            )
        return FolderLog(Folder(spark, self.home) / "log")

    def store(self, spark: SparkSession) -> Store:
        if self.jdbc_url:
            credentials = {"user": self.jdbc_user, "password": self.jdbc_password}
            return JdbcStore(
                spark,
                self.jdbc_url,
                {name: value for name, value in credentials.items() if value},
            )
        return ParquetStore(Folder(spark, self.home) / "store")

    def lake(self, spark: SparkSession) -> Lake:
        return Lake(
            Folder(spark, self.lake_root)
            if self.lake_root
            else Folder(spark, self.home) / "lake"
        )
