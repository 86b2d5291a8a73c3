import os
from pathlib import Path

import pytest

from roostcast.session import build_session
from roostcast.sources.folders import Folder
from tests.awkward import make_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with a large, fractional UTC offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Tests run many tiny jobs, where the optimising JIT compiler and checksums only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.driver.memory": "3g",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session("roostcast-tests", "local[4, 2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
