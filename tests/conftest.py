import os

import pytest

from spinlog.model import ISRC_LOOKUP, TABLES
from spinlog.session import CHECKPOINT_SETTING, build_session
from spinlog.sources.database import Database, connect, create_scratch_database
from spinlog.sources.store import TableStore
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # This time zone has a DST gap within the feed's date range. Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the test data directories, keyed by dataset name."""
    sample_data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{sample_data_dir}/sf0.001",
        "medium": f"{sample_data_dir}/sf0.01",
        "large": f"{sample_data_dir}/sf0.1",
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=["jdbc", "parquet"])
def database(request, spark, tmp_path) -> Database:
    if request.param == "jdbc":
        return create_scratch_database(spark, [*TABLES, ISRC_LOOKUP])
    return connect(spark, f"parquet:{tmp_path}/lake")


@pytest.fixture
def cluster_like(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, so small data is planned like large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
