import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from lendlake.operators import hot_keys
from lendlake.session import build_session
from tests.messy_library import generate_messy_library
from tests.small_library import TABLES
from tests.support import write_tables

# Every example runs Spark jobs, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # These three settings reduce overhead for the thousands of tiny stages the tests run.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def cluster(spark):
    """Yield a session that simulates cluster-scale plans on tiny tables, in a non-UTC time zone.

    Auto broadcast joins and partition coalescing are off, and hot key detection samples every row.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hot_keys, "SAMPLE_FRACTION", 1.0)
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the sample dataset with 60,000 loans."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def small_dir(tmp_path_factory):
    """Return a factory that writes the small library, with any table overrides, to a new folder."""
    return lambda **overrides: write_tables(
        tmp_path_factory.mktemp("small"), TABLES | overrides
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture(params=["store apart", "store in the data folder"])
def store_for(request, out_dir):
    """Return a function mapping a data folder to its store path, parametrized over both layouts."""
    return lambda data_dir: out_dir if request.param == "store apart" else data_dir


@pytest.fixture(params=["sample", "messy", "empty"])
def any_dir(request, tmp_path) -> str:
    """Return the sample, messy or empty data folder, to test invariants that must hold on each."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(
        tmp_path / "data", generate_messy_library(2) if request.param == "messy" else {}
    )
