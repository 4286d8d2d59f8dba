"""Shared pytest fixtures for the Spark session and source datasets."""

from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tests import awkward, small_shop
from tests.support import get_sample_folder, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session whose time zone observes daylight saving and differs from the JVM's, to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -Duser.timezone=Asia/Kolkata",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shop(tmp_path_factory) -> str:
    """A small order dataset whose expected results can be calculated by hand."""
    return write_sources(tmp_path_factory.mktemp("shop"), **small_shop.TABLES)


@pytest.fixture(scope="session")
def awkward_sources(tmp_path_factory) -> str:
    """Randomly generated source tables with nulls, ties, duplicates, orphaned foreign keys and extreme values."""
    return write_sources(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    """A complete set of empty source tables."""
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_sources() -> str:
    """Realistic sample tables at the smallest scale factor."""
    return get_sample_folder("sf0.001")


@pytest.fixture(
    scope="module", params=["sample_sources", "awkward_sources", "empty_sources"]
)
def any_sources(request) -> str:
    """Source tables parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
