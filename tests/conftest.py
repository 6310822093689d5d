from __future__ import annotations

import os
from pathlib import Path

import pytest

from quotemart.session import build_session
from quotemart.sources.landing import LandingFolder
from quotemart.sources.warehouse import Warehouse
from tests.support.awkward import make_edge_case_tables
from tests.support.build import write_dataset
from tests.support.compare import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the optimizing JIT compiler (C2).
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, datasets) -> str:
    """Return each dataset's path in turn. The edge-case dataset runs with settings that simulate large data."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return datasets[request.param]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    (tmp_path / "landing").mkdir()
    return LandingFolder(spark, str(tmp_path / "landing"))
