from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from cellwatch.queries.common import Dataset
from cellwatch.runtime import CHECKPOINT_DIR_SETTING, build_session
from tests import made_up
from tests.support import SqlResultCache


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            # The test tables are tiny, so favor fast JIT compilation over optimized code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "4",
            # Far from UTC, so that any accidental time zone conversion changes the date.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    if session.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table except ``model_weights`` is empty."""
    tables = made_up.make_edge_case_tables()
    empty_tables = {
        name: table.slice(0, 0)
        for name, table in tables.items()
        if name != "model_weights"
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables | empty_tables)


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_dir: str) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_sql(odd_dir: str) -> SqlResultCache:
    return SqlResultCache(odd_dir)


@pytest.fixture(scope="session")
def medium_sql(medium_dir: str) -> SqlResultCache:
    return SqlResultCache(medium_dir)
