"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import variants
from tiercast.runtime.session import build_session

pytest.register_assert_rewrite("tests.support.compare", "tests.support.optimality")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return directories by name for the source datasets and variants of the smallest one."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    smallest_dir = data_root / "sf0.001"
    dataset_dirs = {"plain": str(data_root / "sf0.01"), "small": str(smallest_dir)}
    for name, transform in variants.VARIANT_TRANSFORMS.items():
        dataset_dirs[name] = variants.write_dataset_variant(
            smallest_dir, tmp_path_factory.mktemp(name), transform
        )
    return dataset_dirs


@pytest.fixture
def path(tmp_path: Path) -> str:
    """Return a temporary output path that doesn't exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a per-test Spark config setter. Teardown unsets keys without restoring prior values."""
    configured_keys = set()

    def set_conf(key: str, value: str) -> None:
        configured_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in configured_keys:
        spark.conf.unset(key)
