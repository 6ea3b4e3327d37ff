import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from itinera.session import build_session
from itinera.sources.warehouse import Warehouse
from tests.odd_tables import write_odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir} -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_odd_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def small_tiles(monkeypatch) -> None:
    """Reduce cell and tile sizes so that a few hundred points are partitioned as billions would be."""
    for name, value in {
        "tiles.MIN_SIDE": 40,
        "tiles.MAX_SIDE": 40,
        "cells.WIDE_CELL_SIZE": 12,
        "neighbours.APPROXIMATE_CELL_SIZE": 12,
        "cells.GROUP_SIZE": 30,
        "dbscan.CELL_SIZE": 12,
    }.items():
        monkeypatch.setattr(f"itinera.operators.vectors.{name}", value)
