import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.catalog import Query
from skyledger.session import session_builder
from skyledger.storage import CHECKPOINT_DIR
from tests.archives import edge_case_tables, with_obs_ids, to_table, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(CHECKPOINT_DIR, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def sample_archive(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the archive {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_archive() -> str:
    return sample_archive("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return sample_archive("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_on(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Run a query on an archive built from the given readings. Other tables take rows as tuples."""

    def run_query(
        query: Query, *readings: dict, **tables: Iterable[tuple]
    ) -> DataFrame:
        records = {
            name: [dict(zip(to_table(name, []).column_names, row)) for row in rows]
            for name, rows in tables.items()
        }
        return query(
            spark,
            write_archive(tmp_path, observations=with_obs_ids(readings), **records),
        )

    return run_query
