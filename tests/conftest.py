import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_inputs import generate_edge_case_tables
from tests.support import Sql, write_input
from tillhouse.session import build_session
from tillhouse.sources.files import Folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    for schema, rows in generate_edge_case_tables(seed=1).items():
        write_input(folder, schema, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for schema in generate_edge_case_tables(seed=1):
        write_input(folder, schema, [])
    return str(folder)


@pytest.fixture
def sql(data_dir) -> Sql:
    return Sql(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so small shuffles run as multiple tasks, as they would on a large table."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Return a context manager in which tables whose path contains a given substring write files but fail to commit."""
    original_create_json = Folder.create_json

    @contextmanager
    def inject_commit_failure(path: str) -> Iterator[None]:
        def create_or_fail(folder: Folder, name: str, content: dict) -> None:
            if path in folder.path:
                raise OSError("power cut")
            original_create_json(folder, name, content)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_json", create_or_fail)
            yield

    return inject_commit_failure
