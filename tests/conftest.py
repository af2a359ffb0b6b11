from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.hostile_tables import write_adversarial_tables
from wickline.session import SESSION_SETTINGS
from wickline.sources.folders import Folder
from wickline.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # Disable the JVM's optimising JIT compiler, which does not benefit the suite's hundreds of short jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a half-hour UTC offset to expose any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture
def work(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "work"))


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that injects a failure just before a commit and asserts that the job fails.

    It targets the table whose path ends with the given suffix. The first ``after`` writes to that table succeed.
    """
    original_rename = Folder.rename

    @contextmanager
    def inject_commit_failure(path_suffix: str, after: int = 0) -> Iterator[None]:
        write_counter = count()

        def rename_or_fail(folder: Folder, old_name: str, new_name: str) -> None:
            if folder.path.endswith(path_suffix) and next(write_counter) >= after:
                raise OSError("stopped by the test")
            original_rename(folder, old_name, new_name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "rename", rename_or_fail)
            yield

    return inject_commit_failure
