import os
import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adledger.session import session_builder
from adledger.sources.archive import RawArchive
from adledger.sources.tables import Table
from adledger.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with a large UTC offset and DST to expose session time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def archive(spark, tmp_path) -> RawArchive:
    return RawArchive(spark, str(tmp_path / "archive"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffled(spark):
    """Return a helper that runs a callable and reports its shuffle write ``rows`` and ``bytes``."""
    sc = spark.sparkContext._jsc.sc()

    def measure_shuffle_writes(action: Callable[[], object]) -> Counter:
        tag, metrics = uuid.uuid4().hex, Counter()
        sc.addJobTag(tag)
        try:
            action()
        finally:
            sc.removeJobTag(tag)
        sc.listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = [
            tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)
        ]
        assert jobs
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
            # In a long-running session, skipped stages are quickly evicted from the status store.
            if tracker.getStageInfo(stage_id).isDefined():
                stage = sc.statusStore().lastStageAttempt(stage_id)
                metrics.update(
                    rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
                )
        return metrics

    return measure_shuffle_writes


@pytest.fixture
def rows_written(monkeypatch) -> Counter:
    """Count the rows Spark writes for each table, regardless of the output path."""
    counts, original_write = Counter(), Table._write

    def write_and_count(table, df, path, mode):
        existing_files = set(Path(path).rglob("*.parquet"))
        original_write(table, df, path, mode)
        for file in set(Path(path).rglob("*.parquet")) - existing_files:
            counts[Path(table.path).name] += pq.read_metadata(file).num_rows

    monkeypatch.setattr(Table, "_write", write_and_count)
    return counts
