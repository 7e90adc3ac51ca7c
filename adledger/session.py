"""Spark session setup, the shared working directory, and reliable checkpointing."""

import operator
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from queue import Empty, SimpleQueue
from threading import Thread

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job runs more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

OBSERVATION_WAIT_SECONDS = 120


def session_builder(app_name: str = "adledger") -> SparkSession.Builder:
    """Return a builder with the config the jobs are tuned for. Sizing is left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that shares only the catalog with ``spark``, which stays active."""
    isolated_session = spark.newSession()
    # Constructing a SparkSession activates it, so re-wrap the original to reactivate it.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    return isolated_session


def set_default_conf(spark: SparkSession, setting: str, value: str | int) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    Arrow buffers are allocated off-heap and are not released once they have grown.
    """
    set_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 * 1024 * 1024
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="adledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach SQL aggregates as observed metrics, computed during the next action on ``rows``.

    Returns the observed DataFrame and a function that fetches the metrics after the action.
    """
    observation = Observation()
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]

    def get_metrics() -> dict:
        # A busy cluster may drop the metrics event, so time out instead of blocking forever.
        result_queue = SimpleQueue()
        Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
        try:
            return result_queue.get(timeout=OBSERVATION_WAIT_SECONDS)
        except Empty:
            return rows.agg(*columns).first().asDict()

    return rows.observe(observation, *columns), get_metrics


def observe_with_callback(
    rows: DataFrame, callback: Callable[[dict], None], /, **aggregates: str
) -> DataFrame:
    """Lazily attach SQL aggregates to ``rows``. The first action passes them to ``callback``."""
    observation = Observation()
    rows = rows.observe(
        observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    Thread(target=lambda: callback(observation.get), daemon=True).start()
    return rows


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the given SQL aggregates in the same pass."""
    rows, get_metrics = observe_metrics(rows, **aggregates)
    return materialize(rows), get_metrics()


def map_concurrently(
    spark: SparkSession, work: Callable, items: Sequence
) -> list[Future]:
    """Run ``work(item)`` for each item in a thread pool, so their Spark jobs share the cluster.

    Returns the completed futures in order; one failure does not interrupt the others.
    """
    with ThreadPoolExecutor() as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results, raising only after all finish."""
    return [future.result() for future in map_concurrently(spark, operator.call, steps)]
