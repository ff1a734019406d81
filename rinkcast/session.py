"""Helpers for Spark sessions, the shared work folder and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rinkcast.errors import InputError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("rinkcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(partitions_key, None) is None:
        # In local mode, avoid the 200 state stores per stream that Spark would commit by default.
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark


def new_observation_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session with the config of `spark`, for a job that uses an `Observation`.

    Spark 4.1 cannot serialize a session that has used an `Observation`. Models that retain a
    training summary would then fail to score in it, so a job must not use one in its caller's session.
    """
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-wide configs cannot be set at runtime, but already apply to both sessions.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    It must be configured on a cluster; only local mode falls back to a temporary folder. The
    folder is also set as Spark's checkpoint directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rinkcast-")
    checkpoint_dir = sc.getCheckpointDir()
    if not checkpoint_dir or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/rinkcast/{prefix}-{uuid.uuid4().hex}"


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Any], Any],
    items: Iterable[Any],
    at_once: int = 8,
) -> list[Any]:
    """Apply `action` to each item in a thread pool so that the Spark jobs run concurrently.

    The threads inherit the caller's job group, so cancelling that group also cancels their jobs.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
