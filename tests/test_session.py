"""Tests for the shared checkpoint directory and concurrent Spark actions."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from rinkcast.errors import InputError, surviving_failure_of
from rinkcast.frames import checkpoint_dataframe
from rinkcast.session import (
    run_concurrently,
    new_observation_session,
    get_shared_folder,
)


def make_stub_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, folders=[])
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        [get_shared_folder(session)]
        == session.sparkContext.folders
        == ["hdfs:///shared"]
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_cluster_session({}))


def test_checkpoint_survives_loss_of_shuffle_and_cache_data(spark):
    checkpointed_df = checkpoint_dataframe(
        spark.range(100).repartition(4).selectExpr("uuid()")
    )
    expected = sorted(checkpointed_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(checkpointed_df.collect()) == expected


def test_cancellation_propagates_to_concurrent_fits_and_is_not_suppressed(spark):
    def fit():
        with surviving_failure_of("the fit"):
            spark.range(10).count()

    def run_cancelled_job():
        spark.sparkContext.setJobGroup("cancelled", "a job that was cancelled")
        spark._jsc.sc().cancelJobGroupAndFutureJobs("cancelled")
        run_concurrently(spark, fit, fit)

    with pytest.raises(Py4JJavaError, match="cancelled"):
        run_concurrently(spark, run_cancelled_job)


def test_observation_session_inherits_parent_config(spark, settings):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.rinkcast.maxGameRows": "7"}
    settings(overrides)
    assert overrides.items() <= new_observation_session(spark).conf.getAll.items()
