"""Test that job results are unaffected by the loss of executor-local state."""

from unittest.mock import patch

import pytest

from reelrank.jobs import JOBS
from tests.support import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle outputs and drop cached blocks, as the scheduler does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "name", ["als_fit", "bias_baseline_fit", "rating_graph_components", "ranked_items"]
)
def test_job_recovers_from_executor_loss_after_each_checkpoint(spark, messy_dir, name):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed

    with patch.object(dataframe_cls, "checkpoint", checkpoint_with_executor_loss):
        result = JOBS[name](spark, messy_dir)
    simulate_executor_loss(spark)
    assert_same_rows(result, JOBS[name](spark, messy_dir).toArrow(), 1e-6)
