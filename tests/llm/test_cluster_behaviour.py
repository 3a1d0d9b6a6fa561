"""Check that corpus jobs can run on a cluster: scalable physical plans and no reliance on executor-local state."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from reelrank.llm import queries
from reelrank.llm.tables import scratch_tables
from tests.support import assert_same_rows, get_physical_plan
from tests.test_lost_executors import simulate_executor_loss
from tests.test_sql_results import UNSCALABLE_OPERATORS

JVM_ONLY_QUERIES = [queries.credential_report, queries.pages_without_boilerplate]
MULTI_STAGE_QUERIES = [
    queries.near_duplicate_report,
    queries.contamination_report,
    queries.repeated_passage_report,
]


@pytest.mark.parametrize("job", JVM_ONLY_QUERIES + MULTI_STAGE_QUERIES)
def test_job_has_scalable_plans_and_survives_executor_loss_after_each_write(
    spark, sample_dir, job
):
    original_write = DataFrameWriter.parquet
    plans = []

    def write_with_executor_loss(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)
        simulate_executor_loss(spark)

    with patch.object(DataFrameWriter, "parquet", write_with_executor_loss):
        result_df = job(spark, sample_dir)
    assert_same_rows(result_df, job(spark, sample_dir).toArrow())
    forbidden_operators = UNSCALABLE_OPERATORS + ("Python", "Arrow", "Pandas") * (
        job in JVM_ONLY_QUERIES
    )
    assert not [
        operator
        for operator in forbidden_operators
        for plan in [*plans, get_physical_plan(result_df)]
        if operator in plan
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        file_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file_path.exists()
    assert not file_path.exists()
