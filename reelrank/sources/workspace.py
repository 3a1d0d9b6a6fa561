"""Shared storage for intermediate results, so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return `output_dir`, which must not belong to another job, or a new folder in shared storage if it is unset."""
    if not output_dir:
        return Folder(
            spark, f"{get_shared_folder(spark)}/reelrank/{job_name}-{uuid.uuid4().hex}"
        )
    folder = Folder(spark, str(output_dir))
    folder.claim({"job": job_name}, "job.json")
    return folder


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a scratch folder in shared storage. The folder is deleted when the application exits."""
    folder = resolve_output_folder(spark, None, "scratch")
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_large(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but for ratings-scale data. Uses Parquet, which is smaller and supports column pruning.

    Unlike a checkpoint, this also resets Spark's size estimate. In an iterative self-join,
    that estimate is otherwise squared on every iteration until query planning stalls.
    """
    folder = create_scratch_folder(rows.sparkSession) / "rows"
    rows.write.parquet(folder.path)
    return folder.read(rows.schema)
