"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_OBSERVATION_WAIT_SECONDS = 10


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes, and use it as the checkpoint directory if none is set.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="postkin-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`. Use this for results that are reused or must stay stable across retries."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Checkpoint `df` and compute the aggregate `metric` in the same pass.

    The value is reported by a listener event, which Spark may drop under load. If so, compute it from the checkpoint.
    """
    observation = Observation()
    checkpointed_df = checkpoint_frame(df.observe(observation, metric.alias("metric")))
    return checkpointed_df, (
        observation.get["metric"]
        if _arrives(observation)
        else checkpointed_df.agg(metric).first()[0]
    )


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass."""
    return checkpoint_with_metric(df, F.count("*"))


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` by writing it to Parquet and reading it back.

    A checkpoint inherits the size estimate of its plan, which grows without bound across iterative
    joins. Parquet files expose the actual size, so every iteration is planned with accurate statistics.
    """
    spark = df.sparkSession
    path = make_unique_path(spark, "iteration")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _arrives(observation: Observation) -> bool:
    """Return whether the observation completes within the timeout. PySpark itself would block indefinitely."""
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_WAIT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.001)
    return future.isCompleted()
