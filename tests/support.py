"""Helpers that the tests share."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postkin.functions.matrices import to_vectors
from postkin.plans.sql import load_statement, with_definitions
from postkin.schemas import TABLES
from postkin.workspace import checkpoint_frame

# Settings under which a handful of rows still spans many partitions and many Arrow batches.
SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run DuckDB SQL, which may use the shared definitions, over a data folder."""
    return _connect_duckdb(data_dir).sql(with_definitions(query)).fetchall()


def collect_sorted(frame: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, as tuples in a fixed order."""
    return in_order(
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by the exact columns first, so that a last-digit difference in a score does not move a row."""

    def key(row: tuple) -> list:
        exact = [None if isinstance(value, float | list) else value for value in row]
        return [(value is not None, value) for value in (*exact, *row)]

    return sorted(rows, key=key)


def same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(same_value, actual, expected))
    return actual == expected


def assert_rows(frame: DataFrame, expected: Iterable[tuple]) -> None:
    """The frame holds exactly these rows, in any order."""
    actual, expected = collect_sorted(frame), in_order(expected)
    differing = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not same_value(got, wanted)
    ]
    assert (
        not differing
    ), f"{len(differing)} of {len(actual)} rows differ; first (got, wanted): {differing[0]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def check_against_sql(frame: DataFrame, data_dir: str, job: str) -> None:
    expected = _connect_duckdb(data_dir).sql(load_statement(job))
    assert frame.columns == expected.columns
    assert_rows(frame, expected.fetchall())


def cosine_matrix(left: Sequence, right: Sequence) -> np.ndarray:
    """All cosines between two lists of vectors, at the stored precision."""
    left = np.array(left, dtype=float)
    right = np.array(right, dtype=float)
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return np.round(left @ right.T / np.where(norms == 0, 1, norms), 6)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Change session settings for the length of a block."""
    before = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def final_plan(frame: DataFrame) -> str:
    """Run a frame and return the plan that adaptive execution ended with."""
    frame.collect()
    with redirect_stdout(StringIO()) as text:
        frame.explain()
    return text.getvalue().partition("== Initial Plan ==")[0]


def vector_frame(
    spark: SparkSession, vectors: np.ndarray, **columns: Sequence
) -> DataFrame:
    """One row per vector, with an `id` that counts from 0, in several partitions."""
    table = pa.table(
        {
            "id": range(len(vectors)),
            "embedding": to_vectors(vectors.astype(np.float32)),
            **columns,
        }
    )
    return checkpoint_frame(spark.createDataFrame(table).repartition(3))


def clustered_vectors(
    n_rows: int, n_subjects: int, dimension: int = 24, spread: float = 0.5
) -> np.ndarray:
    random = np.random.default_rng(0)
    subjects = random.standard_normal((n_subjects, dimension))
    return (
        random.choice(subjects, n_rows)
        + spread * random.standard_normal((n_rows, dimension))
    ).astype(np.float32)


def rows_scanned(frame: DataFrame) -> int:
    """Run a frame and count the rows that its file scans had to decode."""

    def below(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        if node.nodeName() == "AdaptiveSparkPlan":
            return below(node.executedPlan())
        own = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName().startswith("Scan parquet")
            else 0
        )
        return own + sum(
            below(node.children().apply(child))
            for child in range(node.children().size())
        )

    frame.collect()
    return below(frame._jdf.queryExecution().executedPlan())


def jobs_started(spark: SparkSession) -> int:
    """How many Spark jobs the session has started so far, on any thread."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """The number of rows that an action writes to shuffles."""
    context = spark.sparkContext
    first_job = jobs_started(spark)
    action()
    stages = _stages_since(spark, first_job)
    return sum(
        context._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """The bytes that an action writes to shuffles if, as with large tables, Spark broadcasts nothing unasked."""
    context = spark.sparkContext
    first_job = jobs_started(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        action()
    stages = _stages_since(spark, first_job)
    return sum(
        context._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
    )


def assert_survives_shuffle_loss(
    spark: SparkSession,
    jobs: Sequence[Callable[[SparkSession, str], DataFrame]],
    data_dir: str,
    n_losses: int = 12,
) -> None:
    """The jobs give the same rows when the scheduler is told every few seconds that their executor is lost.

    It then forgets all shuffle output, and has to compute it again from the inputs and the shared folder.
    """
    context = spark.sparkContext._jsc.sc()
    reason = spark._jvm.org.apache.spark.scheduler.ExecutorLossReason(
        "made up for the test"
    )

    def run(job: Callable[[SparkSession, str], DataFrame]) -> list[tuple]:
        return collect_sorted(job(spark, data_dir))

    with ThreadPoolExecutor(len(jobs)) as pool:
        undisturbed = list(pool.map(run, jobs))
        first_job = jobs_started(spark)
        disturbed = [pool.submit(run, job) for job in jobs]
        for _ in range(n_losses):
            if wait(disturbed, timeout=3).not_done:
                context.dagScheduler().executorLost(context.env().executorId(), reason)
    for job, expected, result in zip(jobs, undisturbed, disturbed):
        assert same_value(result.result(), expected), job.__name__
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo, _stages_since(spark, first_job)
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage had to be repeated"


def _stages_since(spark: SparkSession, first_job: int) -> set[int]:
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo, range(first_job, jobs_started(spark))
    )
    return {stage for job in jobs for stage in job.stageIds}
