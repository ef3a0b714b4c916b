"""Parquet staging tables for intermediate results. They are written to shared storage, so they survive executor loss."""

import uuid
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from postkin.workspace import make_unique_path

_STAGING_WRITE_CONF = {
    # Upstream shuffle files are not needed once the table is written, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python keep several copies of an Arrow batch, outside the heap that Spark manages.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stage_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table and read it back. The session configuration is restored afterwards."""
    spark = df.sparkSession
    path = path or make_unique_path(spark, "corpus")
    original_conf = {name: spark.conf.get(name) for name in _STAGING_WRITE_CONF}
    try:
        for name, value in _STAGING_WRITE_CONF.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager that stages temporary tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = make_unique_path(spark, "scratch")

    def table(self, df: DataFrame) -> DataFrame:
        return stage_table(df, f"{self._path}/{uuid.uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(
        self,
        kind: type | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
