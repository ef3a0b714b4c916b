"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from postkin.workspace import make_unique_path


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).limit(0).selectExpr(*columns)


class Folder:
    """A path with the file system operations that DataFrame readers and writers lack. Never deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> "Folder":
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named `<prefix>N`, in ascending order."""
        file_system, pattern = (self / f"{prefix}*")._resolve()
        suffixes = [
            entry.getPath().getName().removeprefix(prefix)
            for entry in file_system.globStatus(pattern) or []
        ]
        return sorted(
            int(suffix) for suffix in suffixes if suffix.lstrip("-").isdigit()
        )

    def next_number(self, prefix: str) -> int:
        return max(self.numbers(prefix), default=-1) + 1

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to `target`, which must not exist."""
        file_system, source = self._resolve()
        _, destination = target._resolve()
        if file_system.exists(destination):
            raise FileExistsError(f"{target} exists already")
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"could not move {self} to {target}")

    def draft(self) -> "Folder":
        """Return a unique staging path inside this folder, which Spark ignores when reading the folder."""
        return self / f"_staging/{uuid.uuid4().hex}"

    @contextmanager
    def staging(self, target: "Folder") -> Iterator["Folder"]:
        """Yield a staging directory and commit it to `target` in a single rename if the block succeeds."""
        staging_dir = self.draft()
        yield staging_dir
        staging_dir.move_to(target)

    def add_entry(
        self, prefix: str, write_fn: Callable[[str], None], number: int | None = None
    ) -> None:
        """Write subfolder `<prefix><number>` with `write_fn` unless it exists. Defaults to the next number."""
        entry = (
            self / f"{prefix}{self.next_number(prefix) if number is None else number}"
        )
        if not entry.exists():
            with self.staging(entry) as staging_dir:
                write_fn(staging_dir.path)

    def newest_first(self, prefix: str) -> list["Folder"]:
        """List the subfolders created by `add_entry`, newest first."""
        return [self / f"{prefix}{number}" for number in reversed(self.numbers(prefix))]

    def read_parquet(self, schema: str) -> DataFrame:
        """Read the Parquet files under this path, or return an empty DataFrame if it does not exist."""
        return (
            self.spark.read.schema(schema).parquet(self.path)
            if self.exists()
            else no_rows(self.spark, schema)
        )

    def write_record(self, record: dict) -> None:
        """Write a small set of settings or weights as a single-row Parquet table."""
        self.spark.createDataFrame(pa.Table.from_pylist([record])).write.parquet(
            self.path
        )

    def read_record(self, schema: str) -> Row:
        return self.spark.read.schema(schema).parquet(self.path).first()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def output_folder(spark: SparkSession, output_path: str | None, label: str) -> Folder:
    """Return the folder at `output_path`, defaulting to a unique path in the cluster's shared folder."""
    return Folder(spark, output_path or make_unique_path(spark, label))
