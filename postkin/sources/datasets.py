"""A data folder with one Parquet table per input, as declared in `postkin.schemas.TABLES`."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from postkin.schemas import KEY_BITS, TABLES
from postkin.sources.folders import Folder
from postkin.sources.planes import read_planes
from postkin.sources.similarities import read_similarities


class Dataset:
    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def __getitem__(self, name: str) -> DataFrame:
        return self.folder.spark.read.schema(TABLES[name]).parquet(
            self._table(name).path
        )

    def pairs(self) -> DataFrame:
        """Read the similarity table, which is empty until the first pair is stored."""
        return read_similarities(self._table("stored_pairs"))

    def planes(self, count: int | None = KEY_BITS, first: int = 0) -> np.ndarray:
        """Read `count` saved hyperplanes (all if None), starting at index `first`. Defaults to the active set."""
        planes = read_planes(self._table("hyperplanes"))[first:][:count]
        if count is not None and len(planes) < count:
            raise ValueError(
                f"{self._table('hyperplanes')} has fewer than {first + count} planes"
            )
        return planes

    def _table(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"
