"""Convert small model parameter matrices, such as hyperplanes and centroids, to and from indexed DataFrames."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postkin.functions.matrices import to_matrix, to_vectors


def matrix_to_frame(
    spark: SparkSession, matrix: np.ndarray, id_col: str, vector_col: str
) -> DataFrame:
    """Convert a matrix to a single-partition DataFrame of row indices (`id_col`) and vectors (`vector_col`)."""
    return spark.createDataFrame(
        pa.table({id_col: np.arange(len(matrix)), vector_col: to_vectors(matrix)})
    ).coalesce(1)


def frame_to_matrix(df: DataFrame) -> np.ndarray:
    """Collect the second column into a matrix, with rows sorted by the first column."""
    id_col, vector_col = df.columns
    return to_matrix(df.toArrow().sort_by(id_col)[vector_col])
