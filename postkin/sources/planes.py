"""Storage for LSH hyperplanes. Stored hash keys are only valid with the hyperplanes that produced them."""

import numpy as np

from postkin.schemas import PLANE
from postkin.sources.folders import Folder
from postkin.sources.matrices import frame_to_matrix, matrix_to_frame


class PlaneMismatchError(ValueError):
    """Raised when a job and a table use different hyperplanes, which makes their hash keys incomparable."""

    def __init__(self, table: Folder):
        super().__init__(f"{table} is hashed with other planes than this job uses")


def write_planes(planes: np.ndarray, folder: Folder) -> None:
    matrix_to_frame(folder.spark, planes, "plane_no", "weights").write.parquet(
        folder.path
    )


def read_planes(folder: Folder) -> np.ndarray:
    return frame_to_matrix(folder.spark.read.schema(PLANE).parquet(folder.path))


def pin_planes(planes: np.ndarray, table: Folder) -> None:
    """Save the hyperplanes with a table on first use, and raise `PlaneMismatchError` if later ones differ."""
    planes_dir = table / "planes"
    if not planes_dir.exists():
        with table.staging(planes_dir) as staging_dir:
            write_planes(planes, staging_dir)
    elif not np.array_equal(read_planes(planes_dir), planes):
        raise PlaneMismatchError(table)
