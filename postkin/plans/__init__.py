"""End-to-end jobs that run on a data folder.

Each job is a function that takes `(spark, data_dir)` and returns its result. Jobs that persist data also take
`out`, the output folder for their tables, which defaults to a new folder under `spark.checkpoint.dir`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from postkin.plans import (
    app,
    graphs,
    ingest,
    learning,
    recommendations,
    streams,
    vectors,
)
