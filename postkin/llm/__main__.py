"""Write one of the corpus reports for a data folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postkin.llm.queries import REPORTS
from postkin.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="python -m postkin.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data", help="folder with documents.parquet, labels.parquet or pages.parquet"
    )
    parser.add_argument("result", help="new Parquet table for the report")
    args = parser.parse_args(argv)
    reports[args.report](spark or build_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
