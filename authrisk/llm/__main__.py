"""Apply one corpus operator, with its usual parameters, to a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from authrisk.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query. Master, memory and other Spark settings are configured through `spark-submit`."""
    parser = argparse.ArgumentParser(prog="python -m authrisk.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="folder with documents, benchmark or pages as .parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.builder.appName(args.query.__name__).getOrCreate(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
