"""``python -m reelkin.llm``: run a corpus query on a directory of tables and write the result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelkin.llm import queries
from reelkin.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line."""
    parser = argparse.ArgumentParser(
        "reelkin.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            summary = inspect.getdoc(query).splitlines()[0]
            subparser = subparsers.add_parser(name.replace("_", "-"), help=summary)
            subparser.add_argument(
                "--data-dir", required=True, help="the folder with the tables"
            )
            subparser.add_argument(
                "--save-to", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.query(spark, options.data_dir).write.parquet(options.save_to)


if __name__ == "__main__":
    main()
