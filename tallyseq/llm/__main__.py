"""Run a text query over a data directory and write the result to a new Parquet directory."""

import argparse

from pyspark.sql import SparkSession

from tallyseq.llm.queries import QUERIES
from tallyseq.session import build_session


def main(argv: list[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "tallyseq.llm",
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of those below"
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[options.name](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
