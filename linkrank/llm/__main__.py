"""Run a ready-made corpus query on a folder of Parquet tables, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkrank.llm import queries

QUERIES = (
    queries.toxicity_scores,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.token_counts,
    queries.packed_pieces,
    queries.token_file_contents,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. The master and all other Spark settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(prog="linkrank.llm", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subcommand = subcommands.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subcommand.set_defaults(query=query)
        subcommand.add_argument("tables", help="folder of the input tables")
        subcommand.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
