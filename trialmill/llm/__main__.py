"""Command-line entry point: ``python -m trialmill.llm <query> --data <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trialmill.llm import queries
from trialmill.runtime import freeing_scratch

QUERIES = (
    queries.nearest_neighbours,
    queries.languages,
    queries.packed_sequences,
    queries.substring_dedup,
    queries.secrets,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.quality_scores,
    queries.token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="trialmill.llm", description="Run a corpus operator on Spark."
    )
    commands = parser.add_subparsers(title="queries", metavar="query", required=True)
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.add_argument("--data", required=True, help="folder of Parquet tables")
        command.add_argument(
            "--output", required=True, help="folder to write, which must not exist yet"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    with freeing_scratch(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
