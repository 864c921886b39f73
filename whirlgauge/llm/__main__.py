"""CLI for running a single text query: `python -m whirlgauge.llm <query> <tables dir> <new output dir>`."""

import argparse

from pyspark.sql import SparkSession

from whirlgauge.llm import queries
from whirlgauge.session import create_session

QUERIES = (
    queries.page_texts,
    queries.quality_rules,
    queries.quality_scores,
    queries.toxicity_grades,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.benchmark_hits,
    queries.packed_pieces,
    queries.training_shards,
)


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="whirlgauge.llm", description="Text preparation for language models."
    )
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        command = subparsers.add_parser(query.__name__, help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument("tables")
        command.add_argument("output", help="new folder for the result, as Parquet")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or create_session(options.query.__name__)
    options.query(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
