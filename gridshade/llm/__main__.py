"""Run a ready-made corpus query on a folder of tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridshade import scratch
from gridshade.llm import queries
from gridshade.session import build_session

# Queries whose results remain useful after their scratch files are deleted.
REPORTS = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.license_scan,
        queries.language_model_scores,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.repeated_lines,
        queries.benchmark_contamination,
        queries.source_divergence,
        queries.source_mix,
    )
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m gridshade.llm", description=__doc__
    )
    parser.add_argument("name", choices=REPORTS, metavar="NAME", help="%(choices)s")
    parser.add_argument(
        "--tables", required=True, help="folder that holds NAME.parquet tables"
    )
    parser.add_argument(
        "--output", help="new folder for the result as Parquet (default: show it)"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in an existing session."""
    result = REPORTS[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main() -> None:
    """Run one query in its own Spark session, then clean up the scratch directory."""
    args = parse_args()
    with build_session(args.master) as spark:
        try:
            run(spark, args)
        finally:
            scratch.clear(spark)


if __name__ == "__main__":
    main()
