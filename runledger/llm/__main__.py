"""Command-line entry point: `python -m runledger.llm QUERY CORPUS_DIR OUTPUT_DIR`."""

import argparse
from collections.abc import Sequence

from runledger.catalog import get_job_summary, writes_files
from runledger.llm import queries
from runledger.session import build_session
from runledger.sources.location import Location
from runledger.sources.publish import publishing

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.line_dedup,
        queries.near_duplicates,
        queries.span_dedup,
        queries.benchmark_contamination,
        queries.token_counts,
        queries.token_files,
        queries.packed_pieces,
        queries.formatted_chats,
        queries.similar_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and publish its result as Parquet to `OUTPUT_DIR/QUERY`."""
    parser = argparse.ArgumentParser(
        prog="runledger.llm",
        description="Apply one training-data operator to a whole corpus.",
        epilog="\n".join(
            f"{name:<25}{get_job_summary(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    parser.add_argument(
        "corpus_dir", help="the folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "output_dir", help="where outputs go; many queries can share it"
    )
    parser.add_argument(
        "--master", help="a Spark master such as local[8]; not for spark-submit"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    query = QUERIES[args.query]
    dir_args = [args.corpus_dir, *([args.output_dir] if writes_files(query) else [])]
    with publishing(Location(spark, args.output_dir) / args.query) as staging:
        staging.write_parquet(query(spark, *dir_args))


if __name__ == "__main__":
    main()
