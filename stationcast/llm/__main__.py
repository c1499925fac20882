"""Run a text query on a directory of tables: ``python -m stationcast.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stationcast.llm import queries
from stationcast.session import build_session

_QUERIES = (
    queries.predicted_languages,
    queries.simhash_groups,
    queries.deduplicated_passages,
    queries.benchmark_contamination,
    queries.document_licenses,
    queries.mixed_sources,
    queries.document_shards,
    queries.token_files,
    queries.archived_pages,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and either show the first rows or save the full result as Parquet."""
    parser = argparse.ArgumentParser(prog="stationcast.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("--save", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
