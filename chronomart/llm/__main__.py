"""Run one corpus query over the tables in a folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from chronomart.llm import queries
from chronomart.session import start_session

QUERIES = (
    queries.benchmark_overlap,
    queries.document_languages,
    queries.document_shards,
    queries.document_token_counts,
    queries.embedding_groups,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.source_mix,
    queries.token_file_digests,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m chronomart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("--source", required=True, help="folder of the tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(start_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
