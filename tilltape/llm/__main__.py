"""Run one corpus query over the tables of a data folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tilltape.llm import queries
from tilltape.session import get_or_create_session
from tilltape.sources.stores import publish_table

QUERIES = (
    queries.toxicity_scores,
    queries.document_languages,
    queries.page_verdicts,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.document_shards,
    queries.document_token_counts,
    queries.token_digests,
    queries.exact_neighbours,
    queries.approximate_neighbours,
)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m tilltape.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__.replace("_", "-"),
            help=inspect.getdoc(query).replace("%", "%%"),
        )
        command.add_argument(
            "--data",
            required=True,
            help="the folder with documents.parquet and the other tables",
        )
        command.add_argument(
            "--output", help="store the result here instead of printing its first rows"
        )
        command.set_defaults(query=query)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.query(spark, args.data)
    if args.output:
        publish_table(result, args.output)
    else:
        result.show()


if __name__ == "__main__":
    parsed = parse_args()
    with get_or_create_session() as session:
        run(session, parsed)
