"""Run one training-data query and write its result as a Parquet table of that name."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from newsloom.llm.queries import QUERIES
from newsloom.session import build_session
from newsloom.sources.folder import JobFolder


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="newsloom.llm", description=__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument(
        "--tables", required=True, help="the folder with the corpus's Parquet tables"
    )
    parser.add_argument("--output", required=True, help="the folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"newsloom {args.name}")
    JobFolder(spark, args.output).write_table(
        args.name, queries[args.name](spark, args.tables)
    )


if __name__ == "__main__":
    main()
