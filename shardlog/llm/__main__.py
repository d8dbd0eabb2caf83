"""Run a corpus query over a directory of tables: ``python -m shardlog.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shardlog.llm import queries
from shardlog.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shardlog.llm")
    subparsers = parser.add_subparsers(dest="query", metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "data_dir", help="folder that holds each table as <name>.parquet"
            )
            subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    getattr(queries, args.query)(create_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
