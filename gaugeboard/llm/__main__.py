"""Run a built-in training-data query on a directory of Parquet tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from gaugeboard.llm import queries
from gaugeboard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the query, and print or store its result."""
    parser = ArgumentParser(prog="python -m gaugeboard.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query_fn in inspect.getmembers(queries, inspect.isfunction):
        if query_fn.__module__ == queries.__name__ and not name.startswith("_"):
            command = subparsers.add_parser(
                name, help=query_fn.__doc__, description=query_fn.__doc__
            )
            command.set_defaults(query=query_fn)
            command.add_argument(
                "--data", required=True, help="folder of Parquet tables"
            )
            command.add_argument(
                "--output",
                help="folder to write the whole result to as Parquet, instead of printing",
            )
    options = parser.parse_args(argv)
    result = options.query(build_session(f"gaugeboard {options.name}"), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
