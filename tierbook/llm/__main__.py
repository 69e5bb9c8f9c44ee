"""Command line: `python -m tierbook.llm QUERY DATA_DIR [--save DIR]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tierbook.llm import queries
from tierbook.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tierbook.llm",
        description="Apply a corpus operator to the tables in a folder.",
        epilog="\n".join(
            f"{name:26}{inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of the names below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the corpus tables"
    )
    parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the result to this new Parquet folder, not the screen",
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default that of spark-submit",
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(args.master), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
