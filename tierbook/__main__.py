"""Command-line interface: `python -m tierbook list` or `python -m tierbook run QUERY DATA_DIR`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Collection, Sequence

from tierbook.jobs.current import CurrentInputs
from tierbook.plans.catalog import QUERIES
from tierbook.reports.selection import Selection
from tierbook.session import build_session
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierbook", description="Sales commission jobs and reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and what they return")
    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="a name from `list`"
    )
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--warehouse", metavar="DIR", help="where a query that stores tables keeps them"
    )
    run_parser.add_argument(
        "--read-from",
        metavar="DIR",
        help="a warehouse whose saved tables take the place of the inputs",
    )
    run_parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default that of spark-submit",
    )
    run_parser.add_argument("--year", type=int, help="report on this year only")
    run_parser.add_argument("--rep", help="report on this rep only")
    run_parser.add_argument("--product-line", help="report on this product line only")
    run_parser.add_argument(
        "--user", type=int, metavar="USER_ID", help="report only what this user may see"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other argument of the query, as JSON or plain text, such as retry_refused=true",
    )
    return parser


def _build_query_arguments(
    args: argparse.Namespace, query_params: Collection[str]
) -> dict[str, object]:
    query_kwargs = {"output_dir": args.warehouse, "user_id": args.user}
    selection = Selection(args.year, args.rep, args.product_line)
    if selection != Selection() and "requests" in query_params:
        query_kwargs["requests"] = [selection]
    elif selection != Selection() and "selection" in query_params:
        query_kwargs["selection"] = selection
    else:
        query_kwargs |= {
            "year": args.year,
            "rep": args.rep,
            "product_line": args.product_line,
        }
    return {
        name: value for name, value in query_kwargs.items() if value is not None
    } | dict(args.set)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return

    query = QUERIES[args.query]
    query_params = list(inspect.signature(query).parameters)[2:]
    query_kwargs = _build_query_arguments(args, query_params)
    if unknown_params := query_kwargs.keys() - query_params:
        parser.error(f"{args.query} takes no {', '.join(sorted(unknown_params))}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tierbook").setLevel(logging.INFO)
    spark = build_session(args.master)
    inputs = Inputs(spark, args.data_dir)
    if args.read_from:
        inputs = CurrentInputs(inputs, Warehouse(spark, args.read_from))
    result_df = query(spark, inputs, **query_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
