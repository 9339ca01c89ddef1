"""`python -m cartlode.llm QUERY DATA_DIR OUTPUT` writes a corpus query's `result` table."""

import argparse
import inspect
from collections.abc import Sequence

from cartlode.llm import queries
from cartlode.session import build_session
from cartlode.sources.results import ResultFolder


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        "cartlode.llm", description=inspect.getdoc(queries)
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="the folder with the corpus's tables")
    parser.add_argument("output", help="the folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"cartlode {args.query}", args.master)
    result = queries_by_name[args.query](spark, args.data_dir)
    ResultFolder(args.output).write_table("result", result)


if __name__ == "__main__":
    main()
