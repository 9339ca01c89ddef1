"""Command-line interface: one subcommand per file-based job, plus `query` for built-in queries."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cartlode.jobs import mining, preparation, recommendation, rules
from cartlode.queries.catalog import QUERIES
from cartlode.session import build_session
from cartlode.sources.results import ResultFolder


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query and write its `result` table alongside any other query outputs."""
    query = QUERIES[name]
    options = (
        {"output": output} if "output" in inspect.signature(query).parameters else {}
    )
    ResultFolder(output).write_table("result", query(spark, data_dir, **options))


# CLI arguments are derived from each function's signature; parameters with defaults become options.
COMMANDS: dict[str, Callable[..., object]] = {
    "recommend": recommendation.mine_and_recommend,
    "mine": mining.mine_itemsets,
    "mine-by-size": mining.mine_size_by_size,
    "report": mining.report_itemsets,
    "rules": rules.mine_rules,
    "confidence-rules": rules.mine_confidence_rules,
    "count-saved": rules.count_saved_itemsets,
    "rules-from-saved": rules.rules_from_saved_itemsets,
    "apply-rules": recommendation.recommend_from_rule_file,
    "encode": preparation.encode_names,
    "query": run_query,
}

_LINES_HELP = (
    "a text file, a folder of them, or a .parquet table of line_id and line_text"
)
_ARGUMENTS = {
    "baskets": {"help": f"the baskets to learn from: {_LINES_HELP}"},
    "users": {"help": f"the baskets that want a recommendation: {_LINES_HELP}"},
    "itemsets": {"help": f"saved itemsets like 'a b': {_LINES_HELP}"},
    "rules": {"help": f"rules like 'a b ---> c conf: 0.5': {_LINES_HELP}"},
    "output": {"help": "the folder for the results"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a name from 'cartlode list'",
    },
    "data_dir": {"help": "the folder with the query's tables"},
    "min_support": {
        "type": float,
        "help": "the share of the baskets that an itemset must lie in",
    },
    "min_confidence": {
        "type": float,
        "help": "leave out the rules with a lower confidence",
    },
    "max_size": {"type": int, "help": "the most items in an itemset"},
    "separator": {"help": "what stands between the items of a line"},
    "readings": {
        "type": int,
        "help": "read the input this many times over, as a load test",
    },
    "min_partitions": {
        "type": int,
        "help": "spread the input over at least this many tasks",
    },
    "cache": {
        "action": "store_true",
        "help": "keep the baskets in memory between scans",
    },
    "resume": {
        "action": "store_true",
        "help": "start from the saved itemsets if there are any",
    },
}
_SEPARATOR_PATTERN = {
    "type": re.compile,
    "default": argparse.SUPPRESS,
    "metavar": "PATTERN",
    "help": "a regular expression in place of the separator",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartlode", description="Market-basket analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            settings = _ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **settings)
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(option, default=parameter.default, **settings)
            if parameter.name == "separator":
                subparser.add_argument(
                    "--separator-pattern", dest="separator", **_SEPARATOR_PATTERN
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    master = arguments.pop("master")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_docstring_summary(query)}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("cartlode").setLevel(logging.INFO)
        COMMANDS[command](build_session(f"cartlode {command}", master), **arguments)


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]
