"""Command-line interface: one subcommand per job, with the job's parameters as its arguments."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lurewatch.jobs import (
    clean,
    evaluate,
    factors,
    ingest,
    model,
    scan,
    train,
    tune,
    watch,
)
from lurewatch.plans.registry import all_queries
from lurewatch.schemas import TABLE_SCHEMAS
from lurewatch.session import build_session
from lurewatch.sources import catalog, storage
from lurewatch.sources.buckets import read_stored
from lurewatch.sources.chat import make_chat_client
from lurewatch.sources.publish import write_table
from lurewatch.sources.scratch import tidy_scope
from lurewatch.sources.weights import read_weights
from lurewatch.sql_functions import register_functions

API_KEY_ENV_VAR = "LUREWATCH_API_KEY"
MAX_DISPLAY_ROWS = 10

# Results with more columns than this are printed one value per line.
WIDE_TABLE_COLUMNS = 9


def ask_model(
    spark: SparkSession, mails: str, output: str, url: str, name: str
) -> DataFrame:
    """Request the mails' intent graphs from the named model at a chat-completions URL.

    The API key is read from the environment variable LUREWATCH_API_KEY.
    """
    client = make_chat_client(url, name, os.environ.get(API_KEY_ENV_VAR))
    return model.run_model_calls(spark, mails, output, client, name)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a directory of standard tables, and optionally write its result."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    storage.require_path(spark, data_dir, "Data folder")
    result = queries[name](spark, data_dir)
    return write_table(result, output) if output else result


def sql(
    spark: SparkSession,
    statement: str,
    data_dir: str,
    output: str | None = None,
    weights: str | None = None,
) -> DataFrame:
    """Run SQL with the scan functions and a temp view for each standard table in a directory."""
    storage.require_path(spark, data_dir, "Data folder")
    register_functions(spark, read_weights(spark, weights))
    for name in TABLE_SCHEMAS:
        if storage.exists(spark, catalog.table_path(data_dir, name)):
            catalog.load(spark, data_dir, name).createOrReplaceTempView(name)
    return write_table(spark.sql(statement), output) if output else spark.sql(statement)


def show(spark: SparkSession, table: str) -> DataFrame:
    """Show the first rows of a table."""
    return read_stored(spark, table)


COMMANDS = (
    scan.scan_eml,
    scan.scan_mbox,
    scan.report_eml,
    scan.explain_eml,
    scan.report_mails,
    factors.scan_factors,
    scan.score_custom,
    scan.score_whole_words,
    scan.summarize_days,
    scan.summarize_reach,
    clean.clean_mbox,
    ingest.ingest_eml,
    ingest.ingest_mbox,
    ingest.ingest_csv,
    ingest.index_mbox,
    ingest.audit_eml,
    evaluate.evaluate,
    evaluate.evaluate_files,
    evaluate.evaluate_weights,
    train.train_and_test,
    train.split_and_train,
    train.retrain,
    train.tag_mails,
    tune.rescore,
    tune.ablate_factors,
    tune.tune_weights,
    model.co_locate,
    model.queue_requests,
    model.queue_text_requests,
    ask_model,
    model.validate_responses,
    model.store_graphs,
    model.audit_signals,
    watch.watch_folder,
    watch.watch_versions,
    factors.watch_factors,
    watch.watch_bands,
    watch.watch_closed_hours,
    watch.watch_deliveries,
    watch.watch_sent_times,
    watch.watch_alerts,
    watch.watch_bursts,
    watch.watch_baseline,
    watch.watch_timely_answers,
    watch.watch_late_answers,
    watch.watch_labels,
    watch.watch_metrics,
    query,
    sql,
    show,
)

# argparse options for parameters that are not plain strings or that need help text.
_ARGUMENT_OPTIONS = {
    "buckets": {
        "type": int,
        "help": "number of buckets; by default one per 128 MB of mail",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "UTC dates such as 2025-03-10",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else stop when drained"
    },
    "output": {"help": "folder that the tables are written to"},
    "responses": {"help": "table of calls to a language model"},
    "source": {"help": "a table, a file or a folder of files"},
    "weights": {"help": "YAML file with other factor weights, and any added factors"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On missing or invalid input, print an error to stderr and return 1."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    display_rows = arguments.pop("show")
    spark = build_session()
    with tidy_scope(spark):
        try:
            result = command(spark, **arguments)
        except (FileNotFoundError, ValueError) as error:
            print(f"lurewatch: {error}", file=sys.stderr)
            return 1
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif display_rows:
            result.show(
                display_rows,
                truncate=100,
                vertical=len(result.columns) > WIDE_TABLE_COLUMNS,
            )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lurewatch", description="Phishing-risk analytics on Spark."
    )
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=_get_docstring_summary(command),
            description=inspect.getdoc(command),
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subcommand, command)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_query_list() -> str:
    return "\n".join(
        f"{name}: {_get_docstring_summary(function)}"
        for name, function in all_queries().items()
    )


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _session, *parameters = inspect.signature(command).parameters.values()
    # Skip keyword-only parameters: they take Python objects, which the CLI cannot supply.
    for parameter in (p for p in parameters if p.kind is not p.KEYWORD_ONLY):
        flag = (
            parameter.name
            if parameter.default is parameter.empty
            else f"--{parameter.name}"
        )
        parser.add_argument(flag, **_ARGUMENT_OPTIONS.get(parameter.name, {}))
    parser.add_argument(
        "--show", type=int, default=MAX_DISPLAY_ROWS, metavar="N", help="rows to print"
    )
    parser.set_defaults(command=command)
