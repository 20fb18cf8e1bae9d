"""Score mail from raw files or stored records."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lurewatch.jobs.ingest import EML_KEY_COLUMNS, MBOX_KEY_COLUMNS
from lurewatch.jobs.inputs import read_mail_records, read_mailboxes, read_responses
from lurewatch.jobs.outputs import write_tables, write_with_quarantine
from lurewatch.operators import corpus, custom_factors, reports
from lurewatch.operators.answers import override_with_answers, resolve_graphs
from lurewatch.operators.factor_tests import pending_columns, with_mail_tests
from lurewatch.operators.intent import with_heuristic_graph
from lurewatch.operators.joins import prefilter
from lurewatch.operators.mailboxes import parse_pieces
from lurewatch.operators.messages import parse_messages
from lurewatch.operators.sketches import (
    build_daily_reach_sketches,
    estimate_total_reach,
)
from lurewatch.operators.whole_words import compute_whole_word_scores
from lurewatch.sources import catalog, files
from lurewatch.sources.publish import write_table
from lurewatch.sources.tables import Table
from lurewatch.sources.weights import WeightsSource, read_weights


def scan_eml(
    spark: SparkSession,
    source: str,
    output: str,
    responses: str | None = None,
    weights: WeightsSource = None,
) -> DataFrame:
    """Scan single-message files into `output/results`, using valid model answers if given."""
    eml_source = files.open_eml(spark, source)
    results_df = reports.score_records(
        parse_messages(eml_source.files),
        *EML_KEY_COLUMNS,
        "reason",
        responses=read_responses(spark, responses) if responses else None,
        about=eml_source.ids,
        weights=read_weights(spark, weights),
    )
    return write_with_quarantine(
        results_df, output, "results", EML_KEY_COLUMNS, eml_source.skipped
    )


def scan_mbox(
    spark: SparkSession, source: str, output: str, weights: WeightsSource = None
) -> DataFrame:
    """Score every message in the mailbox archives offline and write `output/results`."""
    factor_weights = read_weights(spark, weights)

    def score_messages(df: DataFrame) -> DataFrame:
        return reports.score_records(
            parse_pieces(df), *MBOX_KEY_COLUMNS, "reason", weights=factor_weights
        )

    results_df = read_mailboxes(spark, source, score_messages).drop("graph_source")
    return write_with_quarantine(results_df, output, "results", MBOX_KEY_COLUMNS)


def report_mails(
    spark: SparkSession,
    mails: str,
    output: str,
    responses: str | None = None,
    weights: WeightsSource = None,
) -> DataFrame:
    """Write the full human-readable report for a table of mail records to `output/report`."""
    factor_weights = read_weights(spark, weights)
    responses_df = read_responses(spark, responses)
    records_df = with_mail_tests(read_mail_records(spark, mails), factor_weights)
    graphs_df = resolve_graphs(
        records_df,
        responses_df,
        *reports.REPORTED_COLUMNS,
        *pending_columns(factor_weights),
    )
    return write_table(
        reports.full_report(graphs_df, weights=factor_weights), f"{output}/report"
    )


def report_eml(
    spark: SparkSession,
    source: str,
    output: str,
    responses: str | None = None,
    weights: WeightsSource = None,
) -> DataFrame:
    """Write the full readable report on single-message files to `output/report`."""
    build_report = reports.full_report
    return _write_file_report(
        spark, source, responses, weights, build_report, output, "report"
    )


def explain_eml(
    spark: SparkSession,
    source: str,
    output: str,
    responses: str | None = None,
    weights: WeightsSource = None,
) -> DataFrame:
    """Write each EML file's full result, including factor contributions, to `output/details`."""
    build_report = reports.complete_results
    return _write_file_report(
        spark, source, responses, weights, build_report, output, "details"
    )


def score_whole_words(spark: SparkSession, mails: str, output: str) -> DataFrame:
    """Rescore mail using whole-word term matching; write `scores` and `band_moves`."""
    scores_df = write_table(
        compute_whole_word_scores(read_mail_records(spark, mails)), f"{output}/scores"
    )
    transitions_df = scores_df.groupBy("band", "word_band").agg(
        count("*").alias("mail_count")
    )
    write_table(transitions_df, f"{output}/band_moves")
    return scores_df


def score_custom(
    spark: SparkSession, mails: str, factors: str, output: str
) -> DataFrame:
    """Write custom factor scores to `output/scores` and invalid factors to `dead_factors`."""
    records_df = read_mail_records(spark, mails)
    definitions_df = catalog.read_checked(spark, factors, "custom_factors")
    return write_tables(
        output,
        scores=custom_factors.score_with_custom_factors(records_df, definitions_df),
        dead_factors=custom_factors.find_invalid_factors(definitions_df),
    )["scores"]


def summarize_days(
    spark: SparkSession,
    mails: str,
    output: str,
    responses: str | None = None,
    days: list[date] | None = None,
) -> DataFrame:
    """Write `output/daily_summary`, partitioned by day. With `days`, overwrite only those days."""
    summary_df = corpus.daily_summary(
        catalog.read_checked(spark, mails, "mails"),
        read_responses(spark, responses),
        days,
    )
    table = Table(
        spark, f"{output}/daily_summary", key=["mail_day"], partition_by=["mail_day"]
    )
    if not days:
        return table.replace(summary_df)
    stale_df = (
        table.read().filter(col("mail_day").isin(days)) if table.exists() else None
    )
    table.write(summary_df, table.next_batch, replacing=stale_df)
    return table.read()


def summarize_reach(spark: SparkSession, mails: str, output: str) -> DataFrame:
    """Write one sketch per host and day to `output/daily_reach` and estimate reach from them."""
    sketches_df = build_daily_reach_sketches(
        catalog.read_checked(spark, mails, "mails")
    )
    return estimate_total_reach(write_table(sketches_df, f"{output}/daily_reach"))


def _write_file_report(
    spark: SparkSession,
    source: str,
    responses: str | None,
    weights: WeightsSource,
    build_report: Callable[..., DataFrame],
    output: str,
    table_name: str,
) -> DataFrame:
    eml_source = files.open_eml(spark, source)
    factor_weights = read_weights(spark, weights)
    heuristic_df = with_heuristic_graph(
        with_mail_tests(parse_messages(eml_source.files), factor_weights)
    )
    responses_df = prefilter(
        read_responses(spark, responses), eml_source.ids, "mail_id"
    )
    passthrough_columns = (
        "path",
        "reason",
        *reports.REPORTED_COLUMNS,
        *pending_columns(factor_weights),
    )
    report_df = build_report(
        override_with_answers(heuristic_df, responses_df, *passthrough_columns),
        "path",
        "reason",
        weights=factor_weights,
    )
    return write_with_quarantine(
        report_df, output, table_name, EML_KEY_COLUMNS, eml_source.skipped
    )
