"""Render evaluation results as Markdown. Lines are streamed to the file to support any size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession

from lurewatch.functions.metrics import CONFUSION_MATRIX_CELLS
from lurewatch.sources import storage

SECTION_TITLES = {
    "baseline": "Baseline (TF-IDF and logistic regression)",
    "rules": "Rules (intent graph and risk factors)",
}

OVERLAP_WARNING = (
    "No training set was given. The baseline was trained on a random 70 percent of this dataset, "
    "and those training rows were evaluated too, so its figures are optimistic."
)

_METRIC_NAMES = ("precision", "recall", "f1", "support")
_LINES_PER_WRITE = 1000


def write_document(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write lines of text to a file."""
    chunks = (
        "\n".join([*batch, ""]).encode() for batch in batched(lines, _LINES_PER_WRITE)
    )
    storage.write_chunks(spark, path, chunks)


def render_comparison_report(metrics_df: DataFrame, overlap: bool) -> Iterator[str]:
    """Yield report lines comparing both detectors, with rule metrics for each subtype."""
    yield "# Phishing detection report"
    if overlap:
        yield f"\n> {OVERLAP_WARNING}"
    rows = metrics_df.orderBy("line_no").toLocalIterator()
    for is_subtype, group in groupby(rows, lambda row: row.section == "subtype"):
        if is_subtype:
            yield "\n## The rules by subtype"
        named_rows = (
            (SECTION_TITLES.get(row.section, row.subtype), row) for row in group
        )
        yield from _table(
            "Subtype" if is_subtype else "Detector", _METRIC_NAMES, named_rows
        )


def render_profiles_report(metrics_df: DataFrame) -> Iterator[str]:
    """Yield report lines with the metrics and `weights` of each weight profile."""
    yield "# The rules under other weights"
    rows = metrics_df.orderBy("profile", "section", "subtype").toLocalIterator()
    for (profile, weights), group in groupby(rows, attrgetter("profile", "weights")):
        yield f"\n## {_escape_table_cell(profile)}\n"
        yield "Weights: " + ", ".join(
            f"{name} {value}" for name, value in weights.asDict().items()
        )
        named_rows = ((row.subtype, row) for row in group)
        yield from _table(
            "Subtype",
            (*_METRIC_NAMES, *CONFUSION_MATRIX_CELLS, "changed_count"),
            named_rows,
        )


def _table(
    heading: str, metric_names: Sequence[str], rows: Iterable[tuple[str, Row]]
) -> Iterator[str]:
    headers = (metric.replace("_", " ").capitalize() for metric in metric_names)
    yield f"\n| {heading} | {' | '.join(headers)} |"
    yield "|---|" + "--:|" * len(metric_names)
    for name, row in rows:
        yield f"| {_escape_table_cell(name)} | {' | '.join(_escape_table_cell(row[metric]) for metric in metric_names)} |"


def _escape_table_cell(value: str | float) -> str:
    if isinstance(value, float):
        return f"{value:.4f}"
    return " ".join(str(value).splitlines()).replace("|", r"\|")
