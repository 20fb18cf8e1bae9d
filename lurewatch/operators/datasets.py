"""Parse and validate labelled texts from user-supplied CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    trim,
    when,
)

from lurewatch.functions import delimited
from lurewatch.functions.text import empty_to_null
from lurewatch.operators.frames import with_columns_once, rebalance
from lurewatch.schemas import UNREADABLE

LABELS = (0, 1)
CSV_COLUMNS = ("text_id", "text", "label", "subtype")


def usable(texts: DataFrame) -> DataFrame:
    """Return rows valid for training and evaluation: non-null text and a label of 0 or 1."""
    return texts.filter(col("text").isNotNull() & col("label").isin(*LABELS))


def find_unusable_rows(texts: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with a `reason`."""
    return with_unusable_reason(texts).filter(col("reason").isNotNull())


def with_unusable_reason(texts: DataFrame) -> DataFrame:
    """Add the validation failure `reason`, which is null for usable rows."""
    return texts.withColumn("reason", _unusable_reason())


def check_headers(files: DataFrame) -> DataFrame:
    """Add each file's header `layout`, and a rejection `reason` for invalid files."""
    with_header = with_columns_once(
        files, header=delimited.extract_header_record("content")
    )
    reason = (
        when(col("content").isNull(), UNREADABLE)
        .when(col("content") == "", "empty")
        .when(col("layout.text") == 0, "no_text_column")
        .when(col("layout.label") == 0, "no_label_column")
    )
    return with_layout(with_header).withColumn("reason", reason)


def with_layout(df: DataFrame) -> DataFrame:
    """Replace `header` with a `layout` struct of its width and each known column's position.

    Positions are 1-based; 0 means the column is missing.
    """
    parsed = with_columns_once(
        df, header=transform(delimited.fields("header"), delimited.unquote)
    )
    positions = (
        array_position("header", name).cast("int").alias(name) for name in CSV_COLUMNS
    )
    return with_columns_once(
        parsed, layout=struct(size("header").alias("width"), *positions)
    ).drop("header")


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Apply `parse_records` to files whose full text is in a `content` column."""
    exploded = posexplode(delimited.split_records("content")).alias("row_no", "record")
    records = (
        check_headers(files)
        .filter("reason IS NULL")
        .select("dataset_id", "layout", exploded)
    )
    return parse_records(
        rebalance(records.filter("row_no > 0"), "dataset_id", "row_no")
    )


def parse_records(records: DataFrame, keep_quoted_empty: bool = False) -> DataFrame:
    """Parse each `record` into typed columns with a validation `status`.

    Records whose `layout` lacks a text or label column are dropped. `text_id` is null unless the
    file has that column. Empty fields become null; with `keep_quoted_empty`, a quoted empty field
    becomes the empty string, matching Spark's CSV writer.
    """

    def extract_field(name: str) -> Column:
        field = get("fields", col("layout")[name] - 1)
        if keep_quoted_empty:
            return delimited.unquote(empty_to_null(field))
        return empty_to_null(delimited.unquote(field))

    accepted = records.filter("layout.text > 0 AND layout.label > 0")
    tokenized = accepted.withColumn("fields", delimited.fields("record"))
    label_str = trim("label")
    extra_fields_reason = when(size("fields") > col("layout.width"), "extra_fields")
    return (
        with_columns_once(
            tokenized, **{name: extract_field(name) for name in CSV_COLUMNS}
        )
        .withColumn(
            "label", when(label_str.isin(*map(str, LABELS)), label_str.cast("int"))
        )
        .select(
            "dataset_id",
            col("row_no").cast("bigint"),
            col("text_id").try_cast("bigint"),
            "text",
            "label",
            "subtype",
            coalesce(extra_fields_reason, _unusable_reason(), lit("ok")).alias(
                "status"
            ),
        )
    )


def _unusable_reason() -> Column:
    bad_label = col("label").isNull() | ~col("label").isin(*LABELS)
    return when(col("text").isNull(), "no_text").when(bad_label, "bad_label")
