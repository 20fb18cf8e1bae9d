"""Validate replies in the LLM call log and select one answer per mail."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from lurewatch.functions import replies
from lurewatch.functions.text import UNKNOWN
from lurewatch.operators.frames import (
    deduplicate_mails,
    with_columns_once,
    repartition_if_small,
)
from lurewatch.operators.intent import with_heuristic_graph
from lurewatch.schemas import GRAPH_FIELDS


def is_answered() -> Column:
    """Return true for calls that completed without an error, even if the reply is invalid."""
    return col("error_code").isNull()


def is_valid() -> Column:
    """Return true where `status` marks the reply as containing a valid graph. Never null."""
    return col("status").eqNullSafe("valid")


def model_label() -> Column:
    """Return `model_name` for reports, replacing nulls with `UNKNOWN`."""
    return coalesce("model_name", lit(UNKNOWN)).alias("model_name")


def graph_source(from_model: Column) -> Column:
    """Label the source of a mail's graph as `model` or `heuristic`."""
    return when(from_model, "model").otherwise("heuristic")


def with_validation(calls: DataFrame) -> DataFrame:
    """Add `fence`, `status` and `graph` columns. `graph` is null unless the reply is valid."""
    parsed = with_columns_once(
        calls, _payload=replies.tag_strings(replies.extract_reply_payload("response"))
    )
    parsed = parsed.withColumn("_payload", replies.blank_long_keys("_payload"))
    parsed = parsed.withColumn("_payload", replies.truncate_deep_nesting("_payload"))
    parsed = with_columns_once(parsed, _fields=replies.extract_raw_fields("_payload"))
    parsed = with_columns_once(parsed, graph=replies.parse_graph_fields("_fields"))
    status = when(is_answered(), replies.reply_status("_payload", "_fields", "graph"))
    output_cols = {
        "fence": replies.detect_fence_type("response"),
        "graph": when(is_valid(), col("graph")),
    }
    return (
        with_columns_once(parsed, status=status)
        .withColumns(output_cols)
        .drop("_payload", "_fields")
    )


def validated_replies(responses: DataFrame) -> DataFrame:
    """Return `fence` and `status` per answered call, keeping `response` only if it is invalid."""
    invalid_response = when(~is_valid(), col("response")).alias("response")
    return (
        with_validation(repartition_if_small(responses.filter(is_answered())))
        .select("response_id", "mail_id", "fence", "status", invalid_response)
        .dropDuplicates(["response_id"])
    )


def select_deciding_calls(calls: DataFrame) -> DataFrame:
    """Select each mail's earliest answered call, falling back to its earliest failed call.

    Spark keeps only the first row per mail before the shuffle, so even a mail with many calls
    shuffles just one row per input partition.
    """
    failed_last = [~is_answered()] if "error_code" in calls.columns else []
    window = Window.partitionBy("mail_id").orderBy(
        *failed_last, "responded_at", "response_id"
    )
    return (
        calls.withColumn("_turn", row_number().over(window))
        .filter("_turn = 1")
        .drop("_turn")
    )


def get_earliest_answers(responses: DataFrame) -> DataFrame:
    """Return each mail's earliest answer with validation columns, even if it is invalid."""
    return select_deciding_calls(
        with_validation(repartition_if_small(responses.filter(is_answered())))
    )


def resolve_graphs(
    mails: DataFrame, responses: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return one graph per mail: the model's if its answer is valid, otherwise the heuristic one.

    Fields from the two sources are never mixed. Besides the graph fields and `keep_cols`, the
    result includes `graph_source`, the answer's `response_id` and `status`, and `fallback_reason`.
    """
    heuristic_df = with_heuristic_graph(repartition_if_small(mails)).select(
        "mail_id", *keep_cols, *GRAPH_FIELDS
    )
    return override_with_answers(deduplicate_mails(heuristic_df), responses, *keep_cols)


def override_with_answers(
    heuristic_df: DataFrame, responses: DataFrame, *keep_cols: str
) -> DataFrame:
    """Like `resolve_graphs`, but for deduplicated mails that already have a heuristic graph."""
    calls = select_deciding_calls(with_validation(repartition_if_small(responses)))
    return (
        heuristic_df.select("mail_id", *keep_cols, *GRAPH_FIELDS)
        .join(
            calls.select("mail_id", "response_id", "status", "graph"), "mail_id", "left"
        )
        .select(
            "mail_id",
            *keep_cols,
            graph_source(is_valid()).alias("graph_source"),
            when(col("status").isNotNull(), col("response_id")).alias("response_id"),
            "status",
            when(col("response_id").isNull(), "not_asked")
            .when(col("status").isNull(), "calls_failed")
            .when(~is_valid(), "invalid_answer")
            .alias("fallback_reason"),
            *(
                when(is_valid(), col("graph")[field]).otherwise(col(field)).alias(field)
                for field in GRAPH_FIELDS
            ),
        )
    )
