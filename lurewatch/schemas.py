"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The intent graph has two nullable strings and three string arrays.
GRAPH_TEXT_FIELDS = ("claimed_identity", "requested_action")
GRAPH_LIST_FIELDS = ("urgency_signals", "authority_signals", "payload_targets")
GRAPH_FIELDS = GRAPH_TEXT_FIELDS + GRAPH_LIST_FIELDS
GRAPH_DDL = ", ".join(
    f"{name} {'array<string>' if name in GRAPH_LIST_FIELDS else 'string'}"
    for name in GRAPH_FIELDS
)

HEADER_COLUMNS = ("sender", "reply_to", "return_path", "subject", "date_header")

# Quarantine reason for files that could not be read.
UNREADABLE = "unreadable"

# Mail record schema shared by the gateway and the ingest jobs.
MAIL_RECORD_DDL = (
    "mail_id bigint, sender string, reply_to string, return_path string, subject string, "
    "date_header string, body_text string, "
    "attachments array<struct<filename: string, mime_type: string>>"
)

TABLE_SCHEMAS = {
    "mails": f"{MAIL_RECORD_DDL}, mailbox_id bigint, received_at timestamp",
    "eml_files": "mail_id bigint, path string, modified_at timestamp, content binary",
    "mbox_files": "mbox_id bigint, path string, modified_at timestamp, content binary",
    "model_responses": (
        "response_id bigint, mail_id bigint, model_name string, attempt int, "
        "responded_at timestamp, latency_ms int, error_code string, response string"
    ),
    "verdicts": (
        "verdict_id bigint, mail_id bigint, decided_at timestamp, label int, subtype string"
    ),
    "train_texts": "text_id bigint, text string, label int, subtype string",
    "test_texts": "text_id bigint, text string, label int, subtype string",
    "dataset_files": "dataset_id bigint, path string, content string",
    "weight_profiles": "profile string, factor string, weight int",
    "custom_factors": "factor string, field_name string, terms array<string>, weight int",
    "mail_arrivals": "arrival_id bigint, mail_id bigint, batch_no int",
    "held_mails": "held_id bigint, mailbox_id bigint, received_at timestamp, sender string",
    "pages": "page_id bigint, url string, html string",
}


def require_columns(df: DataFrame, ddl: str, input_description: str) -> DataFrame:
    """Return `df` unchanged, or raise ValueError listing all missing columns and type mismatches."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in StructType.fromDDL(ddl):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"lacks column {field.name}")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"has {field.name} as {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise ValueError(f"{input_description} {'; '.join(errors)}")
    return df
