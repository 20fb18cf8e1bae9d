"""Test helpers for building input rows and comparing results."""

import json
import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurewatch.plans import duckdb_sql
from lurewatch.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)

EMPTY_GRAPH = {
    "claimed_identity": None,
    "requested_action": None,
    "urgency_signals": [],
    "authority_signals": [],
    "payload_targets": [],
}

# Synthetic messages: the phishing text triggers all five factors, the benign text triggers none.
PHISHING_TEXT = (
    "URGENT from the Security Team: click https://portal.example/login today"
)
BENIGN_TEXT = "Lunch is at noon."


@contextmanager
def session_settings(spark: SparkSession, settings: dict):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def planned_as_large(spark: SparkSession):
    """Force large-data code paths on small inputs: Arrow search, no broadcast, salted keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.lurewatch.termSearch": "arrow",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr("lurewatch.operators.joins.ROWS_PER_SALT", 5)
        patch.setattr("lurewatch.operators.frames.MIN_SPLIT_BYTES", 0)
        yield


def at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def mail(mail_id: int, body: str = BENIGN_TEXT, seconds: float = 0, **columns) -> dict:
    defaults = {"mailbox_id": 1, "sender": "ann@home.example", "attachments": []}
    return dict(
        defaults, mail_id=mail_id, body_text=body, received_at=at(seconds), **columns
    )


def make_reply_json(**fields) -> str:
    return json.dumps({**EMPTY_GRAPH, **fields})


def make_model_response(
    response_id: int, mail_id: int, text: str | None, seconds: float = 1, **columns
) -> dict:
    row = {
        "response_id": response_id,
        "mail_id": mail_id,
        "response": text,
        "attempt": 1,
    }
    return {**row, "responded_at": at(seconds), **columns}


def create_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a standard table name or a DDL string."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def create_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_rows(path: Path, schema: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def write_corrupt_file(path: Path) -> Path:
    """Write a file with an invalid checksum so that the file system fails to read it."""
    path.write_bytes(b"From: someone\n\nsomething")
    path.with_name(f".{path.name}.crc").write_bytes(b"crc\x00\x00\x00\x02\x00oops")
    return path


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def by_key(df: DataFrame, key: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def apply_column_function(
    spark: SparkSession, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to a list of values and return the results in order."""
    input_df = create_df(
        spark, f"value {data_type}", [{"value": value} for value in values]
    )
    return [
        row["out"]
        for row in collect_rows(input_df.select(function(input_df.value).alias("out")))
    ]


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def get_shuffled_columns(plan: str) -> str:
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs
    return "".join(exchange_inputs)


def find_plan_nodes(df: DataFrame, name_prefix: str) -> list:
    """Return the physical plan nodes matching a name prefix. Adaptive execution must be off."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        matches += [node] if node.nodeName().startswith(name_prefix) else []
        stack += map(node.children().apply, range(node.children().size()))
    return matches


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run the DuckDB version of a query and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return (
            connection.sql(duckdb_sql.build_statement(query))
            .to_arrow_table()
            .to_pylist()
        )


def assert_same_rows(result: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, tolerating float differences from summation order."""

    def get_sort_key(row: dict) -> list:
        values = (row[name] for name in sorted(row) if not isinstance(row[name], float))
        return [repr(v.timestamp() if isinstance(v, datetime) else v) for v in values]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    actual = sorted(
        result if isinstance(result, list) else collect_rows(result), key=get_sort_key
    )
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=get_sort_key), strict=False
    ):
        assert actual_row == {
            name: approx_if_float(value) for name, value in expected_row.items()
        }
    assert len(actual) == len(expected)
