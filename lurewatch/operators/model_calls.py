"""Build pending intent graph requests and send them to a hosted language model."""

import sys
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    lit,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lurewatch.functions import prompts
from lurewatch.operators.answers import is_answered
from lurewatch.operators.frames import is_partitioned_by, deduplicate_mails
from lurewatch.operators.intent import texts_as_mails, with_links
from lurewatch.operators.joins import lookup
from lurewatch.schemas import HEADER_COLUMNS

MAX_ATTEMPTS = 3

# Placeholder sender used in prompts for texts without headers.
TEXT_SENDER = "unknown@example.com"

_CALL_SCHEMA = pa.schema(
    {
        "mail_id": pa.int64(),
        "attempt": pa.int32(),
        "responded_at": pa.timestamp("us", "UTC"),
        "latency_ms": pa.int32(),
        "error_code": pa.string(),
        "response": pa.string(),
    }
)


def pending_requests(mails: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a prompt for each unanswered mail with fewer than `MAX_ATTEMPTS` failed calls.

    A bucketed `mails` table is not shuffled.
    """
    call_status = responses.groupBy("mail_id").agg(
        bool_or(is_answered()).alias("answered"),
        count_distinct(when(~is_answered(), col("response_id"))).alias("failures"),
    )
    failures = zeroifnull("failures")
    is_pending = ~col("answered").eqNullSafe(True) & (failures < MAX_ATTEMPTS)
    prompt_columns = [
        name
        for name in (*HEADER_COLUMNS, "body_text", "links")
        if name in mails.columns
    ]
    join = DataFrame.join if is_partitioned_by(mails, "mail_id") else lookup
    pending = join(
        mails.select("mail_id", *prompt_columns), call_status, ["mail_id"], "left"
    ).where(is_pending)
    requests = with_links(deduplicate_mails(pending)).select(
        "mail_id",
        (failures + 1).cast("int").alias("next_attempt"),
        prompts.mail_block(col("links")).alias("mail_block"),
    )
    return requests.withColumn("prompt", prompts.prompt("mail_block"))


def pending_text_requests(texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Build pending requests for labelled texts, whose calls are logged under their `text_id`."""
    headers = dict.fromkeys(HEADER_COLUMNS, lit("")) | {"sender": lit(TEXT_SENDER)}
    mails = texts_as_mails(texts).withColumns({**headers, "mail_id": col("text_id")})
    return pending_requests(mails, responses).withColumnRenamed("mail_id", "text_id")


def call_model(
    requests: DataFrame,
    send_prompt: Callable[[str], str | None],
    model_name: str,
    backoff_seconds: float = 1.0,
    calls_per_task: int = 8,
) -> DataFrame:
    """Call `send_prompt` for each request and log every call using the `model_responses` schema.

    A call that raises is logged with its error and retried with exponential backoff. Each task
    runs `calls_per_task` concurrent calls, so the partitioning of `requests` determines the load
    on the service. Every action on the result calls the model again: write it, then read it back.
    """

    def call_with_retries(mail_id: int, first_attempt: int, prompt: str) -> list[dict]:
        calls = []
        for attempt in range(first_attempt, MAX_ATTEMPTS + 1):
            if calls:
                time.sleep(backoff_seconds * 2 ** (attempt - 2))
            calls.append(
                {
                    "mail_id": mail_id,
                    "attempt": attempt,
                    **_timed_call(send_prompt, prompt),
                }
            )
            if "response" in calls[-1]:
                break
        return calls

    def drain_queue(queue: deque) -> list[dict]:
        calls = []
        for request in iter(queue.popleft, None):
            calls += call_with_retries(*request)
        return calls

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                # The threads share one queue, terminated by one None sentinel per thread.
                queue = deque(zip(*batch.to_pydict().values(), strict=True))
                queue += [None] * calls_per_task
                calls = pool.map(drain_queue, [queue] * calls_per_task)
                yield pa.RecordBatch.from_pylist(
                    list(chain.from_iterable(calls)), _CALL_SCHEMA
                )

    call_args = requests.select("mail_id", "next_attempt", "prompt")
    return call_args.mapInArrow(
        process_partition, from_arrow_schema(_CALL_SCHEMA)
    ).select(
        xxhash64("mail_id", "attempt", "responded_at").alias("response_id"),
        "mail_id",
        lit(model_name).alias("model_name"),
        *_CALL_SCHEMA.names[1:],
    )


def _timed_call(send_prompt: Callable[[str], str | None], prompt: str) -> dict:
    start_time = time.monotonic()
    try:
        outcome = {"response": send_prompt(prompt)}
    except Exception as error:
        # Record any client exception as a failed call so that it does not fail the whole task.
        outcome = {
            "error_code": str(getattr(error, "code", None) or type(error).__name__)
        }
    latency_ms = int((time.monotonic() - start_time) * 1000)
    return {**outcome, "responded_at": datetime.now(UTC), "latency_ms": latency_ms}


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
