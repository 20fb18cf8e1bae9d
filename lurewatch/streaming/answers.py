"""Update scores incrementally as language model responses arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from lurewatch.functions import risk
from lurewatch.functions.dates import add_seconds
from lurewatch.functions.risk import Weights
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators import scoring
from lurewatch.operators.answers import is_answered, select_deciding_calls
from lurewatch.operators.frames import (
    run_concurrently,
    deduplicate_mails,
    repartition_if_small,
)
from lurewatch.operators.joins import lookup
from lurewatch.schemas import TABLE_SCHEMAS
from lurewatch.streaming.incremental import (
    MAIL_COLUMNS,
    IncrementalJob,
    get_covering_periods,
    is_within_periods,
)

ANSWER_DEADLINE_SECONDS = 900

_OUTCOME_COLUMNS = ("graph_source", "score", "band")


class LateAnswers(IncrementalJob):
    """Initializes `scores` with heuristic scores and updates it from batches of `model_responses`.

    Each row stores its earliest answer, valid or not. Taking the minimum is idempotent, so replayed
    and out-of-order batches need no deduplication state. The table is plain Parquet bucketed by
    `mail_id`, and a batch reads and rewrites only the buckets of the mails it has answers for.
    """

    first_batch = 1

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        mails: DataFrame,
        weights: Weights = STANDARD_WEIGHTS,
    ):
        super().__init__(spark, output, "scores", weights=weights)
        empty_answers = self._offers(
            spark.createDataFrame([], TABLE_SCHEMAS["model_responses"])
        )
        null_answer = lit(None).cast(
            empty_answers.schema["offered"].dataType.simpleString()
        )
        provisional = self._rescored(
            _with_provisional_score(mails, weights).withColumn("answer", null_answer)
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in provisional.dtypes)
        self.table = self.bucket_folders("scores", schema, sized_for=mails)
        self.table.write(provisional, 0)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self.table.read(
            self.table.touched_by(batch_df.filter(is_answered()))
        )
        merged = existing.join(self._offers(batch_df), "mail_id", "left")
        merged = merged.withColumn("answer", least("answer", "offered")).drop("offered")
        self.table.write(self._rescored(merged), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at", "judged", "answer")

    def _offers(self, responses: DataFrame) -> DataFrame:
        earliest = select_deciding_calls(
            scoring.extract_model_findings(responses, self.weights)
        )
        return earliest.select("mail_id", _answer_struct().alias("offered"))

    def _rescored(self, df: DataFrame) -> DataFrame:
        model_scored_at = when(
            col("graph_source") == "model", col("answer.responded_at")
        )
        derived_columns = {
            "scored_at": coalesce(model_scored_at, "received_at"),
            "escalated": risk.is_high_risk()
            & (col("provisional_score") < risk.HIGH_MIN_SCORE),
        }
        base_df = df.drop(*_OUTCOME_COLUMNS, *derived_columns)
        return _with_outcome(base_df, self.weights).withColumns(derived_columns)


class AnswerJoin(IncrementalJob):
    """Maintains `scores` for streaming mail, using the first answer within 15 minutes of receipt.

    Expects `interleave(mails, responses)` as input. Each mail is published immediately with its
    heuristic score and updated when an on-time answer arrives, so either side may be read first.
    Spark's built-in stream-stream outer join would delay unanswered mail and drop late rows.
    """

    reads = (
        *MAIL_COLUMNS,
        "response_id",
        "model_name",
        "responded_at",
        "error_code",
        "response",
    )

    def __init__(
        self, spark: SparkSession, output: str, weights: Weights = STANDARD_WEIGHTS
    ):
        super().__init__(spark, output, "scores", ["mail_id"], weights)
        self.mails = self.ledger("seen_mail")
        self.answers = self.ledger("seen_answers", "response_id", "responded_at")

    @staticmethod
    def interleave(mails: DataFrame, responses: DataFrame) -> DataFrame:
        """Union both inputs into one stream or batch, in which only responses have a `response_id`."""
        return mails.unionByName(responses, allowMissingColumns=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_mail = col("response_id").isNull()
        rows_by_log = {
            self.mails: _with_provisional_score(batch_df.filter(is_mail), self.weights),
            self.answers: scoring.extract_model_findings(
                batch_df.filter(~is_mail), self.weights
            ),
        }
        mails, answers = run_concurrently(
            self.spark,
            lambda log: log.admit(rows_by_log[log], batch_id, source=batch_df),
            rows_by_log,
        )
        if self.table.exists():
            mails, answers = self._touched_by(mails, answers)
        self.table.write(_score_within_deadline(mails, answers, self.weights), batch_id)

    def _touched_by(
        self, mails: DataFrame, answers: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Read the mails that new rows may affect, and all answers that may meet their deadlines."""
        mail_events = mails.select("mail_id", col("received_at").alias("at"))
        events = mail_events.union(answers.select("mail_id", "responded_at"))
        periods = get_covering_periods(events, "at", ANSWER_DEADLINE_SECONDS)
        affected_ids = events.select("mail_id").distinct()
        return (
            self.mails.read(
                among=affected_ids, where=is_within_periods(periods, "received_at")
            ),
            self.answers.read(where=is_within_periods(periods, "responded_at")),
        )


def _with_provisional_score(mails: DataFrame, weights: Weights) -> DataFrame:
    """Return each mail's `provisional_score` and a `judged` struct of the inputs for rescoring."""
    scored = scoring.with_heuristic_factors(
        repartition_if_small(mails), weights
    ).select(
        "mail_id",
        "received_at",
        risk.score(weights).alias("provisional_score"),
        struct(*scoring.get_scoring_columns(weights)).alias("judged"),
    )
    return deduplicate_mails(scored)


def _score_within_deadline(
    mails: DataFrame, answers: DataFrame, weights: Weights
) -> DataFrame:
    deadline = add_seconds("received_at", ANSWER_DEADLINE_SECONDS)
    matched = lookup(answers, mails.select("mail_id", "received_at"), ["mail_id"])
    on_time = matched.filter(col("responded_at").between(col("received_at"), deadline))
    earliest = select_deciding_calls(on_time).select(
        "mail_id", _answer_struct().alias("answer")
    )
    outcomes = _with_outcome(mails.join(earliest, "mail_id", "left"), weights)
    return outcomes.select("mail_id", "answer.response_id", *_OUTCOME_COLUMNS)


def _answer_struct() -> Column:
    return struct("responded_at", "response_id", "model")


def _with_outcome(df: DataFrame, weights: Weights) -> DataFrame:
    resolved = scoring.apply_model_factors(
        df.select("*", "judged.*", "answer.model"), weights
    )
    return scoring.with_score(resolved, weights).select(*df.columns, *_OUTCOME_COLUMNS)
