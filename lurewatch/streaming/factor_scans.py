"""Score streaming mail with added factors, against static model responses and verdicts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lurewatch.functions.risk import Weights
from lurewatch.jobs.outputs import write_tables
from lurewatch.operators import scoring
from lurewatch.operators.factor_trials import trial_metrics, trial_scores
from lurewatch.operators.frames import deduplicate_mails
from lurewatch.operators.joins import prefilter
from lurewatch.operators.reports import explode_factors
from lurewatch.sources.publish import write_table
from lurewatch.sources.scratch import materialize, tidy_scope
from lurewatch.sources.tables import read_table
from lurewatch.sources.weights import pin_weights
from lurewatch.streaming.incremental import trigger


@dataclass(frozen=True)
class FactorScans:
    """Appends to `scores` and `breakdown`, and keeps `metrics` up to date.

    Heuristic factors are computed in the stream, and Spark's state store deduplicates by mail ID, so
    a mail counts once however late it is redelivered. Each micro-batch is one `batch=` partition of
    plain Parquet, which is overwritten if the batch is replayed after a restart.
    """

    output: str
    responses: DataFrame
    verdicts: DataFrame
    weights: Weights

    def follow(self, mails: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start scanning a stream, at an interval such as '1 minute' or once for all available data."""
        factors = scoring.with_heuristic_factors(mails, self.weights)
        pin_weights(mails.sparkSession, self.output, self.weights)
        return (
            deduplicate_mails(
                factors.select("mail_id", *scoring.get_scoring_columns(self.weights))
            )
            .writeStream.foreachBatch(self._publish)
            .trigger(**trigger(every))
            .start(checkpointLocation=f"{self.output}/checkpoint")
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        history_path = f"{self.output}/metrics_history"
        with tidy_scope(spark):
            batch_df = materialize(batch_df, "judged-mail")
            scored = scoring.resolve_and_score(
                batch_df, self.responses, self.weights, about=batch_df
            )
            verdicts = prefilter(self.verdicts, batch_df, "mail_id")
            scores = trial_scores(scored, verdicts, self.weights)
            scores = write_table(scores, f"{self.output}/scores/batch={batch_id}")
        previous_metrics = (
            read_table(spark, f"{history_path}/batch={batch_id - 1}")
            if batch_id
            else None
        )
        _, metrics = write_tables(
            self.output,
            **{
                f"breakdown/batch={batch_id}": explode_factors(scores),
                f"metrics_history/batch={batch_id}": trial_metrics(
                    scores, previous_metrics
                ),
            },
        ).values()
        write_table(metrics, f"{self.output}/metrics")
