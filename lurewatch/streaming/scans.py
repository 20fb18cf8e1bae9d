"""Score files and mail as they arrive."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when
from pyspark.sql.streaming import StreamingQuery

from lurewatch.functions.risk import Weights
from lurewatch.jobs.outputs import load_model, save_model, write_tables
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators.baseline import Baseline
from lurewatch.operators.detectors import with_classifier_text
from lurewatch.operators.frames import deduplicate_mails, repartition_if_small
from lurewatch.operators.joins import prefilter
from lurewatch.operators.messages import parse_messages
from lurewatch.operators.scoring import with_offline_score
from lurewatch.sources import files
from lurewatch.sources.scratch import materialize, tidy_scope
from lurewatch.sources.tables import Table, read_table
from lurewatch.sources.weights import pin_weights
from lurewatch.streaming.incremental import (
    MAIL_COLUMNS,
    IncrementalJob,
    DeduplicatedLog,
    trigger,
)

_CURRENT_SCANS_SCHEMA = (
    "path string, mail_id bigint, modified_at timestamp, versions bigint, sender string, "
    "subject string, score int, band string"
)


class FileScans(IncrementalJob):
    """Appends one scan result per incoming `eml_files` row to `results`."""

    def __init__(
        self, spark: SparkSession, output: str, weights: Weights = STANDARD_WEIGHTS
    ):
        super().__init__(spark, output, "results", weights=weights)
        self.quarantine = self.side_table("quarantine")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        scanned = materialize(
            _scan_files(repartition_if_small(batch_df), self.weights), "scans"
        )
        self.table.write(
            _quarantine_invalid(scanned, self.quarantine, batch_id), batch_id
        )


@dataclass(frozen=True)
class DropFolderScans:
    """Scans every version of each file in a drop folder. Files must be moved in only once complete.

    Spark's file source keeps its listing on the driver and would miss overwritten files. Here each
    stream offset is one poll instead: the executors list the folder, and Spark's state store drops
    previously seen file versions, regardless of age. A poll that finds new versions writes one
    `batch=` partition to both `results` and `quarantine`.
    """

    spark: SparkSession
    output: str
    folder: str
    weights: Weights = field(default_factory=STANDARD_WEIGHTS.copy)

    def follow(self, every: str | None = None) -> StreamingQuery:
        """Start polling at an interval such as '1 minute', or poll once if none is given."""
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        polls = rate_reader.load(rowsPerBatch=1, numPartitions=1)
        new_versions = deduplicate_mails(files.list_eml(polls, self.folder))
        scanned = _scan_files(
            files.read_listed_eml(new_versions), self.weights, "length"
        )
        reason = when(files.is_too_large(), files.TOO_LARGE).otherwise(col("reason"))
        pin_weights(self.spark, self.output, self.weights)
        return (
            scanned.withColumn("reason", reason)
            .drop("length")
            .writeStream.foreachBatch(self._publish)
            .trigger(**trigger(every))
            .start(checkpointLocation=f"{self.output}/checkpoint")
        )

    def poll(self) -> DataFrame:
        """Scan new file versions in the folder, and return all results so far."""
        self.follow().awaitTermination()
        return read_table(self.spark, f"{self.output}/results").drop("batch")

    def _publish(self, scanned: DataFrame, batch_id: int) -> None:
        # A poll replayed after a restart lists the folder again and overwrites its state and output.
        with tidy_scope(self.spark):
            scanned = materialize(scanned, "scans")
            if batch_id == 0 or not scanned.isEmpty():
                paths = (
                    f"{table}/batch={batch_id}" for table in ("results", "quarantine")
                )
                write_tables(
                    self.output,
                    **dict(zip(paths, _split_valid_invalid(scanned), strict=True)),
                )


class CurrentFileScans(IncrementalJob):
    """Maintains `current_scans`, the scan result for the latest readable version of each path."""

    def __init__(
        self, spark: SparkSession, output: str, weights: Weights = STANDARD_WEIGHTS
    ):
        super().__init__(spark, output, "current_scans", weights=weights)
        self.table = self.bucket_folders(
            "current_scans", _CURRENT_SCANS_SCHEMA, key="path"
        )
        self.seen = self.ledger("seen_versions", "mail_id", "modified_at")
        self.quarantine = self.side_table("quarantine")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen = self.seen.admit(
            batch_df.select("mail_id", "path", "modified_at"), batch_id
        )
        result_columns = ("sender", "subject", "score", "band")
        latest = F.max(struct("modified_at", "mail_id", *result_columns))
        aggregations = {
            "mail_id": latest["mail_id"],
            "modified_at": latest["modified_at"],
            "versions": F.sum("versions"),
            **{name: latest[name] for name in result_columns},
        }
        scanned = _scan_files(
            repartition_if_small(prefilter(batch_df, unseen, "mail_id")),
            self.weights,
            "modified_at",
        )
        scanned = materialize(scanned.join(unseen, "mail_id", "left_semi"), "scans")
        valid_df = _quarantine_invalid(scanned, self.quarantine, batch_id)
        versions = valid_df.withColumn("versions", lit(1)).select("path", *aggregations)
        combined = self.table.read(self.table.touched_by(valid_df)).unionByName(
            versions
        )
        current = combined.groupBy("path").agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        self.table.write(current, batch_id)


class BaselineScores(IncrementalJob):
    """Appends the baseline model's probability for each incoming mail to `scores`, once per mail.

    The first run saves the given model alongside the scores. Every run scores with that copy, so
    a restart cannot mix predictions from different models in one table.
    """

    reads = MAIL_COLUMNS

    def __init__(self, spark: SparkSession, output: str, model: Baseline | None = None):
        super().__init__(spark, output, "scores")
        self.table = DeduplicatedLog(spark, self.table.path, "mail_id", "received_at")
        model_table = Table(spark, f"{output}/model")
        if model and not model_table.exists():
            save_model(spark, model, model_table.path)
        self.model = load_model(spark, model_table.path)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        scores = self.model.predict(
            with_classifier_text(repartition_if_small(batch_df))
        ).select("mail_id", "received_at", "known_terms", "probability", "pred_label")
        self.table.admit(scores, batch_id, source=batch_df)

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")


def _scan_files(
    eml_files: DataFrame, weights: Weights, *extra_columns: str
) -> DataFrame:
    return with_offline_score(parse_messages(eml_files), weights).select(
        "mail_id",
        "path",
        *extra_columns,
        "sender",
        "subject",
        size("links").alias("link_count"),
        size("attachments").alias("attachment_count"),
        "score",
        "band",
        "reason",
    )


def _split_valid_invalid(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scan results into valid rows and rows to quarantine."""
    invalid_df = scanned.filter("reason IS NOT NULL").select(
        "mail_id", "path", "reason"
    )
    return scanned.filter("reason IS NULL").drop("reason"), invalid_df


def _quarantine_invalid(
    scanned: DataFrame, quarantine: Table, batch_id: int
) -> DataFrame:
    valid_df, invalid_df = _split_valid_invalid(scanned)
    quarantine.write(invalid_df, batch_id)
    return valid_df
