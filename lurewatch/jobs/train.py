"""Train the baseline model and save it to `output/model` for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lurewatch.functions.metrics import CONFUSION_MATRIX_CELLS
from lurewatch.jobs.inputs import read_labelled, read_mail_records
from lurewatch.jobs.outputs import quarantine_unusable, write_tables
from lurewatch.operators import detectors, splits
from lurewatch.operators.baseline import fit_baseline
from lurewatch.operators.datasets import usable
from lurewatch.operators.evaluation import compute_metrics
from lurewatch.operators.frames import cached, run_concurrently, union_all
from lurewatch.operators.subtypes import tag_subtypes
from lurewatch.operators.verdicts import score_labelled_mails
from lurewatch.sources import catalog, storage
from lurewatch.sources.publish import write_table
from lurewatch.sources.scratch import materialize

# Spark writer options for RFC 4180: escape quotes by doubling them and do not trim values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Each CSV file is read by a single task, so large datasets are split across many files.
ROWS_PER_CSV_FILE = 50_000


def train_and_test(
    spark: SparkSession, train: str, test: str, output: str
) -> DataFrame:
    """Fit on `train`, evaluate on `test`, and write `metrics` and `sample_predictions`."""
    train_df = read_labelled(spark, train)
    test_df = read_labelled(spark, test)
    model = fit_baseline(usable(train_df))
    counts = quarantine_unusable(output, train=train_df, test=test_df)
    n_rejected = sum(sum(count.refused.values()) for count in counts.values())
    metrics = compute_metrics(model.predict(usable(test_df)), "pred_label").select(
        lit(counts["train"].accepted).cast("bigint").alias("train_rows"),
        col("support").alias("test_rows"),
        lit(n_rejected).cast("bigint").alias("rejected_rows"),
        lit(len(model.vocabulary.terms)).alias("vocabulary_size"),
        *CONFUSION_MATRIX_CELLS,
        "f1",
    )
    return write_tables(
        output,
        metrics=metrics,
        model=model.to_frame(spark),
        sample_predictions=detectors.sample_predictions(usable(test_df), model),
    )["metrics"]


def split_and_train(
    spark: SparkSession,
    dataset: str,
    output: str,
    train: str | None = None,
    test: str | None = None,
) -> DataFrame:
    """Split a labelled dataset 70/30 into CSV files, then train and evaluate on those files.

    The splits are written to `output/split-<n>/train` and `test`, where n is the run number. If
    the `train` and `test` paths both exist, they are used instead of splitting. Writes `metrics`,
    and `predictions` with each row's split and the predicted probabilities for test rows.
    """
    if train and test and storage.exists(spark, train) and storage.exists(spark, test):
        split_dfs = run_concurrently(
            spark, lambda path: read_labelled(spark, path), [train, test]
        )
    else:
        split_dfs = _write_split(read_labelled(spark, dataset), output)
    train_df, test_df = map(usable, split_dfs)
    model = fit_baseline(train_df)
    test_predictions = model.predict(test_df).select(
        "text_id", "label", lit("test").alias("split"), "probability", "pred_label"
    )
    train_labels = train_df.select("text_id", "label", lit("train").alias("split"))
    with cached(test_predictions):
        return write_tables(
            output,
            predictions=union_all([test_predictions, train_labels]),
            metrics=compute_metrics(test_predictions, "pred_label"),
            model=model.to_frame(spark),
        )["predictions"]


def retrain(spark: SparkSession, mails: str, verdicts: str, output: str) -> DataFrame:
    """Train and evaluate on a chronological split of analyst-labelled mails.

    Writes `metrics`, and `predictions` with both the rule-based score and the model probability.
    """
    labelled = score_labelled_mails(
        detectors.with_classifier_text(catalog.read_checked(spark, mails, "mails")),
        catalog.read_checked(spark, verdicts, "verdicts"),
        "received_at",
        "text",
    ).select("mail_id", "received_at", "text", "label", "score")
    split_df = splits.with_time_split(materialize(labelled, "labelled-mail"))
    model = fit_baseline(split_df.filter("in_training"))
    scored = model.predict(split_df.filter("NOT in_training"))
    with cached(
        scored.select("mail_id", "label", "score", "probability", "pred_label")
    ) as preds:
        return write_tables(
            output,
            predictions=preds,
            metrics=compute_metrics(preds, "pred_label"),
            model=model.to_frame(spark),
        )["predictions"]


def tag_mails(spark: SparkSession, train: str, mails: str, output: str) -> DataFrame:
    """Tag each mail using subtypes learned from `train`, and write `tags` and `subtype_bands`."""
    tags = tag_subtypes(
        usable(read_labelled(spark, train)), read_mail_records(spark, mails)
    )
    tags = write_table(tags, f"{output}/tags")
    counts = tags.groupBy("subtype", "band").agg(F.count("*").alias("mail_count"))
    write_table(counts, f"{output}/subtype_bands")
    return tags


def _write_split(labelled: DataFrame, output: str) -> list[DataFrame]:
    """Write this run's `train` and `test` splits as CSV and read them back."""
    spark = labelled.sparkSession
    split_df = splits.with_stratified_split(labelled)
    split_dir = (
        f"{output}/split-{len(storage.glob_paths(spark, output, 'split-*')) + 1}"
    )

    def write_and_reload(split_name: str) -> DataFrame:
        path = f"{split_dir}/{split_name}"
        subset = split_df.filter(col("split") == split_name).drop("split")
        subset.write.option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(
            path, **CSV_OPTIONS
        )
        return read_labelled(spark, path)

    return run_concurrently(spark, write_and_reload, ["train", "test"])
