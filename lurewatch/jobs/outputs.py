"""Shared writers for job outputs."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lurewatch.operators.baseline import Baseline
from lurewatch.operators.datasets import with_unusable_reason
from lurewatch.operators.frames import run_concurrently, union_all
from lurewatch.operators.row_counts import RowCounts
from lurewatch.sources import storage
from lurewatch.sources.publish import new_staging_path, publish, write_table
from lurewatch.sources.tables import read_table

_ACCEPTED = "accepted"


def write_tables(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the named tables under `output` concurrently and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    written_tables = run_concurrently(
        spark, lambda name: write_table(tables[name], f"{output}/{name}"), tables
    )
    return dict(zip(tables, written_tables, strict=True))


def write_with_quarantine(
    df: DataFrame,
    output: str,
    table_name: str,
    key_columns: Sequence[str],
    get_extra_rejects: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write rows with a null `reason` to the named table and quarantine the keys of the rest.

    Rows are computed and staged once, partitioned by reason. `get_extra_rejects` receives all
    staged rows and returns additional rows to quarantine. Both writes also collect row counts
    for `row_counts.json`.
    """
    spark = df.sparkSession
    path = f"{output}/{table_name}"
    staging_path = new_staging_path(spark, path)
    schema = df.drop("reason").schema
    staged_counts = RowCounts()
    quarantine_counts = RowCounts()
    tagged_df = staged_counts.observe(df).fillna({"reason": _ACCEPTED})
    tagged_df.write.partitionBy("reason").parquet(f"{staging_path}/rows")
    staged_df = spark.read.schema(df.schema).parquet(
        storage.literal_glob(f"{staging_path}/rows")
    )
    rejected_dfs = [
        staged_df.filter(col("reason") != _ACCEPTED).select(*key_columns, "reason")
    ]
    if get_extra_rejects:
        rejected_dfs.append(get_extra_rejects(staged_df))
    write_table(
        quarantine_counts.observe(union_all(rejected_dfs)), f"{output}/quarantine"
    )
    accepted_path = f"{staging_path}/rows/reason={_ACCEPTED}"
    if not storage.exists(spark, accepted_path):
        df.drop("reason").limit(0).write.parquet(accepted_path)
    published_df = publish(spark, accepted_path, path, schema)
    storage.remove(spark, staging_path)
    _write_counts(
        spark, output, {table_name: (staged_counts.accepted, quarantine_counts.refused)}
    )
    return published_df


def quarantine_unusable(output: str, **datasets: DataFrame) -> dict[str, RowCounts]:
    """Write invalid rows from labelled datasets to `output/quarantine`, tagged with `dataset`.

    The same pass counts each dataset's valid rows, and its invalid rows by reason, for
    `row_counts.json`.
    """
    counts = {name: RowCounts() for name in datasets}
    validated_df = union_all(
        counts[name]
        .observe(with_unusable_reason(texts_df))
        .withColumn("dataset", lit(name))
        for name, texts_df in datasets.items()
    )
    write_table(validated_df.filter("reason IS NOT NULL"), f"{output}/quarantine")
    totals = {name: (count.accepted, count.refused) for name, count in counts.items()}
    _write_counts(validated_df.sparkSession, output, totals)
    return counts


def save_model(spark: SparkSession, model: Baseline, path: str) -> None:
    """Save a fitted baseline as a table of terms, IDF values and coefficients."""
    write_table(model.to_frame(spark), path)


def load_model(spark: SparkSession, path: str) -> Baseline:
    """Load a baseline from the `model` table written by a training job."""
    return Baseline.from_frame(read_table(spark, path))


def _write_counts(
    spark: SparkSession, output: str, totals: dict[str, tuple[int, dict]]
) -> None:
    report = {
        name: {"accepted": accepted, "refused": rejected}
        for name, (accepted, rejected) in totals.items()
    }
    storage.write_text(spark, f"{output}/row_counts.json", json.dumps(report, indent=2))
