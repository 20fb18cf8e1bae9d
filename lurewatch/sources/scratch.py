"""Materialize intermediate results in the cluster's shared directory to survive executor loss."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lurewatch.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{_shared_folder(spark)}/lurewatch/{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, purpose: str, rows_per_file: int | None = None, **write_options
) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage like `checkpoint`. Downstream steps also get column pruning and
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    size_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**size_options).parquet(path, **write_options)
    _scoped_scratch_paths.get([]).append(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate data it materialized."""
    with tidy_scope(spark):
        result_df = materialize(build(), purpose)
        _scoped_scratch_paths.get().remove(_materialized_paths[result_df])
    _scoped_scratch_paths.get([]).append(_materialized_paths[result_df])
    return result_df


def read_materialized_files(materialized_df: DataFrame, files: list[str]) -> DataFrame:
    """Read a subset of the `inputFiles` of a DataFrame returned by `materialize`."""
    paths = (storage.literal_glob(unquote(file)) for file in files)
    return materialized_df.sparkSession.read.schema(materialized_df.schema).parquet(
        *paths
    )


def delete_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in materialized_dfs:
        storage.remove(df.sparkSession, _materialized_paths.pop(df))


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up the shuffle files of completed stages."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def tidy_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data written by `materialize` within this context.

    Data materialized outside such a context is retained, like Spark checkpoints, because a lazily
    evaluated result may still depend on it.
    """
    created_paths: list[str] = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            storage.remove(spark, path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='lurewatch-')}"
