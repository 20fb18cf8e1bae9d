"""Publish batch job output as plain Parquet directories that any tool can read and reruns replace.

Output is written to a sibling staging directory and renamed once complete. The previous output is
archived under `_superseded` rather than deleted, leaving cleanup to the owner's retention job.
"""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lurewatch.sources import storage

SUPERSEDED = "_superseded"

# A directory is only replaced if it is empty or contains this marker file.
_OWNERSHIP_MARKER = "_lurewatch"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at a path and return its stored rows."""
    staging_path = new_staging_path(df.sparkSession, path)
    df.write.parquet(staging_path)
    return publish(df.sparkSession, staging_path, path, df.schema)


def new_staging_path(spark: SparkSession, path: str) -> str:
    """Return a new hidden staging path. Raises if `path` has data but no ownership marker."""
    has_data = storage.is_file(spark, path) or storage.glob_paths(spark, path, "*")
    if has_data and not storage.exists(spark, f"{path}/{_OWNERSHIP_MARKER}"):
        raise ValueError(
            f"{path} holds files that are not an earlier result of this job"
        )
    return _unique_sibling_path(path, "_draft-")


def publish(
    spark: SparkSession, staging_path: str, path: str, schema: StructType
) -> DataFrame:
    """Publish a staged Parquet directory as the table at `path` and return its rows."""
    publish_folder(spark, staging_path, path)
    return spark.read.schema(schema).parquet(storage.literal_glob(path))


def publish_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Add the ownership marker to a staged directory of any file format and move it to `path`."""
    storage.write_text(spark, f"{staging_path}/{_OWNERSHIP_MARKER}", "")
    supersede(spark, staging_path, path)


def supersede(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a staged directory to `path`, archiving any existing output under `_superseded`."""
    if storage.exists(spark, path):
        storage.move(spark, path, _unique_sibling_path(path, f"{SUPERSEDED}/"))
    storage.move(spark, staging_path, path)


def _unique_sibling_path(path: str, prefix: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    # Spark treats a directory with = in its name as a partition, even with a leading underscore.
    return posixpath.join(
        parent, f"{prefix}{name.replace('=', '-')}-{uuid.uuid4().hex}"
    )
