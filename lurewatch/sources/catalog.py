"""Standard input tables, stored as `<name>.parquet` files or directories in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.schemas import TABLE_SCHEMAS, require_columns
from lurewatch.sources import storage
from lurewatch.sources.buckets import read_stored
from lurewatch.sources.tables import COMMIT_GLOB

# Process a backlog in micro-batches of about this size to limit the work lost on interruption.
MICRO_BATCH_BYTES = 64 * 2**30

# By default the file source silently ignores files over a week older than the latest one seen.
_UNLIMITED_FILE_AGE = "3650000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named standard tables from `data_dir`."""
    return [load(spark, data_dir, name) for name in names]


def read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the table at `path` and validate it against the named standard table's schema."""
    return require_columns(
        read_stored(spark, path), TABLE_SCHEMAS[name], f"The {name} table at {path}"
    )


def read_stream(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving at `path` as a stream with a standard table's schema.

    The path may be a log that another job appends to. When that log's commits are compacted, its
    rows are read again, like any other redelivery.
    """
    storage.require_path(spark, path)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    pattern = storage.literal_glob(path)
    if storage.is_file(spark, path):
        # The file source accepts a directory or a glob, but not a plain file path.
        pattern = f"{storage.literal_glob(path[:-1])}[{path[-1]}]"
    elif storage.glob_paths(spark, path, COMMIT_GLOB):
        pattern = f"{pattern}/{COMMIT_GLOB}"
    return reader.parquet(pattern)


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from `data_dir` as a stream."""
    return read_stream(spark, table_path(data_dir, name), name)
