"""Tables hash-bucketed by key, so that all rows for a mail are co-located.

Static tables use Spark bucketing on `mail_id`, so two with the same bucket count join without a
shuffle. Mutable tables have one partition directory per bucket, and each batch overwrites only the
affected partitions. Other readers can treat both layouts as plain Parquet.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lurewatch.functions.terms import sql_literal
from lurewatch.operators.frames import MAX_TASK_BYTES, input_bytes
from lurewatch.sources import storage
from lurewatch.sources.publish import new_staging_path, publish, supersede
from lurewatch.sources.tables import read_table

BUCKET_KEY = "mail_id"
MIN_BUCKETS = 8

_BATCH_GLOB = "_batch-*"
_COMPLETE_MARKER = "_complete"


def choose_bucket_count(spark: SparkSession, df: DataFrame | None = None) -> int:
    """Choose one bucket per core (at least `MIN_BUCKETS`), or more to limit input size per task."""
    size_bytes = 0 if df is None else input_bytes(df) or 0
    return max(
        MIN_BUCKETS, spark.sparkContext.defaultParallelism, size_bytes // MAX_TASK_BYTES
    )


def write_bucketed(df: DataFrame, path: str, n_buckets: int) -> DataFrame:
    """Overwrite the table at `path` with one sorted file per bucket and return the new table."""
    spark = df.sparkSession
    staging_path = new_staging_path(spark, path)
    with _temp_table_name(spark) as table_name:
        writer = (
            df.repartition(n_buckets, BUCKET_KEY)
            .write.bucketBy(n_buckets, BUCKET_KEY)
            .sortBy(BUCKET_KEY)
        )
        writer.saveAsTable(
            table_name, "parquet", path=storage.qualify_path(spark, staging_path)
        )
    storage.write_text(spark, f"{staging_path}/_buckets-{n_buckets}", "")
    publish(spark, staging_path, path, df.schema)
    return read_stored(spark, path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by any job, or a plain Parquet file or directory.

    Tables from `write_bucketed` are read with their bucket spec. A `BucketPartitionedTable` is read
    as of its last complete batch, even if an interrupted write left some buckets in staging.
    """
    if staged_dirs := _list_staged_buckets(spark, path):
        published_dirs = storage.glob_paths(spark, path, "bucket=*")
        bucket_dirs = {
            d.rpartition("/")[2]: d for d in published_dirs + staged_dirs
        }.values()
        return spark.read.parquet(*map(storage.literal_glob, bucket_dirs))
    if storage.glob_paths(spark, path, _BATCH_GLOB):
        return read_table(spark, path).drop("bucket")
    df = read_table(spark, path)
    markers = storage.glob_paths(spark, path, "_buckets-*")
    if not markers:
        return df
    n_buckets = int(markers[0].rpartition("-")[2])
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {n_buckets} BUCKETS "
            f"LOCATION {sql_literal(storage.qualify_path(spark, path))}"
        )
        return spark.table(table_name)


class BucketPartitionedTable:
    """A mutable table with one `bucket=<n>` partition per hash bucket of `key`.

    Each batch is written in full to a hidden staging directory, then its buckets are moved into
    place. Interrupted moves are completed on restart. Replaced buckets are moved to
    `_superseded`. An existing table keeps the bucket count it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        n_buckets: int,
        key: str = BUCKET_KEY,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.n_buckets = n_buckets
        self.key = key
        self.next_batch = 0
        self._own_draft: str | None = None
        if staging_path := _last_complete_batch(spark, path):
            self._move_into_place(staging_path)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.next_batch > 0

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in `df` hash to."""
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default) without listing files in the others."""
        bucket_glob = "*" if buckets is None else f"{{{','.join(map(str, buckets))}}}"
        bucket_dirs = storage.glob_paths(self.spark, self.path, f"bucket={bucket_glob}")
        if not bucket_dirs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *map(storage.literal_glob, bucket_dirs)
        )

    def write(
        self, df: DataFrame, batch_id: int, buckets: Collection[int] = ()
    ) -> None:
        """Write `df`, overwriting `buckets` and any other buckets that its keys hash to.

        Batches that are already committed are skipped, so replay after a restart is idempotent.
        """
        if batch_id < self.next_batch:
            return
        staging_path = (
            f"{self.path}/_batch-{batch_id:08d}-{self.n_buckets}-{uuid.uuid4().hex}"
        )
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.parquet(staging_path, partitionBy="bucket")
        staged_dirs = storage.glob_paths(self.spark, staging_path, "bucket=*")
        # Empty buckets still get a file so that readers can infer the schema.
        expected_buckets = (
            set(buckets) if staged_dirs or self.exists() else {*buckets, 0}
        )
        for bucket in expected_buckets - {
            int(d.rpartition("=")[2]) for d in staged_dirs
        }:
            df.limit(0).write.parquet(f"{staging_path}/bucket={bucket}")
        storage.write_text(self.spark, f"{staging_path}/{_COMPLETE_MARKER}", "")
        self._move_into_place(staging_path)
        # The emptied staging directory is the commit record, so delete this run's previous one.
        if self._own_draft:
            storage.remove(self.spark, self._own_draft)
        self._own_draft = staging_path

    def _move_into_place(self, staging_path: str) -> None:
        for bucket_dir in storage.glob_paths(self.spark, staging_path, "bucket=*"):
            supersede(
                self.spark, bucket_dir, f"{self.path}/{bucket_dir.rpartition('/')[2]}"
            )
        _, batch_id, n_buckets, _ = staging_path.rsplit("-", 3)
        self.next_batch, self.n_buckets = int(batch_id) + 1, int(n_buckets)

    def _bucket(self) -> Column:
        return pmod(F.hash(self.key), lit(self.n_buckets))


def _last_complete_batch(spark: SparkSession, path: str) -> str:
    markers = storage.glob_paths(spark, path, f"{_BATCH_GLOB}/{_COMPLETE_MARKER}")
    return max(markers, default="").rpartition("/")[0]


def _list_staged_buckets(spark: SparkSession, path: str) -> list[str]:
    staging_path = _last_complete_batch(spark, path)
    return storage.glob_paths(spark, staging_path, "bucket=*") if staging_path else []


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    The data files remain, so DataFrames that read them stay valid.
    """
    table_name = f"lurewatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
