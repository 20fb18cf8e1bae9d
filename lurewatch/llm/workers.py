"""Run this package's NumPy code in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurewatch.llm.arrays import split_batches_by_size
from lurewatch.operators.frames import repartition_if_small
from lurewatch.sources import storage
from lurewatch.sources.scratch import scratch_path

_contexts_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # When running from an archive, the package was already distributed at submit time.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{scratch_path(spark, 'package')}.zip"
        storage.write_chunks(spark, path, [buffer.getvalue()])
        spark.sparkContext.addPyFile(qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves the same way outside Spark."""
    fs, hadoop_path = storage.locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def row_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a record batch from columns, using the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), arrow_schema.names).cast(
        arrow_schema
    )


def map_texts(
    docs: DataFrame, transform_batch: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `transform_batch` to batches of `docs`, split by byte size.

    `docs` must have a `text` column, and `transform_batch` must return the columns of `schema`.
    """
    ship_package(docs.sparkSession)
    build_batch = row_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_batch(transform_batch(batch))
            for batch in split_batches_by_size(batches)
        )

    return repartition_if_small(docs).mapInArrow(process_partition, schema)
