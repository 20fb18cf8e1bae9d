"""Running aggregates and exact row positions without shuffling a whole group to one task.

The ordered rows are split into blocks. One window aggregates within each block, and a second, much
smaller window over the per-block aggregates supplies the offset from the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, spark_partition_id, struct, zeroifnull

from lurewatch.sources.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column | str],
    maxima: Mapping[str, Column | str] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, excluding the current row.

    `order` must be unique within a group. `block` must be non-decreasing in that order. If it is
    omitted, range partitioning creates evenly sized blocks, at the cost of a write.
    """
    maxima = maxima or {}
    if block is None:
        partitioned = df.repartitionByRange(*within, *order)
        df = materialize(
            partitioned.withColumn("_block", spark_partition_id()), "ordered"
        )
    else:
        df = df.withColumn("_block", block)

    preceding = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*within, "_block").orderBy(*order).rowsBetween(*preceding)
    )
    block_window = Window.partitionBy(*within).orderBy("_block").rowsBetween(*preceding)
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}

    row_aggs = {
        name: agg(value).over(row_window) for name, (agg, value) in measures.items()
    }
    block_aggs = (agg(value).alias(name) for name, (agg, value) in measures.items())
    offset_aggs = (
        agg(name).over(block_window).alias(name) for name, (agg, _) in measures.items()
    )
    block_offsets = (
        df.groupBy(*within, "_block")
        .agg(*block_aggs)
        .select(*within, "_block", struct(*offset_aggs).alias("_carried"))
    )
    return (
        df.withColumns(row_aggs)
        .join(block_offsets, [*within, "_block"])
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(f"_carried.{name}") for name in sums}
        )
        .withColumns({name: greatest(name, f"_carried.{name}") for name in maxima})
        .drop("_block", "_carried")
    )


def with_position(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add `position`, the zero-based row number within each group. `order` must have no ties."""
    return with_running_aggregates(df, within, order, {"position": lit(1)}, block=block)
