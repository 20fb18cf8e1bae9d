"""Exact token counts for budgeting a training run and finding documents over a length limit."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, zeroifnull

from lurewatch.llm.documents import select_id_and_text
from lurewatch.llm.tokenizer import TokenizerFile, encoder_for
from lurewatch.llm.workers import ship_package
from lurewatch.operators.frames import repartition_if_small


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, limit: int = 2048
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` for each input row.

    An Arrow UDF rebatches rows evenly by byte size, splits long texts at safe boundaries, and
    returns only the lengths to Spark. Tokens are counted map-side.

    Null text is treated as empty. Ids pass through unchanged, including nulls and duplicates. Empty
    input returns no rows.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_for(tokenizer).lengths(texts))

    counts = repartition_if_small(select_id_and_text(docs)).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        count_tokens_udf("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
