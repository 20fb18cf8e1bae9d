"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory with the `documents` and
`benchmark` tables. All stages but the last preserve the input columns, regardless of their names.
Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lurewatch.llm.decontamination import drop_contaminated
from lurewatch.llm.documents import load
from lurewatch.llm.language_id import fit_language_filters, filter_known_languages
from lurewatch.llm.line_templates import TemplateRule, drop_template_lines
from lurewatch.llm.packing import split_into_pieces, assign_pieces_to_sequences
from lurewatch.llm.queries import BYTE_TOKENIZER, EOS_TOKEN_ID
from lurewatch.llm.simhash import drop_near_duplicates
from lurewatch.llm.tokenizer import TokenizerFile
from lurewatch.sources.scratch import delete_materialized, materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Null texts and texts without letters are dropped. A wrong or null `lang` does not exclude a row.
    Long texts are scored on all their n-grams, and duplicate rows are kept or dropped together.
    """
    return filter_known_languages(docs, fit_language_filters(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each recurring line template from all but its first document, and update `n_chars`.

    A long line is boilerplate if it occurs in two or more texts, except among near-duplicates,
    which are left intact for the next stage. Documents emptied by this step are dropped; null and
    blank texts pass through unchanged. Lines of any length are compared token by token, and
    duplicate rows count as one text.
    """
    cleaned = drop_template_lines(
        docs, TemplateRule(keep_first=True, spare_near_copies=True)
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, and drop duplicate rows.

    All null and blank texts form one group. Every shingle of a long text contributes to its hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept.

    One match is enough, regardless of text length. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ids and position in a 1024-token sequence.

    All rows are packed, including duplicates. A null text yields only the EOS token, and a long
    text is split into pieces. Other columns are dropped.
    """
    return assign_pieces_to_sequences(
        split_into_pieces(docs, TokenizerFile.read(BYTE_TOKENIZER), EOS_TOKEN_ID)
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, each reading the previous stage's Parquet output.

    Once a stage has written its result, its scratch tables and the previous stage's are deleted.
    """
    docs = source_df = load(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        input_df = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        if input_df is not source_df:
            delete_materialized(input_df)
    return docs
