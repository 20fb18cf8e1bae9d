"""Baseline classifier: L2-regularised logistic regression on unit-length TF-IDF vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    first,
    get,
    inline,
    lit,
    ln,
    posexplode,
    row_number,
    sort_array,
    unwrap_udt,
)

from lurewatch.functions.terms import string_array
from lurewatch.functions.text import tokens
from lurewatch.operators.logistic import LogisticModel, fit_logistic

VOCABULARY_SIZE = 1000
INTERCEPT = "(intercept)"

_MODEL_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "term_rank": pa.int32(),
        "occurrences": pa.int64(),
        "doc_count": pa.int64(),
        "idf": pa.float64(),
        "coefficient": pa.float64(),
    }
)


class Term(NamedTuple):
    """A vocabulary entry. `term_rank` is 1-based."""

    term: str
    term_rank: int
    occurrences: int
    doc_count: int
    idf: float


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms of a training set, in rank order."""

    terms: tuple[Term, ...]

    @property
    def names(self) -> list[str]:
        """The term strings, in rank order."""
        return [entry.term for entry in self.terms]

    def vectorize(self, docs: DataFrame) -> DataFrame:
        """Add sparse `counts` and TF-IDF `features` vectors computed from the `text` column."""
        tokenized = docs.withColumn("_tokens", tokens(coalesce("text", lit(""))))
        return self._pipeline.transform(tokenized).drop("_tokens", "_tfidf")

    def weights(self, docs: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the vectors in long format: `keep_cols`, `term`, `term_count` and `weight`."""
        counts = unwrap_udt("counts")
        features = unwrap_udt("features")
        vectors = self.vectorize(docs).select(
            *keep_cols,
            counts["indices"].alias("place"),
            counts["values"].alias("term_count"),
            features["values"].alias("weight"),
        )
        names = string_array(self.names)
        entries = vectors.select(
            *keep_cols, inline(arrays_zip("place", "term_count", "weight"))
        )
        return entries.select(
            *keep_cols,
            get(names, "place").alias("term"),
            col("term_count").cast("int"),
            "weight",
        )

    @cached_property
    def _pipeline(self) -> PipelineModel:
        idf = Vectors.dense([entry.idf for entry in self.terms])
        return PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(
                    self.names, "_tokens", outputCol="counts"
                ),
                ElementwiseProduct(
                    scalingVec=idf, inputCol="counts", outputCol="_tfidf"
                ),
                Normalizer(p=2.0, inputCol="_tfidf", outputCol="features"),
            ]
        )


@dataclass(frozen=True)
class Baseline:
    """A fitted baseline model for batch and streaming scoring, stored as one small table."""

    vocabulary: Vocabulary
    logistic: LogisticModel

    def predict(self, docs: DataFrame) -> DataFrame:
        """Score the `text` column, adding `known_terms`, `probability` and `pred_label`."""
        scored = self.logistic.predict(self.vocabulary.vectorize(docs))
        predictions = scored.withColumn("known_terms", F.size("votes.values"))
        return predictions.drop("counts", "features", "votes")

    def explain(self, docs: DataFrame, *keep_cols: str, top_n: int = 3) -> DataFrame:
        """Return the terms with the largest positive contributions to each phishing prediction.

        `term_no` is the term's 1-based rank, and `vote` is its contribution to the log-odds.
        """
        contributions = sort_array(
            arrays_zip("votes.values", "votes.indices"), asc=False
        )
        return (
            self.logistic.predict(self.vocabulary.vectorize(docs))
            .filter("pred_label = 1")
            .select(
                "*", posexplode(F.slice(contributions, 1, top_n)).alias("index", "best")
            )
            .filter("best.values > 0")
            .select(
                *keep_cols,
                "probability",
                (col("index") + 1).alias("term_no"),
                get(string_array(self.vocabulary.names), "best.indices").alias("term"),
                col("best.values").alias("vote"),
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Export the model as one row per term with its `coefficient`, plus an intercept row."""
        pairs = zip(self.vocabulary.terms, self.logistic.coefficients, strict=True)
        rows = [
            {**entry._asdict(), "coefficient": coefficient}
            for entry, coefficient in pairs
        ]
        rows.append({"term": INTERCEPT, "coefficient": self.logistic.intercept})
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, _MODEL_SCHEMA)
        ).coalesce(1)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "Baseline":
        """Load a model from a DataFrame produced by `to_frame`."""
        rows = model_df.select(*Term._fields, "coefficient").collect()
        intercept, *entries = sorted(rows, key=lambda row: row.term_rank or 0)
        return cls(
            Vocabulary(tuple(Term(*row[:-1]) for row in entries)),
            LogisticModel(
                tuple(row.coefficient for row in entries), intercept.coefficient
            ),
        )


def select_top_terms(train_df: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the `size` most frequent terms as `Term` rows, breaking ties lexicographically.

    All counts are computed in one pass. Each document emits its distinct tokens followed by all
    its tokens, with an empty sentinel token prepended to count the documents themselves.
    """
    tokenized = train_df.select(tokens("text").alias("tokens"))
    distinct_tokens = array_prepend(array_distinct("tokens"), "")
    exploded = tokenized.withColumn("distinct", distinct_tokens).select(
        F.size("distinct").alias("distinct_count"),
        posexplode(concat("distinct", "tokens")).alias("place", "term"),
    )
    is_distinct = col("place") < col("distinct_count")
    term_counts = exploded.groupBy("term").agg(
        count_if(~is_distinct).alias("occurrences"),
        count_if(is_distinct).alias("doc_count"),
    )
    sort_cols = [col("term") != "", desc("occurrences"), "term"]
    rank_window = Window.orderBy(*sort_cols)
    total_docs = first("doc_count").over(rank_window)
    return (
        term_counts.orderBy(*sort_cols)
        .limit(size + 1)
        .withColumn("term_rank", row_number().over(rank_window) - 1)
        .withColumn("idf", ln((1 + total_docs) / (1 + col("doc_count"))) + 1)
        .filter("term_rank > 0")
        .select(*Term._fields)
    )


def fit_vocabulary(train_df: DataFrame) -> Vocabulary:
    """Build the vocabulary and collect it to the driver so it can be applied without a join."""
    rows = sorted(select_top_terms(train_df).collect(), key=lambda row: row.term_rank)
    return Vocabulary(tuple(Term(*row) for row in rows))


def fit_baselines(train_df: DataFrame, penalties: Sequence[float]) -> list[Baseline]:
    """Fit one baseline per penalty on usable rows of `text` and `label`, reusing the features."""
    vocabulary = require_terms(fit_vocabulary(train_df))
    models = fit_logistic(
        vocabulary.vectorize(train_df), len(vocabulary.terms), penalties
    )
    return [Baseline(vocabulary, model) for model in models]


def fit_baseline(train_df: DataFrame) -> Baseline:
    """Fit the baseline with its default penalty on usable rows of `text` and `label`."""
    return fit_baselines(train_df, [1.0])[0]


def require_terms(vocabulary: Vocabulary) -> Vocabulary:
    """Return the vocabulary, or raise ValueError if it is empty."""
    if not vocabulary.terms:
        raise ValueError("Training needs at least one usable text with a word in it")
    return vocabulary
