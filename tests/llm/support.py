"""Helpers for building small test corpora."""

import random
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lurewatch.llm.tokenizer import TokenizerFile
from tests.support import create_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba be do du ka ko la li ma mo na nu pa pe ra ri sa so ta tu".split(),
    "bb": "sch pf ü ö ach ung keit ver zw ei eu str ig ern".split(),
    "cc": "ст ов ен ра ни ко по ре на то ли ва".split(),
}

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "fingerprint",
    "component",
    "count",
    "score",
    "lines",
    "dropped",
    "number",
    "position",
    "seed",
    "block",
    "serial",
    "_salt",
    "_word",
    "odd.name",
)

# Synthetic edge cases: null, empty, whitespace only, no letters, unusual spaces, wide characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 ... ?!",
    "one",
    "A\u00a0b\u2003C\x0bd\x1ce",
    "İ ǅ 𝒜😀 \x00 ß",
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{language}{seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def make_rows_with_edge_cases(texts: list[str | None]) -> list[tuple]:
    """Assign ids to the texts and add edge-case texts, a duplicate row and id, and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(-1, 40)),
        (None, generate_text(-2, 40)),
        (None, None),
    ]


def create_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) tuples and add `CONFLICTING_COLUMNS`."""
    records = [dict(zip(("doc_id", "text", "lang"), row, strict=False)) for row in rows]
    docs_df = create_df(spark, "doc_id bigint, text string, lang string", records)
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, using a deterministic, null-safe sort."""
    table = df.select(*columns).toArrow()
    return sort_rows(zip(*table.to_pydict().values(), strict=True))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def assert_extra_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.dtypes == docs_df.dtypes
    assert set(
        collect_sorted_tuples(result_df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {CONFLICTING_COLUMNS}


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token ids for the full text, using the tokenizers library directly."""
    return (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@cache
def _load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_buffer(TokenizerFile.read(name).content)
