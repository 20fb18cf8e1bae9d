"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are stored together, one bit per language in every cell, so the bitwise AND of an
n-gram's cells is a mask of the languages that contain it. The predicted language is the one with
the most hits after correcting for its filter's false positive rate.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, shiftright

from lurewatch.llm.arrays import (
    as_bytes,
    to_code_points,
    iter_text_chunks,
    lengths_to_offsets,
)
from lurewatch.llm.documents import (
    DOCUMENT_KEY_TYPE,
    select_key_and_text,
    join_document_results,
)
from lurewatch.llm.workers import map_texts
from lurewatch.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# N-grams shorter than this are common to most languages that share a script.
INFORMATIVE_NGRAM_LENGTH = 3

# The filters use 2**CELL_BITS bits per language, or at most 128 MB in total.
CELL_BITS = 20
MAX_LANGUAGES = 1024

# Odd multipliers below 2**31: one to hash n-grams, and one for each cell that an n-gram sets.
_NGRAM_HASH_MULTIPLIER = 0x7FEB352D
_CELL_MULTIPLIERS = (0x21F0AAAD, 0x735A2D97)

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, where language n uses bit n % 8 of each cell in `planes[n // 8]`.

    `usual_coverage` is each language's baseline coverage: the fraction of informative n-grams in
    its training texts that its filter contains.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    usual_coverage: np.ndarray | float = 1.0

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's Bloom filter."""
        bit_counts = [
            np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.planes
        ]
        fill_ratio = np.ravel(bit_counts)[: len(self.languages)] / 2**CELL_BITS
        return fill_ratio ** len(_CELL_MULTIPLIERS)

    def coverage(
        self, texts: pa.Array, min_length: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and per-language hit rate, net of false positives."""
        totals = np.zeros(len(texts), np.int64)
        hits = np.zeros((len(texts), len(self.languages)), np.int64)
        for rows, batch in iter_text_chunks(texts):
            letters, starts = _encode_letters(batch)
            for hashes, in_word in islice(_hash_ngrams(letters), min_length - 1, None):
                totals[rows] += np.add.reduceat(in_word, starts, dtype=np.int32)
                cells = [
                    (hashes * factor) >> (32 - CELL_BITS)
                    for factor in _CELL_MULTIPLIERS
                ]
                masks = np.bitwise_and.reduce(
                    [self.planes.take(idx, axis=1) for idx in cells]
                )
                for lang_idx in range(len(self.languages)):
                    is_hit = (masks[lang_idx // 8] >> lang_idx % 8) & in_word
                    hits[rows, lang_idx] += np.add.reduceat(
                        is_hit, starts, dtype=np.int32
                    )
        fp_rates = self.false_positive_rates
        hit_rates = hits / np.maximum(totals, 1)[:, None]
        return totals, (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its coverage, breaking ties alphabetically."""
        totals, scores = self.coverage(texts)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        return np.where(totals > 0, predictions, UNDETERMINED), scores.max(axis=1).clip(
            0, 1
        )

    def familiarity(self, texts: pa.Array) -> np.ndarray:
        """Return each text's highest informative n-gram coverage relative to the baseline.

        Texts with no letters score -1.
        """
        totals, scores = self.coverage(texts, INFORMATIVE_NGRAM_LENGTH)
        return np.where(
            totals > 0, (scores / self.usual_coverage).max(axis=1).clip(0, 1), -1
        )


def fit_language_filters(
    labelled_docs: DataFrame, min_frequency: float = 2e-6, min_ratio: float = 0.25
) -> LanguageFilters:
    """Fit the Bloom filters on the n-gram counts of all rows with non-null `lang` and `text`.

    An n-gram is added to a language's filter if its relative frequency is at least `min_frequency`
    and at least `min_ratio` times its frequency in any other language. The first condition bounds
    the filter's fill ratio; the second excludes quoted foreign text. Labels whose texts contain no
    letters are skipped.
    """
    texts = labelled_docs.select(
        *(col(name).cast("string") for name in ("lang", "text"))
    ).dropna()
    counts = (
        map_texts(texts, _count_ngrams, "lang string, gram long, n long, length long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.max("length").alias("length"))
    )
    counts = materialize(counts, "gram-counts")
    totals = dict(counts.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} different values of lang")
    languages = tuple(sorted(totals))
    language_lookup = labelled_docs.sparkSession.createDataFrame(
        pa.table(
            {
                "lang": pa.array(languages, pa.string()),
                "number": pa.array(range(len(languages)), pa.int32()),
                "total": pa.array(map(totals.get, languages), pa.int64()),
            }
        )
    )
    cells = (
        shiftright(col("gram") * factor % 2**32, 32 - CELL_BITS)
        for factor in _CELL_MULTIPLIERS
    )
    selected_ngrams = (
        counts.join(broadcast(language_lookup), "lang")
        .withColumn("share", col("n") / col("total"))
        .filter(col("share") >= min_frequency)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= min_ratio * col("top_share"))
    )
    # Pack eight cells of a plane into each 64-bit word before collecting to the driver.
    packed_words = (
        selected_ngrams.select("number", explode(array(*cells)).alias("cell"))
        .groupBy(expr("number DIV 8").alias("plane"), expr("cell DIV 8").alias("word"))
        .agg(
            expr("bit_or(shiftleft(1L, int(cell % 8 * 8 + number % 8)))").alias("bits")
        )
    )
    plane_idx, word_idx, bits = (
        column.to_numpy() for column in packed_words.toArrow().columns
    )
    planes = np.zeros((-(-len(languages) // 8), 2**CELL_BITS // 8), "<i8")
    planes[plane_idx, word_idx] = bits
    covered, observed = (
        dict(
            ngrams.filter(col("length") >= INFORMATIVE_NGRAM_LENGTH)
            .groupBy("lang")
            .sum("n")
            .collect()
        )
        for ngrams in (selected_ngrams, counts)
    )
    baseline = np.array(
        [covered[lang] / observed[lang] if lang in covered else 1 for lang in languages]
    )
    return LanguageFilters(languages, planes.view(np.uint8), baseline)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each input row.

    Predictions use the full text and no other column. Texts that are null or have no letters get
    `und` with score 0, as do all texts if no language was fitted. Empty input returns no rows.
    """
    predictions = _apply_scorer(docs, filters.predict, "lang_pred string, score double")
    return predictions.select("document.doc_id", "lang_pred", "score")


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose `familiarity` score is at least `min_score`, preserving all columns.

    If no language was fitted, there is nothing to score against, so every text containing a letter
    is kept.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scores = _apply_scorer(
        docs, lambda texts: [filters.familiarity(texts)], "score double"
    )
    rejected = scores.filter(col("score") < min_score)
    rejected = materialize(rejected.select("document").distinct(), "rejected")
    return join_document_results(docs, rejected, "left_anti").select("row.*")


def _apply_scorer(docs: DataFrame, scorer: Callable, schema: str) -> DataFrame:
    return map_texts(
        select_key_and_text(docs),
        lambda batch: (batch["document"], *scorer(batch["text"])),
        f"document {DOCUMENT_KEY_TYPE}, {schema}",
    )


def _count_ngrams(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    labels = batch["lang"].dictionary_encode()
    partial_counts = [np.empty((4, 0), np.int64)]
    for label in range(len(labels.dictionary)):
        for _, texts in iter_text_chunks(
            batch["text"].filter(labels.indices.to_numpy() == label)
        ):
            for length, (hashes, in_word) in enumerate(
                _hash_ngrams(_encode_letters(texts)[0]), 1
            ):
                distinct, counts = np.unique(hashes[in_word], return_counts=True)
                partial_counts.append(
                    np.stack(np.broadcast_arrays(label, distinct, counts, length))
                )
    label, ngram_hash, count, length = np.concatenate(partial_counts, axis=1)
    return labels.dictionary.take(label), ngram_hash, count, length


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and each text's start offset.

    Non-letters are encoded as 0, and each text is padded with a 0 on both sides.
    """
    padded = [f" {text.decode(errors='replace')} " for text in as_bytes(texts)]
    letters = _build_letter_table().take(to_code_points("".join(padded)))
    return letters, lengths_to_offsets(list(map(len, padded)))[:-1]


def _hash_ngrams(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every position and a mask of within-word n-grams.

    The separator on either side of a word counts as part of that word.
    """
    size = len(letters)
    padded = np.pad(letters, (0, MAX_NGRAM_LENGTH))
    is_letter = padded > 0
    hashes = np.zeros(size, np.uint32)
    in_word = is_letter[:size]
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[offset : offset + size] + 1) * _NGRAM_HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if offset == 1:
            in_word = in_word | is_letter[1 : 1 + size]
        elif offset > 1:
            in_word = in_word & is_letter[offset - 1 : offset - 1 + size]
        yield hashes, in_word


@cache
def _build_letter_table() -> np.ndarray:
    characters = np.arange(0x110000, dtype="<u4").view("<U1")
    letters = np.flatnonzero(np.strings.isalpha(characters))
    table = np.zeros(len(characters), np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
