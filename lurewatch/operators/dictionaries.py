"""Multi-pattern substring search whose cost does not grow with the number of dictionary terms.

A dictionary has the columns `field` (the field to search), `term` (the substring to match) and
`entry` (the value to return). A dictionary within the size limit is compiled into an automaton in
each task (Aho and Corasick, 1975), which finds all terms in a single pass over a text. A larger one
stays distributed: tasks receive only a Bloom filter of its terms and probe it with rolling hashes
of their texts (Karp and Rabin, 1987). Candidate substrings are then verified by an equi-join with
the terms.
"""

import sys
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    coalesce,
    collect_set,
    concat,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from lurewatch.operators.joins import lookup
from lurewatch.sources.scratch import materialize

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

# Maximum total size of the terms and entries sent to tasks. An automaton uses about fifty times as
# much memory.
MAX_AUTOMATON_BYTES = 4 * 2**20

# Maximum Bloom filter size in 64-bit words. Beyond 16 million entries the false positive rate
# rises, but there are never false negatives.
MAX_FILTER_WORDS = 2**23
ENTRIES_PER_WORD = 2

# Texts are hashed in overlapping chunks of this many bytes to keep arrays small.
_STRETCH_BYTES = 2**15

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def searched_texts(**fields: Column) -> Column:
    """Build the `texts` column for `with_hits` from one string array per field name."""

    def tag_with_field(name: str, texts: Column) -> Column:
        texts = coalesce(texts, array())
        return transform(
            texts, lambda t: struct(lit(name).alias("field"), t.alias("text"))
        )

    return concat(*map(tag_with_field, fields, fields.values()))


def with_hits(df: DataFrame, dictionary: DataFrame, key: str) -> DataFrame:
    """Replace `texts` with `hits`: the sorted, distinct entries whose terms occur in them.

    A term must be an exact substring of a single text in its field. Null or empty terms and null
    texts never match. Rows that share a `key` are assumed identical and are deduplicated.
    """
    dictionary = (
        dictionary.filter("term != ''").select("field", "term", "entry").dropna()
    )
    size_bytes = F.sum(
        octet_length("term") + octet_length(F.col("entry").cast("string"))
    )
    if (
        ahocorasick
        and (dictionary.agg(size_bytes).first()[0] or 0) <= MAX_AUTOMATON_BYTES
    ):
        hits = sort_array(array_distinct(_match_with_automata(dictionary)))
        return df.withColumn("hits", hits).drop("texts").distinct()
    matches = _match_with_index_join(df.select(key, inline("texts")), dictionary, key)
    hits = matches.groupBy(key).agg(sort_array(collect_set("entry")).alias("hits"))
    joined = df.drop("texts").dropDuplicates([key]).join(hits, key, "left")
    return joined.withColumn("hits", coalesce("hits", array()))


def _match_with_automata(dictionary: DataFrame) -> Column:
    """Return the entries matching the `texts` column. Each task builds one automaton per field."""
    table = dictionary.toArrow()

    @arrow_udf(ArrayType(dictionary.schema["entry"].dataType))
    def find_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = list(
            zip(table["field"].to_pylist(), table["term"].to_pylist(), strict=True)
        )
        automata = {field: ahocorasick.Automaton() for field in dict(rules)}
        indices_by_rule: dict[tuple, list[int]] = {}
        for row_idx, rule in enumerate(rules):
            indices_by_rule.setdefault(rule, []).append(row_idx)
            automata[rule[0]].add_word(rule[1], rule)
        for automaton in automata.values():
            automaton.make_automaton()

        for batch in batches:
            hit_indices, offsets = [], [0]
            columns = (
                col.to_numpy(zero_copy_only=False) for col in batch.values.flatten()
            )
            for field, text in zip(*columns, strict=True):
                if text and field in automata:
                    for rule in set(map(itemgetter(1), automata[field].iter(text))):
                        hit_indices += indices_by_rule[rule]
                offsets.append(len(hit_indices))
            entries = (
                table["entry"].take(pa.array(hit_indices, pa.int64())).combine_chunks()
            )
            yield pa.ListArray.from_arrays(
                pa.array(offsets).take(batch.offsets), entries
            )

    return find_entries("texts")


def _match_with_index_join(
    texts: DataFrame, dictionary: DataFrame, key: str
) -> DataFrame:
    """Return each match's `key` and `entry`, shuffling only substrings that pass the filter."""
    index = materialize(
        dictionary.withColumn("term", F.col("term").cast("binary")), "term-index"
    )
    counts = sorted(index.groupBy(octet_length("term")).count().collect())
    lengths = np.array([length for length, _ in counts], np.int64)
    n_entries = sum(
        count * n_hashes for n_hashes, (_, count) in enumerate(counts, start=2)
    )
    bloom_filter = _build_prefix_filter(index, lengths, n_entries)
    chunk_size = _STRETCH_BYTES

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        powers = _powers(chunk_size + lengths.max(initial=0))
        for batch in batches:
            content, ends = _concat_binary(batch["term"])
            for offset in range(0, len(content), chunk_size):
                chunk = content[offset : offset + powers.shape[1]]
                starts, stops = _find_candidate_spans(
                    chunk, chunk_size, lengths, bloom_filter, powers
                )
                row_indices = ends.searchsorted(offset + starts, "right")
                spans = np.stack([row_indices, starts, stops]).T[
                    offset + stops <= ends[row_indices]
                ]
                if substrings := {
                    (idx, chunk[start:stop]) for idx, start, stop in spans.tolist()
                }:
                    row_indices, terms = map(pa.array, zip(*substrings, strict=True))
                    yield batch.drop_columns("term").take(row_indices).append_column(
                        "term", terms
                    )

    texts = texts.filter("text != ''").select(
        key, "field", F.col("text").cast("binary")
    )
    texts = texts.toDF(key, "field", "term")
    candidates = materialize(
        texts.mapInArrow(extract_candidates, texts.schema.toNullable()), "likely-hits"
    )
    return lookup(candidates, index, ["field", "term"])


def _build_prefix_filter(
    index: DataFrame, lengths: np.ndarray, n_entries: int
) -> np.ndarray:
    """Build a Bloom filter of each term's prefixes at the given lengths, plus an end marker."""
    n_words = min(2 ** (n_entries // ENTRIES_PER_WORD).bit_length(), MAX_FILTER_WORDS)

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, ends = _concat_binary(batch["term"])
            sizes, hasher = np.diff(ends, prepend=0), _make_hasher(
                content, _powers(len(content))
            )
            starts = ends - sizes
            prefix_hashes = [
                hasher(starts[sizes >= length], length) for length in lengths
            ]
            hashes = np.concatenate([*prefix_hashes, ~hasher(starts, sizes)])
            word_indices, masks = _bloom_probe(hashes, n_words)
            yield pa.record_batch(
                [word_indices, masks.view(np.int64)], ["word", "bits"]
            )

    term_masks = index.select("term").mapInArrow(hash_terms, "word long, bits long")
    word_indices, masks = (
        term_masks.groupBy("word").agg(bit_or("bits")).toArrow().columns
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[word_indices.to_numpy()] = masks.to_numpy()
    return bloom_filter.view(np.uint64)


def _find_candidate_spans(
    chunk: bytes,
    n_starts: int,
    lengths: np.ndarray,
    bloom_filter: np.ndarray,
    powers: np.ndarray,
) -> np.ndarray:
    """Return start and stop offsets of candidates, pruning a start once no term prefix matches."""

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = _bloom_probe(hashes, len(bloom_filter))
        return bloom_filter.take(word_indices) & masks == masks

    hasher = _make_hasher(chunk, powers)
    starts = np.arange(n_starts)
    spans = [np.zeros((2, 0), np.int64)]
    for length in lengths:
        starts = starts[: starts.searchsorted(len(chunk) - length, "right")]
        if not len(starts):
            break
        starts = starts[might_contain(hasher(starts, length))]
        match_starts = starts[might_contain(~hasher(starts, length))]
        spans.append(np.stack([match_starts, match_starts + length]))
    return np.hstack(spans)


def _concat_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate binary values and return the bytes with each value's end offset."""
    sizes = pc.binary_length(values).to_numpy()
    return b"".join(values.to_numpy(zero_copy_only=False)), sizes.cumsum()


def _powers(count: int) -> np.ndarray:
    """Return the first `count` powers of the hash base and of its inverse, modulo 2**64."""
    bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64)
    return bases.repeat(count, axis=1).cumprod(axis=1)


def _make_hasher(content: bytes, powers: np.ndarray) -> Callable:
    """Return a function that maps substring offsets and lengths to polynomial hashes."""
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(content, np.uint8) * powers[0, : len(content)],
        out=prefix_sums[1:],
    )
    return (
        lambda starts, length: (prefix_sums[starts + length] - prefix_sums[starts])
        * powers[1][starts]
    )


def _bloom_probe(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and three-bit mask for each hash."""
    mixed = (hashes ^ hashes >> 32) * _MIX_MULTIPLIER
    one = np.uint64(1)
    masks = one << (mixed >> 58) | one << (mixed >> 52 & 63) | one << (mixed >> 46 & 63)
    return (mixed >> 23).view(np.int64) & (n_words - 1), masks


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
