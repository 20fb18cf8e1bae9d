"""Detect periodic runs (tandem repeats) in text, such as those caused by generator or crawler loops.

Based on I et al., "Detecting regularities on grammar-compressed strings" (2015). Each text's word
ids are compressed with Re-Pair. A run crosses the split point of the lowest nonterminal that fully
contains it, so each nonterminal's split point only needs to be checked once. The runs found there
are mapped to every occurrence of the nonterminal and merged into maximal runs.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, arrow_udf, col, get

from lurewatch.llm.arrays import (
    split_batches_by_size,
    factorize,
    flatten,
    lengths_to_offsets,
    get_group_positions,
    unflatten,
)
from lurewatch.llm.documents import select_id_and_text
from lurewatch.llm.grammar import Grammar, build_re_pair_grammar
from lurewatch.llm.workers import map_texts, ship_package
from lurewatch.operators.frames import repartition_if_small

# Number of (split point, period) candidates checked per batch. Bounds the size of temporary arrays.
TRIALS_PER_STEP = 2**18

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))

_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, collapsed string"
)


class Runs(NamedTuple):
    """Periodic runs as half-open word ranges [begin, end) and their periods."""

    begins: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs`, `n_dropped` and the `collapsed` text for each input row.

    Words are split on ASCII whitespace and compared exactly. Each run has a `start` (zero-based
    word index), a `length` and a minimal `period`. It spans at least two periods and `min_words`
    words, and cannot be extended in either direction. Runs of every period are listed, including
    nested runs, sorted by start and then period. `collapsed` drops the words after each run's
    first period and joins the remaining words with single spaces.

    Null or blank text has no words or runs and collapses to the empty string. Rows are processed
    independently of their ids and other columns, so no shuffle is needed. Worst-case memory is
    O(n log n) for a text of n words. Empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words")

    def compute_run_columns(batch: pa.RecordBatch) -> tuple:
        words, offsets = _split_words(batch["text"])
        runs = compute_runs(_assign_word_ids(words, offsets), offsets, min_words)
        runs_by_text = _group_runs_by_text(runs, offsets)
        collapsed = _collapse_runs(words, offsets, runs)
        return batch["doc_id"], np.diff(offsets), runs_by_text, *collapsed

    return map_texts(select_id_and_text(docs), compute_run_columns, _SCHEMA)


def collapse_repetitions(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Reduce each `text` to the words that `find_runs` keeps, preserving all rows and columns.

    Words are removed along with their preceding whitespace, which preserves the remaining line
    breaks and indentation. Text without runs, including null and blank text, is returned byte for
    byte. Rows are processed independently, regardless of length, id or other columns. Empty input
    returns no rows.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words")
    ship_package(docs.sparkSession)

    @arrow_udf("string")
    def collapse_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch([texts], ["text"])])
        collapsed = pa.concat_arrays(
            [_remove_repetitions(batch["text"], min_words) for batch in batches]
        )
        return pc.if_else(texts.is_valid(), collapsed.cast(texts.type), None)

    return repartition_if_small(docs).withColumn(
        "text", collapse_udf(col("text").cast("string"))
    )


def longest_run(runs: Column) -> Column:
    """Return a text's longest run, or null. Ties are broken by smallest start, then period."""
    return get(runs, array_position(runs["length"], array_max(runs["length"])) - 1)


def compute_runs(word_ids: np.ndarray, offsets: np.ndarray, min_words: int) -> Runs:
    """Find all runs in concatenated texts delimited by `offsets`. Texts must not share word ids."""
    grammar = build_re_pair_grammar(word_ids, offsets)
    rules, crossing_runs = _find_crossing_runs(
        grammar, _CommonExtensionIndex(word_ids), min_words
    )
    return _merge_runs(_expand_runs(grammar, rules, crossing_runs))


class _CommonExtensionIndex:
    """Exact longest common extension (LCE) index using Karp-Miller-Rosenberg labeling (1972).

    Level k labels the sequence of 2**k words starting at each position. Sequences that occur only
    once are labeled -1, so each level is computed only where the previous level has repeats.
    """

    def __init__(self, word_ids: np.ndarray):
        self._levels: list[np.ndarray] = []
        # Upper bound on each position's match length in words, backward and forward combined.
        self.reach = np.zeros(len(word_ids) + 1, np.int64)
        positions = np.arange(len(word_ids))
        codes = word_ids
        width = 1
        while (is_repeated := np.bincount(codes)[codes] > 1).any():
            positions = positions[is_repeated]
            labels = np.full(len(word_ids) + 1, -1, np.int32)
            labels[positions] = codes[is_repeated]
            self._levels.append(labels)
            self.reach[positions] += width
            self.reach[positions + width] += width
            positions = positions[labels[positions + width] >= 0]
            codes = factorize(
                labels[positions].astype(np.int64) << 32 | labels[positions + width]
            )
            width *= 2

    def around(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the matching words before, and starting at, each pair of distinct positions."""
        backward = np.zeros_like(first)
        forward = np.zeros_like(first)
        for level, labels in reversed(list(enumerate(self._levels))):
            width = 1 << level
            for match_length, shift in (
                (backward, -backward - width),
                (forward, forward),
            ):
                # Index -1 is the unlabeled sentinel after the last word.
                label_a, label_b = (
                    labels[np.maximum(pos + shift, -1)] for pos in (first, second)
                )
                match_length += ((label_a == label_b) & (label_a >= 0)) * width
        return backward, forward


def _find_crossing_runs(
    grammar: Grammar, lce_index: _CommonExtensionIndex, min_words: int
) -> tuple[np.ndarray, Runs]:
    """Find the runs within each nonterminal that touch its split point. Return (rule ids, runs).

    Such a run has a full period immediately before or after the split point (Main and Lorentz,
    1984). Both sides are checked for every period up to the match length bound at the split point.
    """
    begins, splits, ends = grammar[:3]
    max_match = lce_index.reach[splits]
    rules = np.flatnonzero((ends - begins >= min_words) & (2 * max_match >= min_words))
    n_left = np.minimum(splits[rules] - begins[rules], max_match[rules])
    n_right = np.minimum(ends[rules] - splits[rules], max_match[rules])
    offsets = lengths_to_offsets(n_left + n_right)
    run_batches = [np.empty((4, 0), np.int64)]
    for batch_start in range(0, offsets[-1], TRIALS_PER_STEP):
        candidates = np.arange(
            batch_start, min(batch_start + TRIALS_PER_STEP, offsets[-1])
        )
        rule_idx = np.searchsorted(offsets, candidates, "right") - 1
        rule, shift = rules[rule_idx], candidates - offsets[rule_idx] - n_left[rule_idx]
        shift += shift >= 0
        period, anchor = np.abs(shift), splits[rule] + np.minimum(shift, 0)
        backward, forward = lce_index.around(anchor, anchor + period)
        begin = np.maximum(anchor - backward, begins[rule])
        end = np.minimum(anchor + period + forward, ends[rule])
        is_run = end - begin >= np.maximum(2 * period, min_words)
        run_batches.append(
            np.stack([column[is_run] for column in (rule, begin, end, period)])
        )
    # Multiples of a period produce the same range. Deduplicate, keeping the smallest period.
    table = np.concatenate(run_batches, axis=1)
    table = table[:, np.lexsort(table[::-1])]
    rule, *runs = table[:, np.diff(table[:3], prepend=-1).any(axis=0)]
    return rule, Runs(*runs)


def _expand_runs(grammar: Grammar, rules: np.ndarray, runs: Runs) -> Runs:
    """Copy each nonterminal's runs to all of its occurrences. `runs` must be sorted by rule."""
    run_counts = np.bincount(rules, minlength=len(grammar.begins))
    occurrence, local_idx = get_group_positions(run_counts[grammar.used])
    rule = grammar.used[occurrence]
    run_idx = lengths_to_offsets(run_counts)[rule] + local_idx
    shift = grammar.used_at[occurrence] - grammar.begins[rule]
    return Runs(
        runs.begins[run_idx] + shift, runs.ends[run_idx] + shift, runs.periods[run_idx]
    )


def _merge_runs(partial_runs: Runs) -> Runs:
    """Merge runs of equal period that overlap by a full period; sort by begin, then period."""
    order = np.lexsort([partial_runs.begins, partial_runs.periods])
    begins, ends, periods = (column[order] for column in partial_runs)
    # Offset each period into a disjoint range so a single running maximum handles all periods.
    period_offsets = periods * (ends.max(initial=0) + 1)
    max_ends = np.maximum.accumulate(ends + period_offsets)
    group_starts = np.flatnonzero(
        begins + period_offsets + periods > np.append(0, max_ends)[:-1]
    )
    merged = (
        begins[group_starts],
        np.maximum.reduceat(ends, group_starts),
        periods[group_starts],
    )
    order = np.argsort(merged[0], kind="stable")
    return Runs(*(column[order] for column in merged))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _assign_word_ids(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct (text, word) pair, so texts never share ids."""
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return factorize(text_idx << 32 | factorize(words))


def _group_runs_by_text(runs: Runs, offsets: np.ndarray) -> pa.Array:
    run_offsets = np.searchsorted(runs.begins, offsets)
    starts = runs.begins - np.repeat(offsets[:-1], np.diff(run_offsets))
    fields = [starts, runs.ends - runs.begins, runs.periods]
    run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    return pa.ListArray.from_arrays(run_offsets, run_structs)


def _collapse_runs(
    words: pa.Array, offsets: np.ndarray, runs: Runs
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's dropped word count and its remaining words joined by spaces."""
    drop_starts, drop_ends = (
        np.bincount(pos, minlength=len(words) + 1)
        for pos in (runs.begins + runs.periods, runs.ends)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    output_offsets = lengths_to_offsets(keep_mask)[offsets]
    output_words = pa.LargeListArray.from_arrays(
        output_offsets, words.filter(keep_mask)
    )
    return np.diff(offsets - output_offsets), pc.binary_join(
        output_words, pa.scalar(" ", words.type)
    )


def _remove_repetitions(texts: pa.Array, min_words: int) -> pa.Array:
    """Remove the bytes between the end of each run's first period and the end of the run."""
    words, word_offsets = _split_words(texts)
    runs = compute_runs(_assign_word_ids(words, word_offsets), word_offsets, min_words)
    data, offsets = flatten(texts)
    is_space = _IS_SPACE[data]
    is_boundary = np.append(is_space, True)
    is_boundary[offsets] = True
    word_ends = np.flatnonzero(~is_space & is_boundary[1:]) + 1
    depth_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth_deltas, word_ends[runs.begins + runs.periods - 1], 1)
    np.add.at(depth_deltas, word_ends[runs.ends - 1], -1)
    keep_mask = np.cumsum(depth_deltas[:-1], dtype=np.int32) == 0
    return unflatten(data[keep_mask], lengths_to_offsets(keep_mask)[offsets])
