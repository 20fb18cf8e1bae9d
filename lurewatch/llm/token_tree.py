"""Per-class binary trees over tokens, for a hierarchical softmax.

Based on Morin and Bengio, "Hierarchical probabilistic neural network language model" (2005). Every
counted token is a leaf. Leaves are numbered by class and descending count, and each internal node
splits its subtree's total count as evenly as possible. The trees therefore depend only on how many
tokens have each count, so a task can compute the path to any leaf without loading the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    shiftright,
)

from lurewatch.llm.arrays import lengths_to_offsets
from lurewatch.sources.scratch import delete_materialized, materialize

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


class BranchDecisions(NamedTuple):
    """The example index, internal node, side (-1 or 1) and prior log-odds of each decision."""

    examples: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    log_odds: np.ndarray


NO_DECISIONS = BranchDecisions(
    *(np.empty(0, dtype) for dtype in (np.intp, np.intp, np.float32, np.float32))
)

# Each decision is packed into a small record to reduce memory traffic when reading a path. `branch`
# holds the low bits of the node id, shifted left by one; its lowest bit is set for the right child.
_DECISION_DTYPE = np.dtype([("branch", np.uint32), ("log_odds", np.float32)])


class Paths(NamedTuple):
    """Tree paths, stored as a per-token offset and length into an array of packed decisions."""

    firsts: np.ndarray
    lengths: np.ndarray
    turns: np.ndarray

    def take(self, indices: np.ndarray) -> "Paths":
        """Return the paths of the tokens at the given indices."""
        return Paths(self.firsts.take(indices), self.lengths.take(indices), self.turns)

    def order(self) -> np.ndarray:
        """Return token indices sorted by path length, then by storage offset."""
        index_bits = len(self.firsts).bit_length()
        # Paths that share cache lines need no ordering, so drop low offset bits to fit the index.
        dropped_bits = max(4, len(self.turns).bit_length() + index_bits - 55)
        sort_keys = (
            self.lengths.astype(np.int64) << 55
            | self.firsts >> dropped_bits << index_bits
        )
        return np.sort(sort_keys | np.arange(len(sort_keys))) & 2**index_bits - 1

    def of(self, selection: slice) -> BranchDecisions:
        """Return the decisions for the selected tokens, numbering the examples from 0."""
        starts = self.firsts[selection]
        lengths = self.lengths[selection].astype(np.intp)
        examples = np.arange(len(lengths)).repeat(lengths)
        indices = (starts + lengths - lengths.cumsum()).take(examples)
        indices += np.arange(len(examples))
        # Prefetch one decision per cache line so that the cache misses overlap.
        self.turns.take(indices[::8])
        return self._turns_at(indices, examples)

    def grid_of(self, selection: slice) -> BranchDecisions:
        """Like `of`, but for paths of equal length, returning one row per depth."""
        starts = self.firsts[selection]
        indices = starts + np.arange(self.lengths[selection][0])[:, None]
        return self._turns_at(
            indices, np.broadcast_to(np.arange(len(starts)), indices.shape)
        )

    def _turns_at(self, indices: np.ndarray, examples: np.ndarray) -> BranchDecisions:
        decisions = self.turns.take(indices).view(_DECISION_DTYPE)
        branches = decisions["branch"].copy()
        sides = (2 * (branches.view(np.int32) & 1) - 1).astype(np.float32)
        return BranchDecisions(
            examples, branches >> 1, sides, decisions["log_odds"].copy()
        )


@dataclass(frozen=True)
class TokenTree:
    """The first leaf of each class and equal-count run, and cumulative counts before each run."""

    class_starts: np.ndarray
    run_starts: np.ndarray
    before_runs: np.ndarray

    def counts(self, leaves: np.ndarray) -> np.ndarray:
        """Return the occurrence count of each leaf's token."""
        run_counts = np.diff(self.before_runs) / np.diff(self.run_starts)
        return run_counts[np.searchsorted(self.run_starts, leaves, "right") - 1]

    def paths(self, leaves: np.ndarray) -> Paths:
        """Return each leaf's path from its class root. Leaf -1 (unseen token) has an empty path."""
        distinct, codes = np.unique(leaves, return_inverse=True)
        lengths = np.zeros(len(distinct), np.int16)
        levels = []
        for depth, ((start, end), is_leaf, decisions) in enumerate(
            self._levels(distinct), start=1
        ):
            lengths[start.compress(is_leaf)] = depth
            levels.append((decisions, (end - start).astype(np.int32)))
        offsets = lengths_to_offsets(lengths)
        packed = np.empty(offsets[-1], np.uint64)
        indices = offsets[:-1]
        active_lengths = lengths
        for depth, (decisions, paths_per_branch) in enumerate(levels):
            if not (active := active_lengths > depth).all():
                indices = indices.compress(active)
                active_lengths = active_lengths.compress(active)
            packed[depth:][indices] = decisions.repeat(paths_per_branch)
        return Paths(offsets.take(codes), lengths.take(codes), packed)

    def _levels(self, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, for each depth, both branches of every node on the paths to ascending `leaves`.

        The leaves under a branch are contiguous, so each branch is processed once. For each branch,
        the output holds its range in `leaves`, whether it ends at one of them, and its decision.
        """
        bounds = np.stack([self.class_starts[:-1], self.class_starts[1:]]).astype(float)
        cumsum = np.interp(bounds, self.run_starts, self.before_runs)
        leaves, indices = leaves.astype(float), np.arange(len(leaves), dtype=float)
        spans = np.searchsorted(leaves, bounds)
        frontier = np.flatnonzero((bounds[1] - bounds[0] > 1) & (spans[1] > spans[0]))
        while len(frontier):
            bounds, cumsum, spans = (
                arr.take(frontier, axis=1) for arr in (bounds, cumsum, spans)
            )
            median = np.interp(
                (cumsum[0] + cumsum[1]) / 2, self.before_runs, self.run_starts
            )
            # An internal node is identified by the first leaf of its right subtree.
            node = np.rint(median).clip(bounds[0] + 1, bounds[1] - 1)
            split_sum = np.interp(node, self.run_starts, self.before_runs)
            log_odds = np.log((cumsum[1] - split_sum) / (split_sum - cumsum[0])).astype(
                np.float32
            )
            decisions = np.empty((len(node), 2), _DECISION_DTYPE)
            left = 2 * node.astype(np.intp)
            decisions["branch"][:, 0], decisions["branch"][:, 1] = left, left + 1
            decisions["log_odds"][:, 0], decisions["log_odds"][:, 1] = (
                -log_odds,
                log_odds,
            )
            bounds, cumsum = _split_ranges(bounds, node), _split_ranges(
                cumsum, split_sum
            )
            # Equivalent to `searchsorted`, but `interp` resumes each search from the last result.
            split_indices = np.ceil(np.interp(node, leaves, indices, right=len(leaves)))
            spans = _split_ranges(spans, split_indices)
            is_on_path = spans[1] > spans[0]
            is_internal = bounds[1] - bounds[0] > 1
            yield spans, is_on_path & ~is_internal, decisions.view(np.uint64).ravel()
            frontier = np.flatnonzero(is_on_path & is_internal)


def _split_ranges(ranges: np.ndarray, split_points: np.ndarray) -> np.ndarray:
    """Split each range in two. Row 0 of `ranges` holds the starts and row 1 the ends."""
    halves = np.empty((2, 2 * len(split_points)), ranges.dtype)
    halves[0, ::2], halves[1, 1::2] = ranges
    halves[0, 1::2] = halves[1, ::2] = split_points
    return halves


def build_tree(counts: DataFrame, n_classes: int) -> tuple[TokenTree, DataFrame]:
    """Build the trees and a (`token`, `n`, `leaf`) table from (`token`, `class`, `n`) rows."""
    ordered = counts.orderBy("class", desc("n"), "token")
    ordered = materialize(
        ordered.withColumn("serial", monotonically_increasing_id()), "leaves"
    )
    partition_id = shiftright("serial", _ROW_BITS).alias("part")
    partitions = ordered.groupBy(partition_id).count().toArrow().sort_by("part")
    offsets = pa.table(
        {
            "part": partitions["part"],
            "start": lengths_to_offsets(partitions["count"].to_numpy())[:-1],
        }
    )
    leaves_df = (
        ordered.select("*", partition_id)
        .join(broadcast(counts.sparkSession.createDataFrame(offsets)), "part")
        .select(
            "token", "n", (col("start") + col("serial") % 2**_ROW_BITS).alias("leaf")
        )
    )
    leaves_df = materialize(leaves_df, "tokens")
    # Safe to collect: a class with m occurrences has fewer than sqrt(2 m) distinct counts.
    runs = ordered.groupBy("class", "n").count().toArrow()
    runs = runs.sort_by([("class", "ascending"), ("n", "descending")])
    delete_materialized(ordered)
    classes, run_counts, run_lengths = (column.to_numpy() for column in runs.columns)
    run_starts = lengths_to_offsets(run_lengths)
    class_starts = run_starts[np.searchsorted(classes, np.arange(n_classes + 1))]
    cum_counts = lengths_to_offsets(run_counts * run_lengths)
    return (
        TokenTree(class_starts, run_starts.astype(float), cum_counts.astype(float)),
        leaves_df,
    )
