"""Build Re-Pair grammars for a batch of texts using NumPy arrays of token ids.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000). The most frequent pair
of adjacent symbols is replaced with a nonterminal until no pair repeats. Each pass replaces every
pair that is more frequent than those overlapping it, so even a long repeat takes only a few dozen
passes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lurewatch.llm.arrays import factorize, get_group_positions

# Odd multiplier that breaks frequency ties pseudo-randomly. Without it, each pass would replace
# only the last pair of a long repeat.
_TIE_BREAKER = 0x9E3779B1


class Grammar(NamedTuple):
    """Binary nonterminals and their occurrences in the derivation tree.

    Nonterminal i spans the tokens from `begins[i]` to `ends[i]` (exclusive) and splits into its two
    children at `borders[i]`. Node j is an occurrence of nonterminal `used[j]` starting at token
    `used_at[j]`.
    """

    begins: np.ndarray
    borders: np.ndarray
    ends: np.ndarray
    used: np.ndarray
    used_at: np.ndarray


def build_re_pair_grammar(token_ids: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build the grammar of concatenated texts with disjoint token ids, delimited by `offsets`."""
    parts = list(_iter_replacement_passes(token_ids, offsets))
    is_symbol_start = np.ones(len(token_ids) + 1, bool)
    for part in parts:
        is_symbol_start[part.used_at + (part.borders - part.begins)[part.used]] = False
    parts.append(_build_start_rules(np.flatnonzero(is_symbol_start), offsets))
    rule_offsets = np.cumsum([0, *(len(part.begins) for part in parts)])
    reindexed = (
        part._replace(used=part.used + n)
        for part, n in zip(parts, rule_offsets, strict=False)
    )
    return Grammar(*map(np.concatenate, zip(*reindexed, strict=True)))


def _iter_replacement_passes(
    token_ids: np.ndarray, offsets: np.ndarray
) -> Iterator[Grammar]:
    """Yield the nonterminals created by each replacement pass, numbered from 0.

    A pair that does not repeat cannot start repeating after its neighbours are replaced, so it is
    marked inactive. Symbols with no active pair on either side are pruned from the arrays, which
    makes ordinary prose cheap to process after the first pass.
    """
    symbols, next_symbol = token_ids.astype(np.int64), int(token_ids.max(initial=0)) + 1
    begins = np.arange(len(token_ids))
    ends = begins + 1
    # Track whether the pair starting at each symbol is still a candidate for replacement.
    is_repeated = np.bincount(token_ids)[token_ids] > 1
    is_active = is_repeated & np.roll(is_repeated, -1)
    is_active[offsets[offsets > 0] - 1] = False
    while is_active.any():
        retained = np.flatnonzero(is_active | np.roll(is_active, 1))
        symbols, begins, ends, is_active = (
            a[retained] for a in (symbols, begins, ends, is_active)
        )
        positions = np.flatnonzero(is_active)
        pair_ids = factorize(symbols[positions] << 32 | symbols[positions + 1])
        is_active[positions], replace_mask = _choose(positions, pair_ids)
        left, rule_ids = positions[replace_mask], factorize(pair_ids[replace_mask])
        rule_pos = np.empty(rule_ids.max(initial=-1) + 1, np.intp)
        rule_pos[rule_ids] = left
        yield Grammar(
            begins[rule_pos], ends[rule_pos], ends[rule_pos + 1], rule_ids, begins[left]
        )

        symbols[left + 1], begins[left + 1] = next_symbol + rule_ids, begins[left]
        next_symbol += len(rule_pos)
        symbols, begins, ends, is_active = (
            np.delete(column, left) for column in (symbols, begins, ends, is_active)
        )


def _choose(
    positions: np.ndarray, pair_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over `positions`: pairs that repeat, and pairs to replace in this pass."""
    overlaps_prev = np.diff(positions, prepend=-2) == 1
    # In a run of identical symbols, only every second pair can be replaced.
    indices = np.arange(len(positions))
    run_starts = np.where(
        overlaps_prev & (pair_ids == np.roll(pair_ids, 1)), 0, indices
    )
    is_eligible = (indices - np.maximum.accumulate(run_starts)) % 2 == 0
    counts = np.bincount(pair_ids[is_eligible])[pair_ids]
    priority = counts << 32 | pair_ids * _TIE_BREAKER % 2**32
    left_has_priority = overlaps_prev & (np.roll(priority, 1) > priority)
    right_has_priority = np.roll(overlaps_prev, -1) & (np.roll(priority, -1) > priority)
    is_selected = is_eligible & ~left_has_priority & ~right_has_priority
    return counts > 1, is_selected & (np.bincount(pair_ids, is_selected)[pair_ids] > 1)


def _build_start_rules(bounds: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Combine each text's remaining symbols into a balanced tree of single-use nonterminals."""
    sizes = np.diff(np.searchsorted(bounds, offsets))
    text_idx, position = get_group_positions(sizes)
    right = np.flatnonzero(position)
    half_width = (position & -position)[right]
    remaining = (sizes[text_idx] - position)[right]
    begins = bounds[right - half_width]
    ends = bounds[right + np.minimum(half_width, remaining)]
    return Grammar(begins, bounds[right], ends, np.arange(len(right)), begins)
