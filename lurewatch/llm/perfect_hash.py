"""Minimal perfect hashing of 64-bit keys: map n keys to unique slots from 0 to n - 1.

Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009). Keys are
hashed into small groups, and each group stores a pilot: a seed that hashes all its keys to free
slots. A single-key group stores its slot directly, encoded as a negative pilot.
"""

import numpy as np

from lurewatch.llm.arrays import lengths_to_offsets, xxhash64

PILOT_TYPE = np.dtype("<i4")


def group_count(n_keys: int) -> int:
    """Return the number of groups, and therefore pilots, for `n_keys` keys."""
    return n_keys // 2 + 1


def assign_groups(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's group, as an index into the pilot array."""
    return (xxhash64(keys, 0) % group_count(n_keys)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. An unknown key collides with a known key's slot."""
    hashed = xxhash64(xxhash64(keys, 0), pilots) % n_keys
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct keys, placing large groups first while most slots are free."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("The keys of a perfect hash must be distinct")
    groups = assign_groups(keys, n_keys)
    sizes = np.bincount(groups, minlength=group_count(n_keys))
    grouped_keys = keys[np.argsort(groups)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pending_keys = grouped_keys[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(pending_keys, pilots[pending, None], n_keys)
            # If several keys collide on a slot in this iteration, only the first is eligible.
            is_first = np.zeros(slots.size, bool)
            is_first[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_first.reshape(slots.shape) & ~occupied[slots]).all(axis=1)
            occupied[slots[is_placed]] = True
            pending = pending[~is_placed]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
