"""Document fingerprints guaranteed to detect any sufficiently long shared passage.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). Every character k-gram is hashed, and the minimum of each sliding window of hashes is
kept with its position. The selection depends only on the window's content, so texts that share
a whole window share a hash.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from lurewatch.llm.arrays import to_code_points, lengths_to_offsets
from lurewatch.llm.workers import ship_package

# Long texts are processed in overlapping chunks so that an offset fits in 16 bits. The other
# 48 bits of a uint64 hold the hash, so one comparison finds the minimum and breaks ties.
_POSITION_BITS = 16
_CHUNK_SIZE = 2**_POSITION_BITS

# The base of the polynomial rolling hash and its bit-mixing multiplier. Both must be odd.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIER = 0xD6E8FEB86659FD93
_INVERSE_BASE = pow(HASH_BASE, -1, 2**64)

FINGERPRINT_TYPE = "struct<hashes:array<bigint>,positions:array<int>,code:string>"
_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(
        ["first_from", "first_to", "second_from", "second_to", "n_hashes"], pa.int32()
    )
)


@dataclass(frozen=True)
class Winnower:
    """Hashes character k-grams, ignoring case and whitespace, and keeps one per `window`."""

    k: int = 16
    window: int = 17

    def __post_init__(self):
        if min(self.k, self.window) < 1 or self.guarantee > _CHUNK_SIZE // 2:
            raise ValueError(
                f"k and window are positive, and at most {_CHUNK_SIZE // 2} together"
            )

    @property
    def guarantee(self) -> int:
        """The minimum match length, in non-whitespace characters, that guarantees a shared hash."""
        return self.k + self.window - 1

    def fingerprint(self, text: Column | str, with_code: bool = False) -> Column:
        """Return a struct of `hashes` and their zero-based code point `positions`, in text order.

        Ties within a window go to the rightmost hash. A text shorter than a window keeps its
        minimum hash, and one shorter than `k` is hashed whole. Null or blank text has no hashes.
        If `with_code` is set, the `code` field holds the output of `encode_fingerprint`.
        """
        ship_package(SparkSession.active())

        @arrow_udf(FINGERPRINT_TYPE)
        def winnow(texts: pa.Array) -> pa.Array:
            raw_texts = (text.as_py() or b"" for text in texts.cast(pa.binary()))
            fingerprints = [
                self.select(text.decode(errors="replace")) for text in raw_texts
            ]
            offsets = lengths_to_offsets([len(hashes) for hashes, _ in fingerprints])
            fields = (
                np.concatenate(field)
                for field in zip(self.select(""), *fingerprints, strict=True)
            )
            lists = [pa.ListArray.from_arrays(offsets, field) for field in fields]
            encoded = pa.array(
                [encode_fingerprint(*fp) if with_code else None for fp in fingerprints],
                pa.string(),
            )
            return pa.StructArray.from_arrays(
                [*lists, encoded], ["hashes", "positions", "code"]
            )

        return winnow(text)

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes and their positions for a single text."""
        case_folded = _case_folding_table().take(to_code_points(text))
        positions = np.flatnonzero(case_folded)
        if not len(positions):
            return np.empty(0, np.int64), np.empty(0, np.int32)
        characters = case_folded.take(positions)
        hashes, indices, last_index = [], [], -1
        n_windows = max(len(characters) - self.guarantee + 1, 1)
        for start in range(0, n_windows, _CHUNK_SIZE - self.guarantee + 1):
            minima = self._minima(
                self._rolling_hashes(characters[start : start + _CHUNK_SIZE])
            )
            min_indices = start + (~minima & (_CHUNK_SIZE - 1)).view(np.int64)
            # A chunk's first selection may duplicate the previous chunk's last one.
            skip = int(min_indices[0] == last_index)
            last_index = min_indices[-1]
            hashes.append((minima >> _POSITION_BITS).view(np.int64)[skip:])
            indices.append(min_indices[skip:])
        return np.concatenate(hashes), positions.take(np.concatenate(indices)).astype(
            np.int32
        )

    def _rolling_hashes(self, characters: np.ndarray) -> np.ndarray:
        """Compute each k-gram's polynomial hash from the difference of two prefix sums."""
        size = len(characters)
        k = min(self.k, len(characters))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(characters * _powers(HASH_BASE)[1 : size + 1], out=prefix_sums[1:])
        values = (prefix_sums[k:] - prefix_sums[:-k]) * _powers(_INVERSE_BASE)[
            : size - k + 1
        ]
        return (values ^ (values >> 32)) * MIX_MULTIPLIER

    def _minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return deduplicated window minima: hash in the high bits, inverted offset in the low."""
        minima = (hashes | (_CHUNK_SIZE - 1)) - np.arange(len(hashes), dtype=np.uint64)
        span, window = 1, min(self.window, len(hashes))
        while span < window:
            step = min(span, window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        return np.concatenate([minima[:1], minima[1:][minima[1:] != minima[:-1]]])


def encode_fingerprint(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Encode a fingerprint as ASCII, using about nine characters per hash.

    The format is the Base64-encoded 48-bit hashes, a '.', then the delta-encoded positions. Each
    delta is written as `delta // 64` tildes followed by the character `ord("0") + delta % 64`.
    """
    quotients, remainders = np.divmod(np.diff(positions, prepend=0), 64)
    encoded_deltas = np.full(len(remainders) + quotients.sum(), ord("~"), np.uint8)
    encoded_deltas[np.cumsum(quotients + 1) - 1] = remainders + ord("0")
    low_bytes = hashes.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6]
    return (b64encode(low_bytes.tobytes()) + b"." + encoded_deltas.tobytes()).decode()


def decode_fingerprint(encoded: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_fingerprint` into hashes and positions."""
    encoded_hashes, _, encoded_deltas = encoded.encode().partition(b".")
    low_bytes = np.frombuffer(b64decode(encoded_hashes), np.uint8).reshape(-1, 6)
    steps = np.minimum(np.frombuffer(encoded_deltas, np.uint8) - ord("0"), 64)
    positions = np.cumsum(steps, dtype=np.int32)[steps < 64]
    return np.pad(low_bytes, [(0, 0), (0, 2)]).view("<i8").ravel(), positions


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets.

    The result is 1 if both are empty, and null if either is null (e.g. after an outer join).
    """
    intersection_size = array_size(array_intersect(first["hashes"], second["hashes"]))
    union_size = array_size(array_union(first["hashes"], second["hashes"]))
    return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def shared_passages(first: Column, second: Column) -> Column:
    """Return the passages shared by two fingerprints, ordered by position in the first text.

    A passage is a maximal run of `n_hashes` hashes that are consecutive in both fingerprints. It
    records the positions of its first and last hash in each text. A hash repeated in the second
    text is matched to its first occurrence. Null or empty fingerprints produce an empty array.
    """
    ship_package(SparkSession.active())

    @arrow_udf(from_arrow_type(pa.list_(_PASSAGE_TYPE)))
    def locate(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        pairs = (
            (a.as_py(), b.as_py())
            for a, b in zip(first_batch, second_batch, strict=True)
        )
        passages = [list(_find_passages(*pair)) if all(pair) else [] for pair in pairs]
        return pa.array(passages, pa.list_(_PASSAGE_TYPE))

    return locate(first, second)


def _find_passages(first: dict, second: dict) -> Iterator[tuple[int, ...]]:
    first_hashes = first["hashes"]
    second_hashes = second["hashes"]
    i = 0
    index_by_hash = {value: j for j, value in reversed(list(enumerate(second_hashes)))}
    while i < len(first_hashes):
        j, length = index_by_hash.get(first_hashes[i]), 1
        if j is not None:
            max_length = min(len(first_hashes) - i, len(second_hashes) - j)
            while (
                length < max_length
                and first_hashes[i + length] == second_hashes[j + length]
            ):
                length += 1
            first_pos = first["positions"]
            second_pos = second["positions"]
            yield first_pos[i], first_pos[i + length - 1], second_pos[j], second_pos[
                j + length - 1
            ], length
        i += length


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [base] * _CHUNK_SIZE, np.uint64))


@cache
def _case_folding_table() -> np.ndarray:
    """Build a table mapping whitespace to 0 and other code points to their lowercase plus one."""
    table = np.arange(0x110000, dtype="<u4")
    characters = table.view("<U1")
    is_space = np.strings.isspace(characters)
    is_upper = np.strings.istitle(characters)
    table[is_upper] = [ord(chr(upper).lower()[0]) for upper in table[is_upper].tolist()]
    return np.where(is_space, 0, table + 1)
