"""Utilities for NumPy views of Arrow strings, size-based batching and vectorised hashing."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per batch. Bounds the size of each task's temporary arrays.
BATCH_BYTES = 2**21

# Length of the header that stores a compressed array's uncompressed size.
_SIZE_BYTES = 8

# Matches a space or newline not preceded by whitespace. The lookbehinds list the UTF-8 encodings
# of Unicode whitespace, grouped by byte length.
_WORD_END = re.compile(
    rb"[ \n](?<![\x00-\x20].)(?<!\xc2[\x85\xa0].)"
    rb"(?<!(?:\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80).)",
    re.DOTALL,
)

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def xxhash64(values: np.ndarray, seed: int | np.ndarray = 42) -> np.ndarray:
    """Compute Spark's `xxhash64` of 64-bit integers as uint64. Collision-free for a fixed seed."""
    state = values.astype(np.uint64) * _P2
    state = ((state << 31) | (state >> 33)) * _P1
    state ^= np.atleast_1d(seed).astype(np.uint64) + (_P5 + state.itemsize)
    state = ((state << 27) | (state >> 37)) * _P1 + _P4
    state = (state ^ (state >> 33)) * _P2
    state = (state ^ (state >> 29)) * _P3
    return state ^ (state >> 32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position in its group, given contiguous group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(sizes)[group_ids]


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array, byte-shuffling it first because high-order bytes rarely differ."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(byte_planes).to_bytes(_SIZE_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unsqueeze(squeezed: pa.BinaryScalar, kind: type) -> np.ndarray:
    """Decompress a binary value produced by `compress_array` into an array of dtype `kind`."""
    data = squeezed.as_buffer()
    byte_planes = pa.decompress(
        data[_SIZE_BYTES:], int.from_bytes(data[:_SIZE_BYTES]), "zstd"
    )
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(kind).ravel()


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of Python bytes, treating nulls as empty."""
    return (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `BATCH_BYTES` of `text` each."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        _, starts, sizes = np.unique(
            offsets // BATCH_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def iter_text_chunks(
    texts: pa.Array, cut: bool = True
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield row indices and their text bytes in chunks of about `BATCH_BYTES`.

    If `cut` is true, a text may be split at a word boundary, and the next chunk starts with the
    remainder of that row. Empty texts may be skipped.
    """
    data, offsets = flatten(texts)
    start = 0
    while start < len(data):
        target = min(start + BATCH_BYTES, len(data))
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, target)
        end = offsets[last]
        if (
            cut
            and end - target > BATCH_BYTES // 8
            and (sep := _WORD_END.search(data, target, end))
        ):
            end = sep.start()
        yield np.arange(first, last), unflatten(
            data, offsets[first : last + 1].clip(start, end)
        )
        start = end
