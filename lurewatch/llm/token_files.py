"""Token store file layout and key lookups that do not require a Spark session.

    manifest.json        token id dtype, totals and the number of index buckets; written last
    catalog/             Parquet: each shard's number, `start`, `n_documents` and `n_tokens`
    shards/<n>.ids       raw little-endian token ids, concatenated in ascending document key order
    shards/<n>.keys      the corresponding document keys, as 64-bit integers
    index/<bucket>.mph   number of keys (64 bits), pilots of a minimal perfect hash, and one
                         `INDEX_SLOT_DTYPE` record per key

Each index slot stores a 32-bit fingerprint instead of the key itself, so lookups of missing keys
have a false positive rate of about one in four billion.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from lurewatch.llm.arrays import xxhash64
from lurewatch.llm.perfect_hash import (
    PILOT_TYPE,
    find_pilots,
    group_count,
    assign_groups,
    compute_slots,
)

KEY_TYPE = np.dtype("<i8")

# `offset` is a document's token offset within its shard; `start` is its offset in the whole store.
ADDRESS_FIELDS = ("shard", "offset", "start", "n_tokens")
INDEX_SLOT_DTYPE = np.dtype(
    [*((name, "<i8") for name in ADDRESS_FIELDS), ("fingerprint", "<u4")]
)

_FINGERPRINT_SEED = 1


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store at any path or URI supported by PyArrow."""

    root: str
    id_type: str
    n_buckets: int
    n_documents: int
    n_tokens: int

    @classmethod
    def open(cls, root: str) -> "TokenStore":
        """Open a fully written store by reading its manifest."""
        with _open(f"{root}/manifest.json") as file:
            return cls(root, **json.loads(file.read()))

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes four small reads regardless of store size."""
        keys = np.array([key], KEY_TYPE)
        _, slots = self.locate(int(xxhash64(keys)[0]) % self.n_buckets, keys)
        if not len(slots):
            return None
        return self.read_ids(
            slots["shard"][0], slots["offset"][0], slots["n_tokens"][0]
        )

    def locate(self, bucket: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in an index bucket and return the matching keys and their slots."""
        with _open(_index_path(self.root, bucket)) as file:
            n_keys = int(_read_array(file, 0, KEY_TYPE, 0, 1)[0])
            if not n_keys:
                return keys[:0], np.empty(0, INDEX_SLOT_DTYPE)
            pilots = _gather(
                file, KEY_TYPE.itemsize, PILOT_TYPE, assign_groups(keys, n_keys)
            )
            slots_offset = KEY_TYPE.itemsize + group_count(n_keys) * PILOT_TYPE.itemsize
            slots = _gather(
                file,
                slots_offset,
                INDEX_SLOT_DTYPE,
                compute_slots(keys, pilots, n_keys),
            )
        is_match = slots["fingerprint"] == _fingerprints(keys)
        return keys[is_match], slots[is_match]

    def read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        """Read `count` token ids from a shard, starting at `offset`."""
        with _open(shard_path(self.root, shard, "ids")) as file:
            return _read_array(file, 0, np.dtype(self.id_type), offset, count)

    def read_keys(self, shard: int) -> np.ndarray:
        """Read a shard's document keys in storage order."""
        with _open(shard_path(self.root, shard, "keys")) as file:
            return np.frombuffer(file.read(), KEY_TYPE)


def shard_path(root: str, shard: int, extension: str) -> str:
    """Return the path of a shard's `ids` or `keys` file. File names sort in key order."""
    return f"{root}/shards/{shard:015d}.{extension}"


def write_index(root: str, bucket: int, addresses: pa.Table) -> None:
    """Write a bucket's index file from rows with a unique `doc_id` and the address fields."""
    keys = addresses["doc_id"].to_numpy()
    pilots = find_pilots(keys)
    slots = np.zeros(len(keys), INDEX_SLOT_DTYPE)
    slot_idx = compute_slots(keys, pilots[assign_groups(keys, len(keys))], len(keys))
    slots["fingerprint"][slot_idx] = _fingerprints(keys)
    for name in ADDRESS_FIELDS:
        slots[name][slot_idx] = addresses[name].to_numpy()
    with published(_index_path(root, bucket)) as file:
        for section in (np.array([len(keys)], KEY_TYPE), pilots, slots):
            file.write(section.tobytes())


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it, so a partial file never appears at `uri`.

    Every task attempt writes the same bytes, so it does not matter which one renames last.
    """
    filesystem, path = _resolve_filesystem(uri)
    directory, name = posixpath.split(path)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, path)


def _index_path(root: str, bucket: int) -> str:
    return f"{root}/index/{bucket:07d}.mph"


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return xxhash64(keys, _FINGERPRINT_SEED) >> 32


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path, mapping Hadoop's `s3a` scheme to `s3`."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _read_array(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, start: int, count: int
) -> np.ndarray:
    content = file.read_at(count * dtype.itemsize, base_offset + start * dtype.itemsize)
    return np.frombuffer(content, dtype, count)


def _gather(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Fetch the elements at `indices` from a stored array with a single range read."""
    start = indices.min()
    return _read_array(file, base_offset, dtype, start, indices.max() - start + 1)[
        indices - start
    ]
