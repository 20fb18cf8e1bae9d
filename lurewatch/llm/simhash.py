"""SimHash near-duplicate detection using an exact, tiled comparison of fingerprints.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (2002). A tile holds
fingerprints with equal popcounts, and tiles are compared pairwise by Hamming distance (XOR and bit
count). Each differing bit changes a popcount by one, so tile pairs whose popcounts differ by more
than the radius cannot contain a match and are pruned.

A single popcount over all 64 bits prunes only two thirds of the pairs. Large corpora therefore use
per-segment popcounts, whose absolute differences must sum to at most the radius. This prunes
nearly all pairs without missing any match.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat
from math import comb, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_digest

from lurewatch.llm.arrays import as_bytes, iter_text_chunks
from lurewatch.llm.documents import (
    DOCUMENT_KEY_TYPE,
    select_key_and_text,
    join_document_results,
)
from lurewatch.llm.workers import map_texts, row_builder, ship_package
from lurewatch.operators.components import connected_components
from lurewatch.operators.joins import lookup
from lurewatch.sources.scratch import materialize, materialize_result

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
SHINGLE_SEED = 42
HAMMING_RADIUS = 2
TILE_ROWS = 1024
MAX_SEGMENTS = 16


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Fingerprints within
    Hamming distance `radius` share an edge, and `component_id` is the smallest id in the connected
    component.

    Text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero
    and is matched like any other. `component_id` is null only if all ids in the group are null.
    Empty input returns no rows.
    """
    groups = _assign_components(docs, shingle_words, radius)
    return groups.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, preserving all columns.

    If several rows in a group share that id, or all ids are null, only one of them is kept.
    """

    def find_members() -> DataFrame:
        grouped = _assign_components(docs, shingle_words, radius).filter(
            "component IS NOT NULL"
        )
        has_min_id = col("document.doc_id").eqNullSafe(col("component_id"))
        return grouped.select("document", "component", has_min_id.alias("leads"))

    members = materialize_result(docs.sparkSession, find_members, "members")
    candidates = members.filter("leads")
    tied_components = candidates.groupBy("component").count().filter("count > 1")
    tied_candidates = materialize(
        candidates.join(tied_components, "component", "left_semi").distinct(), "tied"
    )
    excluded_keys = (
        members.filter("NOT leads")
        .unionByName(tied_candidates)
        .select("document")
        .distinct()
    )
    deduplicated = join_document_results(docs, excluded_keys, "left_anti").select("row")
    if not tied_candidates.isEmpty():
        tied_groups = join_document_results(docs, tied_candidates, "inner").groupBy(
            "component"
        )
        representatives = tied_groups.agg(min_by("row", "document").alias("row"))
        deduplicated = deduplicated.union(representatives.select("row"))
    return deduplicated.select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash. A bit is set if it is set in over half of the shingle hashes."""
    margins = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    has_shingle = np.zeros(len(texts), bool)
    trailing_words: dict[int, list[bytes]] = {}
    for rows, batch in iter_text_chunks(texts):
        for row, chunk in zip(rows, as_bytes(batch), strict=True):
            words = trailing_words.get(row, []) + chunk.lower().split()
            if len(words) >= shingle_words:
                shifted = (words[shift:] for shift in range(shingle_words))
                margins[row] += _compute_bit_margins(zip(*shifted, strict=False))
                has_shingle[row] = True
            trailing_words[row] = words[max(len(words) - shingle_words + 1, 0) :]
    for row, words in trailing_words.items():
        if words and not has_shingle[row]:
            margins[row] = _compute_bit_margins([words])
    return np.packbits(margins > 0).view(">i8").astype(np.int64)


def find_edges_within_radius(
    fingerprints: DataFrame, radius: int, n_segments: int | None = None
) -> DataFrame:
    """Return edges (a, b) spanning the connected components of distinct `fingerprint` values.

    Two fingerprints are adjacent if their Hamming distance is at most `radius`. `n_segments`
    affects only performance and is chosen from the row count by default.
    """
    ship_package(fingerprints.sparkSession)
    n_segments = n_segments or _choose_segment_count(fingerprints.count(), radius)
    profile, deltas = _build_popcount_profile(col("fingerprint"), n_segments, radius)
    profiles = fingerprints.select("fingerprint", profile.alias("profile"))
    tile_counts = profiles.groupBy("profile").agg(
        ceil(count("*") / TILE_ROWS).alias("n_tiles")
    )
    tile_counts = materialize(tile_counts, "profiles")
    tiles = (
        lookup(profiles, tile_counts, ["profile"])
        .groupBy("profile", pmod(xxhash64("fingerprint"), "n_tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    tiles = materialize(tiles, "tiles")
    tile_pairs = (
        tiles.select("profile", "tile", explode(lit(deltas)).alias("step"))
        .withColumn("other_profile", col("profile") + col("step"))
        .join(tile_counts.toDF("other_profile", "n_tiles"), "other_profile")
        .withColumn("other_tile", explode(sequence(lit(0), col("n_tiles") - 1)))
        .filter("step > 0 OR tile <= other_tile")
        .join(tiles, ["profile", "tile"])
        .join(
            tiles.toDF("other_profile", "other_tile", "others"),
            ["other_profile", "other_tile"],
        )
    )
    build_batch = row_builder("a long, b long")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_pair in zip(batch["members"], batch["others"], strict=True):
                left, right = (tile.values.to_numpy() for tile in tile_pair)
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                left_idx, right_idx = np.divmod(
                    np.flatnonzero(distances <= radius), len(right)
                )
                if len(left_idx):
                    yield build_batch(
                        _build_spanning_edges(left[left_idx], right[right_idx])
                    )

    return tile_pairs.select("members", "others").mapInArrow(
        compare_tiles, "a long, b long"
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's `document`, `fingerprint`, `component_id` and `component` (null for singletons)."""
    if shingle_words < 1 or not 0 <= radius <= FINGERPRINT_BITS:
        raise ValueError(
            f"Shingles need a word, and the radius lies between 0 and {FINGERPRINT_BITS}"
        )
    hashed_docs = map_texts(
        select_key_and_text(docs),
        lambda batch: (
            batch["document"],
            compute_fingerprints(batch["text"], shingle_words),
        ),
        f"document {DOCUMENT_KEY_TYPE}, fingerprint long",
    )
    hashed_docs = materialize(hashed_docs, "simhashes")
    # Deduplicate fingerprints so that identical copies add no comparisons.
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min("document.doc_id").alias("first_id"), count("*").alias("copies")
    )
    fingerprints = materialize(fingerprints, "distinct-simhashes")
    components = connected_components(
        find_edges_within_radius(fingerprints, radius)
    ).toDF("fingerprint", "component")
    grouped = (
        fingerprints.join(components, "fingerprint", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    grouped = materialize(grouped, "grouped-simhashes")
    component_ids = grouped.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup(
        grouped.select("fingerprint", "component"), component_ids, ["component"]
    )
    return lookup(hashed_docs, assignments, ["fingerprint"], "left").withColumn(
        "component_id", coalesce("component_id", "document.doc_id")
    )


def _compute_bit_margins(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    """Count ones minus zeros at each bit of the shingle hashes, most significant bit first."""
    digests = b"".join(
        map(xxh64_digest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, FINGERPRINT_BITS)
    return 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)


def _choose_segment_count(n_fingerprints: int, radius: int) -> int:
    """Choose the segment count with the lowest estimated cost.

    More segments mean fewer comparisons, but each tile is shuffled to more neighbouring profiles.
    """

    def estimate_cost(n_segments: int) -> float:
        n_neighbours = sum(
            2**k * comb(n_segments, k) * comb(radius, k) for k in range(radius + 1)
        )
        estimated_profiles = (pi * FINGERPRINT_BITS / n_segments) ** (n_segments / 2)
        return n_neighbours * (TILE_ROWS + n_fingerprints / estimated_profiles)

    return min(range(1, MAX_SEGMENTS + 1), key=estimate_cost)


def _build_popcount_profile(
    fingerprint: Column, n_segments: int, radius: int
) -> tuple[Column, list[int]]:
    """Return segment popcounts as a mixed-radix key, and the non-negative key deltas within `radius`."""
    profile = lit(0).cast("long")
    weight = 1
    min_flips = {0: 0}
    for low, high in pairwise(
        FINGERPRINT_BITS * n // n_segments for n in range(n_segments + 1)
    ):
        segment = shiftrightunsigned(
            shiftleft(fingerprint, FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )
        profile += bit_count(segment).cast("long") * weight
        for delta, flips in list(min_flips.items()):
            for segment_delta in range(flips - radius, radius - flips + 1):
                next_delta = delta + segment_delta * weight
                min_flips[next_delta] = min(
                    min_flips.get(next_delta, radius), flips + abs(segment_delta)
                )
        weight *= high - low + 1
    return profile, sorted(delta for delta in min_flips if delta >= 0)


def _build_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce matches to one edge per non-root node, so tasks never emit all pairs of a dense group."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]
