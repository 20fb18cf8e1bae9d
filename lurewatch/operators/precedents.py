"""Approximate nearest-neighbour search from unlabelled mails to mails labelled by analysts.

Labelled mails are indexed in the leaves of a spherical k-means tree, following Nistér and
Stewénius, "Scalable recognition with a vocabulary tree" (2006). Each unlabelled mail is compared
only with the leaves found by a beam search. The centroids are broadcast, so the tree is traversed
map-side. A mail is then shuffled once per assigned leaf, regardless of tree depth, encoded as a
`bag` of term IDs from which a task reconstructs the vector.
"""

import math
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    unwrap_udt,
    when,
    xxhash64,
    zeroifnull,
)

from lurewatch.operators.baseline import Vocabulary
from lurewatch.operators.detectors import with_classifier_text
from lurewatch.operators.frames import (
    with_columns_once,
    rebalance,
    repartition_if_small,
)
from lurewatch.operators.joins import lookup
from lurewatch.operators.verdicts import with_labels
from lurewatch.sources.scratch import materialize

NUM_NEIGHBOURS = 5
BEAM_WIDTH = 6
LEAF_ROWS = 512
MAX_BRANCHES = 16

# Caps the centroids at 90 MB for 1000 terms. Beyond this, more labelled mails mean larger leaves.
MAX_LEAVES = 20_000

# A node's centroids are fitted on at most this many of its vectors. All vectors are then indexed.
SAMPLE_ROWS = 1000
FIT_ITERATIONS = 10

# Approximate number of vectors on each side of a task's comparison, regardless of node size.
BLOCK_ROWS = 4096

# Target number of (mail, leaf) pairs per task, small enough to sort in memory.
LEAF_PROBES_PER_TASK = 400_000

# Terms shared by at most this fraction of vector pairs use sparse instead of dense multiplication.
_DENSITY_THRESHOLD = 1 / 400
_SLICE_ROWS = 256

# `opposite` is the negated similarity, so an ascending sort puts the best candidates first.
_CANDIDATES_SCHEMA = (
    "mail_id long, found array<struct<opposite double, neighbour_id long, label int>>"
)


class _SparseVectors(NamedTuple):
    """Sparse vectors as (row, term, weight) entries, with CSR-style row offsets in `bounds`."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class _TreeLevel(NamedTuple):
    """Centroid `weights` indexed by parent node, term and branch, and a mask of `used` branches."""

    weights: np.ndarray
    used: np.ndarray


def find_similar_labelled_mails(
    mails: DataFrame,
    verdicts: DataFrame,
    vocabulary: Vocabulary,
    beam_width: int = BEAM_WIDTH,
) -> DataFrame:
    """Find the nearest labelled neighbours of each unlabelled mail.

    Returns `mail_id`, `neighbour_rank`, `neighbour_id`, the neighbour's `label` and `similarity`.
    The similarity is the exact dot product of L2-normalized TF-IDF vectors. Neighbour selection is
    approximate, and a wider beam improves recall; a mail with an identical vector is never missed.
    Mails with no vocabulary terms are excluded on both sides.
    """
    idf = np.array([entry.idf for entry in vocabulary.terms])
    vectors = materialize(_build_vectors(mails, verdicts, vocabulary), "mail-vectors")
    unlabelled = vectors.filter("label IS NULL")
    labelled = vectors.filter("label IS NOT NULL")
    # At most NUM_NEIGHBOURS copies of the same vector can appear in any mail's results.
    labelled = materialize(
        _top_n_per_group(labelled, "wording", ["mail_id"], NUM_NEIGHBOURS),
        "decided-vectors",
    )
    tree = _build_tree(labelled, idf)
    assigned = unlabelled.union(labelled).withColumn(
        "nodes", _assign_leaves(tree, idf, beam_width)
    )
    assigned = materialize(assigned.drop("wording"), "placed-vectors")

    exact_candidate = expr(
        "array(struct(-1D AS opposite, mail_id AS neighbour_id, label)) AS found"
    )
    exact_matches = lookup(
        unlabelled.drop("bag"), labelled.select("wording", exact_candidate), ["wording"]
    )
    leaf_matches, n_partitions = _find_neighbour_candidates(assigned, idf)
    candidates = leaf_matches.union(
        exact_matches.select("mail_id", "found")
    ).repartition(n_partitions, "mail_id")
    sorted_candidates = sort_array(flatten(collect_list("found")))
    merged = candidates.groupBy("mail_id").agg(sorted_candidates.alias("found"))
    top_ids = F.slice(array_distinct("found.neighbour_id"), 1, NUM_NEIGHBOURS)
    neighbours = transform(
        top_ids, lambda x: get("found", _array_index(x, "found.neighbour_id"))
    )
    return merged.select(
        "mail_id", posexplode(neighbours).alias("place", "best")
    ).select(
        "mail_id",
        (col("place") + 1).alias("neighbour_rank"),
        "best.neighbour_id",
        "best.label",
        F.abs("best.opposite").alias("similarity"),
    )


def _array_index(value: Column, array_col: str) -> Column:
    return (array_position(array_col, value) - 1).cast("int")


def _build_vectors(
    mails: DataFrame, verdicts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each mail's encoded terms (`bag`), vector hash (`wording`) and current `label`."""
    term_dtype = np.min_scalar_type(len(vocabulary.terms))

    @arrow_udf("binary")
    def encode_bag(terms: pa.Array, counts: pa.Array) -> pa.Array:
        """Pack term IDs into bytes, repeating each ID once per occurrence."""
        repeats = counts.flatten().to_numpy().astype(np.int64)
        term_ids = terms.flatten().to_numpy().astype(term_dtype).repeat(repeats)
        sizes = (
            np.bincount(counts.value_parent_indices(), repeats, len(counts))
            * term_dtype.itemsize
        )
        buffers = map(
            pa.py_buffer, [np.append(0, sizes.cumsum()).astype(np.int32), term_ids]
        )
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, *buffers])

    features = vocabulary.vectorize(with_classifier_text(repartition_if_small(mails)))
    sparse = {name: unwrap_udt(name) for name in ("counts", "features")}
    sparse = with_columns_once(features.select("mail_id", *sparse), **sparse)
    vector = expr(
        "struct(features.indices, CAST(features.values AS ARRAY<FLOAT>) AS weights)"
    )
    vectors = sparse.filter("size(features.indices) > 0").select(
        "mail_id",
        encode_bag("counts.indices", "counts.values").alias("bag"),
        xxhash64(vector).alias("wording"),
    )
    labelled = with_labels(
        rebalance(vectors, "mail_id").dropDuplicates(["mail_id"]), verdicts
    )
    return labelled.select("mail_id", "label", "bag", "wording")


def _build_tree(labelled: DataFrame, idf: np.ndarray) -> list[_TreeLevel]:
    """Cluster the labelled mails level by level until each leaf holds about `LEAF_ROWS` mails."""
    n_leaves = min(max(labelled.count() / LEAF_ROWS, 1), MAX_LEAVES)
    tree = []
    depth = math.ceil(math.log(n_leaves, MAX_BRANCHES))
    for level in range(depth):
        n_branches = math.ceil(n_leaves ** (1 / depth))
        assigned = labelled.withColumn("node", _assign_leaves(tree, idf, 1)[0])
        sample = _top_n_per_group(
            assigned, "node", ["wording", "mail_id"], SAMPLE_ROWS
        ).groupBy("node")
        schema = "node long, branch long, centroid array<float>"
        fitted = sample.applyInArrow(
            _make_centroid_fitter(n_branches, idf), schema
        ).toArrow()
        node = fitted["node"].to_numpy()
        branch = fitted["branch"].to_numpy()
        weights = np.zeros((n_branches**level, len(idf), n_branches), np.float32)
        centroids = pc.list_flatten(fitted["centroid"]).to_numpy()
        weights[node, :, branch] = centroids.reshape(-1, len(idf))
        tree = [*tree, _TreeLevel(weights, weights.any(axis=1))]
    return tree


def _assign_leaves(tree: list[_TreeLevel], idf: np.ndarray, beam_width: int) -> Column:
    """Assign one leaf to each labelled mail and up to `beam_width` to each unlabelled mail."""

    @arrow_udf("array<long>")
    def find_leaves(bags: pa.Array, widths: pa.Array) -> pa.Array:
        vectors = _to_tfidf_vectors(bags, idf)
        widths = np.minimum(widths.to_numpy(), tree[-1].used.size if tree else 1)
        lengths = np.diff(vectors.bounds)
        offsets = np.append(0, widths.cumsum())
        leaves = np.zeros(offsets[-1], np.int64)
        # Batch vectors with the same term count and beam width to search them as one array.
        for length, width in set(zip(lengths.tolist(), widths.tolist(), strict=True)):
            rows = np.flatnonzero((lengths == length) & (widths == width))
            for start in range(0, len(rows), _SLICE_ROWS):
                batch = rows[start : start + _SLICE_ROWS, None]
                indices = vectors.bounds[batch] + np.arange(length)
                batch_leaves = _beam_search(
                    tree, vectors.terms[indices], vectors.weights[indices], width
                )
                leaves[offsets[batch] + np.arange(width)] = batch_leaves
        return pa.ListArray.from_arrays(offsets, leaves)

    return find_leaves("bag", when(isnull("label"), beam_width).otherwise(1))


def _beam_search(
    tree: list[_TreeLevel], terms: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    nodes = np.zeros((len(terms), 1), np.int64)
    for level in tree:
        _, n_terms, n_branches = level.weights.shape
        indices = nodes[:, :, None] * n_terms + terms[:, None]
        products = weights[:, None, None] @ level.weights.reshape(-1, n_branches).take(
            indices, axis=0
        )
        similarities = np.where(level.used[nodes], products[:, :, 0], -1).reshape(
            len(terms), -1
        )
        children = (nodes[:, :, None] * n_branches + np.arange(n_branches)).reshape(
            len(terms), -1
        )
        top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :width]
        nodes = np.sort(np.take_along_axis(children, top_indices, axis=1), axis=1)
    return nodes


def _find_neighbour_candidates(
    assigned: DataFrame, idf: np.ndarray
) -> tuple[DataFrame, int]:
    """Return each unlabelled mail's candidates per leaf in `nodes`, and the partition count."""
    probes = assigned.withColumn("node", explode("nodes")).drop("nodes")
    queries = probes.filter("label IS NULL").drop("label")
    entries = probes.filter("label IS NOT NULL")
    counts = count_if(isnull("label")).alias("n_rows"), count("label").alias(
        "n_entries"
    )
    node_sizes = materialize(
        probes.groupBy("node").agg(*counts).filter("n_rows > 0"), "node-sizes"
    )
    n_probes = node_sizes.agg(
        zeroifnull(F.sum(col("n_rows") + col("n_entries")))
    ).first()[0]
    parallelism = assigned.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * (1 + n_probes // (parallelism * LEAF_PROBES_PER_TASK))
    block_counts = node_sizes.select(
        "node",
        ceil(col("n_rows") / BLOCK_ROWS).alias("row_block"),
        ceil(greatest("n_entries", lit(1)) / BLOCK_ROWS).alias("entry_block"),
    )

    # Add fixed fallback mails to every leaf, so small leaves still yield a full neighbour list.
    fallbacks = (
        entries.orderBy("mail_id")
        .limit(NUM_NEIGHBOURS)
        .withColumnRenamed("node", "home")
    )
    fallback_entries = node_sizes.join(broadcast(fallbacks), col("node") != col("home"))
    entries = entries.union(fallback_entries.select(entries.columns))

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        # Hash this side into blocks and replicate each one across all blocks of the other side.
        # Re-alias the columns to avoid ambiguous references, as both sides share the same lineage.
        return (
            df.withColumns({name: col(name) for name in df.columns})
            .join(broadcast(block_counts), "node")
            .withColumn(block_col, pmod(xxhash64("mail_id"), block_col))
            .withColumn(
                other_block_col, explode(sequence(lit(0), col(other_block_col) - 1))
            )
            .repartition(n_partitions, *block_counts.columns)
            .groupBy(block_counts.columns)
        )

    cogrouped = group_by_block_pair(queries, "row_block", "entry_block").cogroup(
        group_by_block_pair(entries, "entry_block", "row_block")
    )
    return (
        cogrouped.applyInArrow(
            lambda a, b: _find_nearest_entries(a, b, idf), _CANDIDATES_SCHEMA
        ),
        n_partitions,
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, order_cols: list, n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def _find_nearest_entries(
    queries: pa.Table, entries: pa.Table, idf: np.ndarray
) -> pa.Table:
    """Return the most similar index entries for each query, as a list of candidates."""
    entries, k = entries.sort_by("mail_id"), min(NUM_NEIGHBOURS, len(entries))
    left, right = (
        _to_tfidf_vectors(table["bag"].combine_chunks(), idf)
        for table in (queries, entries)
    )
    matrix = _to_dense_matrix(right, len(idf))
    top_indices = (
        _top_k_by_dot_product(left, matrix, k)
        if k
        else np.zeros((len(queries), 0), np.int64)
    )
    # Recompute the dot products of the selected pairs in double precision.
    similarities = np.zeros(top_indices.shape)
    weights = left.weights.astype(float)
    for rank, entry_indices in enumerate(top_indices.T):
        entry_weights = matrix.take(entry_indices[left.rows] * len(idf) + left.terms)
        similarities[:, rank] = np.bincount(
            left.rows, weights * entry_weights, len(queries)
        )
    ids, labels = (
        entries[name].take(top_indices.ravel()) for name in ("mail_id", "label")
    )
    candidates = pa.StructArray.from_arrays(
        [
            -np.minimum(similarities.ravel(), 1),
            ids.combine_chunks(),
            labels.combine_chunks(),
        ],
        ["opposite", "neighbour_id", "label"],
    )
    candidate_lists = pa.ListArray.from_arrays(
        np.arange(len(queries) + 1) * k, candidates
    )
    return queries.select(["mail_id"]).append_column("found", candidate_lists)


def _top_k_by_dot_product(
    left: _SparseVectors, right: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top `k` rows of `right` by dot product with each sparse vector."""
    n_left, (n_right, n_terms) = len(left.bounds) - 1, right.shape
    posting_terms, posting_rows = np.divmod(np.flatnonzero(right.T != 0), n_right)
    posting_weights = right[posting_rows, posting_terms]
    doc_freq = np.bincount(posting_terms, minlength=n_terms)
    n_pairs = np.bincount(left.terms, minlength=n_terms) * doc_freq
    posting_ends = doc_freq.cumsum()
    is_common = n_pairs > _DENSITY_THRESHOLD * n_left * n_right
    term_to_column = is_common.cumsum() - 1
    dense_right = right[:, is_common].T
    top_indices = np.zeros((n_left, k), np.int64)
    for start in range(0, n_left, _SLICE_ROWS):
        end = min(start + _SLICE_ROWS, n_left)
        batch = slice(left.bounds[start], left.bounds[end])
        rows = left.rows[batch] - start
        terms = left.terms[batch]
        weights = left.weights[batch]
        dense_left = np.zeros((end - start, len(dense_right)), np.float32)
        is_dense = is_common[terms]
        dense_left[rows[is_dense], term_to_column[terms[is_dense]]] = weights[is_dense]
        products = dense_left @ dense_right
        repeats = np.where(is_dense, 0, doc_freq[terms])
        posting_indices = (posting_ends[terms] - repeats.cumsum()).repeat(
            repeats
        ) + np.arange(repeats.sum())
        flat_indices = (rows * n_right).repeat(repeats) + posting_rows[posting_indices]
        np.add.at(
            products.ravel(),
            flat_indices,
            weights.repeat(repeats) * posting_weights[posting_indices],
        )
        for rank_indices in top_indices[start:end].T:
            rank_indices[:] = products.argmax(axis=1)
            products[np.arange(end - start), rank_indices] = -1
    return top_indices


def _make_centroid_fitter(
    n_branches: int, idf: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    def fit(sample: pa.Table) -> pa.Table:
        """Fit L2-normalized centroids to one node's sample and return one row per `branch`."""
        points = _to_dense_matrix(
            _to_tfidf_vectors(sample.sort_by("wording")["bag"].combine_chunks(), idf),
            len(idf),
        )
        centroids = points[:: -(-len(points) // n_branches)]
        for _ in range(FIT_ITERATIONS):
            nearest = (points @ centroids.T).argmax(axis=1)
            sums = (np.unique(nearest)[:, None] == nearest).astype(np.float32) @ points
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        columns = [
            sample["node"][: len(centroids)],
            np.arange(len(centroids)),
            list(centroids),
        ]
        return pa.table(columns, ["node", "branch", "centroid"])

    return fit


def _to_tfidf_vectors(bags: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Decode bags of term IDs into L2-normalized TF-IDF vectors."""
    term_dtype = np.min_scalar_type(len(idf))
    terms = np.frombuffer(
        b"".join(bags.to_numpy(zero_copy_only=False)), term_dtype
    ).astype(np.int64)
    rows = np.arange(len(bags)).repeat(
        pc.binary_length(bags).to_numpy() // term_dtype.itemsize
    )
    run_starts = np.flatnonzero(np.diff(rows * len(idf) + terms, prepend=-1) != 0)
    counts = np.diff(run_starts, append=len(terms))
    rows = rows[run_starts]
    terms = terms[run_starts]
    weights = counts * idf[terms]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    offsets = np.searchsorted(rows, np.arange(len(bags) + 1))
    return _SparseVectors(rows, terms, weights.astype(np.float32), offsets)


def _to_dense_matrix(vectors: _SparseVectors, n_terms: int) -> np.ndarray:
    matrix = np.zeros((len(vectors.bounds) - 1, n_terms), np.float32)
    matrix[vectors.rows, vectors.terms] = vectors.weights
    return matrix


# Pickle this module's helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
