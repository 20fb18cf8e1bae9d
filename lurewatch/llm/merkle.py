"""Build a dataset's Merkle manifest: a root hash over all rows and an inclusion proof for each.

Based on Merkle, "A digital signature based on a conventional encryption function" (1987). Each
data partition has its own tree, and a top-level tree combines their subroots. Each level is a
table of indexed nodes. It is self-joined on computed sibling indices, and the nodes in slot zero
then emit the parents. No task needs more of a tree than one sibling group, regardless of
partition size.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from lurewatch.operators.frames import coalesce_small_partitions
from lurewatch.operators.joins import lookup
from lurewatch.operators.ordering import with_position
from lurewatch.sources import storage
from lurewatch.sources.scratch import materialize, tidy_scope

# Skew threshold: a leaf matched by more audited rows is proved once and uses a salted join.
MAX_CLAIMS_PER_LEAF = 10_000

_HEADER_FILE = "manifest.json"

# Composite node key. Partition trees are numbered from 0; the tree over their subroots is _TOP.
_NODE_KEY_COLUMNS = ["tree", "index"]
_TOP = -1

# `width` is the number of nodes on this level of the node's tree.
_NODE_SCHEMA = "tree long, index long, width long, digest binary"


@dataclass(frozen=True)
class TreeLayout:
    """Leaves hash `fields` and are sorted by `key` per `partition`; `arity` is the fan-out."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    partition: str = "lang"
    arity: int = 8

    def __post_init__(self):
        if self.arity < 2 or not self.fields:
            raise ValueError("A tree needs an arity of at least 2, and a field to hash")

    def leaf(self) -> Column:
        """Return a row's SHA-256, encoding each field as `<UTF-8 length>:<text>` or `-` if null."""
        values = (col(f"`{name}`").cast("string") for name in self.fields)
        prefixed = (concat(octet_length(v).cast("string"), lit(":"), v) for v in values)
        return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)

    def sibling_indices(self, index: Column) -> Column:
        """Return the other indices in a node's sibling group."""
        if self.arity == 2:
            return array(index.bitwiseXOR(1))
        slot = index % self.arity
        return array(
            *(index - slot + (slot + i) % self.arity for i in range(1, self.arity))
        )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Level 0 holds the leaves, and `root` is null if there are none."""

    spark: SparkSession
    path: str
    layout: TreeLayout
    n_rows: int
    subroot_level: int
    root_level: int
    root: str | None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a complete manifest written to `path` by `write_manifest`."""
        storage.require_path(spark, f"{path}/{_HEADER_FILE}", "Manifest")
        header = json.loads(storage.read_text(spark, f"{path}/{_HEADER_FILE}"))
        layout = header.pop("layout")
        return cls(
            spark, path, TreeLayout(tuple(layout.pop("fields")), **layout), **header
        )

    def subroots(self) -> DataFrame:
        """Return `n_rows` and `subroot` per `partition`. Equal subroots imply equal rows."""
        return self._trees().select(
            "group.partition", "n_rows", _to_hex("digest").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return the key, `leaf`, `subroot`, `root` and `proof` of each recorded row.

        A proof has one step per hash on the path to the root: the node's `slot` in its sibling
        group, and the group's other digests as `siblings`, from left to right.
        """
        return self._proved(self._table("level-0").select("key", *_NODE_KEY_COLUMNS))

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify each row of `df`, returning the `proofs` columns, `folded_root` and `verified`.

        Each row is rehashed and the root recomputed from the proof recorded for its key. If several
        leaves share a key, including a null key, the first with a matching digest is used, falling
        back to the first overall. A row with an unknown key gets nulls and is not verified. Rows
        missing from `df` are not detected here; use `differences` to find those too.
        """
        claims = df.select(
            _build_key_column(self.layout), unhex(self.layout.leaf()).alias("digest")
        )
        claims = materialize(claims, "audited-leaves")
        leaves = self._table("level-0")
        first_leaf = F.min(struct(*_NODE_KEY_COLUMNS))
        by_key = leaves.groupBy("key").agg(
            first_leaf.alias("by_key"), count("*").alias("n_leaves")
        )
        by_key = materialize(by_key, "leaf-keys")
        duplicates = leaves.join(by_key.filter("n_leaves > 1"), "key", "left_semi")
        by_digest = materialize(
            duplicates.groupBy("key", "digest").agg(first_leaf.alias("same")), "rivals"
        )
        resolved = lookup(claims, by_digest, ["key", "digest"], "left")
        resolved = lookup(resolved, by_key, ["key"], "left", counted_in=claims).select(
            "key",
            _to_hex("digest").alias("claimed"),
            coalesce("same", "by_key").alias("address"),
        )
        resolved = materialize(
            resolved.select("key", "claimed", "address.*"), "placed-claims"
        )
        return (
            self._proved_claims(resolved)
            .withColumn(
                "folded_root", compute_root_from_proof(col("claimed"), col("proof"))
            )
            .withColumn("verified", expr("(folded_root = root) IS TRUE"))
            .drop("claimed")
        )

    def differences(self, df: DataFrame) -> DataFrame:
        """Return one row per key for which `df` differs from the recorded rows.

        `n_missing` counts recorded rows absent from `df`, and `n_extra` counts its additional rows,
        including duplicates. `change` is 'removed', 'added' or, if both apply, 'changed'. Null keys
        are grouped together. An identical copy returns no rows, regardless of row order.
        """
        leaves = df.select(
            _build_key_column(self.layout), unhex(self.layout.leaf()).alias("digest")
        )
        return _diff_leaves(self._table("level-0"), leaves, self.layout)

    def changes_since(self, older: "Manifest") -> DataFrame:
        """Return the `differences` from an older manifest without reading the source data.

        Only the leaves of partitions whose subroots differ are compared.
        """
        if older.layout != self.layout:
            raise ValueError(f"{older.path} and {self.path} have different layouts")
        return _diff_leaves(
            older._leaves_unlike(self), self._leaves_unlike(older), self.layout
        )

    def _leaves_unlike(self, other: "Manifest") -> DataFrame:
        trees = (
            self._trees()
            .join(other._trees(), ["group", "digest"], "left_anti")
            .select("tree")
        )
        return lookup(
            self._table("level-0"), materialize(trees, "changed-trees"), ["tree"]
        )

    def _proved_claims(self, claims: DataFrame) -> DataFrame:
        """Attach proofs to materialized audit rows, handling skew from hot leaves."""
        counts = (
            claims.filter("tree IS NOT NULL").groupBy("key", *_NODE_KEY_COLUMNS).count()
        )
        hot_keys = materialize(
            counts.filter(col("count") > MAX_CLAIMS_PER_LEAF), "crowded-leaves"
        )
        if hot_keys.isEmpty():
            return self._proved(claims, "claimed")
        # The stored row index distinguishes duplicate rows, so they get different salts.
        indexed = claims.select("*", "_metadata.row_index")
        flagged = lookup(indexed, hot_keys.drop("key"), _NODE_KEY_COLUMNS, "left")
        hot_proofs = materialize(
            self._proved(hot_keys, *_NODE_KEY_COLUMNS), "shared-proofs"
        )
        skewed = lookup(
            flagged.filter("count IS NOT NULL").drop("key", "count"),
            hot_proofs,
            _NODE_KEY_COLUMNS,
        )
        non_skewed = self._proved(flagged.filter("count IS NULL"), "claimed")
        return non_skewed.unionByName(skewed.select(non_skewed.columns))

    def _proved(self, leaf_refs: DataFrame, *extra_columns: str) -> DataFrame:
        """Build proofs top-down, so a path segment shared by many leaves is shuffled only once."""
        parents = None
        for level in range(self.root_level, 0, -1):
            parents = self._extended(self._steps(level), parents, level)
            parents = parents.select(
                struct(*_NODE_KEY_COLUMNS).alias("parent"), "subroot", "proof"
            )
        matched = leaf_refs.filter("tree IS NOT NULL").join(
            self._steps(0), _NODE_KEY_COLUMNS
        )
        unmatched = leaf_refs.filter("tree IS NULL")

        def hex_encode_step(step: Column) -> Column:
            return step.withField("siblings", transform(step["siblings"], _to_hex))

        return (
            self._extended(matched, parents, 0)
            .unionByName(unmatched, allowMissingColumns=True)
            .select(
                col("key.value").alias(self.layout.key),
                *extra_columns,
                _to_hex("digest").alias("leaf"),
                _to_hex("subroot").alias("subroot"),
                when(isnotnull("tree"), lit(self.root).cast("string")).alias("root"),
                transform("proof", hex_encode_step).alias("proof"),
            )
        )

    def _steps(self, level: int) -> DataFrame:
        """Return a level's nodes with their proof `steps`: one each, or none if `width` is 1."""
        step = array(struct("slot", "siblings"))
        nodes = _add_siblings(self._nodes(level), self.layout)
        steps = F.slice(step, 1, (col("width") > 1).cast("int"))
        return nodes.select(*_NODE_KEY_COLUMNS, "digest", steps.alias("steps"))

    def _extended(
        self, nodes: DataFrame, parents: DataFrame | None, level: int
    ) -> DataFrame:
        """Add each node's `proof` and, at or below the subroot level, its `subroot`."""
        if parents is None:
            return nodes.withColumns({"subroot": col("digest"), "proof": col("steps")})
        parent_key = struct("tree", expr(f"index DIV {self.layout.arity} AS index"))
        if level + 1 == self.subroot_level:
            parent_key = struct(
                lit(_TOP).cast("long").alias("tree"), col("tree").alias("index")
            )
        subroot = col("digest" if level == self.subroot_level else "subroot")
        joined = nodes.withColumn("parent", parent_key).join(parents, "parent")
        return joined.withColumns(
            {"subroot": subroot, "proof": concat("steps", "proof")}
        )

    def _trees(self) -> DataFrame:
        """Return each partition's `tree`, `group` and `n_rows`, with its subroot as `digest`."""
        roots = self._nodes(self.subroot_level).select(
            col("index").alias("tree"), "digest"
        )
        return self._table("trees").join(roots, "tree")

    def _nodes(self, level: int) -> DataFrame:
        return _read_level(self.spark, self.path, level)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(storage.literal_glob(f"{self.path}/{name}"))


def write_manifest(
    df: DataFrame, path: str, layout: TreeLayout = TreeLayout()
) -> Manifest:
    """Hash all rows and write the levels of their Merkle trees to a new directory.

    A parent is the SHA-256 of its children's hex digests, even if the last sibling group of a level
    has only one node. A single-node tree uses that node as its root without rehashing. Partitions
    are sorted in ascending byte order.

    Null partitions and keys sort first, and a null field hashes differently from an empty one.
    Every row becomes a leaf, including duplicates; rows with equal keys are sorted by digest. Other
    columns are ignored, and empty input has a null root. The input is read once and never shuffled.
    """
    spark = df.sparkSession
    if storage.exists(spark, path):
        raise ValueError(f"{path} exists already")
    with tidy_scope(spark):
        n_rows, n_trees, max_leaves = _write_leaves(df, path, layout)
    subroot_level = max(_compute_tree_height(max_leaves, layout.arity), 1)
    root_level = subroot_level + _compute_tree_height(n_trees, layout.arity)
    for level in range(1, root_level + 1):
        nodes = _build_parent_level(_read_level(spark, path, level - 1), layout)
        if level == subroot_level:
            top_tree, width = (lit(value).cast("long") for value in (_TOP, n_trees))
            nodes = nodes.withColumns(
                {"tree": top_tree, "index": col("tree"), "width": width}
            )
        max_nodes = n_trees + n_rows // layout.arity**level
        coalesce_small_partitions(nodes, max_nodes).write.parquet(
            f"{path}/level-{level}"
        )
    root = (
        _read_level(spark, path, root_level).select(F.max(_to_hex("digest"))).first()[0]
    )
    metadata = dict(
        n_rows=n_rows, subroot_level=subroot_level, root_level=root_level, root=root
    )
    header = json.dumps({"layout": asdict(layout), **metadata}, indent=2)
    storage.write_text(spark, f"{path}/{_HEADER_FILE}", header)
    return Manifest(spark, path, layout, **metadata)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof, without needing the manifest."""

    def hash_parent(node: Column, step: Column) -> Column:
        children = array_insert(step["siblings"], step["slot"] + 1, node)
        return sha2(array_join(children, ""), 256)

    return aggregate(proof, leaf, hash_parent)


def _write_leaves(df: DataFrame, path: str, layout: TreeLayout) -> tuple[int, int, int]:
    """Write `trees` and level 0. Return the row count, tree count and maximum leaves per tree."""
    # Wrap the partition value in a struct to make the join null-safe.
    group = struct(col(f"`{layout.partition}`").alias("partition")).alias("group")
    leaves = df.select(
        group, _build_key_column(layout), unhex(layout.leaf()).alias("digest")
    )
    leaves = materialize(leaves, "leaves")
    sizes = leaves.groupBy("group").agg(count("*").alias("n_rows"))
    trees = with_position(sizes, [], ["group"]).withColumnRenamed("position", "tree")
    trees.write.parquet(f"{path}/trees")
    trees = df.sparkSession.read.parquet(storage.literal_glob(f"{path}/trees"))
    ranked = with_position(leaves, ["group"], ["key", "digest"])
    lookup(ranked, trees, ["group"], counted_in=leaves).selectExpr(
        "tree", "position AS index", "n_rows AS width", "digest", "key"
    ).write.parquet(f"{path}/level-0")
    totals = trees.agg(F.sum("n_rows"), count("*"), F.max("n_rows")).first()
    return tuple(total or 0 for total in totals)


def _add_siblings(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    """Self-join a level to add each node's `slot` and the digests of its `siblings`."""
    siblings = nodes.select(
        "tree",
        struct("index", "digest").alias("sibling"),
        explode(layout.sibling_indices(col("index"))).alias("index"),
    )
    return (
        nodes.join(siblings, _NODE_KEY_COLUMNS, "left")
        .groupBy(*nodes.columns)
        .agg(sort_array(collect_list("sibling"))["digest"].alias("siblings"))
        .withColumn("slot", (col("index") % layout.arity).cast("int"))
    )


def _build_parent_level(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    """Build the next level. Finished roots propagate unchanged until the tallest tree is done."""
    children = transform(array_prepend("siblings", col("digest")), _to_hex)
    parent_digest = unhex(sha2(array_join(children, ""), 256))
    return (
        _add_siblings(nodes, layout)
        .filter("slot = 0")
        .select(
            "tree",
            expr(f"index DIV {layout.arity} AS index"),
            expr(f"(width - 1) DIV {layout.arity} + 1 AS width"),
            when(col("width") > 1, parent_digest)
            .otherwise(col("digest"))
            .alias("digest"),
        )
    )


def _diff_leaves(
    expected: DataFrame, actual: DataFrame, layout: TreeLayout
) -> DataFrame:
    """Diff leaves by summing signed counts, so duplicate rows are pre-aggregated map-side."""
    negated = expected.selectExpr("key", "digest", "-1 AS sign")
    change_type = when(col("n_extra") == 0, "removed").when(
        col("n_missing") == 0, "added"
    )
    return (
        negated.union(actual.selectExpr("key", "digest", "1 AS sign"))
        .groupBy("key", "digest")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .groupBy(col("key.value").alias(layout.key))
        .agg(
            expr("sum(greatest(-surplus, 0)) AS n_missing"),
            expr("sum(greatest(surplus, 0)) AS n_extra"),
        )
        .withColumn("change", change_type.otherwise("changed"))
    )


def _read_level(spark: SparkSession, path: str, level: int) -> DataFrame:
    return spark.read.schema(_NODE_SCHEMA).parquet(
        storage.literal_glob(f"{path}/level-{level}")
    )


def _compute_tree_height(n_leaves: int, arity: int) -> int:
    return (
        0 if n_leaves <= 1 else 1 + _compute_tree_height(-(-n_leaves // arity), arity)
    )


def _build_key_column(layout: TreeLayout) -> Column:
    return struct(col(f"`{layout.key}`").alias("value")).alias("key")


def _to_hex(digest: Column | str) -> Column:
    return lower(F.hex(digest))
