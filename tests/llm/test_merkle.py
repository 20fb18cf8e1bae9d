"""Test that manifests match a pure-Python Merkle tree and audits flag exactly the changed rows."""

import hashlib
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from lurewatch.llm.merkle import (
    Manifest,
    TreeLayout,
    compute_root_from_proof,
    write_manifest,
)
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)
from tests.support import collect_rows

FIELDS = ("doc_id", "text", "lang")


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(values) -> str:
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, position in zip(proofs, positions, strict=True):
            group, slot = sibling_groups[position // arity], position % arity
            proof.append({"slot": slot, "siblings": group[:slot] + group[slot + 1 :]})
        nodes, positions = [sha256(*group) for group in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_proofs(leaves: list[tuple], arity: int) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each (lang, doc_id, leaf) row."""
    by_language = defaultdict(list)
    for lang, doc_id, leaf in leaves:
        by_language[lang].append((doc_id is not None, doc_id, leaf))
    languages = sorted(
        by_language, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    groups = [sorted(by_language[lang]) for lang in languages]
    subtrees = [reference_tree([leaf for *_, leaf in group], arity) for group in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs, strict=True)
    ]


def expected_proofs(rows: list[tuple], arity: int) -> list[tuple]:
    return sort_rows(
        reference_proofs(
            [(row[2], row[0], reference_leaf_hash(row)) for row in rows], arity
        )
    )


def make_skewed_rows() -> list[tuple]:
    """Build rows skewed to one language; others have 1, 8 (a full sibling group) or 9 rows."""
    rows = make_rows_with_edge_cases(
        [*(generate_text(n, 5) for n in range(90)), "long " * 400_000]
    )
    languages = [
        "lone",
        *["run"] * 8,
        *["more"] * 9,
        None,
        None,
        "",
        "Z",
        "é",
        "￿",
        "😀",
        "b",
    ]
    languages += ["hot"] * (len(rows) - len(languages))
    return [(*row, lang) for row, lang in zip(rows, languages, strict=True)] + [
        (7, "x", "hot")
    ] * 3


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_proofs_match_reference_tree(spark, tmp_path, arity):
    rows = make_skewed_rows()
    path = str(tmp_path / "manifest")
    written_manifest = write_manifest(
        create_corpus_df(spark, rows), path, TreeLayout(FIELDS, arity=arity)
    )
    manifest = Manifest.open(spark, path)
    expected = expected_proofs(rows, arity)
    assert manifest == written_manifest
    assert (manifest.n_rows, manifest.root) == (len(rows), expected[0][3])
    proofs_df = manifest.proofs().withColumn(
        "folded", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert collect_sorted_tuples(proofs_df, "*") == [
        (*row, manifest.root) for row in expected
    ]


def test_audit_rejects_exactly_the_changed_and_unknown_rows(
    spark, tmp_path, as_if_large
):
    rows = make_skewed_rows()
    docs_df = create_corpus_df(spark, rows[::-1]).repartition(7)
    manifest = write_manifest(docs_df, str(tmp_path / "manifest"), TreeLayout(FIELDS))
    assert manifest.root == expected_proofs(rows, 8)[0][3]
    tampered_rows = [
        (2, "other", "run"),
        (3, rows[3][1], "hot"),
        (None, "", "hot"),
        (999, "new", "b"),
    ]
    audit_rows = collect_rows(
        manifest.audit(create_corpus_df(spark, rows + tampered_rows))
    )
    actual = sort_rows((row["doc_id"], row["verified"]) for row in audit_rows)
    assert actual == sort_rows(
        (row[0], row not in tampered_rows) for row in rows + tampered_rows
    )
    [unknown_row] = (row for row in audit_rows if row["doc_id"] == 999)
    assert set(unknown_row.values()) == {999, None, False}


def test_audit_handles_skewed_keys(spark, tmp_path, as_if_large, monkeypatch):
    monkeypatch.setattr("lurewatch.llm.merkle.MAX_CLAIMS_PER_LEAF", 5)
    rows = [(n, generate_text(n or 0, 3), "aa") for n in (None, 1, 2, 3)]
    manifest = write_manifest(
        create_corpus_df(spark, rows), str(tmp_path / "manifest"), TreeLayout(FIELDS)
    )
    skewed_rows = (
        rows + [rows[1]] * 60 + [(None, f"forged {n}", "aa") for n in range(30)]
    )
    proofs = {row[0]: row[1:] for row in expected_proofs(rows, 8)}
    expected = [(row[0], *proofs[row[0]], row in rows) for row in skewed_rows]
    expected += [(9, None, None, None, None, False)] * 20
    audit_df = manifest.audit(
        create_corpus_df(spark, skewed_rows + [(9, "unknown", "aa")] * 20)
    )
    assert collect_sorted_tuples(audit_df.drop("folded_root"), "*") == sort_rows(
        expected
    )


def test_differences_report_removed_added_and_changed_keys(spark, tmp_path):
    common_rows = [
        (1, "one", "aa"),
        (2, None, "aa"),
        (None, "", None),
        (3, "twice", "bb"),
    ]
    old_rows = [
        *common_rows,
        (3, "twice", "bb"),
        (4, "old", "bb"),
        (5, "gone", "cc"),
        (6, "moves", "bb"),
    ]
    new_rows = [
        *common_rows,
        (4, "new", "bb"),
        (6, "moves", "dd"),
        *[(None, None, "a")] * 2,
    ]
    old_manifest, new_manifest = (
        write_manifest(
            create_corpus_df(spark, rows), str(tmp_path / name), TreeLayout(FIELDS)
        )
        for name, rows in {"older": old_rows, "newer": new_rows}.items()
    )
    removed = [(3, 1, 0, "removed"), (5, 1, 0, "removed")]
    changed = [(4, 1, 1, "changed"), (6, 1, 1, "changed")]
    expected = sort_rows([*removed, *changed, (None, 0, 2, "added")])
    assert (
        collect_sorted_tuples(
            old_manifest.differences(create_corpus_df(spark, new_rows)), "*"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(new_manifest.changes_since(old_manifest), "*") == expected
    )
    assert old_manifest.differences(create_corpus_df(spark, old_rows[::-1])).isEmpty()
    assert set(
        collect_sorted_tuples(
            old_manifest.differences(create_corpus_df(spark, [])), "change"
        )
    ) == {("removed",)}
    with pytest.raises(ValueError, match="different layouts"):
        new_manifest.changes_since(
            replace(old_manifest, layout=TreeLayout(FIELDS, arity=2))
        )


def test_subroots_show_which_partition_changed(spark, tmp_path):
    rows = [
        (n, generate_text(n, 3), lang)
        for n, lang in enumerate(["aa", "aa", "bb", None])
    ]
    before_df, after_df = (
        write_manifest(
            create_corpus_df(spark, snapshot_rows),
            str(tmp_path / name),
            TreeLayout(FIELDS),
        ).subroots()
        for name, snapshot_rows in {
            "before": rows,
            "after": [*rows, (9, None, "bb")],
        }.items()
    )
    assert collect_sorted_tuples(
        after_df.subtract(before_df), "partition", "n_rows"
    ) == [("bb", 2)]


def test_single_row_root_equals_leaf_hash(spark, tmp_path):
    docs_df = create_corpus_df(spark, [(5, "é", None)])
    leaf = sha256("1:52:é-")
    manifest = write_manifest(docs_df, str(tmp_path / "manifest"), TreeLayout(FIELDS))
    assert collect_sorted_tuples(manifest.audit(docs_df), "*") == [
        (5, leaf, leaf, leaf, [], leaf, True)
    ]
    with pytest.raises(ValueError, match="exists already"):
        write_manifest(docs_df, manifest.path)


def test_empty_table(spark, tmp_path):
    manifest = write_manifest(
        create_corpus_df(spark, []), str(tmp_path / "manifest"), TreeLayout(FIELDS)
    )
    assert (manifest.root, manifest.proofs().collect()) == (None, [])
    assert collect_sorted_tuples(
        manifest.audit(create_corpus_df(spark, [(1, "a")])), "verified"
    ) == [(False,)]
