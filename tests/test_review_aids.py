"""Subtype tags, nearest neighbours and bootstrap intervals, compared with exact NumPy references."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from lurewatch.jobs.train import tag_mails
from lurewatch.operators import multinomial
from lurewatch.operators.baseline import fit_vocabulary
from lurewatch.operators.precedents import find_similar_labelled_mails
from lurewatch.operators.significance import METRICS, compare_detectors
from lurewatch.operators.subtypes import tag_subtypes
from lurewatch.plans import learning, quality
from lurewatch.sources.scratch import materialize
from lurewatch.sources.tables import read_table
from tests import brute_force
from tests.brute_force import ReferenceBaseline
from tests.support import (
    at,
    by_key,
    create_df,
    mail,
    get_query_plan,
    collect_rows,
    run_duckdb_query,
)
from tests.test_learning import read_mails_by_id, read_labelled_texts

PREDICTIONS_SCHEMA = "label int, pred_label int, rule_label int, subtype string"


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def reference_class_probabilities(
    features: np.ndarray, classes: list[int], test_features: np.ndarray
):
    """Predict class probabilities after fitting by Newton's method in the training vectors' span."""
    basis = np.linalg.svd(features, full_matrices=False).Vh.T
    design, test_design = (
        np.column_stack([x @ basis, np.ones(len(x))]) for x in (features, test_features)
    )
    one_hot = np.eye(max(classes) + 1)[classes]
    weights = step = np.full((one_hot.shape[1], design.shape[1]), 1e-3)
    ridge = np.ones_like(weights)
    ridge[:, -1] = 1e-9
    while abs(step).max() > 1e-5:
        p = softmax(design @ weights.T)
        covariance = p[:, :, None] * (np.eye(len(weights)) - p[:, None, :])
        hessian = np.einsum(
            "nab,ni,nj->aibj", covariance, design, design, optimize=True
        )
        hessian = hessian.reshape(weights.size, -1) + np.diag(ridge.ravel())
        gradient = (p - one_hot).T @ design + ridge * weights
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape)
        weights = weights - step / max(1, abs(step).max())
    return softmax(test_design @ weights.T)


def test_tags_match_reference_multinomial_model(spark, data_dir, tmp_path):
    train = read_labelled_texts(data_dir, "train")
    mails = read_mails_by_id(data_dir)
    subtype_rows = [row for row in train if row["subtype"] is not None]
    subtypes = sorted({row["subtype"] for row in subtype_rows})
    vectorize = ReferenceBaseline(train).vectors
    classes = [subtypes.index(row["subtype"]) for row in subtype_rows]
    expected = reference_class_probabilities(
        vectorize(subtype_rows), classes, vectorize(list(mails.values()))
    )
    paths = (f"{data_dir}/{name}.parquet" for name in ("train_texts", "mails"))
    tags = by_key(tag_mails(spark, *paths, str(tmp_path)), "mail_id")
    bands = {
        row["mail_id"]: row["band"] for row in run_duckdb_query(data_dir, "risk_score")
    }
    assert {mail_id: tag["band"] for mail_id, tag in tags.items()} == bands
    for mail_id, probabilities in zip(mails, expected, strict=True):
        assert tags[mail_id]["probability"] == pytest.approx(
            probabilities.max(), rel=0.005
        )
        assert (
            probabilities[subtypes.index(tags[mail_id]["subtype"])]
            >= 0.99 * probabilities.max()
        )
    counts = collect_rows(read_table(spark, f"{tmp_path}/subtype_bands"))
    assert sum(row["mail_count"] for row in counts) == len(mails)


def test_multinomial_fit_converges_quickly_on_correlated_terms(spark, monkeypatch):
    rng = np.random.default_rng(4)
    sentences = rng.random((40, 60)) < 0.12
    topics = rng.integers(4, size=20_000)
    sentence_indices = [
        topics * 5 + rng.integers(7, size=20_000),
        *rng.integers(22, 40, (2, 20_000)),
    ]
    features = sentences[sentence_indices].sum(axis=0) + 0.0
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    classes = (topics + 4 * (rng.random(20_000) < 0.01)).tolist()
    vectors = [
        Vectors.sparse(60, np.flatnonzero(row), row[row > 0]) for row in features
    ]
    train_df = spark.createDataFrame(
        zip(vectors, classes, strict=True), ["features", "label"]
    )
    passes = []
    original_sum_over = multinomial._sum_over
    monkeypatch.setattr(
        multinomial,
        "_sum_over",
        lambda *args: passes.append(1) or original_sum_over(*args),
    )
    weights = multinomial.fit_multinomial(train_df, 60, 8)
    residuals = softmax(features @ weights[:-1] + weights[-1]) - np.eye(8)[classes]
    assert abs(features.T @ residuals + weights[:-1]).max() < 0.2
    assert len(passes) <= 45


def test_tagging_tokenizes_each_mail_once(spark, capsys):
    rows = [{"text": text, "subtype": text} for text in ("pay this bill", "lunch menu")]
    tags_df = tag_subtypes(
        create_df(spark, "train_texts", rows), create_df(spark, "mails", [mail(1)])
    )
    assert get_query_plan(tags_df, capsys).count("regexp_extract_all(lower(") == 1


def test_tagging_requires_at_least_two_subtypes(spark):
    rows = [
        {"text": "some words", "subtype": subtype} for subtype in ("only", "only", None)
    ]
    with pytest.raises(ValueError, match="at least two subtypes"):
        tag_subtypes(
            create_df(spark, "train_texts", rows), create_df(spark, "mails", [])
        )


def test_two_level_tree_search_approximates_exact_neighbours(
    spark, data_dir, as_if_large, monkeypatch
):
    for name, value in {"LEAF_ROWS": 12, "MAX_BRANCHES": 4, "BLOCK_ROWS": 20}.items():
        monkeypatch.setattr(f"lurewatch.operators.precedents.{name}", value)
    mails = read_mails_by_id(data_dir)
    matrix = ReferenceBaseline(read_labelled_texts(data_dir, "train")).vectors(
        list(mails.values())
    )
    vectors = {
        mail_id: row for mail_id, row in zip(mails, matrix, strict=True) if row.any()
    }
    labels = {
        row["mail_id"]: row["label"]
        for row in run_duckdb_query(data_dir, "merge_verdicts")
    }
    labelled_vectors = np.array(
        [vector for mail_id, vector in vectors.items() if mail_id in labels]
    )

    neighbours_by_mail = defaultdict(dict)
    for row in collect_rows(
        learning.similar_reviewed_mails(spark, data_dir).orderBy("neighbour_rank")
    ):
        mail_id, rank, neighbour, label, similarity = row.values()
        neighbours_by_mail[mail_id][neighbour] = similarity
        assert (rank, label) == (len(neighbours_by_mail[mail_id]), labels[neighbour])
        assert similarity == pytest.approx(
            vectors[mail_id] @ vectors[neighbour], abs=1e-6
        )
    assert set(neighbours_by_mail) == set(vectors) - set(labels)
    is_close = []
    for mail_id, neighbours in neighbours_by_mail.items():
        assert list(neighbours.values()) == sorted(neighbours.values(), reverse=True)
        assert len(neighbours) == 5
        top_similarities = sorted(labelled_vectors @ vectors[mail_id])[-5:]
        is_close.append(sum(neighbours.values()) >= 0.9 * sum(top_similarities))
    assert np.mean(is_close) >= 0.95


def test_deep_tree_does_not_materialize_mails_per_level_or_branch(
    spark, sample_dir, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(*args):
        materialized_dfs.append(materialize(*args))
        return materialized_dfs[-1]

    for name, value in {
        "LEAF_ROWS": 4,
        "MAX_BRANCHES": 3,
        "materialize": materialize_spy,
    }.items():
        monkeypatch.setattr(f"lurewatch.operators.precedents.{name}", value)
    neighbour_counts_df = (
        learning.similar_reviewed_mails(spark, sample_dir).groupBy("mail_id").count()
    )
    assert {row["count"] for row in collect_rows(neighbour_counts_df)} == {5}
    assert sum(df.count() for df in materialized_dfs) < 3 * len(
        read_mails_by_id(sample_dir)
    )


def test_single_leaf_search_returns_exact_neighbours(spark, sample_dir):
    mails = read_mails_by_id(sample_dir)
    matrix = ReferenceBaseline(read_labelled_texts(sample_dir, "train")).vectors(
        list(mails.values())
    )
    vectors = dict(zip(mails, matrix, strict=True))
    labelled_ids = {
        row["mail_id"] for row in run_duckdb_query(sample_dir, "merge_verdicts")
    }
    labelled_vectors = np.array(
        [vectors[mail_id] for mail_id in labelled_ids & set(mails)]
    )
    for row in collect_rows(learning.similar_reviewed_mails(spark, sample_dir)):
        expected_similarity = np.sort(labelled_vectors @ vectors[row["mail_id"]])[
            -row["neighbour_rank"]
        ]
        assert row["similarity"] == pytest.approx(expected_similarity, abs=1e-6)


def test_ranks_exact_match_first_and_returns_all_neighbours_when_fewer_than_k(spark):
    bodies = ["pay this bill", "BILL, this pay", "lunch menu", "??", "unknown words"]
    mails_df = create_df(
        spark, "mails", [mail(n, body) for n, body in enumerate(bodies)] * 2
    )
    vocabulary = fit_vocabulary(
        create_df(spark, "train_texts", [{"text": "pay this bill lunch"}])
    )
    verdicts = [
        {"verdict_id": n, "mail_id": n, "label": n % 2, "decided_at": at(0)}
        for n in (1, 2, 3)
    ]
    neighbours_df = find_similar_labelled_mails(
        mails_df, create_df(spark, "verdicts", verdicts), vocabulary
    )
    assert sorted(neighbours_df.collect()) == [(0, 1, 1, 1, 1.0), (0, 2, 2, 0, 0.0)]
    assert find_similar_labelled_mails(
        mails_df, create_df(spark, "verdicts", []), vocabulary
    ).isEmpty()


def test_confidence_intervals_match_row_level_bootstrap(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=80)
    label_matrix = np.array(
        [
            labels,
            *(labels ^ (rng.random(80) < error_rate) for error_rate in (0.1, 0.35)),
        ]
    )
    rows = [
        dict(zip(("label", "pred_label", "rule_label"), row, strict=True))
        for row in label_matrix.T
    ]
    results = by_key(
        compare_detectors(create_df(spark, PREDICTIONS_SCHEMA, rows)), "metric"
    )
    assert results == by_key(
        compare_detectors(
            create_df(spark, PREDICTIONS_SCHEMA, rows[::-1]).repartition(3)
        ),
        "metric",
    )

    def compute_metric_gaps(
        y_true: list, baseline_preds: list, rule_preds: list
    ) -> list[float]:
        baseline_metrics, rule_metrics = (
            brute_force.compute_metrics(y_true, y_pred)
            for y_pred in (baseline_preds, rule_preds)
        )
        return [rule_metrics[metric] - baseline_metrics[metric] for metric in METRICS]

    bootstrap_gaps = [
        compute_metric_gaps(*rng.choice(label_matrix, 80, axis=1).tolist())
        for _ in range(4000)
    ]
    bounds = np.percentile(bootstrap_gaps, [1, 5, 95, 99], axis=0).T
    for metric, gap, (p1, p5, p95, p99) in zip(
        METRICS, compute_metric_gaps(*label_matrix.tolist()), bounds, strict=True
    ):
        assert results[metric]["gap"] == pytest.approx(gap)
        assert (
            p1
            <= results[metric]["gap_low"]
            <= p5
            < p95
            <= results[metric]["gap_high"]
            <= p99
        )
    assert results["f1"]["winner"] == "baseline"


def test_reports_winning_detector_per_subtype(spark):
    outcomes_by_subtype = {
        "rules": [(1, 0, 1), (0, 1, 0)],
        "same": [(1, 1, 1), (0, 1, 1)],
        "lures": [(1, 1, 0)],
    }
    rows = [
        dict(
            zip(("label", "pred_label", "rule_label"), outcome, strict=True),
            subtype=subtype,
        )
        for subtype, outcomes in outcomes_by_subtype.items()
        for outcome in outcomes * 10
    ]
    results = by_key(
        compare_detectors(create_df(spark, PREDICTIONS_SCHEMA, rows)).filter(
            "metric = 'recall'"
        ),
        "subtype",
    )
    assert set(results) == {"(all)", "rules", "same"}
    assert list(results["rules"].values())[3:] == [20, 0, 1, 1, 1, 1, "rules"]
    assert list(results["same"].values())[3:] == [20, 1, 1, 0, 0, 0, "undecided"]
    assert compare_detectors(create_df(spark, PREDICTIONS_SCHEMA, [])).isEmpty()


def test_significance_rule_values_match_subtype_metrics(spark, awkward_dir):
    result_df = quality.detector_significance(spark, awkward_dir).filter(
        "section = 'subtype'"
    )
    assert {
        (row["subtype"], row["metric"]): row["rules_value"]
        for row in collect_rows(result_df)
    } == {
        (row["subtype"], metric): pytest.approx(row[metric])
        for row in run_duckdb_query(awkward_dir, "subtype_metrics")
        for metric in METRICS
    }
