"""Compare trained models with exact reference solutions computed on dense matrices."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lurewatch.jobs.outputs import load_model, save_model
from lurewatch.lexicon import FACTOR_NAMES
from lurewatch.operators import splits
from lurewatch.operators.baseline import fit_baseline
from lurewatch.plans import learning, live, quality, tuning
from lurewatch.plans.labelled import load_and_fit_baseline
from tests import brute_force
from tests.brute_force import ReferenceBaseline
from tests.support import (
    assert_same_rows,
    by_key,
    create_df,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)

# Relative tolerance for comparing predicted probabilities with the reference solution.
TOLERANCE = 2e-3


def read_labelled_texts(data_dir: str, split: str) -> list[dict]:
    rows = brute_force.filter_valid_rows(read_table_rows(data_dir, f"{split}_texts"))
    return sorted(rows, key=lambda row: row["text_id"])


def build_classifier_text(mail: dict) -> str:
    return (
        f"{mail['subject']} {mail['body_text']}"
        if mail["subject"]
        else mail["body_text"]
    )


def read_mails_by_id(data_dir: str) -> dict[int, dict]:
    return {
        row["mail_id"]: row | {"text": build_classifier_text(row)}
        for row in read_table_rows(data_dir, "mails")
    }


def get_detector_probabilities(rows: list[dict]) -> dict[str, np.ndarray]:
    return {
        "baseline": np.round([row["probability"] for row in rows], 12),
        "rules": np.array([row["score"] / 100 for row in rows]),
    }


def assert_predictions(
    actual: dict, rows: list[dict], exact: list[float], key="text_id"
) -> None:
    assert set(actual) == {row[key] for row in rows}
    assert [actual[row[key]]["probability"] for row in rows] == pytest.approx(
        exact, rel=TOLERANCE
    )
    for row in actual.values():
        assert row.get("pred_label", row["probability"] > 0.5) == (
            row["probability"] > 0.5
        )


@pytest.fixture(scope="module")
def train(awkward_dir):
    return read_labelled_texts(awkward_dir, "train")


@pytest.fixture(scope="module")
def held_out(awkward_dir, exact):
    """Return the test rows with the reference `probability` and rule-based `score`."""
    rows = read_labelled_texts(awkward_dir, "test")
    scores = {
        row["text_id"]: row["score"]
        for row in run_duckdb_query(awkward_dir, "rule_predictions")
    }
    return [
        row | {"probability": probability, "score": scores[row["text_id"]]}
        for row, probability in zip(rows, exact.predict(rows), strict=True)
    ]


@pytest.fixture(scope="module")
def exact(train):
    return ReferenceBaseline(train)


def test_coefficients(spark, data_dir):
    model = ReferenceBaseline(read_labelled_texts(data_dir, "train"))
    actual = by_key(learning.baseline_coefficients(spark, data_dir), "term")
    coefficients = [
        actual.pop(term)["coefficient"] for term in [*model.terms, "(intercept)"]
    ]
    assert coefficients == pytest.approx(model.weights.tolist(), abs=TOLERANCE)
    assert not actual


def test_predictions(spark, awkward_dir, exact, held_out):
    actual = by_key(learning.baseline_predictions(spark, awkward_dir), "text_id")
    assert_predictions(actual, held_out, exact.predict(held_out))


def test_preview(spark, awkward_dir, exact, held_out):
    actual = by_key(learning.prediction_preview(spark, awkward_dir), "text_id")
    assert_predictions(actual, held_out[:5], exact.predict(held_out[:5]))
    class_names = ("Legitimate", "Phishing")
    for row in held_out[:5]:
        preview_row = actual[row["text_id"]]
        assert preview_row["preview"] == row["text"][:80] + "..."
        assert preview_row["true_class"] == class_names[row["label"]]
        assert preview_row["pred_class"] == class_names[row["probability"] > 0.5]


def test_explanations(spark, awkward_dir, exact, held_out):
    actual = collect_rows(
        learning.baseline_explanations(spark, awkward_dir).orderBy("term_no")
    )
    for test_row, vector in zip(held_out, exact.vectors(held_out), strict=True):
        contributions = dict(zip(exact.terms, vector * exact.weights[:-1], strict=True))
        top_contributions = sorted(
            (value for value in contributions.values() if value > 0), reverse=True
        )[:3]
        explanations = [row for row in actual if row["text_id"] == test_row["text_id"]]
        expected = pytest.approx(
            top_contributions if test_row["probability"] > 0.5 else [], abs=TOLERANCE
        )
        assert [row["vote"] for row in explanations] == expected
        assert [contributions[row["term"]] for row in explanations] == expected


def test_training_summary(spark, awkward_dir, train, exact, held_out):
    confusion = Counter((row["label"], row["probability"] > 0.5) for row in held_out)
    tp = confusion[1, True]
    fp = confusion[0, True]
    fn = confusion[1, False]
    tn = confusion[0, False]
    input_count = len(
        read_table_rows(awkward_dir, "train_texts")
        + read_table_rows(awkward_dir, "test_texts")
    )
    expected = {
        "train_rows": len(train),
        "test_rows": len(held_out),
        "rejected_rows": input_count - len(train) - len(held_out),
        "vocabulary_size": len(exact.terms),
        **dict(tp=tp, fp=fp, fn=fn, tn=tn, f1=2 * tp / (2 * tp + fp + fn)),
    }
    assert_same_rows(learning.train_baseline(spark, awkward_dir), [expected])


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("one class", 1), ("only", 1)], "both"),
        ([("?", 0), ("!", 1)], "word"),
        ([], "word"),
    ],
)
def test_invalid_training_set_raises(spark, rows, complaint):
    train_df = create_df(
        spark, "train_texts", [{"text": text, "label": label} for text, label in rows]
    )
    with pytest.raises(ValueError, match=complaint):
        fit_baseline(train_df)


def test_model_save_load_round_trip(spark, awkward_dir, tmp_path):
    model = load_and_fit_baseline(spark, awkward_dir)
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model


def test_stratified_split_is_exact_uniform_and_deterministic(spark):
    texts_df = spark.range(5001).select(
        col("id").alias("text_id"),
        lit("").alias("text"),
        (col("id") < 21).cast("int").alias("label"),
    )
    assignments = by_key(splits.with_stratified_split(texts_df), "text_id")
    test_rows = [row for row in assignments.values() if row["split"] == "test"]
    assert Counter(row["label"] for row in test_rows) == {1: 7, 0: 1494}
    bucket_counts = Counter(min(row["text_id"] // 1000, 4) for row in test_rows)
    assert all(250 < count < 350 for count in bucket_counts.values())
    assert (
        by_key(splits.with_stratified_split(texts_df.repartition(3)), "text_id")
        == assignments
    )


def test_split_and_train(spark, awkward_dir, train):
    assignments = by_key(learning.stratified_split(spark, awkward_dir), "text_id")
    actual = by_key(learning.split_and_train_baseline(spark, awkward_dir), "text_id")
    assert set(actual) == set(assignments)
    assert all(
        row["split"] == assignments[text_id]["split"] for text_id, row in actual.items()
    )
    train_rows = [
        row for row in train if assignments[row["text_id"]]["split"] == "train"
    ]
    test_rows = [row for row in train if row not in train_rows]
    assert all(actual.pop(row["text_id"])["probability"] is None for row in train_rows)
    assert_predictions(
        actual, test_rows, ReferenceBaseline(train_rows).predict(test_rows)
    )


def test_evaluation_without_training_set(spark, awkward_dir, held_out):
    actual = by_key(quality.evaluate_without_train_set(spark, awkward_dir), "text_id")
    train_rows = [row for row in held_out if actual[row["text_id"]]["in_training"]]
    assert abs(len(train_rows) - 0.7 * len(held_out)) <= 0.5
    assert_predictions(
        actual, held_out, ReferenceBaseline(train_rows).predict(held_out)
    )


def test_cross_validation(spark, awkward_dir, train):
    rows_by_label = [
        [row for row in train if row["label"] == label] for label in (0, 1)
    ]
    trials = collect_rows(learning.baseline_cross_validation(spark, awkward_dir))
    assert (
        len({(trial["setting"], trial["fold"]) for trial in trials}) == len(trials) == 9
    )
    for trial in trials:
        test_rows = [row for rows in rows_by_label for row in rows[trial["fold"] :: 3]]
        train_rows = [row for row in train if row not in test_rows]
        penalty = {"strong": 10, "default": 1, "weak": 0.1}[trial["setting"]]
        probabilities = np.array(
            ReferenceBaseline(train_rows, penalty).predict(test_rows)
        )
        labels = [row["label"] for row in test_rows]
        log_loss = -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
        assert (trial["train_rows"], trial["test_rows"]) == (
            len(train_rows),
            len(test_rows),
        )
        assert trial["log_loss"] == pytest.approx(log_loss, rel=TOLERANCE)
        assert trial["f1"] == pytest.approx(
            brute_force.compute_metrics(labels, probabilities > 0.5)["f1"]
        )


def test_retraining_uses_chronological_split(spark, awkward_dir):
    mails = read_mails_by_id(awkward_dir)
    labels = [
        row
        for row in run_duckdb_query(awkward_dir, "merge_verdicts")
        if row["mail_id"] in mails
    ]
    sorted_mails = sorted(
        (mails[row["mail_id"]] | row for row in labels),
        key=lambda row: (row["received_at"], row["mail_id"]),
    )
    train_size = len(sorted_mails) * 7 // 10
    actual = by_key(learning.retrain_from_verdicts(spark, awkward_dir), "mail_id")
    test_rows = sorted_mails[train_size:]
    assert_predictions(
        actual,
        test_rows,
        ReferenceBaseline(sorted_mails[:train_size]).predict(test_rows),
        "mail_id",
    )


def test_both_detectors_on_mail(spark, awkward_dir, exact):
    mails = list(read_mails_by_id(awkward_dir).values())
    scores = {
        row["mail_id"]: row["score"]
        for row in run_duckdb_query(awkward_dir, "scan_report")
    }
    actual = by_key(learning.dual_detection(spark, awkward_dir), "mail_id")
    assert_predictions(actual, mails, exact.predict(mails), "mail_id")
    for mail in mails:
        row = actual[mail["mail_id"]]
        flag_bitmask = 2 * (row["probability"] > 0.5) + (row["score"] > 50)
        assert (row["text_chars"], row["score"]) == (
            len(mail["text"]),
            scores[mail["mail_id"]],
        )
        assert (
            row["flagged_by"] == ["neither", "rules", "baseline", "both"][flag_bitmask]
        )


def test_baseline_on_streaming_mail(spark, awkward_dir, exact):
    mails = list(read_mails_by_id(awkward_dir).values())
    actual = by_key(live.stream_baseline_scores(spark, awkward_dir), "mail_id")
    assert_predictions(actual, mails, exact.predict(mails), "mail_id")
    known_term_counts = np.count_nonzero(exact.vectors(mails), axis=1).tolist()
    assert [
        actual[mail["mail_id"]]["known_terms"] for mail in mails
    ] == known_term_counts


def test_combined_detector(spark, awkward_dir, train, exact, held_out):
    def build_features(rows: list[dict]) -> np.ndarray:
        factors = [
            list(brute_force.evaluate_heuristic_factors("", row["text"], []).values())
            for row in rows
        ]
        return np.hstack([exact.vectors(rows), factors])

    weights = brute_force.fit_logistic_regression(
        build_features(train), [row["label"] for row in train]
    )
    actual = by_key(learning.combined_detector(spark, awkward_dir), "text_id")
    expected = brute_force.predict_probabilities(build_features(held_out), weights)
    assert_predictions(actual, held_out, expected.tolist())
    for row in held_out:
        assert actual[row["text_id"]]["offline_score"] == brute_force.score_text(
            row["text"]
        )


def test_learned_factor_weights(spark, data_dir):
    breakdown = run_duckdb_query(data_dir, "factor_breakdown")
    triggered = {
        (row["mail_id"], row["factor"]): row["contribution"] > 0 for row in breakdown
    }
    mail_ids = {mail_id for mail_id, _ in triggered}
    labelled = [
        row
        for row in run_duckdb_query(data_dir, "merge_verdicts")
        if row["mail_id"] in mail_ids
    ]
    features = np.array(
        [[triggered[row["mail_id"], f] for f in FACTOR_NAMES] for row in labelled]
    )
    weights = brute_force.fit_logistic_regression(
        features, [row["label"] for row in labelled]
    )
    actual = by_key(tuning.learn_factor_weights(spark, data_dir), "factor")
    rows = [actual[name] for name in [*FACTOR_NAMES, "(intercept)"]]
    clipped_coefficients = np.clip([row["coefficient"] for row in rows[:-1]], 0, None)
    assert [row["coefficient"] for row in rows] == pytest.approx(
        weights.tolist(), abs=TOLERANCE
    )
    assert [row["true_count"] for row in rows] == [*features.sum(axis=0), len(labelled)]
    expected_weights = [
        *(100 * clipped_coefficients / clipped_coefficients.sum()),
        None,
    ]
    assert [row["suggested_weight"] for row in rows] == pytest.approx(expected_weights)


def test_evaluation_report(spark, awkward_dir, held_out):
    labels = [row["label"] for row in held_out]
    predictions_by_detector = {
        "baseline": [row["probability"] > 0.5 for row in held_out],
        "rules": [row["score"] > 50 for row in held_out],
    }
    expected = [
        dict(
            brute_force.compute_metrics(labels, predictions),
            section=name,
            subtype=None,
            support=len(labels),
        )
        for name, predictions in predictions_by_detector.items()
    ]
    subtypes = sorted(
        run_duckdb_query(awkward_dir, "subtype_metrics"),
        key=lambda row: row["first_text_id"],
    )
    expected += [row | {"section": "subtype"} for row in subtypes]
    actual = collect_rows(
        quality.evaluation_report(spark, awkward_dir).orderBy("line_no")
    )
    assert [row.pop("line_no") for row in actual] == list(range(1, len(expected) + 1))
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == pytest.approx(
            {name: expected_row[name] for name in row}, abs=0.000051
        )


def test_metrics_per_dataset_file(spark, data_dir):
    model = ReferenceBaseline(read_labelled_texts(data_dir, "train"))
    actual_df = quality.evaluate_dataset_files(spark, data_dir)
    expected = []
    for file in read_table_rows(data_dir, "dataset_files"):
        row = dict(
            dict.fromkeys(actual_df.columns),
            dataset_id=file["dataset_id"],
            status="rejected",
        )
        if (records := brute_force.parse_csv_records(file["content"])) is not None:
            valid_records = [record for record in records if record["status"] == "ok"]
            row.update(
                status="evaluated",
                support=len(valid_records),
                bad_rows=len(records) - len(valid_records),
            )
            predictions_by_detector = {
                "rule": [
                    brute_force.score_text(record["text"]) > 50
                    for record in valid_records
                ],
                "baseline": [
                    probability > 0.5 for probability in model.predict(valid_records)
                ],
            }
            for detector, predictions in predictions_by_detector.items():
                metrics = brute_force.compute_metrics(
                    [record["label"] for record in valid_records], predictions
                )
                row |= {f"{detector}_{name}": value for name, value in metrics.items()}
        expected.append(row)
    assert_same_rows(actual_df, expected)


def test_ranking_metrics_match_pairwise_reference(spark, awkward_dir, held_out):
    actual = by_key(quality.detector_auc(spark, awkward_dir), "detector")
    labels = np.array([row["label"] for row in held_out])
    for detector, scores in get_detector_probabilities(held_out).items():
        positive_scores, negative_scores = scores[labels == 1], scores[labels == 0]
        expected = {
            "positives": len(positive_scores),
            "negatives": len(negative_scores),
            "roc_auc": (np.sign(positive_scores[:, None] - negative_scores).mean() + 1)
            / 2,
            "average_precision": np.mean(
                [labels[scores >= threshold].mean() for threshold in positive_scores]
            ),
            "brier": np.mean((scores - labels) ** 2),
        }
        del actual[detector]["detector"]
        tolerance = TOLERANCE if detector == "baseline" else 1e-9
        assert actual[detector] == pytest.approx(expected, rel=tolerance)


def test_calibration(spark, awkward_dir, held_out):
    actual = collect_rows(quality.detector_calibration(spark, awkward_dir))
    assert sum(row["support"] for row in actual) == 2 * len(held_out)
    labels = np.array([row["label"] for row in held_out])
    for row in actual:
        probabilities = get_detector_probabilities(held_out)[row["detector"]]
        in_bin = np.minimum(np.floor(probabilities * 10), 9) == row["bin"]
        assert row["support"] == in_bin.sum()
        assert row["mean_probability"] == pytest.approx(
            probabilities[in_bin].mean(), rel=TOLERANCE
        )
        assert row["phishing_share"] == pytest.approx(labels[in_bin].mean())


def test_misclassified_texts(spark, awkward_dir, held_out):
    expected = {}
    for row in held_out:
        baseline_pred = row["probability"] > 0.5
        rules_pred = row["score"] > 50
        error_bitmask = 2 * (baseline_pred != row["label"]) + (
            rules_pred != row["label"]
        )
        if error_bitmask:
            expected[row["text_id"]] = ["rules", "baseline", "both"][
                error_bitmask - 1
            ], row["subtype"]
    actual = by_key(quality.misjudged_texts(spark, awkward_dir), "text_id")
    assert {
        text_id: (row["wrong"], row["subtype"]) for text_id, row in actual.items()
    } == expected


def test_lure_clusters_converge(spark, data_dir):
    texts = read_labelled_texts(data_dir, "train")
    model = ReferenceBaseline(texts)
    phishing_rows = [
        row for row in texts if row["label"] == 1 and model.vectors([row]).any()
    ]
    actual = collect_rows(learning.lure_clusters(spark, data_dir).orderBy("text_id"))
    assert [row["text_id"] for row in actual] == [
        row["text_id"] for row in phishing_rows
    ]
    scores = [brute_force.score_text(row["text"]) for row in phishing_rows]
    assert [row["offline_score"] for row in actual] == scores
    assignments = np.array([row["cluster_id"] for row in actual])
    cluster_ids = list(dict.fromkeys(assignments))
    assert cluster_ids == list(range(len(cluster_ids)))
    assert 6 <= len(cluster_ids) <= 8
    vectors = model.vectors(phishing_rows)
    centroids = np.array(
        [vectors[assignments == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    for row, vector in zip(actual, vectors, strict=True):
        squared_distances = ((centroids - vector) ** 2).sum(axis=1)
        assert math.isclose(
            row["distance"], squared_distances[row["cluster_id"]], abs_tol=1e-9
        )
        assert row["distance"] <= squared_distances.min() + 0.001


@pytest.mark.parametrize(
    ("module", "query"),
    [("logistic", learning.train_baseline), ("clusters", learning.lure_clusters)],
)
def test_fit_raises_when_not_converged(spark, awkward_dir, monkeypatch, module, query):
    monkeypatch.setattr(f"lurewatch.operators.{module}.MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        query(spark, awkward_dir)
