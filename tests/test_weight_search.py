"""Tests for added factors in weight profiles, ablation and weight search, using synthetic mail."""

from functools import cache
from itertools import combinations, product

import numpy as np
import pytest

from lurewatch import FactorRegistry, cli, read_table
from lurewatch.envelope_factors import add_envelope_factors
from lurewatch.jobs import evaluate, tune
from lurewatch.lexicon import STANDARD_WEIGHTS
from lurewatch.operators.verdicts import score_labelled_mails
from lurewatch.operators.weight_search import search_weights
from lurewatch.operators.weighting import MAX_FACTORS, count_patterns
from lurewatch.plans import tuning
from lurewatch.sources.catalog import load_all
from lurewatch.sources.weights import read_weights, write_weights
from tests.support import (
    BENIGN_TEXT,
    at,
    by_key,
    make_model_response,
    create_df,
    mail,
    make_reply_json,
    collect_rows,
    write_rows,
)

REGISTRY = FactorRegistry().add("gift_cards", 5, "contains(body_text, 'gift card')")


@cache
def all_shares(n_factors: int) -> np.ndarray:
    """Return all weight vectors that sum to 100 in steps of 5, using stars and bars."""
    bars = np.array(list(combinations(range(19 + n_factors), n_factors - 1)), np.int16)
    return 5 * (np.diff(bars, prepend=-1, append=19 + n_factors) - 1)


def reference_f1(
    weights: np.ndarray, patterns: list[dict], factors: list[str]
) -> np.ndarray:
    tp = np.zeros(len(weights))
    fp = np.zeros(len(weights))
    weights = weights.astype(np.float32)
    for pattern in patterns:
        flagged = (
            weights @ np.array([pattern[name] for name in factors], np.float32) > 50
        )
        tp = tp + flagged * pattern["phishing"]
        fp = fp + flagged * pattern["legitimate"]
    return (
        2
        * tp
        / np.maximum(tp + fp + sum(pattern["phishing"] for pattern in patterns), 1)
    )


def assert_matches_exhaustive_search(
    candidates: list[dict], patterns: list[dict], factors: list[str]
):
    candidates = sorted(candidates, key=lambda row: row["candidate_rank"])
    weights = np.array([[row[name] for name in factors] for row in candidates])
    assert len(np.unique(weights, axis=0)) == 10
    assert (weights >= 0).all() and (weights.sum(axis=1) == 100).all()
    assert [row["f1"] for row in candidates] == pytest.approx(
        reference_f1(weights, patterns, factors)
    )
    all_f1_scores = reference_f1(all_shares(len(factors)), patterns, factors)
    assert candidates[0]["f1"] == pytest.approx(all_f1_scores.max())


def create_patterns_df(spark, factors: list[str], rows: list[dict]):
    counts_schema = "mail_count long, phishing long, legitimate long"
    return create_df(
        spark,
        ", ".join([*(f"{name} boolean" for name in factors), counts_schema]),
        rows,
    )


def test_search_finds_optimal_weights_on_noisy_labels(spark):
    registry = REGISTRY.add("other", 0, "true")
    rng = np.random.default_rng(1)
    rows = []
    for factor_flags in product([False, True], repeat=len(registry)):
        n_mails = int(rng.integers(200))
        score = np.dot(factor_flags, [5, 20, 0, 10, 5, 35, 25])
        n_phishing = int(rng.binomial(n_mails, 1 / (1 + np.exp((52 - score) / 8))))
        counts = {
            "mail_count": n_mails,
            "phishing": n_phishing,
            "legitimate": n_mails - n_phishing,
        }
        rows.append(dict(zip(registry, factor_flags, strict=True)) | counts)
    candidates_df = search_weights(
        create_patterns_df(spark, list(registry), rows), registry
    )
    assert_matches_exhaustive_search(collect_rows(candidates_df), rows, list(registry))


def test_search_finds_optimal_weights_on_sample_data(spark, sample_dir):
    registry = add_envelope_factors(spark)
    labelled_df = score_labelled_mails(
        *load_all(spark, sample_dir, "mails", "verdicts"), weights=registry
    )
    patterns = collect_rows(count_patterns(labelled_df, factors=list(registry)))
    candidates = collect_rows(tuning.tune_added_factors(spark, sample_dir))
    assert_matches_exhaustive_search(candidates, patterns, list(registry))


def test_search_without_labels_returns_nearest_weights(spark):
    candidates = collect_rows(
        search_weights(create_patterns_df(spark, list(REGISTRY), []), REGISTRY, best=3)
    )
    assert [(row["distance"], row["f1"]) for row in candidates] == [(5, 0)] * 3


def test_rejects_too_many_factors(spark):
    factors = [f"f{i}" for i in range(MAX_FACTORS + 1)]
    with pytest.raises(ValueError, match=f"for {MAX_FACTORS} factors"):
        count_patterns(create_patterns_df(spark, factors, []), factors=factors)


def test_tuned_weights_propagate_added_factor_to_downstream_jobs(spark, tmp_path):
    examples = [
        ("urgent gift card", 1),
        ("urgent", 0),
        ("a gift card", 0),
        (BENIGN_TEXT, 0),
    ]
    verdict_rows = [
        {"verdict_id": i, "mail_id": i, "label": label, "decided_at": at(i)}
        for i, (_, label) in enumerate(examples)
    ]
    mail_rows = [mail(i, text) for i, (text, _) in enumerate(examples)]
    mails_path = write_rows(tmp_path / "mails.parquet", "mails", mail_rows * 2)
    verdicts_path = write_rows(tmp_path / "verdicts.parquet", "verdicts", verdict_rows)
    initial_weights_path = f"{tmp_path}/given.yaml"
    output_dir = f"{tmp_path}/out"
    write_weights(spark, initial_weights_path, REGISTRY)

    assert (
        cli.main(
            [
                "tune-weights",
                mails_path,
                verdicts_path,
                output_dir,
                f"--weights={initial_weights_path}",
            ]
        )
        == 0
    )
    tuned_weights = read_weights(spark, f"{output_dir}/weights.yaml")
    assert tuned_weights.added[0].test == REGISTRY.added[0].test
    assert tuned_weights["urgency_high"] + tuned_weights["gift_cards"] == 55

    ablation = by_key(
        tune.ablate_factors(
            spark, mails_path, verdicts_path, output_dir, tuned_weights
        ),
        "removed",
    )
    regressions = {
        name: row["changed_count"] for name, row in ablation.items() if row["f1"] < 1
    }
    assert regressions == {"urgency_high": 1, "gift_cards": 1}
    transitions = collect_rows(
        tune.rescore(
            spark, mails_path, f"{output_dir}/profile", output_dir, initial_weights_path
        )
    )
    assert sum(row["score_sum"] for row in transitions) == 2 * 55

    (tmp_path / "set.csv").write_text(
        "text,label\n" + "".join(f"{text},{label}\n" for text, label in examples)
    )
    for profiles_path in (f"{output_dir}/weights.yaml", f"{output_dir}/profile"):
        paths = f"{tmp_path}/set.csv", profiles_path, output_dir
        [metrics] = collect_rows(
            evaluate.evaluate_weights(spark, *paths, weights=initial_weights_path)
        )
        assert (metrics["f1"], metrics["changed_count"]) == (1, 1)
        assert "gift_cards" in (tmp_path / "out" / "report.md").read_text()


def test_profiles_require_weight_for_factor_based_on_model_response(spark, tmp_path):
    registry = FactorRegistry().add("many_signals", 0, "size(urgency_signals) >= 2")
    weights_by_profile = {
        "old": STANDARD_WEIGHTS,
        "new": STANDARD_WEIGHTS | {"many_signals": 60},
    }
    profile_rows = [
        {"profile": profile, "factor": factor, "weight": weight}
        for profile, weights in weights_by_profile.items()
        for factor, weight in weights.items()
    ]
    texts = [
        {"text_id": i, "text": BENIGN_TEXT, "label": i, "subtype": "note"}
        for i in (0, 1)
    ]
    responses = [
        make_model_response(1, 1, make_reply_json(urgency_signals=["soon", "quickly"]))
    ]
    metrics = evaluate.evaluate_weights(
        spark,
        write_rows(tmp_path / "texts.parquet", "test_texts", texts),
        write_rows(tmp_path / "profiles.parquet", "weight_profiles", profile_rows),
        f"{tmp_path}/out",
        write_rows(tmp_path / "calls.parquet", "model_responses", responses),
        registry,
    )
    actual = {
        (row["profile"], row["subtype"], row["f1"]) for row in collect_rows(metrics)
    }
    assert actual == {("new", "(all)", 1), ("new", "note", 1)}
    invalid_profiles = collect_rows(
        read_table(spark, f"{tmp_path}/out/unusable_profiles")
    )
    assert invalid_profiles == [{"profile": "old", "missing_factors": ["many_signals"]}]


def test_rejects_weights_file_that_redefines_added_factor(spark, tmp_path):
    write_weights(
        spark, f"{tmp_path}/w.yaml", FactorRegistry().add("gift_cards", 5, "true")
    )
    with pytest.raises(ValueError, match="name of its own"):
        read_weights(spark, f"{tmp_path}/w.yaml", REGISTRY.added)
