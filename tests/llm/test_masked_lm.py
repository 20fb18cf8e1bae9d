"""Test that the masked LM learns bidirectional context and sums conditional log-probabilities."""

import random
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from lurewatch.llm import queries
from lurewatch.llm.documents import load
from lurewatch.llm.masked_lm import fit_and_score, fit_masked_model, score_documents
from lurewatch.llm.tallies import hash_strings
from lurewatch.llm.token_tree import BranchDecisions
from lurewatch.llm.vocabulary import N_CLASSES, PADDING_ID, fit_vocabulary
from lurewatch.llm.window_network import WindowNetwork
from lurewatch.sources.scratch import materialize
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    make_rows_with_edge_cases,
)
from tests.support import by_key, collect_rows, read_table_rows

WORDS = [f"w{n}" for n in range(40)]


def generate_markov_words(seed: int, n_words: int) -> list[str]:
    """Generate a Markov chain in which each word is followed by one of the next two in WORDS."""
    rng = random.Random(seed)
    return [
        WORDS[i % 40] for i in np.cumsum([seed, *rng.choices([1, 2], k=n_words - 1)])
    ]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[.,]|[^\x00-\x20.,]+", text or "")


@pytest.fixture(scope="module")
def model(spark):
    rows = make_rows_with_edge_cases(
        [" ".join(generate_markov_words(n, 1000)) for n in range(1500)]
    )
    return fit_masked_model(create_corpus_df(spark, rows), learning_rate=0.03)


def test_gradient_equals_finite_differences():
    network = WindowNetwork(6, 4, embedding_size=3, hidden_size=5)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(network.initial_weights(np.zeros(4), 0)))
    batch = rng.integers(6, size=(30, 4)), rng.integers(4, size=30)

    def compute_loss(delta: np.ndarray) -> float:
        return -network.log_probabilities(weights + delta, *batch).mean()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(weights, *batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_beats_unigram_baseline_on_held_out_but_not_shuffled_text(model):
    words = generate_markov_words(9999, 2000)
    texts = pa.array(
        [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    )
    counts, scores = model.score(texts)
    held_out_perplexity, shuffled_perplexity = np.exp(-scores / counts)
    prior_weights = model.network.initial_weights(model.vocabulary.log_classes, 0)
    unigram_perplexity = np.exp(
        -replace(model, weights=prior_weights).score(texts)[1] / counts
    )
    assert unigram_perplexity == pytest.approx(40, rel=0.02)
    # A unidirectional model cannot reach a perplexity below 2 on this language.
    assert held_out_perplexity < 1.9
    assert shuffled_perplexity > 100


def test_score_is_sum_of_masked_token_log_probabilities(model, monkeypatch):
    monkeypatch.setattr("lurewatch.llm.arrays.BATCH_BYTES", 16)
    texts = [
        " ".join(generate_markov_words(1, 30)),
        "w1",
        "",
        f"w3, {generate_text(1, 5)}. w4 w5",
    ]
    expected = []
    for text in texts:
        tokens = model.vocabulary.read(pa.array(tokenize(text), pa.string()))
        padded = [PADDING_ID] * 2 + tokens.inputs.tolist() + [PADDING_ID] * 2
        total = 0.0
        for i, true_class in enumerate(tokens.classes):
            contexts = np.array([padded[i : i + 2] + padded[i + 3 : i + 5]] * N_CLASSES)
            class_log_probs = model.network.log_probabilities(
                model.weights, contexts, np.arange(N_CLASSES)
            )
            assert np.exp(class_log_probs).sum() == pytest.approx(1, abs=1e-4)
            example = (
                contexts[:1],
                np.array([true_class]),
                tokens.paths.of(slice(i, i + 1)),
            )
            [conditional_log_prob] = model.network.log_probabilities(
                model.weights, *example
            )
            total += conditional_log_prob + tokens.log_share_in_class[i]
        expected.append(total)
    assert model.score(pa.array(texts))[1] == pytest.approx(expected, rel=1e-4)


def test_vocabulary_counts_all_tokens_and_uses_byte_fallback_for_oov(spark):
    rows = make_rows_with_edge_cases(
        [generate_text(n, 300).replace("a ", "a, ") for n in range(40)]
    )
    counts = Counter(token.encode() for _, text in rows for token in tokenize(text))
    top_tokens = sorted(counts, key=lambda token: (-counts[token], token))[:100]
    vocabulary = fit_vocabulary(create_corpus_df(spark, rows), 100)
    assert vocabulary.listed.to_pylist() == top_tokens
    probs = np.exp(vocabulary.log_listed)
    assert probs == pytest.approx(
        [counts[token] / (counts.total() + 1) for token in top_tokens]
    )
    assert probs.sum() + np.exp(vocabulary.log_unlisted) == pytest.approx(1)
    assert np.exp(vocabulary.log_classes).sum() == pytest.approx(1)
    plausible_log_prob, noise_log_prob = vocabulary.read(
        pa.array(["badokalima", "xq#zj%wq$a"])
    ).log_share_in_class
    assert 0 > plausible_log_prob > noise_log_prob + 20


def test_counts_do_not_depend_on_sharding_or_flush_frequency(
    spark, monkeypatch, tmp_path
):
    rows = make_rows_with_edge_cases(
        [generate_text(n, 300) for n in range(40)] + ["x" * 500]
    )
    create_corpus_df(spark, rows).repartition(3).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    baseline = fit_vocabulary(docs_df, 20)
    monkeypatch.setattr("lurewatch.llm.tallies.SHARD_INPUT_BYTES", 4000)
    monkeypatch.setattr("lurewatch.llm.tallies.PENDING_COUNTS", 1)
    sharded = fit_vocabulary(docs_df, 20)
    assert sharded.listed == baseline.listed
    assert np.array_equal(sharded.log_listed, baseline.log_listed)
    assert np.array_equal(sharded.log_byte_pairs, baseline.log_byte_pairs)


@pytest.mark.parametrize("shift", [-500, 0, 500])
def test_extreme_logits_give_the_same_probabilities(shift):
    network = WindowNetwork(6, 4)
    priors = np.log([0.1, 0.2, 0.3, 0.4])
    weights = network.initial_weights(priors + shift, 0)
    batch = np.zeros((4, 4), int), np.arange(4)
    assert network.log_probabilities(weights, *batch) == pytest.approx(priors, abs=1e-3)
    assert np.isfinite(network.gradient(weights, *batch)).all()


def test_scores_edge_case_rows(spark, model):
    rows = make_rows_with_edge_cases(
        ["w1 w2", " ".join(generate_markov_words(0, 700_000)), "é" * 100_000]
    )
    scores_df = score_documents(create_corpus_df(spark, rows), model)
    assert collect_sorted_tuples(scores_df, "doc_id", "n_tokens") == sort_rows(
        (n, len(tokenize(t))) for n, t in rows
    )
    for row in collect_rows(scores_df):
        if row["n_tokens"]:
            assert -np.inf < row["log_likelihood"] < 0
        else:
            assert (row["log_likelihood"], row["perplexity"]) == (0, None)


class ReferenceScorer:
    """Token-by-token reference forward pass that reuses only the model's weights."""

    def __init__(self, texts: list[str | None], weights: np.ndarray):
        self.counts = Counter(
            token.encode() for text in texts for token in tokenize(text)
        )
        ranked_tokens = sorted(
            self.counts, key=lambda token: (-self.counts[token], token)
        )
        hashed_ids = 4096 + hash_strings(pa.array(ranked_tokens)) % 2**16
        self.inputs = {
            t: n if n < 4096 else int(hashed_ids[n])
            for n, t in enumerate(ranked_tokens)
        }
        self.classes = {
            t: n if n < 64 else 64 + t[-1] % 32 for n, t in enumerate(ranked_tokens)
        }
        self.leaves = sorted(ranked_tokens, key=self.classes.get)
        self.leaf_of = {token: leaf for leaf, token in enumerate(self.leaves)}
        self.before = [0, *accumulate(map(self.counts.get, self.leaves))]
        shapes = [
            (PADDING_ID + 1, 8),
            (2**16, 8),
            (32, 32),
            (32,),
            (N_CLASSES, 33),
            (8, 33),
        ]
        layer_weights = np.split(
            weights.astype(float), np.cumsum(list(map(np.prod, shapes)))[:-1]
        )
        self.layers = list(map(np.reshape, layer_weights, shapes))

    def log_likelihood(self, text: str | None) -> float:
        tokens = [token.encode() for token in tokenize(text)]
        padded = (
            [PADDING_ID] * 2
            + [self.inputs[token] for token in tokens]
            + [PADDING_ID] * 2
        )
        contexts = (
            padded[i : i + 2] + padded[i + 3 : i + 5] for i in range(len(tokens))
        )
        return sum(map(np.log, map(self.probability, tokens, contexts)))

    def probability(self, token: bytes, context: list[int]) -> float:
        embeddings, node_vectors, hidden_weights, bias, readout, projection = (
            self.layers
        )
        hidden = np.append(
            np.maximum(hidden_weights @ embeddings[context].ravel() + bias, 0), 1
        )
        exp_logits = np.exp(readout @ hidden)
        class_id = self.classes[token]
        prefix_sums = self.before
        low, high = (
            bisect_left(self.leaves, n, key=self.classes.get)
            for n in (class_id, class_id + 1)
        )
        # Each suffix class reserves a pseudocount of 1/32 for unseen tokens.
        class_count = prefix_sums[high] - prefix_sums[low]
        prob = (
            exp_logits[class_id]
            / exp_logits.sum()
            * class_count
            / (class_count + (class_id >= 64) / 32)
        )
        while high - low > 1:
            midpoint = (prefix_sums[low] + prefix_sums[high]) / 2
            median_leaf = bisect_left(prefix_sums, midpoint) - 1
            split = round(
                median_leaf
                + (midpoint - prefix_sums[median_leaf])
                / self.counts[self.leaves[median_leaf]]
            )
            split = min(max(split, low + 1), high - 1)
            left = prefix_sums[split] - prefix_sums[low]
            right = (prefix_sums[high] - prefix_sums[split]) * np.exp(
                node_vectors[split] @ projection @ hidden
            )
            goes_right = self.leaf_of[token] >= split
            prob *= (right if goes_right else left) / (left + right)
            low, high = (split, high) if goes_right else (low, split)
        return prob


def test_sample_corpus_scores_match_reference_forward_pass(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    scores = by_key(queries.pseudo_likelihoods(spark, sample_dir), "doc_id")
    assert {n: row["n_tokens"] for n, row in scores.items()} == {
        n: len(tokenize(text)) for n, text in texts.items()
    }
    reference = ReferenceScorer(
        list(texts.values()), fit_masked_model(load(spark, sample_dir)).weights
    )
    for doc_id, text in texts.items():
        expected = pytest.approx(reference.log_likelihood(text), rel=1e-4)
        assert scores[doc_id]["log_likelihood"] == expected


def test_scores_do_not_depend_on_the_partitioning(
    spark, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr("lurewatch.llm.token_parcels.PARCEL_BYTES", 30_000)
    url = " https://made-up.example/" + "x" * 80
    rows = make_rows_with_edge_cases(
        [
            " ".join(generate_markov_words(n, 200)) + url + generate_text(n, 9)
            for n in range(400)
        ]
    )
    baseline = collect_sorted_tuples(
        fit_and_score(create_corpus_df(spark, rows).repartition(4), vocabulary_size=20),
        "*",
    )
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 7})
    repartitioned_df = materialize(
        create_corpus_df(spark, rows[::-1]).repartition(211), "scattered"
    )
    assert (
        collect_sorted_tuples(fit_and_score(repartitioned_df, vocabulary_size=20), "*")
        == baseline
    )
    assert sort_rows(row[:2] for row in baseline) == sort_rows(
        (n, len(tokenize(t))) for n, t in rows
    )


def test_empty_tables(spark, model):
    assert score_documents(create_corpus_df(spark, []), model).collect() == []
    assert fit_and_score(create_corpus_df(spark, [])).collect() == []
    [count], [score] = fit_masked_model(create_corpus_df(spark, [])).score(
        pa.array(["abc"])
    )
    assert (count, score) == (1, pytest.approx(-4 * np.log(256), rel=1e-4))


def test_oov_tokens_are_scored_by_their_counts(spark):
    # Synthetic words. Those that begin with "a" have the same character bigrams.
    counts = {"the": 90, "x" * 80: 40, "abacada": 30, "acabada": 3}
    training_rows = [
        (n, f"{word} " * count) for n, (word, count) in enumerate(counts.items())
    ]
    model = fit_masked_model(
        create_corpus_df(spark, training_rows), vocabulary_size=1, learning_rate=0
    )
    words = [*counts, "adabaca"]
    scores_df = score_documents(create_corpus_df(spark, list(enumerate(words))), model)
    *seen_scores, unseen_score = (
        score
        for _, score in collect_sorted_tuples(scores_df, "doc_id", "log_likelihood")
    )
    assert np.exp(seen_scores) == pytest.approx(
        [n / 164 for n in counts.values()], rel=1e-4
    )
    assert unseen_score < np.log(1 / 164)
    assert model.score(pa.array(words))[1] == pytest.approx(
        [*seen_scores, unseen_score]
    )


def test_context_disambiguates_oov_words_with_same_suffix(spark):
    def make_words(seed: int) -> list[str]:
        return [f"{word}x" for word in generate_markov_words(seed, 1000)]

    rows = [(n, " ".join(make_words(n))) for n in range(1000)]
    model = fit_masked_model(
        create_corpus_df(spark, rows), vocabulary_size=0, learning_rate=0.03
    )
    texts = [
        " ".join(make_words(9999)),
        " ".join(random.Random(0).sample(make_words(9999), 1000)),
    ]
    counts, scores = model.score(pa.array(texts))
    held_out_perplexity, shuffled_perplexity = np.exp(-scores / counts)
    assert held_out_perplexity < 5 < 40 < shuffled_perplexity

    tokens = model.vocabulary.read(pa.array([f"{word}x" for word in WORDS]))
    batch = np.tile(tokens.inputs[[1, 2, 4, 5]], (40, 1)), tokens.classes
    log_probs = model.network.log_probabilities(
        model.weights, *batch, tokens.paths.of(slice(None))
    )
    probs = np.exp(log_probs + tokens.log_share_in_class)
    assert (probs.argmax(), probs.sum()) == (3, pytest.approx(1, abs=1e-3))


def test_gradient_with_branch_decisions_equals_finite_differences():
    network = WindowNetwork(6, 4, embedding_size=3, hidden_size=5, n_forks=7)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(network.initial_weights(np.zeros(4), 0)))
    decisions = BranchDecisions(
        *rng.integers(30, size=(2, 80)), rng.choice([-1, 1], 80), rng.normal(size=80)
    )
    batch = rng.integers(6, size=(30, 4)), rng.integers(4, size=30), decisions

    def compute_loss(delta: np.ndarray) -> float:
        return -network.log_probabilities(weights + delta, *batch).mean()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(weights, *batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_texts_are_serialized_to_python_only_once(spark, written_plans):
    fit_and_score(
        create_corpus_df(spark, [(n, generate_text(n, 50)) for n in range(20)]),
        vocabulary_size=5,
    )
    [plan] = (plan for plan in written_plans if re.search(r"\btext#", plan))
    assert len(re.findall(r"^\(\d+\) \w+InArrow", plan, re.MULTILINE)) == 1


def test_scores_do_not_depend_on_lookup_sharding(spark, monkeypatch):
    monkeypatch.setattr("lurewatch.llm.token_parcels.PARCEL_BYTES", 2000)
    texts = [f"{generate_text(n, 100)} {'x' * 80}" for n in range(40)] + [None, ""]
    model = fit_masked_model(
        create_corpus_df(spark, list(enumerate(texts[:30]))), vocabulary_size=5
    )
    expected = model.score(pa.array(texts))[1]
    for batches_per_shard in (1, 1000):
        monkeypatch.setattr(
            "lurewatch.llm.token_parcels.PARCELS_PER_SHARD", batches_per_shard
        )
        scores_df = score_documents(
            create_corpus_df(spark, list(enumerate(texts))), model
        )
        actual = dict(collect_sorted_tuples(scores_df, "doc_id", "log_likelihood"))
        assert actual == pytest.approx(dict(enumerate(expected)))
