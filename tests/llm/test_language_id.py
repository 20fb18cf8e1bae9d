"""Test language identification on held-out texts and corrected filter counts against exact sets."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lurewatch.llm import queries
from lurewatch.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_known_languages,
)
from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import by_key, read_table_rows, write_rows

# Synthetic words in a script that no training text uses.
UNKNOWN_SCRIPT = "αβγδ εζηθ ικλμ"


def extract_ngrams(text: str) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in words for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


@pytest.fixture(scope="module")
def filters(spark):
    labelled_rows = [
        (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    noisy_rows = [
        (1, generate_text(99, 50, "bb"), "aa"),
        (2, "words", None),
        (3, None, "aa"),
        (4, "1", "dd"),
    ]
    return fit_language_filters(create_corpus_df(spark, labelled_rows + noisy_rows))


def test_identifies_held_out_texts_of_any_length(spark, filters):
    rows = [
        (n, generate_text(100 + n, 2 + n, lang).title(), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows += [
        (None, f"{generate_text(1, 1000)} {generate_text(1, 1000, 'bb') * 400}", "bb"),
        rows[0],
    ]
    rows += [(5, text, "und") for text in (None, "", " \n", "12 ... ½ 😀")]
    predictions_df = identify_languages(
        create_corpus_df(spark, [(n, text, "cc") for n, text, _ in rows]), filters
    )
    assert filters.languages == tuple(SYLLABLES)
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == sort_rows(
        (n, lang) for n, _, lang in rows
    )
    for lang, score in collect_sorted_tuples(predictions_df, "lang_pred", "score"):
        assert score == 0 if lang == "und" else 0.7 < score <= 1


def test_counts_are_corrected_for_false_positives(spark):
    training_texts = {
        f"l{n}": generate_text(n, 30 + 10 * n, "aa" if n % 2 else "bb")
        for n in range(11)
    }
    labelled_df = create_corpus_df(
        spark, [(0, text, lang) for lang, text in training_texts.items()]
    )
    sparse_filters = fit_language_filters(labelled_df, min_ratio=0)
    text = f"{generate_text(50, 3000)}, {generate_text(50, 1000, 'bb').upper()}-{generate_text(50, 500, 'cc')}"
    ngram_sets = [
        set(extract_ngrams(training_texts[lang])) for lang in sparse_filters.languages
    ]
    exact_coverage = [
        np.mean([ngram in ngram_set for ngram in extract_ngrams(text)])
        for ngram_set in ngram_sets
    ]
    [total], [coverage] = sparse_filters.coverage(pa.array([text]))
    assert total == len(extract_ngrams(text))
    assert coverage == pytest.approx(exact_coverage, abs=1e-4)

    def make_noisy_filters(seed: int) -> LanguageFilters:
        noise = np.random.default_rng(seed).integers(
            256, size=sparse_filters.planes.shape, dtype=np.uint8
        )
        return LanguageFilters(sparse_filters.languages, sparse_filters.planes | noise)

    assert make_noisy_filters(0).false_positive_rates == pytest.approx(0.25, abs=0.01)
    estimates = [
        make_noisy_filters(seed).coverage(pa.array([text]))[1][0] for seed in range(10)
    ]
    assert np.mean(estimates, axis=0) == pytest.approx(exact_coverage, abs=0.02)


def test_only_unidentified_documents_are_rejected(spark, filters):
    valid_rows = [
        (1, generate_text(70, 30), "bb"),
        (1, generate_text(70, 30), "bb"),
        (None, generate_text(71, 9, "cc"), None),
    ]
    docs_df = create_corpus_df(
        spark,
        [*valid_rows, (1, UNKNOWN_SCRIPT, "aa"), (None, None, "aa"), (3, "404", "aa")],
    )
    filtered_df = filter_known_languages(docs_df, filters)
    assert collect_sorted_tuples(filtered_df, "doc_id", "text", "lang") == sort_rows(
        valid_rows
    )
    assert_extra_columns_preserved(filtered_df, docs_df)


def test_ties_are_broken_alphabetically_by_language(spark):
    tied_filters = fit_language_filters(
        create_corpus_df(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    )
    assert tied_filters.predict(pa.array(["words", UNKNOWN_SCRIPT]))[0].tolist() == [
        "mm",
        "mm",
    ]


def test_sample_corpus_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_table_rows(sample_dir, "documents")
    held_out = {
        r["doc_id"]: r["lang"] for r in docs if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out else row for row in docs
    ]
    write_rows(
        tmp_path / "documents.parquet",
        "doc_id bigint, text string, lang string",
        masked_rows,
    )
    predictions = by_key(queries.predicted_languages(spark, str(tmp_path)), "doc_id")
    assert len(predictions) == len(docs)
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == set(
        held_out
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == lang
                for doc_id, lang in held_out.items()
            ]
        )
        > 0.95
    )


def test_sample_corpus_predictions_match_exact_sets(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    counts = defaultdict(Counter)
    for row in docs:
        if row["lang"] and zlib.crc32(b"%d" % row["doc_id"]) % 4 != 2:
            counts[row["lang"]].update(extract_ngrams(row["text"]))
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}

    def is_frequent(lang: str, ngram: str) -> bool:
        max_frequency = max(counts[other][ngram] / totals[other] for other in counts)
        return counts[lang][ngram] / totals[lang] >= max(2e-6, 0.25 * max_frequency)

    ngram_sets = {
        lang: {ngram for ngram in counts[lang] if is_frequent(lang, ngram)}
        for lang in counts
    }
    predictions = by_key(queries.predicted_languages(spark, sample_dir), "doc_id")
    for row in docs:
        ngrams, result = extract_ngrams(row["text"]), predictions[row["doc_id"]]
        coverage = {
            lang: np.mean([ngram in ngram_sets[lang] for ngram in ngrams])
            for lang in ngram_sets
            if ngrams
        }
        assert result["score"] == pytest.approx(
            max(coverage.values(), default=0), abs=0.01
        )
        assert result["score"] == pytest.approx(
            coverage.get(result["lang_pred"], 0), abs=0.01
        )


def test_empty_tables(spark, filters):
    assert identify_languages(create_corpus_df(spark, []), filters).collect() == []
    empty_filters = fit_language_filters(create_corpus_df(spark, []))
    docs_df = create_corpus_df(spark, [(1, "words"), (2, "404")])
    assert collect_sorted_tuples(identify_languages(docs_df, empty_filters), "*") == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted_tuples(
        filter_known_languages(docs_df, empty_filters), "doc_id"
    ) == [(1,)]


def test_unseen_languages_in_a_known_script_are_rejected(spark, sample_dir):
    known_rows = [
        (r["doc_id"], r["text"], r["lang"])
        for r in read_table_rows(sample_dir, "documents")
    ]
    known_rows += [
        (None, " ".join(text.split()[:3]), None) for _, text, _ in known_rows[:10]
    ]
    # Synthetic sentences in Italian, Finnish and Indonesian.
    unseen_language_texts = [
        "Oggi pomeriggio andiamo tutti insieme al mercato vicino alla vecchia chiesa",
        "Huomenna menemme kaikki yhdessa torille ostamaan tuoreita vihanneksia",
        "Besok pagi kami semua akan pergi ke pasar untuk membeli sayuran yang segar",
    ]
    docs_df = create_corpus_df(
        spark, known_rows + [(-1, text, None) for text in unseen_language_texts]
    )
    filtered_df = filter_known_languages(docs_df, fit_language_filters(docs_df))
    assert collect_sorted_tuples(filtered_df, "doc_id") == sort_rows(
        row[:1] for row in known_rows
    )
