"""Tests for document quality rules. The low-quality texts are synthetic."""

import math
import re
import statistics
import unicodedata
from collections import Counter

import numpy as np
import pytest

from casewatch.llm import language_references, quality_rules, queries
from casewatch.llm.language_references import fit_language_profiles
from casewatch.llm.quality_rules import apply_quality_rules, jensen_shannon
from tests.llm.corpora import (
    FUNCTION_WORDS,
    documents_df,
    normalize_rows,
    generate_prose,
    with_conflicting_columns,
)

CLEAN_ROWS = [(doc_id, generate_prose(doc_id, 200)) for doc_id in range(30)]
KEYWORDS = [
    word for word in generate_prose(99, 600).split() if word not in FUNCTION_WORDS
]
LOW_QUALITY_TEXTS = {
    "keywords": " ".join(KEYWORDS),
    "bars": generate_prose(98, 60).replace(" ", " | "),
    "capitals": generate_prose(97, 60).upper(),
}
GERMAN_FUNCTION_WORDS = dict(
    zip(FUNCTION_WORDS, "der die und den von zu das mit".split())
)
UNLISTED_LANGUAGE_WORDS = dict(
    zip(FUNCTION_WORDS, "ja ei se että hän oli kun niin".split())
)


def translate_function_words(text: str, translations: dict[str, str]) -> str:
    return " ".join(translations.get(word, word) for word in text.split())


def multilingual_documents_df(spark, rows: list[tuple]):
    """Build a documents DataFrame from (lang, text) rows, with sequential IDs starting at 0."""
    return documents_df(
        spark,
        [(i, text) for i, (_, text) in enumerate(rows)],
        lang=[lang for lang, _ in rows],
    )


def collect_kept_flags(docs, profiles) -> list[bool]:
    return [
        row.kept
        for row in sorted(
            apply_quality_rules(docs, profiles).select("doc_id", "kept").collect()
        )
    ]


def reference_char_class_counts(text: str) -> np.ndarray:
    """Count characters in each of the seven classes. Only supports the Unicode categories used in these tests."""
    class_indices = {"Ll": 0, "Lu": 1, "Nd": 3, "Zs": 4, "Po": 5, "Sm": 6}
    return np.bincount(
        [class_indices[unicodedata.category(character)] for character in text],
        minlength=7,
    )


def reference_medians(texts: list[str]) -> np.ndarray:
    freqs = [(reference_char_class_counts(text) / len(text)).round(3) for text in texts]
    medians = np.array([statistics.median(column) + 1e-9 for column in zip(*freqs)])
    return medians / medians.sum()


def most_common_words(freqs: dict[str, float]) -> dict[str, float]:
    return {
        word: freqs[word]
        for word in sorted(freqs, key=lambda word: (-freqs[word], word))[:20]
    }


def reference_distance(counts: list[float], reference: list[float]) -> float:
    def entropy(probabilities) -> float:
        return -sum(p * math.log2(p) for p in probabilities if p > 0)

    observed = [count / sum(counts) for count in counts]
    divergence = (
        entropy((a + b) / 2 for a, b in zip(observed, reference))
        - (entropy(observed) + entropy(reference)) / 2
    )
    return math.sqrt(
        max(divergence - (len(observed) - 1) / (8 * math.log(2) * sum(counts)), 0)
    )


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_positions = {
        i + step
        for i in range(len(words))
        if trigrams[tuple(words[i : i + 3])] > 1
        for step in range(3)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(documents_df(spark, CLEAN_ROWS))


def test_base_counts_match_reference(spark, mixed_rows):
    distinct_words = [f"w{i}" for i in range(50)]
    edge_cases = [
        "a\n \n \na\na\r\n<b>\na",
        " ".join(distinct_words[:49]),
        *(" ".join(distinct_words + ["x"] * n) for n in (0, 50, 51)),
    ]
    rows = mixed_rows + list(enumerate(edge_cases, 20))
    docs = with_conflicting_columns(
        documents_df(
            spark, rows, lang=[("en", None, "de")[i % 3] for i in range(len(rows))]
        )
    )
    scored_df = apply_quality_rules(docs, fit_language_profiles(docs))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    actual = scored_df.select(columns).collect()
    assert normalize_rows(row[:-1] for row in actual) == normalize_rows(
        reference_counts(*row) for row in rows
    )
    assert {row.kept for row in actual if row.base_failed} == {False}


def test_jensen_shannon_divergence_ranges_from_zero_to_one_bit():
    divergences = jensen_shannon(
        np.array([1.0, 0.0]), np.array([[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]])
    )
    assert divergences == pytest.approx([0, 0.311278, 1], abs=1e-6)


def test_profile_has_exact_frequencies_of_most_common_words(references):
    counts = Counter(word for _, text in CLEAN_ROWS for word in text.split())
    expected = {
        word: count / counts.total()
        for word, count in most_common_words(counts).items()
    }
    assert dict(references.languages.first().word_shares) == pytest.approx(
        expected, rel=1e-12
    )


def test_distances_and_kept_flags_match_reference(spark, monkeypatch):
    rows = [("en", text) for _, text in CLEAN_ROWS] + [
        ("de", translate_function_words(generate_prose(n, 150), GERMAN_FUNCTION_WORDS))
        for n in range(40, 46)
    ]
    rows += [
        (lang, text)
        for lang in ("en", "de", "junk", None)
        for text in (*LOW_QUALITY_TEXTS.values(), generate_prose(50, 120), "Short.")
    ]
    rows += [
        ("one", LOW_QUALITY_TEXTS["capitals"]),
        (
            "en",
            translate_function_words(generate_prose(51, 300), GERMAN_FUNCTION_WORDS),
        ),
        ("brief", generate_prose(52, 45)),
    ]
    docs = multilingual_documents_df(spark, rows)
    tokenized_df = docs.withColumn("words", language_references._split_words()).filter(
        "size(words) >= 50"
    )
    n_clusters = Counter(
        lang
        for lang, _ in set(
            tokenized_df.select("lang", language_references._bigram_minhash()).collect()
        )
    )

    texts = {
        lang: [
            text
            for doc_lang, text in rows
            if doc_lang == lang and len(text.split()) >= 50
        ]
        for lang in n_clusters
    }
    counts = {
        lang: Counter(" ".join(lang_texts).split())
        for lang, lang_texts in texts.items()
    }
    n_words = sum(map(Counter.total, counts.values()))
    pooled = most_common_words(
        sum(
            (
                Counter(most_common_words(lang_counts))
                for lang_counts in counts.values()
            ),
            Counter(),
        )
    )
    expected = []
    for lang, text in rows:
        char_freqs, word_freqs = reference_medians(sum(texts.values(), [])), {
            word: n / n_words for word, n in pooled.items()
        }
        if lang and lang in texts:
            weight, lang_freqs = (n_clusters[lang] - 1) / (
                n_clusters[lang] + 1
            ), most_common_words(counts[lang])
            char_freqs = (
                weight * reference_medians(texts[lang]) + (1 - weight) * char_freqs
            )
            lang_freqs = {
                word: weight * (n / counts[lang].total())
                for word, n in lang_freqs.items()
            }
            word_freqs = most_common_words(
                {
                    word: lang_freqs.get(word, 0)
                    + (1 - weight) * word_freqs.get(word, 0)
                    for word in lang_freqs | word_freqs
                }
            )
        words, total_freq = text.split(), sum(word_freqs.values())
        n_missing = max(
            total_freq * len(words) - sum(word in word_freqs for word in words), 0
        )
        n_imputed = min(
            n_missing,
            sum(
                word in quality_rules.FUNCTION_WORDS - word_freqs.keys()
                for word in words
            ),
        )
        histogram = [
            words.count(word) + n_imputed * freq / total_freq
            for word, freq in word_freqs.items()
        ]
        word_distance = reference_distance(
            [*histogram, len(words) - sum(histogram)],
            [*word_freqs.values(), 1 - total_freq],
        )
        char_distance = (
            reference_distance(reference_char_class_counts(text), char_freqs)
            if len(text) >= 200
            else None
        )
        word_distance = word_distance if len(words) >= 100 else None
        expected += [
            char_distance,
            word_distance,
            len(words) >= 50
            and (char_distance or 0) <= 0.2
            and (word_distance or 0) <= 0.3,
        ]

    profiles = fit_language_profiles(docs)
    for limit in (0, 100):
        monkeypatch.setattr(quality_rules, "MAX_BROADCAST_LANGUAGES", limit)
        scored_df = apply_quality_rules(docs, profiles).select(
            "doc_id", "char_distance", "word_distance", "kept"
        )
        assert [
            value for row in sorted(scored_df.collect()) for value in row[1:]
        ] == pytest.approx(expected, abs=1e-6)


def test_rejects_low_quality_text_in_any_language_unless_too_short_to_score(
    spark, references
):
    cases = {
        ("en", generate_prose(99, 300)): True,
        (None, generate_prose(99, 300)): True,
        (
            "en",
            translate_function_words(generate_prose(99, 300), GERMAN_FUNCTION_WORDS),
        ): True,
        ("en", LOW_QUALITY_TEXTS["capitals"]): False,
        (None, LOW_QUALITY_TEXTS["bars"]): False,
        ("en", LOW_QUALITY_TEXTS["keywords"]): False,
        ("rare", LOW_QUALITY_TEXTS["keywords"]): False,
        ("en", " ".join(KEYWORDS[:99])): True,
    }
    assert collect_kept_flags(
        multilingual_documents_df(spark, list(cases)), references
    ) == list(cases.values())


def test_rejects_low_quality_text_regardless_of_language_sample_size(spark):
    clean_rows = [("en", generate_prose(seed, 100)) for seed in range(2000, 2100)]
    low_quality_rows = []
    for size in (1, 9, 10, 1000):
        for name, text in LOW_QUALITY_TEXTS.items():
            clean_rows += [
                (f"{name} among {size}", generate_prose(seed, 100))
                for seed in range(1, size)
            ]
            low_quality_rows += [
                (f"{name} among {size}", text),
                *[(f"only {name} {size}", text)] * size,
            ]
    docs = multilingual_documents_df(spark, clean_rows + low_quality_rows)
    assert collect_kept_flags(docs, fit_language_profiles(docs)) == [True] * len(
        clean_rows
    ) + [False] * len(low_quality_rows)


def test_near_duplicates_do_not_dominate_language_profile(spark):
    spam = " | ".join(f"BUY{i}" for i in range(100))
    docs = documents_df(
        spark,
        CLEAN_ROWS + [(doc_id, f"{spam} | {doc_id}") for doc_id in range(100, 400)],
    )
    scored_df = apply_quality_rules(docs, fit_language_profiles(docs))
    assert {row.doc_id for row in scored_df.filter("kept").collect()} == set(range(30))


def test_low_resource_language_results_are_stable_when_many_languages_are_added(spark):
    texts = [
        translate_function_words(text, UNLISTED_LANGUAGE_WORDS)
        for _, text in CLEAN_ROWS
    ] + [*LOW_QUALITY_TEXTS.values(), *[LOW_QUALITY_TEXTS["capitals"]] * 34]
    low_resource_rows = [("small", text) for text in texts]
    other_rows = [(f"l{i % 1100}", generate_prose(i, 50)) for i in range(3300)]
    for corpus in (low_resource_rows, low_resource_rows + other_rows):
        profiles = fit_language_profiles(multilingual_documents_df(spark, corpus))
        assert (
            collect_kept_flags(
                multilingual_documents_df(spark, low_resource_rows), profiles
            )
            == [True] * 30 + [False] * 37
        )
    assert (profiles.languages.count(), len(profiles.pooled["word_shares"])) == (
        1101,
        20,
    )


@pytest.mark.parametrize("n_junk", [12, 1000])
def test_low_quality_text_in_one_language_does_not_weaken_filtering_in_another(
    spark, n_junk
):
    low_quality_rows = [
        ("junk", generate_prose(seed, 60).upper()) for seed in range(100, 100 + n_junk)
    ]
    profiles = fit_language_profiles(
        multilingual_documents_df(
            spark, [("en", text) for _, text in CLEAN_ROWS] + low_quality_rows
        )
    )
    test_docs = multilingual_documents_df(
        spark,
        [("en", generate_prose(99, 300).upper()), ("en", generate_prose(99, 300))],
    )
    assert collect_kept_flags(test_docs, profiles) == [False, True]


def test_empty_corpus_yields_no_profiles_and_falls_back_to_base_rules(spark):
    empty_profiles = fit_language_profiles(documents_df(spark, []))
    assert (empty_profiles.languages.count(), empty_profiles.pooled) == (0, None)
    assert collect_kept_flags(documents_df(spark, []), empty_profiles) == []
    assert collect_kept_flags(documents_df(spark, CLEAN_ROWS[:1]), empty_profiles) == [
        True
    ]


def test_kept_flags_agree_with_quality_labels(spark, corpus_dir):
    labeled_df = queries.quality_verdicts(spark, corpus_dir).join(
        queries.table(spark, corpus_dir, "labels"), "doc_id"
    )
    rows = labeled_df.filter("n_words >= 50").collect()
    assert np.mean([row.kept for row in rows if row.quality]) > 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.05
