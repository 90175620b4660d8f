import random
import re

from casewatch.llm import licenses, queries
from casewatch.llm.license_templates import TEMPLATES, Template
from casewatch.llm.licenses import find_licenses
from casewatch.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    documents_df,
    normalize_rows,
    generate_prose,
    with_conflicting_columns,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_phrase_matches(text: str | None) -> tuple[int, list[tuple]]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    spans = [
        (PHRASES[phrase], i, i + len(phrase.split()), phrase)
        for i in range(len(words))
        for phrase in PHRASES
    ]
    return len(words), [
        span[:3] for span in spans if " ".join(words[span[1] : span[2]]) == span[3]
    ]


def test_matching_statistics_and_occurrences_match_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        sequences = [
            "".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(4)
        ]
        text, automaton = "".join(rng.choices("abcd", k=25)), SuffixAutomaton(sequences)
        actual = {
            end: automaton.occurrences(*match, 1)
            for end, *match in automaton.matching_statistics(text)
        }
        for end in range(1, len(text) + 1):
            assert actual.get(end, {}) == {
                (sequence_id, sequence_end): length
                for length in range(1, end + 1)
                for sequence_id, sequence in enumerate(sequences)
                for sequence_end in range(len(sequence) + 1)
                if sequence[:sequence_end].endswith(text[end - length : end])
            }


def test_finds_all_key_phrase_occurrences(spark, mixed_rows):
    edge_cases = [
        "CC cc-BY-nc cc by nc-sa; under the\nMIT_license é",
        "apache license version 20, écc by nc",
    ]
    rows = [*mixed_rows, *enumerate(edge_cases, 20)]
    actual = find_licenses(
        with_conflicting_columns(documents_df(spark, rows))
    ).collect()
    assert normalize_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.key_phrases))) for row in actual
    ) == normalize_rows(
        (doc_id, *reference_phrase_matches(text)) for doc_id, text in rows
    )


def test_distinguishes_each_template_from_similar_licenses(spark):
    rows = [
        (i, f"{generate_prose(i, 7)} {template.text} {generate_prose(i, 5)}")
        for i, template in enumerate(TEMPLATES)
    ]
    actual = find_licenses(documents_df(spark, rows)).orderBy("doc_id").collect()
    for template, row in zip(TEMPLATES, actual, strict=True):
        assert row.licenses == (
            []
            if template.is_cross_reference
            else [(template.label, 7, row.n_words - 5, 1.0)]
        )


def test_ignores_cross_references_to_other_licenses(spark):
    gpl_family = """the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1, the GNU
        Affero General Public License, Version 3.0, or any later versions of those licenses."""
    secondary_clause = f'Mozilla Public License Version 2.0. 1.12. "Secondary License" means either {gpl_family}'
    conversion_clause = """GNU LESSER GENERAL PUBLIC LICENSE Version 2.1. To do this, you must alter all the notices that refer
        to this License, so that they refer to the ordinary GNU General Public License, version 2, instead of to this
        License."""
    labels_by_text = {
        secondary_clause: ["mpl-2"],
        conversion_clause: ["lgpl-2.1"],
        f"{conversion_clause} The tools are under the GNU General Public License, version 2.": [
            "lgpl-2.1",
            "gpl-2",
        ],
        f"You may use it under either {gpl_family}": ["gpl-2", "lgpl-2.1", "agpl-3"],
        "The operator may republish an MMC contained in the site under CC-BY-SA on the same site.": [],
        "Anyone may republish this site under CC-BY-SA.": ["cc-by-sa"],
    }
    actual = find_licenses(
        documents_df(spark, list(enumerate(labels_by_text)))
    ).collect()
    assert {
        row.text: [match.label for match in row.licenses] for row in actual
    } == labels_by_text


def test_notice_labels_require_matching_license_name_and_version(spark):
    # The "Imaginary" licenses and version 4 are fictional.
    gnu_notice = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU {}
        Public License as published by the Free Software Foundation; {}. It is distributed without any warranty."""
    or_later = "either version {}, or (at your option) any later version"
    terms = """(the "License"); you may not use this file except in compliance with the License. You may obtain a copy
        of the License at example.org"""
    labels_by_text = {
        gnu_notice.format("Library General", or_later.format("2 of the License")): [
            "lgpl-2"
        ],
        gnu_notice.format("Lesser General", or_later.format("2.1 of the License")): [
            "lgpl-2.1"
        ],
        gnu_notice.format("General", or_later.format("1")): ["gpl-1"],
        gnu_notice.format("General", "version 3 of the License"): ["gpl-3"],
        gnu_notice.format("General", "version 3"): ["gpl-3"],
        gnu_notice.format("General", "either version 3 of the License"): ["gpl-3"],
        gnu_notice.format("General", or_later.format("4 of the License")): [],
        gnu_notice.format("Imaginary General", or_later.format("2 of the License")): [],
        f"The contents of this file are subject to the Mozilla Public License Version 1.1 {terms}": [
            "mpl-1.1"
        ],
        f"The contents of this file are subject to the Imaginary Public License Version 1.1 {terms}": [],
        f"Licensed under the Imaginary License, Version 2.0 {terms}": [],
    }
    actual = find_licenses(
        documents_df(spark, list(enumerate(labels_by_text)))
    ).collect()
    assert {
        row.text: [match.label for match in row.licenses] for row in actual
    } == labels_by_text


def test_best_chain_score_matches_brute_force_alignment(monkeypatch):
    monkeypatch.setattr(licenses, "MIN_WORDS_FOR_GAPS", 0)
    monkeypatch.setattr(licenses, "MAX_GAP_WORDS", 2)
    rng, n_partial_matches = random.Random(5), 0

    def enumerate_alignments(pairs: list[tuple], chain: tuple = ()):
        yield chain
        for text_pos, template_pos in pairs:
            if (
                not chain
                or 0 < text_pos - chain[-1][0] <= 3
                and template_pos > chain[-1][1]
            ):
                yield from enumerate_alignments(
                    pairs, (*chain, (text_pos, template_pos))
                )

    for _ in range(400):
        template_text = "".join(rng.choices("abcde", k=10))
        phrase = template_text[(start := rng.randrange(9)) : start + rng.randrange(3)]
        text = "".join(
            rng.choice([letter] * 14 + ["", "x", f"{letter}a", f"{letter}xxx"])
            for letter in template_text
        )
        templates = [
            Template("own", " ".join(template_text), required=(" ".join(phrase),)),
            Template("other", "a y b y c"),
        ]
        weights = [
            licenses.compute_word_weights(templates)[letter.encode()]
            for letter in template_text
        ]
        seeds = [
            (i, j)
            for i in range(len(text))
            for j in range(8)
            if text[i : i + 3] == template_text[j:][:3]
        ]
        required, scores = range(
            template_text.index(phrase), template_text.index(phrase) + len(phrase)
        ), [0]
        for chain in enumerate_alignments(
            sorted({(i + step, j + step) for i, j in seeds for step in range(3)})
        ):
            required_offsets = [i - j for i, j in chain if j in required]
            if (
                chain
                and len(required_offsets) == len(required)
                and len(set(required_offsets)) <= 1
            ):
                n_gap_words = chain[-1][0] - chain[0][0] + 1 - len(chain)
                scores.append(
                    sum(weights[j] for _, j in chain) - licenses.GAP_COST * n_gap_words
                )
        *_, matches = licenses._LicenseMatcher(templates, 0.01).find(
            " ".join(text).encode()
        )
        assert max((coverage for *_, coverage in matches), default=0) == max(
            scores
        ) / sum(weights)
        n_partial_matches += 0 < max(scores) < sum(weights)
    assert n_partial_matches > 200


def test_tolerates_small_edits_but_rejects_fragments_and_large_gaps(spark):
    words = max(
        (template.text for template in TEMPLATES if template.label == "mit"), key=len
    ).split()
    texts = [
        [*words[:20], "made", "up", *words[23:50], *words[52:]],
        words[:40],
        [*words[:45], generate_prose(1, 30), *words[45:]],
        words[45:] + words[:45],
        words * 2,
    ]
    actual = (
        find_licenses(documents_df(spark, list(enumerate(map(" ".join, texts)))))
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.label for match in row.licenses] for row in actual] == [
        ["mit"],
        [],
        [],
        [],
        ["mit", "mit"],
    ]
    assert 0.9 < actual[0].licenses[0].coverage < 1


def test_empty_input_returns_no_licenses(spark):
    assert find_licenses(documents_df(spark, [])).collect() == []


def test_license_report_aggregates_phrase_matches(spark, corpus_dir):
    report = {
        row.doc_id: row for row in queries.license_findings(spark, corpus_dir).collect()
    }
    for row in queries.table(spark, corpus_dir).collect():
        (n_words, spans), actual = (
            reference_phrase_matches(row.text),
            report[row.doc_id],
        )
        starts = [span[1] for span in spans]
        labels = sorted({span[0] for span in spans})
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        assert actual[1:6] == (
            n_words,
            len(spans),
            first_start,
            last_start,
            ",".join(labels),
        )
        assert set(labels) <= set(actual.labels.split(","))
        assert actual.score == bool(actual.labels)
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in report.values()}
