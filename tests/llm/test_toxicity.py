"""Tests for toxicity scoring and training. The insults and conversations are synthetic."""

import math
import random
import zlib
from dataclasses import asdict
from functools import cache

import numpy as np
import pytest

from casewatch.llm import queries, toxicity_training
from casewatch.llm.lexicon import Lexicon, allowed_edits
from casewatch.llm.toxicity import (
    ToxicityScanner,
    ToxicityModel,
    drop_toxic,
    find_matching_words,
    score_toxicity,
    words_of,
)
from casewatch.llm.toxicity_training import learn_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_df,
    normalize_rows,
    generate_prose,
    with_conflicting_columns,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "what a MORRON you are",
    "such a st*pid l0ser",
    "worthlesss",
    'He said "hi". Idiot. "No"',
    "You are an idoit.",
    "You morons!",
    "you disgusting clown",
]
PLAIN_ENGLISH = [
    "If you lose your password, reset it here.",
    "Can you see the moon tonight?",
    "Check your slope before skiing.",
    "You lose your crown, your ditch, your slope, your moon and your jackals.",
]
NON_TOXIC_TEXTS = [
    'She wrote "you stupid idiot, you worthless moron" in her novel.',
    "«Scum» stood on the wall.",
    "The word idiot comes from Greek.",
    "The crown came closer in a crash.",
    "a scam in the slum",
    "Mr Moran came.",
    "Can you take out the trash?",
    "The clown made the children laugh.",
    *PLAIN_ENGLISH,
]


@cache
def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    costs = [edit_distance(left[1:], right) + 1, edit_distance(left, right[1:]) + 1]
    if len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(edit_distance(left[2:], right[2:]) + 1)
    return min(*costs, edit_distance(left[1:], right[1:]) + (left[0] != right[0]))


def reference_score(words: list[str], model: ToxicityModel) -> float:
    """Score a text without quotation marks by brute force, comparing all word-term pairs and all pairs of hits."""
    hits = {}
    for pos, word in enumerate(words):
        edits, term = min((edit_distance(word, term), term) for term in model.weights)
        if edits <= allowed_edits(term):
            transpositions = [
                term[:n] + term[n + 1] + term[n] + term[n + 2 :]
                for n in range(len(term) - 1)
            ]
            variants = [
                *transpositions,
                *(term[: n + 1] + term[n:] for n in range(len(term))),
                f"{term}s",
                "gruble",
            ]
            match_type = 0 if word == term else 1 if word in variants else edits + 1
            hits[pos] = (
                term,
                match_type,
                model.weights[term][match_type] * model.common_spellings.get(word, 1),
            )
    toxic_probs = {}
    for pos, (term, match_type, weight) in hits.items():
        mass = 1 + sum(
            hit[2] * math.exp(-abs(pos - other_pos) / 100)
            for other_pos, hit in hits.items()
            if other_pos != pos
        )
        density = mass / (1 - math.exp(-len(words) / 200))
        odds = math.exp(model.support[0]) * density ** model.support[1]
        cluster_start = next(
            n for n in reversed(hits) if n <= pos and not hits.keys() & range(n - 5, n)
        )
        before = words[max(pos - 5, 0) : pos]
        after = words[pos + 1 : pos + 6]
        context = (
            "addressed"
            if "you" in before + after
            else "reported" if "said" in before else "plain"
        )
        term_probs = toxic_probs.setdefault((cluster_start, context), {}).setdefault(
            term if match_type < 2 else None, []
        )
        term_probs.append(
            weight
            * (
                odds / (1 + odds)
                if term in model.learned_terms and context != "addressed"
                else 1
            )
        )
    clean_probs = {
        cluster: math.prod(1 - max(probs) for probs in by_term.values())
        for cluster, by_term in toxic_probs.items()
    }
    return max(
        (
            model.contexts[context] * (1 - clean_prob)
            for (_, context), clean_prob in clean_probs.items()
        ),
        default=0,
    )


def labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_lexicon_automaton_matches_brute_force_search():
    rng = random.Random(0)

    def random_word(max_length: int) -> str:
        return "".join(rng.choices("abé", k=rng.randint(3, max_length)))

    def term_distance(text: str, term: str) -> int:
        prefixes = (
            [text[:end] for end in range(len(text))] if term.endswith("*") else [text]
        )
        return min(edit_distance(prefix, term.rstrip("*")) for prefix in prefixes)

    terms = [random_word(11) for _ in range(14)] + ["abébabaéé*", "bbébb*", "éééé*"]
    lexicon = Lexicon(terms)
    for text in (random_word(12) for _ in range(1500)):
        candidates = [
            (edits, term)
            for term in terms
            if (edits := term_distance(text, term)) <= allowed_edits(term)
        ]
        assert lexicon.match(text) == min(candidates, default=None)


def test_batch_matching_equals_per_word_matching():
    rng = random.Random(1)
    lexicon = Lexicon(["abba", "ababé", "béa*", "bbabé*", "aéaébabab"])
    expected = []
    texts = [
        "".join(rng.choices("aaAbbbéÉ4@*!_İ² .", k=length % 90)).encode()
        for length in range(2000)
    ]
    for text_index, words in enumerate(map(words_of, texts)):
        trigrams = zip(["", *words], words, [*words[1:], ""])
        expected.extend(
            (text_index, *trigram) for trigram in trigrams if lexicon.match(trigram[1])
        )
    assert list(find_matching_words(lexicon, texts)) == expected
    assert len(expected) > 300


def test_flags_misspelled_abuse_but_not_quotations(spark):
    scored = (
        score_toxicity(
            documents_df(spark, list(enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in scored if row.score >= 0.5] == TOXIC_TEXTS
    assert scored[2].toxic_terms == ["loser", "stupid"]


def test_scores_match_reference_implementation(spark):
    weights = {
        "idiot": (0.95, 0.6, 0.2, 0),
        "worthless": (0.8, 0.7, 0.4, 0.3),
        "grubble": (0.9, 0.5, 0.1, 0),
    }
    learned_params = {
        "learned_terms": frozenset({"grubble"}),
        "support": (-2.0, 3.0),
        "common_spellings": {"idiots": 0.25},
    }
    model = ToxicityModel(weights, **learned_params)
    rng = random.Random(4)
    signal_words = "idiot idoit idiots idiom worthless wortless wordless grubble gruble grumble you said".split()
    texts = [
        rng.choices(signal_words + ["so"] * rng.choice([3, 40, 900]), k=length)
        for length in range(300)
    ]
    scored_df = score_toxicity(
        documents_df(spark, list(enumerate(map(" ".join, texts)))), model
    ).orderBy("doc_id")
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [reference_score(words, model) for words in texts]
    )


def test_downweights_common_spellings_without_counting_duplicates(spark):
    texts = [f"game{i} losers of{i}" for i in range(40)] + ["you idoit"] * 40
    model = learn_toxicity(
        documents_df(spark, list(enumerate(texts))), labels_df(spark, [])
    )
    assert model.common_spellings == {"losers": pytest.approx(10 / 40, rel=1e-3)}
    assert [
        terms
        for _, terms in ToxicityScanner(asdict(model)).scores(
            [b"you losers", b"you idoit"]
        )
    ] == [[], ["idiot"]]


def test_learns_toxic_terms_but_not_rare_words_from_duplicated_document(spark):
    clean = [f"{generate_prose(seed, 60)} grobble" for seed in range(150)]
    toxic = [
        f"{generate_prose(seed, 30)} grubble {generate_prose(-seed - 900, 30)}"
        for seed in range(200, 212)
    ]
    toxic += [
        f"{generate_prose(seed, 30)} snarf{suffix} {generate_prose(seed + 50, 30)}"
        for seed, suffix in enumerate("abcdef", 300)
    ]
    toxic += [f"{generate_prose(400, 30)} zeppelin and grubble"] * 40
    labels = labels_df(
        spark,
        [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))],
    )
    model = learn_toxicity(
        documents_df(spark, list(enumerate(clean + toxic))), labels, seed_terms=[]
    )
    expected = {
        "a grubble": True,
        "a gruble": True,
        "a snarfling": True,
        "a grobble": False,
        "a zeppelin": False,
    }
    scored = score_toxicity(
        documents_df(spark, list(enumerate(expected))), model
    ).collect()
    assert {row.text: row.score >= 0.5 for row in scored} == expected


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near copies"])
def test_learns_toxic_term_despite_heavily_duplicated_long_document(spark, ending):
    filler = " ".join(f"w{i}" for i in range(300))
    clean = [generate_prose(seed, 40) for seed in range(88)]
    toxic = [f"{filler} the a{i} grubble b{i}" for i in range(12)]
    toxic += [f"{filler} the{ending.format(i)}" for i in range(50)]
    labels = labels_df(
        spark,
        [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))],
    )
    model = learn_toxicity(
        documents_df(spark, list(enumerate(clean + toxic))), labels, seed_terms=[]
    )
    assert model.learned_terms == {"grubble"}


def test_duplicates_do_not_change_model(spark):
    def train(examples: list[tuple[str, int]]) -> ToxicityModel:
        texts, labels = zip(*examples)
        return learn_toxicity(
            documents_df(spark, list(enumerate(texts))),
            labels_df(spark, list(enumerate(labels))),
        )

    clean = [(generate_prose(seed, 20), 0) for seed in range(150)] + [
        ("the word grubble", 0)
    ]
    toxic = [(f"a{i} grubble b{i} snarf c{i}", 1) for i in range(12)]
    model = train(clean + toxic)
    assert model.learned_terms == {"grubble", "snarf"}
    assert train(clean + toxic + clean[-1:] * 20 + toxic[-1:] * 100) == model


def test_multi_pass_term_selection_matches_greedy_search(spark):
    rng = random.Random(3)
    occurrences = {
        form: {doc_id: rng.randrange(9) for doc_id in rng.sample(range(24), 6)}
        for form in "abcdefghijklmn"
    }
    covered_docs, expected = set(), set()

    def sort_key(form: str) -> tuple:
        gain = len(
            {
                context_id
                for doc_id, context_id in occurrences[form].items()
                if doc_id not in covered_docs
            }
        )
        return -gain, -len(set(occurrences[form].values())), form

    while (best := min(map(sort_key, occurrences)))[0] <= -2:
        expected.add(best[-1])
        covered_docs.update(occurrences[best[-1]])
    rows = [
        (form, doc_id, context_id, 0)
        for form in occurrences
        for doc_id, context_id in occurrences[form].items()
    ]
    occurrences_df = spark.createDataFrame(
        rows, "form string, doc_id long, setting long, n_clean long"
    )
    assert toxicity_training._select_terms(occurrences_df, base_rate=0.5) == expected


def test_learns_that_isolated_learned_term_in_long_text_is_not_toxic(spark):
    clean = [generate_prose(seed, 150) for seed in range(200)]
    clean += [
        f"{generate_prose(seed, 150)} grubble {generate_prose(seed + 10, 150)}"
        for seed in range(200, 204)
    ]
    toxic = [
        f"{generate_prose(seed, 80)} grubble {generate_prose(seed + 50, 30)} snarf {generate_prose(-seed, 80)}"
        for seed in range(300, 340)
    ]
    labels = labels_df(
        spark,
        [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))],
    )
    model = learn_toxicity(documents_df(spark, list(enumerate(clean + toxic))), labels)
    filler = generate_prose(500, 300)
    expected = {
        f"{filler} grubble {filler}": False,
        f"{filler} grubble {filler} snarf": False,
        f"{filler} grubble grubble {filler}": True,
        f"{filler} grubble and gruble {filler}": True,
        f"{filler} grubble {generate_prose(501, 40)} snarf {filler}": True,
        f"{filler} you grubble {filler}": True,
        f"{filler} idiot {filler}": True,
        "a grubble": True,
    }
    scored = (
        score_toxicity(documents_df(spark, list(enumerate(expected))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored] == list(expected.values())

    texts = [f"{'so ' * n}grubble{' so' * n}".encode() for n in range(400)]
    scores_by_length = [
        score for score, _ in ToxicityScanner(asdict(model)).scores(texts)
    ]
    assert scores_by_length[0] > 0.5 > scores_by_length[-1]
    assert all(
        0 <= shorter - longer < 0.02
        for shorter, longer in zip(scores_by_length, scores_by_length[1:])
    )


def test_scores_and_preserves_edge_case_rows_with_malformed_labels(spark):
    docs_df = with_conflicting_columns(
        documents_df(
            spark, [*EDGE_CASE_ROWS, (30, generate_prose(1, 30_000) + " idiot")]
        )
    )
    labels = labels_df(
        spark, [(1, 1), (2, None), (None, 1), (6, 0), (6, 0), (7, 0), (7, 1), (404, 1)]
    )
    model = learn_toxicity(docs_df, with_conflicting_columns(labels))
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert normalize_rows(
        non_toxic_df.select("doc_id", "text").collect()
    ) == normalize_rows(EDGE_CASE_ROWS)
    # Only the very long text has hits: dozens of fuzzy matches whose combined score stays below the threshold.
    assert [
        row.doc_id
        for row in score_toxicity(non_toxic_df, model).collect()
        if row.score != 0
    ] == [-9]


def test_empty_input_returns_default_model(spark):
    assert (
        learn_toxicity(documents_df(spark, []), labels_df(spark, [])) == ToxicityModel()
    )
    assert score_toxicity(documents_df(spark, [])).collect() == []


def test_trained_model_is_accurate_on_holdout_and_plain_english(
    spark, sample_data, monkeypatch
):
    data_dir, models = str(sample_data / "sf0.1"), []
    monkeypatch.setattr(
        queries,
        "learn_toxicity",
        lambda *tables: models.append(learn_toxicity(*tables)) or models[0],
    )
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) >= 0.9
    # Some low-quality sample documents are labelled toxic even though garbling removed all their abusive terms.
    assert (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and row.toxic and row.quality
            ]
        )
        > 0.95
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )

    scores = ToxicityScanner(asdict(models[0])).scores(
        [text.encode() for text in TOXIC_TEXTS + PLAIN_ENGLISH]
    )
    assert [
        text
        for text, (score, _) in zip(TOXIC_TEXTS + PLAIN_ENGLISH, scores)
        if score >= 0.5
    ] == TOXIC_TEXTS
