"""Scoring texts for abuse: lexicon terms, however misspelled, weighed by the words around them.

A word that is merely close to an insult is usually just another word. Such a near miss counts for less the more
common its spelling is in the corpus, and near misses never add up. Only labels can make one condemn a text.
"""

import math
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field
from functools import cache
from itertools import groupby, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casewatch.llm.lexicon import STEM_MARK, Lexicon, allowed_edits
from casewatch.llm.texts import map_text_batches, cache_per_worker, with_struct_fields

THRESHOLD = 0.5
# The words on either side of a hit in which quotation marks are looked for, and cue words.
QUOTE_WINDOW, CUE_WINDOW = 12, 5
# Hits back each other up only within so many words.
SUPPORT_WINDOW = 5
# In the density around a hit, a word counts for less with its distance: by a factor of e in so many words.
DENSITY_SCALE = 100

# How a word matches a term. A variant has two neighbours swapped, a letter doubled or undoubled, or a plural's s,
# which seldom gives another word. The other kinds are near misses, and often do.
MATCH_KINDS = EXACT, VARIANT, ONE_EDIT, TWO_EDITS = range(4)

# Everyday insults in English, German, French and Spanish, with which every lexicon starts.
INSULTS = """
    asshole bastard bitch clown cretin dickhead disgusting dumbass fucker idiot imbecile jackass loser moron
    motherfucker pathetic scum scumbag stupid trash worthless
    arschloch dummkopf hurensohn vollidiot abruti connard imbécile salope estúpido gilipollas idiota pendejo
""".split()
# Those of them that are more often meant literally. Until labels say otherwise, one alone condemns no text.
AMBIGUOUS_TERMS = frozenset("clown disgusting scum trash".split())
# Ordinary words that are variants of those insults.
ALLOWLISTED_WORDS = ["looser"]
# Words that aim a term at the reader, and words that only report or mention it.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself u du dich dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset("""
    said says wrote writes called calls calling told quote quoted quoting word words term slur insult
    sagte schrieb nannte zitat wort disait écrivait traité citation insulte dijo escribió llamó palabra insulto
    """.split())

# Before any labels are seen: the chance that a hit of each kind is abuse, and what each context leaves of it.
# Short terms and stems have the most innocent neighbours.
PRIOR_WEIGHTS = (0.9, 0.7, 0.45, 0.25)
SHORT_PRIOR_WEIGHTS = (0.9, 0.7, 0.2, 0.0)
SHORT_TERM = 6
AMBIGUOUS_PRIOR_WEIGHTS = (0.45, 0.35, 0.1, 0.0)
PRIOR_CONTEXTS = {
    "addressed": 1.0,
    "plain": 0.9,
    "reported": 0.4,
    "quoted": 0.3,
    "cited": 0.1,
}
PRIOR_SUPPORT = (3.0, 0.0)

# Texts are scanned in slices of this size, which bounds a task's memory.
SLICE_BYTES = 512 * 1024

_OBFUSCATION_CHARS = "@$*!"
_WORD_PATTERN = rf"\w+(?:[{_OBFUSCATION_CHARS}]\w+)*"
_WORD_RE = re.compile(_WORD_PATTERN)
_WORD_OR_QUOTE_RE = re.compile(
    rf"""(?P<word>{_WORD_PATTERN})|(?P<opening>«|(?<![\w.,!?])["'“„‘](?=\w))|[»"'”“’](?!\w)"""
)
_OPENING, _CLOSING = _MARKS = ["«", "»"]
_SCORE_TYPE = pa.struct({"score": pa.float64(), "toxic_terms": pa.list_(pa.string())})


def prior_weights(terms: Iterable[str] = INSULTS) -> dict[str, tuple[float, ...]]:
    """Each term's chance of abuse by the kind of hit, before any labels are seen."""

    def prior(term: str) -> tuple[float, ...]:
        if term in AMBIGUOUS_TERMS:
            return AMBIGUOUS_PRIOR_WEIGHTS
        return (
            SHORT_PRIOR_WEIGHTS
            if len(term) <= SHORT_TERM or term.endswith(STEM_MARK)
            else PRIOR_WEIGHTS
        )

    return {term: prior(term) for term in terms}


@dataclass(frozen=True)
class ToxicityModel:
    """What is known about abuse. The default is the model without any labels or corpus.

    - weights: each term's chance of abuse by the kind of hit;
    - contexts: what each context leaves of that chance;
    - common_spellings: for misspellings that are too common to be only that, the share of their uses that may be;
    - support: a learned term may also be a rare innocent word, which then stands far from other hits and is aimed at
      nobody. These are the intercept and slope of the log odds that it is not, as a line in the hit's `log_density`.
    """

    weights: dict[str, tuple[float, ...]] = field(default_factory=prior_weights)
    contexts: dict[str, float] = field(default_factory=PRIOR_CONTEXTS.copy)
    innocent_words: frozenset[str] = frozenset(ALLOWLISTED_WORDS)
    learned_terms: frozenset[str] = frozenset()
    common_spellings: dict[str, float] = field(default_factory=dict)
    support: tuple[float, float] = PRIOR_SUPPORT


class Hit(NamedTuple):
    """A word of a text that matches a term, and how it is used there.

    `log_density` compares the weight of the hits around it, per word, with that of one sure hit in an endless text.
    """

    word: str
    term: str
    kind: int
    context: str
    place: int
    weight: float
    log_density: float


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add `score`, the chance from 0 to 1 that the text is abusive, and the `toxic_terms` that alone make it likely.

    Only the text is read, and a very long one is read whole and scores as its worst passage does. A text without
    hits, such as a null or empty one, scores 0. Every row stays, repeated or not, an empty table gives none, and
    columns with the two names are replaced.
    """
    scanner = cache_per_worker(docs.sparkSession, ToxicityScanner, asdict(model))
    return with_struct_fields(
        docs,
        map_text_batches(
            lambda texts: scanner().scores(texts), _SCORE_TYPE, SLICE_BYTES
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The rows that score below the threshold, with their own columns."""
    scanner = cache_per_worker(docs.sparkSession, ToxicityScanner, asdict(model))
    return docs.filter(
        map_text_batches(
            lambda texts: scanner().scores(texts), _SCORE_TYPE, SLICE_BYTES
        )["score"]
        < threshold
    )


def words_of(text: bytes) -> list[str]:
    """The lower-case words of a text. A sign that stands for a letter, as in `id!ot`, stays inside its word."""
    return _WORD_RE.findall(text.decode(errors="replace").lower())


def find_matching_words(
    lexicon: Lexicon, texts: list[bytes]
) -> Iterator[tuple[int, str, str, str]]:
    """(number of the text, word before, word, word after) for each of the `words_of` the texts that matches."""
    lowered = [f"{text.decode(errors='replace').lower()}\n" for text in texts]
    whole = "".join(lowered)
    code_points = np.frombuffer(whole.encode("utf-32-le"), "<u4")
    in_word = _word_character_mask().take(code_points)
    between = np.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:]) + 1
    in_word[between] = np.isin(code_points[between], list(map(ord, _OBFUSCATION_CHARS)))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    owners = np.searchsorted(np.cumsum(list(map(len, lowered))), starts, "right")
    for at in lexicon.matching(code_points, starts, ends).tolist():
        around = (
            (other, 0 <= other < len(starts) and owners[other] == owners[at])
            for other in (at - 1, at, at + 1)
        )
        yield owners[at], *(
            whole[starts[other] : ends[other]] if is_own else ""
            for other, is_own in around
        )


@cache
def _word_character_mask() -> np.ndarray:
    return np.fromiter(
        (each.isalnum() or each == "_" for each in map(chr, range(sys.maxunicode + 1))),
        bool,
    )


def matched_spelling(word: str, term: str) -> str:
    """As much of a matching word as its term can account for. That is all of it unless the term is a stem."""
    return word[: len(term) + allowed_edits(term)]


def classify_match(word: str, term: str, edits: int) -> int:
    """Which of the `KINDS` a match is."""
    if edits != 1:
        return TWO_EDITS if edits else EXACT
    undoubled = [[letter for letter, _ in groupby(each)] for each in (word, term)]
    return (
        VARIANT
        if sorted(word) == sorted(term)
        or undoubled[0] == undoubled[1]
        or word == f"{term}s"
        else ONE_EDIT
    )


class ToxicityScanner:
    """A model, given as a dictionary, made ready to read texts inside a task."""

    def __init__(self, model: dict):
        self._model = ToxicityModel(**model)
        self._lexicon = Lexicon(self._model.weights)

    def hits(self, texts: list[bytes]) -> Iterator[list[Hit]]:
        """For each text, every use of a term or of a misspelling of one, in order."""
        matching = [set() for _ in texts]
        for number, _, word, _ in find_matching_words(self._lexicon, texts):
            matching[number].add(word)
        return map(self._hits_in, texts, matching)

    def scores(self, texts: list[bytes]) -> list[tuple[float, list[str]]]:
        """For each text, the chance that a term is used as abuse, and the terms that reach the threshold alone."""
        return list(map(self._score, self.hits(texts)))

    def _hits_in(self, text: bytes, matching: set[str]) -> list[Hit]:
        model, suspects = self._model, {}
        for word in matching:
            edits, term = self._lexicon.match(word)
            if not edits or word not in model.innocent_words:
                kind = classify_match(
                    spelled := matched_spelling(word, term), term, edits
                )
                share = model.common_spellings.get(spelled, 1) if edits else 1
                suspects[word] = term, kind, share * model.weights[term][kind]
        if not suspects:
            return []
        marked = _WORD_OR_QUOTE_RE.findall(text.decode(errors="replace").lower())
        tokens = [
            word or (_OPENING if opening else _CLOSING) for word, opening in marked
        ]
        weights = {
            at: suspects[token][2]
            for at, token in enumerate(tokens)
            if token in suspects
        }
        return [
            Hit(
                tokens[at],
                *suspects[tokens[at]][:2],
                _classify_context(tokens, at),
                at,
                weights[at],
                log_density,
            )
            for at, log_density in _log_densities(weights, len(tokens)).items()
        ]

    def _score(self, hits: list[Hit]) -> tuple[float, list[str]]:
        """The strongest cluster of hits decides. In it each term counts once, and of all near misses the strongest.

        A context weighs all its terms together, so that no number of quoted insults amounts to abuse.
        """
        model = self._model
        clusters = defaultdict(dict)
        terms = set()
        start = end = 0
        for hit in hits:
            start, end, chance = (
                start if hit.place <= end else hit.place,
                hit.place + SUPPORT_WINDOW,
                hit.weight,
            )
            if hit.term in model.learned_terms and hit.context != "addressed":
                chance *= (
                    1
                    + math.tanh(
                        (model.support[0] + model.support[1] * hit.log_density) / 2
                    )
                ) / 2
            found, witness = clusters[start, hit.context], (
                hit.term if hit.kind <= VARIANT else None
            )
            found[witness] = max(found.get(witness, 0), chance)
            if model.contexts[hit.context] * chance >= THRESHOLD:
                terms.add(hit.term)
        scores = (
            model.contexts[context]
            * (1 - math.prod(1 - chance for chance in found.values()))
            for (_, context), found in clusters.items()
        )
        return max(scores, default=0.0), sorted(terms)


def _log_densities(weights: dict[int, float], n_tokens: int) -> dict[int, float]:
    """For each hit, taken as sure, the fading sum of the weights around it, scaled up for a text with fewer words."""
    fading = math.exp(-1 / DENSITY_SCALE)
    sums = dict.fromkeys(weights, 1.0)
    for places in (list(weights), list(reversed(weights))):
        carried = 0.0
        for last, at in zip(places, places[1:]):
            carried = (carried + weights[last]) * fading ** abs(at - last)
            sums[at] += carried
    exposure = 1 - math.exp(-n_tokens / (2 * DENSITY_SCALE))
    return {at: math.log(total / exposure) for at, total in sums.items()}


def _classify_context(tokens: list[str], at: int) -> str:
    before, after = (
        tokens[max(at - QUOTE_WINDOW, 0) : at][::-1],
        tokens[at + 1 : at + 1 + QUOTE_WINDOW],
    )
    marks = [
        next((token for token in side if token in _MARKS), None)
        for side in (before, after)
    ]
    if marks == _MARKS:
        return "quoted" if REPORTED_SPEECH_WORDS.isdisjoint(before + after) else "cited"
    before, after = (
        list(takewhile(lambda token: token not in _MARKS, side[:CUE_WINDOW]))
        for side in (before, after)
    )
    if not SECOND_PERSON_WORDS.isdisjoint(before + after):
        return "addressed"
    return "plain" if REPORTED_SPEECH_WORDS.isdisjoint(before) else "reported"
