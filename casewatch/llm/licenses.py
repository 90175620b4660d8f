"""Fuzzy detection of license statements, tolerating substituted, inserted and deleted words.

Each text is scanned once with a suffix automaton built from all templates. Long exact matches are chained in
template order across short gaps, and a chain is reported if it covers enough of its template.

Related licenses share most of their text, so words are weighted by their rarity across licenses, each gap word
is penalized, and a chain must match the template's name and version exactly. Clauses that mention other licenses
have their own cross-reference templates, which outscore the names they contain and are not reported.
"""

import math
import string
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from casewatch.llm.license_templates import TEMPLATES, Template
from casewatch.llm.suffix_automaton import SuffixAutomaton
from casewatch.llm.texts import map_texts, cache_per_worker, with_struct_fields

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 12
MIN_COVERAGE = 0.7
# The weight of a word common to all licenses, and the penalty for each text word inside a gap.
COMMON_WEIGHT = 100
GAP_COST = 50
# When ranking overlapping chains, each is penalized by this fraction of its uncovered template weight.
UNCOVERED_SHARE = 0.25
# Shorter templates are treated as license names and must match exactly.
MIN_WORDS_FOR_GAPS = 16

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)
_SPAN_FIELDS = {"label": pa.string(), "start": pa.int64(), "end": pa.int64()}
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "key_phrases": pa.list_(pa.struct(_SPAN_FIELDS)),
        "licenses": pa.list_(pa.struct(_SPAN_FIELDS | {"coverage": pa.float64()})),
    }
)


class _Match(NamedTuple):
    """An exact match of `size` words, beginning at `start` in the text and `template_start` in the template."""

    start: int
    template_start: int
    size: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add n_words, `key_phrases` (label, start, end) and `licenses` (label, start, end, coverage), sorted by start.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Spans are zero-based
    word offsets, end exclusive. `key_phrases` lists every exact occurrence of a key phrase. `licenses` lists the
    chains covering at least `min_coverage` of a template's weight. Overlaps are resolved by weight and
    completeness, after which cross-references are dropped.

    Null texts have no words, and long texts are not truncated. All rows are preserved, including duplicates,
    and empty input gives empty output. Existing columns with the three output names are overwritten.
    """
    get_matcher = cache_per_worker(
        docs.sparkSession,
        _LicenseMatcher,
        [tuple(template) for template in templates],
        min_coverage,
    )
    return with_struct_fields(
        docs, map_texts(lambda text: get_matcher().find(text), _FINDINGS_TYPE)
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def compute_word_weights(templates: Sequence[Template]) -> dict[bytes, int]:
    """Return an inverse document frequency (IDF) weight for each template word, treating each label as a document."""
    word_labels = {
        (word, template.label)
        for template in templates
        for word in _split_words(template.text.encode())
    }
    n_labels = len({template.label for template in templates})
    counts = Counter(word for word, _ in word_labels)
    return {
        word: round(COMMON_WEIGHT * (1 + math.log(n_labels / count)))
        for word, count in counts.items()
    }


class _WeightedTemplate:
    """A tokenized template with its word weights and the required phrases that a chain must match exactly."""

    def __init__(
        self, template: Template, weights: dict[bytes, int], min_coverage: float
    ):
        self.template = template
        self.words = _split_words(template.text.encode())
        self._weights = [weights[word] for word in self.words]
        self.total = sum(self._weights)
        self._needed = min_coverage * self.total
        phrases = (
            template.required
            if len(self.words) >= MIN_WORDS_FOR_GAPS
            else [template.text]
        )
        spans = [self._span_of(_split_words(phrase.encode())) for phrase in phrases]
        self._joined = {pos for span in spans for pos in span[1:]}
        is_required = (
            any(pos in span for span in spans) for pos in range(len(self.words))
        )
        self._n_required = list(accumulate(is_required, initial=0))

    def chains(self, matches: list[_Match]) -> Iterator[tuple[int, int, int]]:
        """Yield (weight, start, end) for the best chain ending at each matched word.

        Only chains that reach the minimum coverage and contain all required phrases are yielded. Matches may
        overlap, so a chain can switch between them at any word. Ties go to the shortest chain.
        """
        covered = {
            offset + i
            for offset, size in {match[1:] for match in matches}
            for i in range(size)
        }
        if sum(self._weights[template_pos] for template_pos in covered) < self._needed:
            return
        aligned_positions = sorted(
            (start + i, offset + i)
            for start, offset, size in matches
            for i in range(size)
        )
        predecessors = deque()
        n_required = self._n_required
        for pos, template_pos in aligned_positions:
            while predecessors and pos - predecessors[0][0] - 1 > MAX_GAP_WORDS:
                predecessors.popleft()
            candidates = [] if n_required[template_pos] else [(0, pos)]
            for prev_pos, prev_template_pos, weight, start in predecessors:
                keeps_required = (
                    prev_template_pos < template_pos
                    and n_required[prev_template_pos + 1] == n_required[template_pos]
                )
                if (
                    prev_pos < pos
                    and keeps_required
                    and (prev_pos + 1 == pos or template_pos not in self._joined)
                ):
                    candidates.append((weight - GAP_COST * (pos - prev_pos - 1), start))
            if candidates:
                weight, start = max(candidates)
                predecessors.append(
                    (
                        pos,
                        template_pos,
                        weight := weight + self._weights[template_pos],
                        start,
                    )
                )
                if (
                    weight >= self._needed
                    and n_required[template_pos + 1] == n_required[-1]
                ):
                    yield weight, start, pos + 1

    def _span_of(self, phrase: list[bytes]) -> range:
        for start in range(len(self.words) - len(phrase) + 1):
            if self.words[start : start + len(phrase)] == phrase:
                return range(start, start + len(phrase))
        raise ValueError(
            f"A template of {self.template.label} lacks a phrase that it requires."
        )


class _LicenseMatcher:
    def __init__(self, templates: list[tuple], min_coverage: float):
        typed_templates = [Template(*template) for template in templates]
        weights = compute_word_weights(typed_templates)
        self._wordings = [
            _WeightedTemplate(template, weights, min_coverage)
            for template in typed_templates
        ]
        self._min_match = max(
            1,
            min(
                [MIN_MATCH_WORDS, *(len(weighted.words) for weighted in self._wordings)]
            ),
        )
        self._automaton = SuffixAutomaton(
            [weighted.words for weighted in self._wordings]
        )

    def find(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        words = _split_words(text)
        phrases, candidates = [], []
        for template_id, matches in self._maximal_matches(words).items():
            weighted = self._wordings[template_id]
            label = weighted.template.label
            if weighted.template.is_key_phrase:
                phrases.extend(
                    (label, start, start + size)
                    for start, _, size in matches
                    if size == len(weighted.words)
                )
            for weight, start, end in weighted.chains(matches):
                score = weight - UNCOVERED_SHARE * (weighted.total - weight)
                candidates.append(
                    (-score, label, start, end, weight / weighted.total, template_id)
                )
        licenses, covered_mask = [], bytearray(len(words))
        for _, label, start, end, coverage, template_id in sorted(candidates):
            if not any(covered_mask[start:end]):
                covered_mask[start:end] = b"\1" * (end - start)
                if not self._wordings[template_id].template.is_cross_reference:
                    licenses.append((label, start, end, coverage))
        return len(words), *(
            sorted(spans, key=lambda span: span[1]) for spans in (phrases, licenses)
        )

    def _maximal_matches(self, words: list[bytes]) -> dict[int, list[_Match]]:
        """Return the maximal exact matches that meet the minimum length, grouped by template index."""
        sizes = {}
        for end, state, length in self._automaton.matching_statistics(words):
            if length >= self._min_match:
                for (template_id, template_end), size in self._automaton.occurrences(
                    state, length, self._min_match
                ).items():
                    sizes[template_id, end - size, template_end - size] = size
        matches = defaultdict(list)
        for (template_id, *starts), size in sizes.items():
            matches[template_id].append(_Match(*starts, size))
        return matches
