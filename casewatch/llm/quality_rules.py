"""Rule-based quality filtering by the distance between a text's distributions and its language's reference profile."""

import math
from collections import Counter
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct
from pyspark.sql.pandas.types import from_arrow_type

from casewatch.llm.language_references import LanguageProfiles
from casewatch.llm.text_profile import CharacterClassCounter, profile_text
from casewatch.llm.texts import (
    cache_per_worker,
    text_bytes,
    temp_column_name,
    with_struct_fields,
)

# The most frequent words in English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = frozenset("""
    the of and to a in is that for it as was with be by on are this from at
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los se del las por con no una su para al
    di e il che per è non della
    o do da em um os não uma com
    van het een dat op te zijn voor
    """.split())
# Each language profile takes about a kilobyte.
MAX_BROADCAST_LANGUAGES = 20_000

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_DISTANCE_COLUMNS = ("char_distance", "word_distance")
_METRICS_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        *((name, pa.float64()) for name in _DISTANCE_COLUMNS),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules (too short or too repetitive) and the distance rules (too far from the profile).

    Each distance requires a minimum text length, below which the histogram is unreliable. `function_words` can
    substitute for missing common words, so that prose with a mislabeled `lang` is not rejected as low quality.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.3
    min_chars_for_distance: int = 200
    min_words_for_distance: int = 100
    function_words: frozenset[str] = FUNCTION_WORDS


def apply_quality_rules(
    docs: DataFrame, profiles: LanguageProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, the two distances, base_failed and kept.

    char_distance and word_distance are Jensen-Shannon distances (0 to 1) from the profile of the text's `lang`,
    corrected for sampling bias at that text length. A null or unknown `lang` falls back to the pooled profile; a
    text is never compared with another language. A distance is null only if the text is below its minimum length
    or the profiles were fitted on no text at all.

    Null or empty texts have zero counts and fail the base rules. Long texts are not truncated. All rows are preserved,
    including duplicates, empty input gives empty output, and existing columns with the added names are overwritten.
    """
    get_calculator = cache_per_worker(
        docs.sparkSession, _TextMetricsCalculator, asdict(rules)
    )
    pooled_profile = profiles.pooled
    lang_col = temp_column_name()
    profile_col = temp_column_name()

    def compute_metrics(
        texts: pa.Array, langs: pa.Array, row_profiles: pa.Array
    ) -> pa.Array:
        lang_codes = langs.to_pylist()
        profile_by_lang = {
            lang: row_profiles[i].as_py() or pooled_profile
            for lang, i in dict(zip(lang_codes, range(len(lang_codes)))).items()
        }
        return pa.array(
            [
                get_calculator().measure(text.as_py(), profile_by_lang[lang])
                for text, lang in zip(texts, lang_codes)
            ],
            _METRICS_TYPE,
        )

    profiles_df = profiles.languages.select(
        "lang", struct("class_shares", "word_shares")
    ).toDF(lang_col, profile_col)
    can_broadcast = profiles_df.count() <= MAX_BROADCAST_LANGUAGES
    joined_df = docs.join(
        profiles_df.hint("broadcast" if can_broadcast else "merge"),
        expr(f"string(lang) = {lang_col}"),
        "left",
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    metrics_udf = arrow_udf(
        compute_metrics, from_arrow_type(_METRICS_TYPE)
    ).asNondeterministic()
    metrics_df = with_struct_fields(
        joined_df, metrics_udf(text_bytes(), lang_col, profile_col)
    ).drop(lang_col, profile_col)

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_distance = (col("char_distance") > rules.max_char_distance) | (
        col("word_distance") > rules.max_word_distance
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_distance.eqNullSafe(True),
        }
    )


def jensen_shannon(probs: np.ndarray, reference_probs: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon divergence, in bits, between the distributions along the last axis of two arrays."""
    stacked = np.stack(np.broadcast_arrays(probs, reference_probs))
    ratios = np.divide(
        2 * stacked, stacked.sum(axis=0), out=np.ones_like(stacked), where=stacked > 0
    )
    return (stacked * np.log2(ratios)).sum(axis=(0, -1)) / 2


class _TextMetricsCalculator:
    def __init__(self, rules: dict):
        self._rules = QualityRules(**rules)
        self._classes = CharacterClassCounter()
        self._function_words = {word.encode() for word in self._rules.function_words}

    def measure(self, text: bytes, reference: dict | None) -> tuple:
        stats = profile_text(text)
        counts = (
            len(stats.words),
            stats.word_chars,
            stats.n_symbols,
            stats.n_dup_lines,
            stats.n_repeat_words,
        )
        if reference is None:
            return *counts, None, None
        return (
            *counts,
            self._char_distance(text, reference),
            self._word_distance(stats.words, reference),
        )

    def _char_distance(self, text: bytes, reference: dict) -> float | None:
        counts = self._classes(text)
        has_enough_chars = counts.sum() >= max(self._rules.min_chars_for_distance, 1)
        return (
            _bias_corrected_js_distance(counts, np.array(reference["class_shares"]))
            if has_enough_chars
            else None
        )

    def _word_distance(self, words: list[bytes], reference: dict) -> float | None:
        """Compute the distance over a histogram with one bin per common word and a final bin for all other words."""
        if len(words) < max(self._rules.min_words_for_distance, 1):
            return None
        word_counts = Counter(words)
        common_words = reference["word_shares"]
        probs = np.array([entry["share"] for entry in common_words])
        counts = np.array(
            [word_counts.pop(entry["word"].encode(), 0) for entry in common_words],
            float,
        )
        if (n_missing := len(words) * probs.sum() - counts.sum()) > 0:
            counts += (
                min(
                    n_missing,
                    sum(
                        map(word_counts.get, word_counts.keys() & self._function_words)
                    ),
                )
                * probs
                / probs.sum()
            )
        return _bias_corrected_js_distance(
            np.append(counts, len(words) - counts.sum()),
            np.append(probs, 1 - probs.sum()),
        )


def _bias_corrected_js_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> float:
    sampling_bias = (len(reference_probs) - 1) / (8 * math.log(2) * counts.sum())
    return math.sqrt(
        max(
            jensen_shannon(counts.clip(0) / counts.sum(), reference_probs.clip(0))
            - sampling_bias,
            0,
        )
    )
