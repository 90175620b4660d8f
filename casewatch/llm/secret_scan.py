"""Detect credentials in text with known patterns and randomness tests, using only built-in Spark functions.

Any long token that mixes letters and digits is a candidate key. A battery of tests (`randomness`) gives each a
p-value under the null hypothesis that it is random. Identifiers, paths and placeholders are nearly always rejected,
since their letter and case sequences resemble words. The remaining tokens are reported.

Rejection thresholds are set by the Benjamini-Hochberg procedure over the whole corpus, separately for each
band (encoding and length bucket), because the tests have far more power on long tokens. Among the tokens
rejected in a band, the expected fraction of truly random ones is at most the given false discovery rate.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    encode,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log10,
    log2,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from casewatch.llm import randomness
from casewatch.llm.expressions import let, prefix_scan
from casewatch.llm.texts import text, temp_column_name

# Regex for each kind of secret. The order breaks ties between matches with the same start offset.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM = "random"
MIN_ASSIGNED_CHARS = 6
MIN_TOKEN_CHARS = 20
FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# P-values are quantized to this many levels per factor of ten. Rounding them up keeps the procedure valid.
_LEVELS_PER_DECADE = 10
_MAX_LEVEL = 150


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    min_token_chars: int = MIN_TOKEN_CHARS,
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) in code points, end exclusive, sorted by start and then kind.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. An `assign` span
    extends from the keyword to the end of the value. A random token inside a pattern's span is not reported again.
    Only tokens of at least `min_token_chars` are tested. A lower minimum finds shorter keys but gives more false
    positives, since the tests lose power on short tokens.

    Null or empty texts have no secrets. Texts and tokens may be of any length, and need a few times their own size
    in memory. All rows are preserved, including duplicates, empty input gives empty output, and an existing
    `secrets` column is overwritten.
    """
    return docs.withColumn(
        "secrets",
        let(
            text(), _build_secret_detector(docs, false_discovery_rate, min_token_chars)
        ),
    )


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
    min_token_chars: int = MIN_TOKEN_CHARS,
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets in `text` with `placeholder`.

    Texts without secrets, including nulls, are unchanged. If `n_chars` exists, it is updated for each redacted text.
    """
    detect_secrets = _build_secret_detector(docs, false_discovery_rate, min_token_chars)
    redacted_col = temp_column_name()
    redacted_text = let(
        text(),
        lambda whole: let(
            detect_secrets(whole), partial(_redact_text, whole, placeholder)
        ),
    )
    new_values = {"text": col(redacted_col)} | (
        {"n_chars": length(redacted_col)} if "n_chars" in docs.columns else {}
    )
    updated_cols = {
        name: coalesce(value, col(name)) for name, value in new_values.items()
    }
    return (
        docs.withColumn(redacted_col, redacted_text)
        .withColumns(updated_cols)
        .drop(redacted_col)
    )


def _build_secret_detector(
    docs: DataFrame, false_discovery_rate: float, min_token_chars: int
) -> Callable[[Column], Column]:
    """Return a function that detects a text's secrets, using rejection thresholds computed from this corpus."""
    if min_token_chars < 2:
        raise ValueError("A token needs at least two characters to be tested.")
    token_pattern = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_token_chars},}}"
    return partial(
        _detect_secret_spans,
        token=token_pattern,
        cut_offs=_compute_rejection_thresholds(
            docs, token_pattern, false_discovery_rate
        ),
    )


def _redact_text(whole: Column, placeholder: str, secrets: Column) -> Column:
    """Return the redacted text, or null if it has no secrets."""

    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a space, because the decoder would otherwise strip a leading byte-order mark.
            padded = concat(
                encode(lit(" "), "UTF-32"),
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return substr(decode(padded, "UTF-32"), lit(2))

        def build_segment(secret: Column, index: Column) -> Column:
            prev_end = get(max_ends, index - 1)
            starts_new_span = prev_end.isNull() | (prev_end < secret["start"])
            return when(
                starts_new_span,
                concat(
                    slice_text(coalesce(prev_end, lit(0)), secret["start"]),
                    lit(placeholder),
                ),
            )

        suffix = slice_text(array_max(max_ends), length(whole))
        return concat(array_join(transform(secrets, build_segment), ""), suffix)

    # UTF-32 is fixed-width, so a slice does not have to scan the text before it.
    utf32_text = encode(make_valid_utf8(whole), "UTF-32")
    running_max_ends = prefix_scan(secrets["end"], greatest)
    redacted_text = let(
        utf32_text,
        lambda utf32_bytes: let(
            running_max_ends, lambda max_ends: replace_spans(utf32_bytes, max_ends)
        ),
    )
    return when(size(secrets) > 0, redacted_text)


def _detect_secret_spans(whole: Column, token: str, cut_offs: dict[str, int]) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_CHARS
        )

    def looks_random(match: Column) -> Column:
        thresholds = create_map(
            *(lit(item) for pair in cut_offs.items() for item in pair)
        ).cast("map<string, int>")

        def is_below_threshold(score: Column) -> Column:
            return score["level"] < coalesce(
                try_element_at(thresholds, score["band"]), lit(_MAX_LEVEL + 1)
            )

        return let(_score_token(match["text"]), is_below_threshold)

    def drop_covered_random_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                return (
                    (span["kind"] != RANDOM)
                    | (index == 0)
                    | (get(max_ends, index - 1) < span["end"])
                )

            return F.filter(spans, should_keep)

        return let(prefix_scan(spans["end"], greatest), filter_spans)

    patterns = PATTERNS | {RANDOM: token}
    matches = {
        kind: _find_pattern_matches(whole, kind, rank, patterns[kind])
        for rank, kind in enumerate(patterns)
    }
    matches["assign"] = F.filter(matches["assign"], has_long_value)
    matches[RANDOM] = F.filter(matches[RANDOM], looks_random)
    secret_spans = let(sort_array(concat(*matches.values())), drop_covered_random_spans)
    return transform(
        secret_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _find_pattern_matches(whole: Column, kind: str, rank: int, pattern: str) -> Column:
    """Return each match with its offsets, computed from the cumulative length of the preceding matches and gaps."""

    def add_offsets(matches: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            sort_fields = {"start": end - length(match), "rank": lit(rank), "end": end}
            fields = sort_fields | {"kind": lit(kind), "text": match}
            return struct(*(value.alias(name) for name, value in fields.items()))

        gaps = when(size(matches) == 0, matches).otherwise(
            F.slice(split(whole, pattern), 1, size(matches))
        )
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(matches, prefix_scan(segment_lengths, operator.add), build_span)

    return let(regexp_extract_all(whole, lit(pattern), 0), add_offsets)


def _score_token(token: Column) -> Column:
    """Return a token's `band` (encoding and length bucket) and p-value `level`, or null if it cannot be a key."""

    def compute_score(encoding_name: Column) -> Column:
        band = concat_ws(
            " ", encoding_name, floor(2 * log2(length(token) / MIN_TOKEN_CHARS))
        )
        p_value = let(
            randomness.run_randomness_tests(token, encoding_name), randomness.combined_p
        )
        level = least(
            floor(-_LEVELS_PER_DECADE * log10(p_value)), lit(_MAX_LEVEL)
        ).cast("int")
        return when(
            encoding_name.isNotNull(), struct(band.alias("band"), level.alias("level"))
        )

    # Skip ordinary words, which have no digits and fewer case changes than a letters-only key.
    has_letters_and_digits = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    has_many_case_changes = (
        length(token) - length(regexp_replace(token, "[a-z][A-Z]", "."))
        >= length(token) / 6
    )
    return when(
        has_letters_and_digits | has_many_case_changes,
        let(randomness.encoding(token), compute_score),
    )


def _compute_rejection_thresholds(
    docs: DataFrame, token: str, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum level at which tokens are rejected, for each band with at least one rejection.

    Only a histogram of at most 9 encodings by 61 length buckets by 151 levels is collected to the driver.
    """
    tokens_df = docs.select(
        explode(regexp_extract_all(text(), lit(token), 0)).alias("token")
    )
    histogram = defaultdict(list)
    for score, count in tokens_df.groupBy(_score_token(col("token"))).count().collect():
        if score:
            histogram[score.band].append((score.level, count))
    thresholds = {}
    for band, bins in histogram.items():
        levels, counts = zip(*sorted(bins, reverse=True))
        for level, rank in zip(levels, accumulate(counts)):
            if math.pow(
                10, -level / _LEVELS_PER_DECADE
            ) <= false_discovery_rate * rank / sum(counts):
                thresholds[band] = level
    return thresholds
