"""Spark expressions that test whether a string could have been drawn at random from its alphabet."""

import json
import math
import operator
from functools import cache, partial, reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    cbrt,
    coalesce,
    exp,
    from_json,
    greatest,
    instr,
    least,
    length,
    lit,
    log,
    octet_length,
    replace,
    sequence,
    signum,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from casewatch.llm.expressions import let

# Alphabets used to encode keys, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex-upper": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base32-lower": "234567" + ascii_lowercase,
    "base36": digits + ascii_uppercase,
    "base36-lower": digits + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64-url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
# Long tokens are processed in chunks of this many characters to bound memory usage.
CHUNK_CHARS = 4096

# Model of identifiers, paths and phrases: one character-class transition matrix per style, in percent.
_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/-_")
IDENTIFIER_STYLES = {
    "camelCase": ((78, 16, 5, 1), (88, 8, 3, 1), (12, 45, 41, 2), (25, 55, 17, 3)),
    "lower_case": ((76, 2, 6, 16), (70, 20, 5, 5), (12, 2, 45, 41), (82, 5, 10, 3)),
    "UPPER_CASE": ((20, 70, 5, 5), (2, 76, 6, 16), (2, 12, 45, 41), (5, 82, 10, 3)),
}
# English frequencies of the letters a to z. Identifiers favor rare letters, especially at the start of a word, so
# counts get additive smoothing. Within a word, vowel-vowel and consonant-consonant pairs are down-weighted.
_LETTER_FREQUENCIES_PER_THOUSAND = (
    82,
    15,
    28,
    43,
    127,
    22,
    20,
    61,
    70,
    2,
    8,
    40,
    24,
    67,
    75,
    19,
    1,
    60,
    63,
    91,
    28,
    10,
    24,
    2,
    20,
    1,
)
_RAISE_WITHIN, _RAISE_AT_START = 6, 60
_VOWELS = "aeiouAEIOU"
_VOWEL_AFTER_VOWEL = 0.3
_CONSONANT_AFTER_CONSONANT = 0.5

# Scale and coefficients of the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
_ROOT_OF_TWO_PI = 2.5066282746310002
_MIN_P_VALUE = 1e-300


def encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet that contains all of the token's characters, or null if none does."""
    return coalesce(
        *(
            when(token.rlike(f"^[{alphabet}]+$"), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def run_randomness_tests(token: Column, encoding_name: Column) -> Column:
    """Return p-values for a token of two or more characters, under the null hypothesis that it is random.

    - uniformity: Pearson's chi-squared test over the alphabet, which detects overrepresented characters;
    - runs: the number of switches between the alphabet's lower and upper half;
    - serial: the correlation between the alphabet indices of consecutive characters;
    - class_runs: the likelihood ratio (identifier vs. random) of its runs of cases, digits, vowels and consonants.
      By Markov's inequality, the inverse ratio is a p-value at any length. Uses the best fit in `IDENTIFIER_STYLES`.
    """
    models_json = json.dumps(
        {name: _model(alphabet) for name, alphabet in ALPHABETS.items()}
    )
    schema = "map<string, struct<alphabet: string, rows: array<int>, log_ratios: array<array<double>>>>"
    model = try_element_at(from_json(lit(models_json), schema), encoding_name)
    return let(
        model,
        lambda bound_model: let(
            _bigram_sums(token, bound_model),
            partial(_p_values, token, bound_model["alphabet"]),
        ),
    )


def combined_p(tests: Column) -> Column:
    """Combine the p-values, using the Bonferroni correction for dependent tests and Fisher's method for independent ones."""
    order_p = least(2 * tests["runs"], 2 * tests["serial"], lit(1.0))
    fisher_p = let(
        greatest(tests["uniformity"] * order_p, lit(_MIN_P_VALUE)),
        lambda product: product * (1 - log(product)),
    )
    return least(
        2 * fisher_p, 2 * greatest(tests["class_runs"], lit(_MIN_P_VALUE)), lit(1.0)
    )


def identifier_transition_probabilities(
    prev_char: str, alphabet: str, style: str
) -> list[float]:
    """Return the probability of each character in `alphabet` following `prev_char`, for a style in `IDENTIFIER_STYLES`."""

    def get_weight(char: str) -> float:
        if not char.isalpha():
            return 1.0
        frequency = _LETTER_FREQUENCIES_PER_THOUSAND[
            ascii_lowercase.index(char.lower())
        ]
        if not prev_char.isalpha() or prev_char.islower() and char.isupper():
            return frequency + _RAISE_AT_START
        damping = _VOWEL_AFTER_VOWEL if char in _VOWELS else _CONSONANT_AFTER_CONSONANT
        return (frequency + _RAISE_WITHIN) * (
            damping if (prev_char in _VOWELS) == (char in _VOWELS) else 1
        )

    class_percents = IDENTIFIER_STYLES[style][_char_class_index(prev_char)]
    class_totals = [
        sum(map(get_weight, char_class)) for char_class in _CHARACTER_CLASSES
    ]
    weights = [
        class_percents[_char_class_index(char)]
        * get_weight(char)
        / class_totals[_char_class_index(char)]
        for char in alphabet
    ]
    return [weight / sum(weights) for weight in weights]


def _char_class_index(char: str) -> int:
    return next(
        i for i, char_class in enumerate(_CHARACTER_CLASSES) if char in char_class
    )


@cache
def _model(alphabet: str) -> dict:
    """Build each style's bigram log-likelihood ratios (identifier vs. random). Equivalent characters share a row."""
    categories = [(_char_class_index(char), char in _VOWELS) for char in alphabet]
    representatives = dict(zip(categories, alphabet))
    probs_by_style = (
        sum(
            (
                identifier_transition_probabilities(char, alphabet, style)
                for char in representatives.values()
            ),
            [],
        )
        for style in IDENTIFIER_STYLES
    )
    return {
        "alphabet": alphabet,
        "rows": [
            list(representatives).index(category) * len(alphabet)
            for category in categories
        ],
        "log_ratios": [
            [round(math.log(prob * len(alphabet)), 4) for prob in probs]
            for probs in probs_by_style
        ],
    }


def _bigram_sums(token: Column, model: Column) -> Column:
    """Sum over all bigrams the sign and value of the product of centered indices, and each style's log ratio."""

    def sum_chunk(char_indices: Column, midpoint: Column) -> Column:
        def add_bigram(sums: Column, position: Column) -> Column:
            left = char_indices[position - 1]
            right = char_indices[position]
            product = (left - midpoint) * (right - midpoint)
            bigram_index = model["rows"][left] + right
            terms = (
                signum(product),
                product,
                *(
                    model["log_ratios"][style][bigram_index]
                    for style in range(len(IDENTIFIER_STYLES))
                ),
            )
            return array(*(sums[i] + term for i, term in enumerate(terms)))

        return aggregate(sequence(lit(1), size(char_indices) - 1), zeros, add_bigram)

    def sum_all_chunks(token_bytes: Column, alphabet: Column) -> Column:
        def add_chunk(sums: Column, start: Column) -> Column:
            # Slice the bytes, because slicing a string scans everything before the start offset.
            chars = split(
                substring(token_bytes, start, CHUNK_CHARS + 1).cast("string"), ""
            )
            char_indices = transform(chars, lambda char: instr(alphabet, char) - 1)
            midpoint = (length(alphabet) - 1) / 2
            return zip_with(
                sums,
                let(
                    char_indices,
                    lambda bound_indices: let(
                        midpoint, partial(sum_chunk, bound_indices)
                    ),
                ),
                operator.add,
            )

        return aggregate(
            sequence(lit(1), length(token_bytes) - 1, lit(CHUNK_CHARS)),
            zeros,
            add_chunk,
        )

    zeros = lit([0.0] * (2 + len(IDENTIFIER_STYLES)))
    return let(
        token.cast("binary"),
        lambda token_bytes: let(
            model["alphabet"], partial(sum_all_chunks, token_bytes)
        ),
    )


def _p_values(token: Column, alphabet: Column, sums: Column) -> Column:
    n = octet_length(token)
    alphabet_size = length(alphabet)

    def add_squared_count(acc: Column, char: Column) -> Column:
        return acc + F.pow(n - octet_length(replace(token, char)), 2)

    chi_squared = (
        aggregate(split(alphabet, ""), lit(0.0), add_squared_count) * alphabet_size / n
        - n
    )
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty 1931).
    variance = 2 / (9 * (alphabet_size - 1))
    uniformity_z = (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(
        variance
    )
    runs_z = sums[0] / sqrt(n - 1)
    serial_z = sums[1] / ((alphabet_size * alphabet_size - 1) / 12) / sqrt(n - 1)
    return struct(
        let(uniformity_z, _normal_tail).alias("uniformity"),
        (2 * let(F.abs(runs_z), _normal_tail)).alias("runs"),
        (2 * let(F.abs(serial_z), _normal_tail)).alias("serial"),
        least(
            len(IDENTIFIER_STYLES)
            * exp(-array_max(F.slice(sums, 3, len(IDENTIFIER_STYLES)))),
            lit(1.0),
        ).alias("class_runs"),
    )


def _normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds z."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = reduce(
        lambda acc, coefficient: (acc + coefficient) * t,
        reversed(_TAIL_COEFFICIENTS),
        lit(0.0),
    )
    return let(
        exp(-z * z / 2) / _ROOT_OF_TWO_PI * polynomial,
        lambda tail: when(z >= 0, tail).otherwise(1 - tail),
    )
