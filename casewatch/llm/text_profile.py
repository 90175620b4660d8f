"""Per-document text statistics shared by the quality rules and the quality classifier."""

import sys
import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other letter",
    "digit",
    "space",
    "punctuation",
    "symbol",
)
# Characters typical of leftover markup and decorative formatting.
MARKUP_SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

_CLASS_OF_CATEGORY = {"Ll": 0, "Lu": 1, "Lt": 1, "L": 2, "M": 2, "N": 3, "Z": 4, "P": 5}
_SPACE, _SYMBOL = 4, 6
_WHITE_SPACE = b" \t\n\v\f\r"


class TextProfile(NamedTuple):
    """Statistics for one text. `words` holds its UTF-8 tokens, split on ASCII whitespace."""

    words: list[bytes]
    word_chars: int
    n_symbols: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int


def profile_text(text: bytes) -> TextProfile:
    """Count code points in words, markup symbols, non-blank lines, duplicate lines and words in repeated n-grams."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return TextProfile(
        words=words,
        word_chars=len(text.translate(None, _WHITE_SPACE).decode(errors="replace")),
        n_symbols=len(text) - len(text.translate(None, MARKUP_SYMBOLS)),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
    )


class CharacterClassCounter:
    """Counts a text's characters in each of `CHARACTER_CLASSES`."""

    def __init__(self):
        categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        classes = (
            _CLASS_OF_CATEGORY.get(name, _CLASS_OF_CATEGORY.get(name[0], _SYMBOL))
            for name in categories
        )
        self._table = np.fromiter(classes, np.uint8)
        self._table[list(_WHITE_SPACE)] = _SPACE
        self._table[list(MARKUP_SYMBOLS + b"@\\_{}")] = _SYMBOL

    def __call__(self, text: bytes) -> np.ndarray:
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        return np.bincount(
            self._table.take(code_points), minlength=len(CHARACTER_CLASSES)
        )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams of size `REPEAT_WORDS`, including first occurrences."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(counts.get, ngrams), np.int64) > 1)
    return int(np.minimum(np.diff(starts), REPEAT_WORDS).sum()) + REPEAT_WORDS
