"""Group the spelling variants in a corpus under their more frequent forms."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from casewatch.llm.near_words import CELL_WORDS, find_one_edit_pairs
from casewatch.llm.texts import text
from casewatch.workspace import materialize

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_OCCURRENCES = 3
# Minimum ratio of a form's frequency to its variant's frequency.
FORM_RATIO = 2


def word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Tokenize each full text into one (doc_id, word) row per pattern match, lowercasing only A-Z.

    Null or empty text yields no words, duplicate rows are counted separately, and other columns are ignored.
    """
    # A plain `explode` would make Spark evaluate the regex a second time to check for an empty array.
    tokens = docs.select(
        "doc_id",
        explode_outer(regexp_extract_all(text(), lit(pattern), 0)).alias("run"),
    )
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = octet_length("run") == length("run")
    word = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return tokens.filter(col("run").isNotNull()).select("doc_id", word.alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_occurrences: int = MIN_OCCURRENCES,
    cell_words: int = CELL_WORDS,
) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for each distinct word meeting the length and count thresholds.

    `n` is the word's row count and `n_near` its number of neighbors at edit distance 1. `form` is the most frequent
    neighbor (ties go to the first in code-point order) if it is at least `FORM_RATIO` times as frequent as the word;
    otherwise form and form_n are null. `root` is the end of the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored, there is no maximum word length, and empty input returns no rows.
    """
    eligible_words = occurrences.select("word").filter(length("word") >= min_length)
    word_counts = eligible_words.groupBy("word").agg(count("*").alias("n"))
    vocabulary = materialize(word_counts.filter(col("n") >= min_occurrences))

    pairs = find_one_edit_pairs(vocabulary, cell_words)
    edges = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    top_neighbor = F.min(
        struct((-col("other_n")).alias("rank"), "other", "other_n")
    ).alias("best")
    word_stats = vocabulary.join(
        edges.groupBy("word").agg(count("*").alias("n_near"), top_neighbor),
        "word",
        "left",
    )
    form = when(col("best.other_n") >= FORM_RATIO * col("n"), col("best"))
    form_cols = {
        "form": form["other"],
        "form_n": form["other_n"],
        "n_near": coalesce("n_near", lit(0)),
    }
    forms = materialize(word_stats.withColumns(form_cols).drop("best"))

    with_roots = forms.join(
        _resolve_root_forms(forms), coalesce("form", "word") == col("start"), "left"
    )
    return with_roots.select(
        "word",
        "form",
        coalesce("end", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Map each form that is itself a variant (`start`) to its root (`end`) by pointer jumping.

    Counts at least double at each step of a chain, so this converges in a few iterations. Both sides of each join
    are materialized, so adaptive query execution (AQE) can split the skewed partition of a root with many variants.
    """
    parent_forms = forms.select(col("form").alias("start")).distinct()
    pointers = materialize(
        forms.select("word", "form")
        .dropna()
        .toDF("start", "end")
        .join(parent_forms, "start", "left_semi")
    )
    while True:
        next_hops = materialize(
            pointers.join(pointers.toDF("end", "beyond"), "end", "left")
        )
        if next_hops.filter("beyond IS NOT NULL").isEmpty():
            return pointers
        pointers = next_hops.select("start", coalesce("beyond", "end").alias("end"))
