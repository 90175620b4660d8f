"""Per-language reference profiles of a corpus: character class distributions and most frequent words.

A language's profile is its own distribution shrunk towards the pooled corpus distribution. Its own weight grows
smoothly with its number of near-duplicate clusters (`family` values). A single cluster gets zero weight regardless
of its size, so low-quality text cannot become its own reference by having a unique language label.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_sort,
    ceil,
    coalesce,
    col,
    create_map,
    desc,
    explode_outer,
    expr,
    get,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    percentile,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from casewatch.llm.key_filter import join_with_bloom_filter
from casewatch.llm.text_profile import CharacterClassCounter
from casewatch.llm.texts import map_texts, cache_per_worker, text
from casewatch.workspace import materialize

COMMON_WORDS = 20
# Shorter texts are not representative of their language, and longer words are never among the most frequent.
MIN_TEXT_WORDS = 50
MAX_WORD_BYTES = 32
# Weight of the pooled prior in each profile, as a pseudo-count of independent texts in that language.
POOLED_PRIOR_WEIGHT = 2
# The total weight of a near-duplicate cluster is capped at this many texts.
FAMILY_TEXTS = 10

# Weights are integers so that their sums do not depend on row order.
_FULL_WEIGHT = 1_000_000
_MIN_SHARE = 1e-9


@dataclass(frozen=True)
class LanguageProfiles:
    """Reference profiles, each with `class_shares` and `word_shares`, a list of (word, share) by descending share.

    `languages` is a materialized table with one profile per `lang`. `pooled` is the corpus-wide profile, or None if
    the corpus has no eligible text.
    """

    languages: DataFrame
    pooled: dict | None


def fit_language_profiles(
    docs: DataFrame, n_common_words: int = COMMON_WORDS
) -> LanguageProfiles:
    """Fit language profiles on all texts with at least `MIN_TEXT_WORDS` words, without truncation.

    Class shares are medians over documents, so they are robust to outliers. Words keep their case and punctuation,
    and frequency ties are broken by byte order. Texts with a null `lang` contribute only to the pooled profile.
    Empty input produces no profiles, and other columns are ignored.
    """
    tokenized = docs.select(
        col("lang").cast("string"), "text", _split_words().alias("words")
    )
    tokenized = tokenized.withColumns(
        {"family": _bigram_minhash(), "n_words": size("words")}
    )
    shares = _class_shares(docs.sparkSession).alias("shares")
    doc_stats = materialize(
        tokenized.select("lang", "family", "n_words", shares)
    ).filter(f"n_words >= {MIN_TEXT_WORDS}")
    cluster_sizes = materialize(doc_stats.groupBy("lang", "family").count())
    large_clusters = cluster_sizes.filter(col("count") > FAMILY_TEXTS).drop("lang")

    def with_weight(df: DataFrame) -> DataFrame:
        weight = coalesce(
            ceil(_FULL_WEIGHT * FAMILY_TEXTS / col("count")), lit(_FULL_WEIGHT)
        )
        return join_with_bloom_filter(df, large_clusters, "left").withColumn(
            "weight", weight
        )

    top_words = materialize(
        _select_top_words(_word_counts(with_weight(tokenized)), n_common_words)
    )
    pooled_top_words = _select_top_words(
        top_words.groupBy(_null_lang(), "word").agg(expr("sum(count) AS count")),
        n_common_words,
    )
    pooled = _build_language_distributions(
        with_weight(doc_stats).withColumn("lang", _null_lang()), pooled_top_words
    ).first()
    lang_profiles = _build_language_distributions(
        with_weight(doc_stats), top_words
    ).join(cluster_sizes.groupBy("lang").count(), "lang")
    if pooled is None:
        return LanguageProfiles(materialize(lang_profiles.drop("count")), None)
    pooled = pooled.asDict(recursive=True)
    return LanguageProfiles(
        materialize(_shrink_toward_pooled(lang_profiles, pooled, n_common_words)),
        pooled,
    )


def _split_words() -> Column:
    return regexp_extract_all(text(), lit(r"\S+"), 0)


def _null_lang() -> Column:
    return lit(None).cast("string").alias("lang")


def _bigram_minhash() -> Column:
    """Return a MinHash of the bigrams in `words`, shared by duplicates and most near duplicates within a language."""
    min_hash = array_min(
        transform("words", lambda word, i: xxhash64(word, get("words", i + 1)))
    )
    return xxhash64("lang", min_hash)


def _class_shares(spark: SparkSession) -> Column:
    """Return each character class's share of a text, rounded to bound the state of the median aggregation."""
    get_counter = cache_per_worker(spark, CharacterClassCounter)

    def compute_shares(text_bytes: bytes) -> list[float]:
        counts = get_counter()(text_bytes)
        return (counts / max(counts.sum(), 1)).round(3).tolist()

    return map_texts(compute_shares, pa.list_(pa.float64()))


def _word_counts(tokenized: DataFrame) -> DataFrame:
    # A plain `explode` or a length filter would make Spark split each text a second time.
    words = tokenized.withColumn("word", explode_outer("words"))
    is_eligible = (
        f"n_words >= {MIN_TEXT_WORDS} AND octet_length(word) <= {MAX_WORD_BYTES}"
    )
    weighted_count = expr(f"sum(IF({is_eligible}, weight, 0)) AS count")
    return words.groupBy("lang", "word").agg(weighted_count).filter("count > 0")


def _select_top_words(word_counts: DataFrame, n_words: int) -> DataFrame:
    # Each task shuffles only its local top words per language, so a large language does not cause skew here.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    return word_counts.withColumn("rank", rank).filter(col("rank") <= n_words)


def _build_language_distributions(
    doc_stats: DataFrame, top_words: DataFrame
) -> DataFrame:
    """Compute each language's `class_shares` and `word_shares` before shrinkage."""
    by_class = doc_stats.select("*", posexplode("shares")).groupBy("lang", "pos")
    median = percentile("col", 0.5, col("weight")) + _MIN_SHARE
    medians = by_class.agg(
        median.alias("median"), expr("sum(decimal(n_words) * weight) AS n_words")
    )
    classes = medians.groupBy("lang", "n_words").agg(
        expr("array_sort(collect_list((pos, median))) AS classes")
    )
    words = top_words.groupBy("lang").agg(
        expr("array_sort(collect_list((rank, word, count))) AS top")
    )
    by_lang = classes.unionByName(words, allowMissingColumns=True).groupBy("lang")
    return by_lang.agg(
        *(F.max(name).alias(name) for name in ("n_words", "classes", "top"))
    ).selectExpr(
        "lang",
        "transform(classes.median, it -> it / aggregate(classes.median, 0D, (a, b) -> a + b)) AS class_shares",
        "transform(nvl(top, array()), it -> (it.word AS word, double(it.count) / n_words AS share)) AS word_shares",
    )


def _shrink_toward_pooled(
    lang_profiles: DataFrame, pooled: dict, n_common_words: int
) -> DataFrame:
    """Blend each language's shares with the pooled shares, weighted by its cluster `count`, and keep the top words."""
    lang_weight = (col("count") - 1) / (col("count") - 1 + POOLED_PRIOR_WEIGHT)

    def blend_shares(lang_share: Column, pooled_share: Column) -> Column:
        return lang_weight * coalesce(lang_share, lit(0.0)) + (
            1 - lang_weight
        ) * coalesce(pooled_share, lit(0.0))

    def to_ranked_entry(
        word: Column, lang_share: Column, pooled_share: Column
    ) -> Column:
        share = blend_shares(lang_share, pooled_share)
        return struct(
            (-share).alias("rank"),
            struct(word.alias("word"), share.alias("share")).alias("entry"),
        )

    pooled_words = create_map(
        *(lit(value) for entry in pooled["word_shares"] for value in entry.values())
    )
    words = map_zip_with(
        map_from_entries("word_shares"),
        pooled_words.cast("map<string, double>"),
        to_ranked_entry,
    )
    top_words = F.slice(array_sort(map_values(words)), 1, n_common_words)["entry"]
    return lang_profiles.select(
        "lang",
        zip_with("class_shares", lit(pooled["class_shares"]), blend_shares).alias(
            "class_shares"
        ),
        F.filter(top_words, lambda entry: entry["share"] > 0).alias("word_shares"),
    )
