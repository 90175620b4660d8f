"""Benchmark decontamination using a prefix-filtered set join (Chaudhuri et al. 2006; Xiao et al. 2008).

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document
that contains the window contains all of its shingles, so the prefix only needs the rarest one. Documents are
joined on these prefix tokens. The token's offset in its window determines the candidate's start and end, and
candidates within the document's bounds are verified by an exact word match.

Only built-in Spark functions are used. If the windows are small enough, they are broadcast and no document
words are shuffled. Otherwise, only the positions and tokens that pass a Bloom filter are shuffled, with
frequent tokens salted, and words are then extracted for the candidates only.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from casewatch.llm.key_filter import KeyFilter, join_with_bloom_filter
from casewatch.llm.texts import document_key, text, temp_column_name, with_struct_fields
from casewatch.workspace import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are hits.
WORDS_PER_HIT = 20
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# All non-alphanumeric ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the matched `item_ids` (sorted as strings) and `contaminated` to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    `window_words` consecutive words of a `benchmark` row (item_id, text), or the whole item if it is shorter.
    A word is a hit if a matched window covers it. Items without words match nothing, and items with a null id
    produce hits but are not listed. Null texts have zero words, and long texts are not truncated.
    Duplicate rows get the same result, either input may be empty, and existing output columns are overwritten.
    """
    key_col = temp_column_name()
    overlap_col = temp_column_name()
    n_words_col = temp_column_name()
    overlaps = (
        _find_overlaps(docs, benchmark, window_words)
        .select("key", struct("n_hit", "item_ids"))
        .toDF(key_col, overlap_col)
    )
    keyed_docs = docs.withColumns(
        {key_col: document_key(), n_words_col: _count_words()}
    )
    n_hit = coalesce(col(overlap_col)["n_hit"], lit(0))
    result_struct = struct(
        col(n_words_col).alias("n_words"),
        n_hit.alias("n_hit"),
        coalesce(col(overlap_col)["item_ids"], array()).alias("item_ids"),
        _is_contaminated(n_hit, col(n_words_col), words_per_hit).alias("contaminated"),
    )
    # Materialize the right side so that AQE can split partitions skewed by heavily duplicated rows.
    return with_struct_fields(
        keyed_docs.join(materialize(overlaps), key_col, "left"), result_struct
    ).drop(key_col, overlap_col, n_words_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that `benchmark_overlap` would flag as contaminated, preserving the input schema."""
    key_col = temp_column_name()
    overlaps = _find_overlaps(docs, benchmark, window_words)
    contaminated = overlaps.filter(
        _is_contaminated(col("n_hit"), col("n_words"), words_per_hit)
    )
    contaminated_keys = materialize(contaminated.select(col("key").alias(key_col)))
    return join_with_bloom_filter(
        docs.withColumn(key_col, document_key()), contaminated_keys, "left_anti"
    ).drop(key_col)


def _is_contaminated(n_hit: Column, n_words: Column, words_per_hit: int) -> Column:
    return (n_hit > 0) & (n_hit * words_per_hit >= n_words)


def _split_words() -> Column:
    # Lowercase and replace separators with spaces in one pass. A single-character split avoids the regex engine.
    normalized = translate(
        text(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _count_words() -> Column:
    return regexp_count(text(), lit(r"[0-9A-Za-z\x80-\x{10FFFF}]+")).cast("long")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return `key`, `n_words`, `n_hit` and `item_ids` for each document that contains a benchmark window."""
    texts = docs.select(document_key().alias("key"), "text")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    widths = [
        width for (width,) in windows.select(_shingle_width()).distinct().collect()
    ] or [SHINGLE_WORDS]
    shingles = _document_shingles(texts, widths)
    prefixes = materialize(_with_rarest_shingle(windows, shingles))
    matches = (
        _match_by_broadcast_join(shingles, prefixes)
        if _is_broadcastable(prefixes)
        else _match_by_salted_join(texts, shingles, prefixes)
    )

    span = struct("start", (col("start") + col("length")).alias("end"))
    return matches.groupBy("key", "n_words").agg(
        _count_covered_words(array_sort(collect_set(span))).alias("n_hit"),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (window, item_id) pairs in the benchmark."""
    items = benchmark.select(
        col("item_id").cast("string"), _split_words().alias("words")
    ).filter(size("words") > 0)
    starts = explode(
        sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    )
    window = F.slice("words", col("start"), window_words).alias("window")
    return items.withColumn("start", starts).select(window, "item_id").distinct()


def _shingle_width() -> Column:
    """Return the number of words per shingle for the `window` column."""
    return least(size("window"), lit(SHINGLE_WORDS))


def _hash_shingle(words: str, position: str, width: Column) -> Column:
    return xxhash64(
        *(when(width > i, get(words, col(position) + i)) for i in range(SHINGLE_WORDS))
    )


def _with_words(texts: DataFrame) -> DataFrame:
    return (
        texts.withColumn("words", _split_words())
        .withColumn("n_words", size("words").cast("long"))
        .drop("text")
    )


def _document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return the `position` and `token` of every shingle. Within a stage, Spark does not copy the `words` array."""
    exploded = (
        _with_words(texts)
        .select("*", posexplode_outer("words").alias("position", "word"))
        .drop("word")
    )
    tokens = array(
        *(_hash_shingle("words", "position", lit(width)) for width in widths)
    )
    return exploded.withColumn("token", explode(tokens))


def _with_rarest_shingle(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add the `token`, `offset` and corpus `count` of each window's rarest shingle.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    offsets = explode(sequence(lit(0), size("window") - _shingle_width()))
    window_shingles = windows.select("window").distinct().withColumn("offset", offsets)
    window_shingles = window_shingles.withColumn(
        "token", _hash_shingle("window", "offset", _shingle_width())
    )
    token_filter = KeyFilter(materialize(window_shingles.select("token").distinct()))
    frequencies = materialize(
        token_filter.suspects(shingles.select("token"), "token")
        .groupBy("token")
        .count()
    )
    rarest = F.min(
        struct(coalesce("count", lit(0)).alias("count"), "token", "offset")
    ).alias("rarest")
    prefixes = (
        window_shingles.join(frequencies, "token", "left")
        .groupBy("window")
        .agg(rarest)
        .select("window", "rarest.*")
    )
    return windows.join(materialize(prefixes.filter("count > 0")), "window")


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the rows fit the broadcast limit, using bytes rather than row count because words vary in length."""
    return (
        rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def _distinct_token_offsets(prefixes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct combinations of token, offset, window `length` and `extra_cols`. There are few per token."""
    return prefixes.select(
        "token", "offset", size("window").alias("length"), *extra_cols
    ).distinct()


def _filter_in_bounds(candidates: DataFrame) -> DataFrame:
    """Add each candidate's `start` and keep the candidates that lie within their document's bounds."""
    with_start = candidates.withColumn("start", col("position") - col("offset"))
    return with_start.filter(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )


def _extract_candidate_windows(candidates: DataFrame) -> DataFrame:
    # The optimizer may evaluate this before the bounds check, so the slice must be valid for any candidate.
    return candidates.withColumn(
        "window", expr("slice(words, greatest(start, 0) + 1, length)")
    ).drop("words")


def _match_by_broadcast_join(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    candidates = _filter_in_bounds(
        shingles.join(broadcast(_distinct_token_offsets(prefixes)), "token")
    )
    return _extract_candidate_windows(candidates).join(
        broadcast(prefixes.select("window", "item_id")), "window"
    )


def _match_by_salted_join(
    texts: DataFrame, shingles: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Match windows with a sort-merge join, salting frequent tokens to avoid skew.

    A token gets one salt per partition's worth of occurrences, so fewer than `n_partitions` tokens have several.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    token_counts = materialize(prefixes.select("token", "count").distinct())
    n_salts = ceil(
        col("count") * n_partitions / token_counts.agg(F.sum("count")).first()[0]
    )
    salted = prefixes.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))

    occurrences = KeyFilter(token_counts.select("token")).suspects(
        shingles.drop("words"), "token"
    )
    occurrences = occurrences.join(
        broadcast(token_counts.filter(n_salts > 1)), "token", "left"
    )
    occurrences = occurrences.withColumn(
        "salt", coalesce(pmod(xxhash64("key", "position"), n_salts), lit(0))
    )
    candidates = _filter_in_bounds(
        occurrences.join(
            _distinct_token_offsets(salted, "salt").hint("merge"), ["token", "salt"]
        )
    )
    doc_spans = materialize(
        candidates.groupBy("key").agg(
            expr("collect_set((start, length, salt)) AS spans")
        )
    )

    candidate_texts = KeyFilter(doc_spans.select("key")).suspects(texts, "key")
    texts_with_spans = candidate_texts.join(
        doc_spans.hint("broadcast" if _is_broadcastable(doc_spans) else "merge"), "key"
    )
    candidate_windows = _extract_candidate_windows(
        _with_words(texts_with_spans).select("key", "words", "n_words", inline("spans"))
    )
    filtered_windows = KeyFilter(prefixes.select("window")).suspects(
        candidate_windows, "window"
    )
    return filtered_windows.join(
        salted.select("window", "salt", "item_id").hint("merge"), ["window", "salt"]
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = greatest(
            max_end - greatest(acc["reach"], span["start"]), lit(0)
        )
        return struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    initial = struct(lit(0).alias("total"), lit(0).alias("reach"))
    return aggregate(sorted_spans, initial, merge_span)["total"].cast("long")
