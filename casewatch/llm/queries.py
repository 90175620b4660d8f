"""Report queries that run each corpus operator on the `documents`, `labels` and `benchmark` tables of a data directory.

Texts, token ids and lists are reported as digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    replace,
    sha2,
    size,
    sort_array,
    substring,
    transform,
)

from casewatch.llm import (
    bpe,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    token_files,
    toxicity,
)
from casewatch.llm.decontamination import benchmark_overlap
from casewatch.llm.encoding import tokenizer_path
from casewatch.llm.labels import is_held_out
from casewatch.llm.language_references import fit_language_profiles
from casewatch.llm.licenses import find_licenses
from casewatch.llm.site_quality import score_quality
from casewatch.llm.substring_dedup import remove_repeated_substrings
from casewatch.llm.toxicity_training import learn_toxicity
from casewatch.workspace import new_folder

FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
ROUND_TRIP_TOKENIZER = "byte_bpe_50k.json"

# DuckDB SQL equivalent of `benchmark_contamination`, without candidate filtering.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, array_to_string(words[start : start + 12], ' ') AS wording
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM split WHERE is_item AND len(words) > 0)
), stretches AS (
    SELECT id AS doc_id, start, array_to_string(words[start : start + size - 1], ' ') AS wording
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM split WHERE NOT is_item)
    )
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT *, unnest(range(start, start + size)) AS place FROM stretches JOIN windows USING (wording))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
"""


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out for evaluation."""
    return table(spark, data_dir, "labels").filter(~is_held_out())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, as 16 hex digits, and its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining text."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        _count("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document with a checksum of its token ids."""
    output_dir = new_folder(spark, "token-files")
    token_files.write_token_files(
        table(spark, data_dir), output_dir, tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    return _with_checksum(token_files.read_token_files(spark, output_dir)).drop(
        "token_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, its distances from the corpus's language profiles, and whether it is kept."""
    docs = table(spark, data_dir)
    quality_df = quality_rules.apply_quality_rules(docs, fit_language_profiles(docs))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans in each document, plus counts and a digest of the pattern-matched ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(table(spark, data_dir)).select(
        "doc_id",
        *(
            _count(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return packing_plan(table(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, keeping only a checksum of each piece's token ids."""
    return packing.pack(pieces_with_checksums(docs).drop("token_ids")).pieces


def pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents, split them into pieces for packing, and add a checksum of each piece's token ids."""
    return _with_checksum(
        packing.tokenize_into_pieces(
            docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    return benchmark_overlap(
        table(spark, data_dir), table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = table(spark, data_dir)
    return toxicity.score_toxicity(
        docs, learn_toxicity(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join("toxic_terms", ",").alias("terms"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality. With no URL, `source` is the host and `lang` the path."""
    scored_df = score_quality(
        table(spark, data_dir), training_labels(spark, data_dir), "source", "lang"
    )
    return scored_df.withColumns(
        {"held_out": is_held_out(), "predicted": col("kept").cast("int")}
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document, scored by the highest template coverage."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    exact_match_score = (size("key_phrases") > 0).cast("double")
    return find_licenses(table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count("key_phrases").alias("n_base"),
        array_min("key_phrases.start").alias("first_word"),
        array_max("key_phrases.start").alias("last_word"),
        format_labels(col("key_phrases.label")).alias("base_labels"),
        format_labels(concat("key_phrases.label", "licenses.label")).alias("labels"),
        greatest(array_max("licenses.coverage"), exact_match_score).alias("score"),
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document using a lexicon of the corpus's frequent words, then decode the token ids."""
    docs = table(spark, data_dir)
    tokenizer_file = tokenizer_path(ROUND_TRIP_TOKENIZER)
    decoded_df = bpe.encode_texts(
        docs, bpe.compile_lexicon(docs, tokenizer_file), decode_again=True
    )
    # Serializing the whole array as [1,2,3] takes far less memory than creating one string per id.
    serialized_df = decoded_df.withColumn(
        "listed", replace(col("token_ids").cast("string"), lit(" ")).cast("binary")
    )
    return serialized_df.select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        sha2(substring("listed", 2, length("listed") - 2), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _count(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("token_ids"))
