"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, min_by, struct

from casewatch.llm.anchors import link_close_fingerprints
from casewatch.llm.key_filter import join_with_bloom_filter
from casewatch.llm.texts import document_key, map_texts, temp_column_name
from casewatch.operators.graphs import connected_components
from casewatch.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 65_536


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    return map_texts(partial(_compute_simhash, shingle_words=shingle_words), pa.int64())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the smallest doc_id in the group) for each input row.

    A group is a connected component of fingerprints linked by a Hamming distance of at most `max_distance`,
    so null, empty and blank texts share a group. component_id is null only if every doc_id in the group is null.
    Long texts are hashed in batches of shingles, without truncation. Duplicate rows are preserved, empty
    input returns no rows, and other columns are ignored.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    # Both join sides are materialized, so adaptive query execution (AQE) can split a huge group's skewed partition.
    component_ids = materialize(
        members.groupBy("group").agg(F.min("key.doc_id").alias("component_id"))
    )
    return members.join(component_ids.hint("merge"), "group", "left").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per group in `near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest doc_id (nulls last), breaking ties by text hash. Exact duplicate rows are
    kept once. Rows with no duplicates pass through without a shuffle.
    """
    key_col = temp_column_name()
    members = materialize(
        _assign_groups(docs, shingle_words, max_distance).drop("fingerprint")
    )
    first_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("first")
    dup_groups = materialize(
        members.groupBy("group")
        .agg(first_key, count("*").alias("size"))
        .filter("size > 1")
    )
    key_counts = (
        members.join(dup_groups.hint("merge"), "group")
        .groupBy("key", expr("key = first AS stays"))
        .count()
    )
    dup_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").withColumnRenamed("key", key_col)
    )

    keyed_docs = docs.withColumn(key_col, document_key())
    retained_keys = dup_keys.filter("stays").select(key_col)
    deduped = join_with_bloom_filter(keyed_docs, dup_keys.select(key_col), "left_anti")
    if not retained_keys.isEmpty():
        deduped = deduped.unionByName(
            join_with_bloom_filter(
                keyed_docs, retained_keys, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, fingerprint and group. Exact duplicates share a fingerprint, so are searched only once."""
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    edges = link_close_fingerprints(fingerprints.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_components = fingerprints.join(components.hint("merge"), "fingerprint", "left")
    return with_components.select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        "little",
        signed=True,
    )
