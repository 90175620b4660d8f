"""Exact record deduplication, and record linkage of multiple notifications for the same illness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_distinct,
    expr,
    struct,
    xxhash64,
)

from casewatch.columns import (
    PACKED_RECORD_COLUMNS,
    to_record_array,
    blank_missing,
    pack_record,
    record_field_exprs,
    unpack_record,
)
from casewatch.functions.text import present
from casewatch.operators.graphs import connected_components
from casewatch.operators.timeline import with_dates
from casewatch.workspace import materialize

PATIENT_KEY = ("id_mn_resi", "cs_sexo", "ano_nasc")
# Columns that do not change when a case is redelivered with an updated outcome.
IDENTITY_KEY = (
    "dt_notific",
    "dt_sin_pri",
    "id_municip",
    "id_unidade",
    "ano_nasc",
    "nu_idade_n",
    "cs_sexo",
)
# Bloom filter key. Distinct records rarely match on all of these; the choice only affects how many rows are fully compared.
SCREENED_FIELDS = (*IDENTITY_KEY, "id_mn_resi", "dt_digita")
# Up to this row count, a full shuffle is cheaper than prefiltering for duplicate candidates.
MAX_UNSCREENED_ROWS = 1_000_000
# The Bloom filter has at most 2 ** SLOT_BITS 64-bit slots. False positives rise beyond about ten million duplicated records.
SLOT_BITS = 20


def deduplicate_cases(cases: DataFrame) -> DataFrame:
    """Return one row per distinct record, from the first file containing it, with its `n_copies` in that file.

    Missing values are normalized to null, since duplicates may encode them differently. Duplicates are
    pre-aggregated within each task, so a heavily duplicated record is shuffled only once per task.
    Large tables are scanned three times so that records known to be unique can skip the shuffle.
    """
    origin = [name for name in ("src_file", "folder_id") if name in cases.columns]
    fields = [name for name in cases.columns if name not in (*origin, "n_copies")]
    if cases.count() <= MAX_UNSCREENED_ROWS:
        deduplicated = _deduplicate_records(
            cases.select(*origin, to_record_array(fields)), origin
        )
    else:
        hash_fields = [
            name for name in fields if name.lower() in SCREENED_FIELDS
        ] or fields
        unique_records, candidates = (
            df.select(*origin, to_record_array(fields))
            for df in _split_duplicate_candidates(cases, hash_fields)
        )
        deduplicated = _deduplicate_records(candidates, origin).unionByName(
            unique_records.selectExpr("*", "1L AS n_copies")
        )
    return deduplicated.selectExpr(*origin, *record_field_exprs(fields), "n_copies")


def _deduplicate_records(records: DataFrame, origin: list[str]) -> DataFrame:
    """Deduplicate on the full `record`, keeping its minimum origin and its n_copies in that origin."""
    return (
        pack_record(records)
        .groupBy(*origin, *PACKED_RECORD_COLUMNS)
        .agg(count("*").alias("n_copies"))
        # min() over strings uses sort-based aggregation, and a leading hash key resolves almost every comparison.
        .groupBy(xxhash64(*PACKED_RECORD_COLUMNS), *PACKED_RECORD_COLUMNS)
        .agg(F.min(struct(*origin, "n_copies")).alias("first"))
        .select("first.*", *PACKED_RECORD_COLUMNS)
        .transform(unpack_record)
    )


def _split_duplicate_candidates(
    cases: DataFrame, hash_fields: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those known to be unique on `hash_fields` and duplicate candidates, shuffling only hashes.

    Each duplicated hash sets three bits in one Bloom filter slot. Duplicates have the same hash, so there are
    no false negatives. A false positive only costs an unnecessary full comparison.
    """
    slot_sql = f"shiftrightunsigned(_hash, {64 - SLOT_BITS}) AS _slot"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12)
    )
    hashed_cases = cases.withColumn("_hash", xxhash64(*map(present, hash_fields)))
    duplicate_hashes = hashed_cases.groupBy("_hash").count().filter("count > 1")
    bloom_filter = materialize(
        duplicate_hashes.groupBy(expr(slot_sql)).agg(
            expr(f"bit_or({bitmask_sql}) AS _marks")
        )
    )
    joined = hashed_cases.selectExpr("*", slot_sql, f"{bitmask_sql} AS _bits").join(
        broadcast(bloom_filter), "_slot", "left"
    )
    is_candidate = expr("(_marks & _bits) <=> _bits")
    return joined.filter(~is_candidate), joined.filter(is_candidate)


def deduplication_report(cases: DataFrame, kept: DataFrame) -> DataFrame:
    """Count each file's rows retained in `kept`, duplicates of an earlier file, and duplicates within the file."""
    input_counts = cases.groupBy("src_file").agg(count("*").alias("n_rows"))
    retained_counts = kept.groupBy("src_file").agg(
        count("*").alias("n_kept"), F.sum("n_copies").alias("n_own")
    )
    return (
        input_counts.join(retained_counts, "src_file", "left")
        .fillna(0)
        .selectExpr(
            "src_file",
            "n_rows",
            "n_kept",
            "n_rows - n_own AS n_in_earlier_file",
            "n_own - n_kept AS n_repeated_in_file",
        )
    )


def case_identities(cases: DataFrame) -> DataFrame:
    """Return the distinct `IDENTITY_KEY` values, with missing values normalized to null."""
    return blank_missing(cases.selectExpr(*IDENTITY_KEY), IDENTITY_KEY).distinct()


def illness_clusters(cases: DataFrame) -> DataFrame:
    """Find clusters of two or more notifications that probably describe the same illness in the same patient.

    Notifications with the same `PATIENT_KEY` are linked if they share an onset date or a visit (same
    unit and notification date). Graph nodes are therefore onset dates, not rows. Each visit connects
    its onset dates to the earliest one rather than pairwise.
    """
    visit_key = [*PATIENT_KEY, "notified", "id_unidade"]
    notifications = materialize(
        with_dates(cases, "onset", "notified")
        .select(*visit_key, "onset")
        .transform(blank_missing, [*PATIENT_KEY, "id_unidade"])
        .dropna(subset=[*PATIENT_KEY, "onset"])
        .groupBy(*visit_key, "onset")
        .agg(count("*").alias("n_rows"))
    )
    multi_onset_visits = (
        notifications.dropna()
        .groupBy(*visit_key)
        .agg(F.min("onset").alias("b"), count("*").alias("n_onsets"))
        .filter("n_onsets > 1")
    )
    # Force a sort-merge join: both sides grow with the cases, and Spark may underestimate sizes from compressed files.
    edges = notifications.join(
        multi_onset_visits.hint("merge"), visit_key
    ).withColumnRenamed("onset", "a")
    components = connected_components(edges, within=PATIENT_KEY).withColumnRenamed(
        "node", "onset"
    )
    return (
        notifications.join(components, [*PATIENT_KEY, "onset"], "left")
        .groupBy(*PATIENT_KEY, coalesce("component", "onset").alias("first_onset"))
        .agg(
            F.max("onset").alias("last_onset"),
            F.sum("n_rows").alias("n_rows"),
            count_distinct("id_unidade").alias("n_units"),
        )
        .filter("n_rows > 1")
    )
