"""Record linkage across downloads, where cases have no primary key and their fields may be corrected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, monotonically_increasing_id, struct

from casewatch.columns import record_field_exprs
from casewatch.functions.codes import case_class
from casewatch.functions.text import to_sql_literals
from casewatch.layout import FORM_COLUMNS
from casewatch.operators.duplicates import IDENTITY_KEY
from casewatch.operators.revisions import (
    distinct_source_files,
    occurrences,
    filter_superseded_rows,
)
from casewatch.workspace import materialize

# These fields are populated at initial data entry and rarely change during the investigation.
MATCH_FIELDS = (*IDENTITY_KEY, "id_mn_resi", "dt_digita")
# Records with fewer non-null match fields have too little identifying information to be linked.
MIN_FILLED_FIELDS = 6


def link_versions(
    cases: DataFrame, refresh: DataFrame, min_filled_fields: int = MIN_FILLED_FIELDS
) -> DataFrame:
    """Link each case in a new download to its previous version.

    Identical records are matched first. Any other new record is linked to the single remaining old
    record that matches on all `MATCH_FIELDS`, falling back to all but one. Ambiguous matches stay
    unlinked, since a false link is worse than a missed one. Changed records with fewer than
    `min_filled_fields` non-null match fields also stay unlinked and are flagged `unmatchable`.

    Returns one row per pair of distinct records, with `n_cases` as the number of cases it represents.
    `link_kind` is 'unchanged', 'revised', 'added' or 'removed'. Every row of the new download, and
    of the files it replaces, is counted exactly once. old_record and new_record are content hashes,
    so links from successive downloads can be chained into a version history.
    """
    form_struct = struct(
        expr("sha2(to_json(struct(src_file, record)), 224) AS fingerprint"),
        "src_file",
        "sem_pri",
        "id_mn_resi",
        case_class().alias("case_class"),
        expr("IF(n_old <> n_new, record, NULL) AS record"),
        (
            sum(col(name).isNotNull().cast("int") for name in MATCH_FIELDS)
            < min_filled_fields
        ).alias("is_sparse"),
    )
    # The generated ids are safe to use as join keys because they are materialized with the rows.
    records = materialize(
        occurrences(
            filter_superseded_rows(cases, distinct_source_files(refresh)),
            refresh,
            "src_file",
            FORM_COLUMNS,
        )
        .selectExpr("*", *record_field_exprs(FORM_COLUMNS))
        .select(
            monotonically_increasing_id().alias("id"),
            form_struct.alias("form"),
            "n_old",
            "n_new",
        )
    )
    old_only = records.filter("n_old > n_new").selectExpr(
        "id AS old_id", "form AS old", "n_old - n_new AS old_copies"
    )
    new_only = records.filter("n_new > n_old").selectExpr(
        "id AS new_id", "form AS new", "n_new - n_old AS new_copies"
    )
    links = materialize(
        _match_records(
            old_only.filter("NOT old.is_sparse"), new_only.filter("NOT new.is_sparse")
        )
    )

    unchanged = records.selectExpr(
        "'unchanged' AS link_kind",
        "form AS old",
        "form AS new",
        "least(n_old, n_new) AS n",
    )
    revised = (
        links.join(old_only, "old_id")
        .join(new_only, "new_id")
        .selectExpr("'revised'", "old", "new", "n_linked")
    )
    removed = _with_link_counts(old_only, links, "old_id").selectExpr(
        "'removed'", "old", "NULL", "old_copies - n_linked"
    )
    added = _with_link_counts(new_only, links, "new_id").selectExpr(
        "'added'", "NULL", "new", "new_copies - n_linked"
    )
    pairs = unchanged.union(revised).union(removed).union(added).filter("n > 0")
    changed_sql = f"filter(array({to_sql_literals(FORM_COLUMNS)}), (name, at) -> NOT old.record[at] <=> new.record[at])"
    return pairs.selectExpr(
        "link_kind",
        "old.fingerprint AS old_record",
        "new.fingerprint AS new_record",
        "n AS n_cases",
        *(
            f"IF(new IS NULL, old.{name}, new.{name}) AS {name}"
            for name in ("src_file", "sem_pri", "id_mn_resi")
        ),
        "old.case_class AS class_before",
        "new.case_class AS class_after",
        "coalesce(old.case_class <> new.case_class, false) AS reclassified",
        f"IF(link_kind = 'revised', array_join({changed_sql}, ', '), NULL) AS changed_columns",
        "link_kind <> 'unchanged' AND coalesce(old.is_sparse, new.is_sparse) AS unmatchable",
    )


def _match_records(old_only: DataFrame, new_only: DataFrame) -> DataFrame:
    """Return unambiguous matches as old_id, new_id and n_linked.

    Old records are aggregated to one row per blocking key to avoid a many-to-many join.
    """
    blocks = (
        old_only.select("old_id", _match_keys("old"))
        .groupBy("looseness", "key")
        .agg(F.min("old_id").alias("lowest"), F.max("old_id").alias("highest"))
    )
    candidates = (
        new_only.select("new_id", "new_copies", _match_keys("new"))
        .join(blocks.hint("merge"), ["looseness", "key"])
        .groupBy("new_id", "new_copies")
        .agg(
            F.min("looseness").alias("looseness"),
            _aggregate_best_matches("min(lowest)").alias("old_id"),
            _aggregate_best_matches("max(highest)").alias("rival_id"),
        )
        .filter("old_id = rival_id")
        .transform(materialize)
    )
    # Accept an old record's best candidates if there is only one, or if it has enough copies to match them all.
    accepted = (
        candidates.groupBy("old_id")
        .agg(
            F.min("looseness").alias("looseness"),
            _aggregate_best_matches("sum(1)").alias("n_claims"),
            _aggregate_best_matches("sum(new_copies)").alias("n_claimed"),
        )
        .join(old_only.drop("old"), "old_id")
        .filter("n_claims = 1 OR n_claimed <= old_copies")
    )
    links = candidates.join(accepted, ["old_id", "looseness"])
    return links.selectExpr(
        "old_id", "new_id", "least(old_copies, new_copies) AS n_linked"
    )


def _match_keys(form: str) -> Column:
    """Generate blocking keys: one over all match fields (looseness 0) and one omitting each field (looseness 1).

    A key is the XOR of its field hashes, so XORing it with a field's hash again removes that field.
    """
    values = f"array({', '.join(f'{form}.record[{FORM_COLUMNS.index(name)}]' for name in MATCH_FIELDS)})"
    hashes = f"transform({values}, (value, at) -> xxhash64(at, value))"
    variants = f"transform(array_prepend({hashes}, 0L), (out, at) -> (least(at, 1) AS looseness, whole ^ out AS key))"
    keys = (
        f"aggregate({hashes}, 0L, (so_far, next) -> so_far ^ next, whole -> {variants})"
    )
    return inline(expr(keys))


def _aggregate_best_matches(aggregate_sql: str) -> Column:
    """Aggregate a group's exact matches, falling back to its partial matches if there are none."""
    return expr(
        f"coalesce({aggregate_sql} FILTER (WHERE looseness = 0), {aggregate_sql})"
    )


def _with_link_counts(records: DataFrame, links: DataFrame, key: str) -> DataFrame:
    link_counts = links.groupBy(key).agg(F.sum("n_linked").alias("n_linked"))
    return records.join(link_counts, key, "left").fillna({"n_linked": 0})
