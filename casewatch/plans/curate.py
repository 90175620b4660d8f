"""Data cleaning jobs that write curated tables for analysts, or rows that need manual review."""

from pyspark.sql import DataFrame

from casewatch.operators import duplicates, quality, repairs
from casewatch.sources.stored_tables import rebalance_by, read_table, write_table


def store_typed_cases(cases: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Split cases into a typed table, partitioned by epi year, and a quarantine table. Return the typed table."""
    typed = quality.typed_cases(cases)
    write_table(rebalance_by(typed, "epi_year"), path, ["epi_year"])
    write_table(quality.quarantined_cases(cases), quarantine_path)
    return read_table(cases.sparkSession, path, typed.schema)


def store_violations(cases: DataFrame, path: str) -> DataFrame:
    """Write the rows that violate a consistency rule and return check and failure counts per file and rule."""
    write_table(quality.violating_cases(cases), path)
    return quality.violation_counts(cases)


def write_repaired_cases(cases: DataFrame, path: str) -> DataFrame:
    """Write cases with normalized dates, weeks and municipality codes. Return repair counts per file and column."""
    repaired = repairs.repair_cases(cases)
    write_table(repaired, path)
    return repairs.repair_counts(read_table(cases.sparkSession, path, repaired.schema))


def write_deduplicated_cases(cases: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated cases and return a per-file report of dropped rows."""
    deduplicated = duplicates.deduplicate_cases(cases)
    write_table(deduplicated, path)
    return duplicates.deduplication_report(
        cases, read_table(cases.sparkSession, path, deduplicated.schema)
    )
