"""Tests for the outputs written by the curation jobs."""

import pytest
from pyspark.sql import functions as F

from casewatch.operators import duplicates
from casewatch.plans import curate
from tests.builders import make_case, cases_df
from tests.comparing import sort_nulls_last, sorted_rows
from tests.measuring import shuffled_bytes


def test_typed_and_quarantined_row_counts_sum_to_input_count(spark, tmp_path, odd_data):
    input_df = spark.read.parquet(str(odd_data / "notifications.parquet"))
    typed_df = curate.store_typed_cases(
        input_df, tmp_path / "typed", tmp_path / "quarantine"
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert typed_df.count() + quarantine_df.count() == input_df.count()
    assert quarantine_df.drop("reason").exceptAll(input_df).isEmpty()
    assert sorted_rows(quarantine_df.select("reason").distinct()) == [
        ("invalid_onset",),
        ("invalid_week",),
    ]
    partition_df = spark.read.parquet(str(tmp_path / "typed" / "epi_year=2024"))
    assert partition_df.count() == typed_df.filter("epi_year = 2024").count() > 0


def test_stores_invalid_rows_with_all_violated_rules(spark, tmp_path):
    rows = [
        make_case(),
        make_case(dt_notific="2025-01-04", cs_gestant="1", cs_sexo="M", ds_obs="both"),
        make_case(evolucao="2"),
    ]
    curate.store_violations(cases_df(spark, rows), tmp_path)
    assert sorted_rows(spark.read.parquet(str(tmp_path)), "ds_obs", "broken_rules") == [
        ("both", ["onset_after_notification", "pregnant_male"]),
        (None, ["death_without_date"]),
    ]


def test_deduplication_keeps_record_from_first_file_and_is_idempotent(spark, tmp_path):
    rows = [
        make_case(febre="NA"),
        make_case(src_file="CHIKBR24.csv"),
        make_case(src_file="CHIKBR24.csv", febre=""),
        make_case(febre=" "),
    ]
    report_df = curate.write_deduplicated_cases(
        cases_df(spark, rows), tmp_path / "once"
    )
    assert sorted_rows(report_df) == [
        ("CHIKBR24.csv", 2, 1, 0, 1),
        ("CHIKBR25.csv", 2, 1, 1, 0),
    ]
    deduplicated_df = spark.read.parquet(str(tmp_path / "once"))
    assert sorted_rows(deduplicated_df.drop("n_copies")) == sorted_rows(
        cases_df(spark, [rows[1], rows[3]])
    )
    assert sorted_rows(
        curate.write_deduplicated_cases(deduplicated_df, tmp_path / "twice"),
        "n_rows",
        "n_kept",
    ) == [(1, 1), (1, 1)]


def test_deduplication_does_not_shuffle_unique_records_in_large_table(spark):
    n_rows = 1_010_000
    input_df = spark.range(n_rows).selectExpr(
        "'CHIKBR25.csv' AS src_file", "string(id % 1000000) AS id_unidade"
    )
    copy_counts_df = duplicates.deduplicate_cases(input_df).groupBy("n_copies").count()
    assert sorted_rows(copy_counts_df) == [(1, 990_000), (2, 10_000)]
    assert 0 < shuffled_bytes(copy_counts_df) < 4 * n_rows


@pytest.mark.parametrize("slot_bits", [1, 20])
def test_duplicate_prefilter_preserves_results_at_any_saturation(
    spark, odd_data, monkeypatch, slot_bits
):
    input_df = spark.read.parquet(str(odd_data / "notifications.parquet"))
    baseline_rows = sorted_rows(duplicates.deduplicate_cases(input_df))
    monkeypatch.setattr(duplicates, "MAX_UNSCREENED_ROWS", 0)
    monkeypatch.setattr(duplicates, "SLOT_BITS", slot_bits)
    assert sorted_rows(duplicates.deduplicate_cases(input_df)) == baseline_rows
    assert len(baseline_rows) < input_df.count()


def test_control_characters_and_invalid_utf8_stay_distinct_and_unchanged(spark):
    # Synthetic hex-encoded values that contain a unit separator or invalid UTF-8 bytes.
    hex_pairs = [
        ("311F", "32"),
        ("31", "1F32"),
        ("FF", None),
        ("FE", None),
        ("C3", "A9"),
        (None, "31"),
        ("31", None),
    ]
    hex_df = spark.createDataFrame(hex_pairs * 2, "febre string, ds_obs string")
    input_df = hex_df.selectExpr(
        "'CHIKBR25.csv' AS src_file",
        *(f"string(unhex({name})) AS {name}" for name in hex_df.columns),
    )
    deduplicated_df = duplicates.deduplicate_cases(input_df).select(
        F.hex("febre"), F.hex("ds_obs"), "n_copies"
    )
    assert sorted_rows(deduplicated_df) == sort_nulls_last(
        (*pair, 2) for pair in hex_pairs
    )


def test_repairs_only_unambiguous_formats(spark, tmp_path):
    repairable = make_case(
        dt_sin_pri="05/01/2025",
        dt_digita="20250105",
        sem_pri="2025-02",
        id_municip=" 1100107",
    )
    unrepairable = make_case(
        dt_sin_pri="31/02/2025",
        dt_digita="NA",
        sem_pri="2502",
        id_municip="11001",
        id_mn_resi="110010x",
    )
    curate.write_repaired_cases(cases_df(spark, [repairable, unrepairable]), tmp_path)
    repaired_df = spark.read.parquet(str(tmp_path))
    assert sorted_rows(repaired_df.drop("as_delivered")) == sorted_rows(
        cases_df(spark, [make_case(), unrepairable])
    )
    original_values = {
        name: repairable[name]
        for name in ("dt_sin_pri", "dt_digita", "sem_pri", "id_municip")
    }
    assert sorted_rows(repaired_df, "sem_pri", "as_delivered") == [
        ("202502", original_values),
        ("2502", {}),
    ]
