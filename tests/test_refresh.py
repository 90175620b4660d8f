"""Tests for incrementally refreshing stores from a new download."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from casewatch.dataset import Dataset
from casewatch.errors import EmptyExtractError, NoMatureCasesError
from casewatch.operators import revisions
from casewatch.operators.revisions import MAX_NAMES_IN_FILTER, refresh_diff
from casewatch.plans.publish import CURVE_FOLDER, EXTRACT_FOLDER, publish_extract
from casewatch.plans.refresh import CaseStore, CurveStore, ExtractStore, refresh_outputs
from casewatch.queries import refreshes
from tests.builders import FAR_CITY, make_case, cases_df, read_all_files, read_published
from tests.comparing import sorted_rows
from tests.measuring import groups_per_task, shuffled_bytes

OLD_FILE = "CHIKBR24.csv"
NEW_FILE = "CHIKBR26.csv"


def test_refresh_is_idempotent_and_replaces_only_downloaded_files(spark, tmp_path):
    store = CaseStore(spark, tmp_path)
    store.create(
        cases_df(
            spark, [make_case(src_file=OLD_FILE, febre="NA"), make_case(febre="gone")]
        )
    )
    untouched_files = read_all_files(tmp_path / f"src_file={OLD_FILE}")
    download_df = cases_df(
        spark,
        [
            make_case(febre="twice"),
            make_case(febre="twice"),
            make_case(src_file=NEW_FILE, febre=""),
        ],
    )
    for _ in range(2):
        store.refresh(download_df)
        assert sorted_rows(store.read(), "febre") == [
            ("",),
            ("NA",),
            ("twice",),
            ("twice",),
        ]
    assert read_all_files(tmp_path / f"src_file={OLD_FILE}") == untouched_files


def test_failed_refresh_preserves_existing_rows(spark, tmp_path):
    store = CaseStore(spark, tmp_path)
    store.create(cases_df(spark, [make_case(febre="old")]))
    download_df = cases_df(
        spark, [make_case(febre=str(i)) for i in range(50)]
    ).repartition(4)
    failing_df = download_df.withColumn(
        "febre", when(col("febre") == "49", raise_error("lost")).otherwise("new")
    )
    with pytest.raises(Exception, match="lost"):
        store.refresh(failing_df)
    assert sorted_rows(store.read(), "febre") == [("old",)]


def test_refreshed_file_without_regional_cases_is_removed_from_extract(
    spark, tmp_path, members
):
    store = ExtractStore(spark, tmp_path / "store", members)
    store.create(
        cases_df(
            spark,
            [make_case(src_file=OLD_FILE, febre="stays"), make_case(febre="moves")],
        )
    )
    download_df = cases_df(
        spark, [make_case(febre="moves", id_municip=FAR_CITY, id_mn_resi=FAR_CITY)]
    )
    assert sorted_rows(store.refresh(download_df)) == [("2025", 2, 1, 0, 1)]
    assert sorted_rows(store.refresh(download_df)) == [("2025", 1, 0, 0, 1)]
    store.publish(tmp_path / "published")
    assert [row["FEBRE"] for row in read_published(tmp_path / "published")] == ["stays"]


def test_stored_cohorts_mature_as_snapshot_advances(spark, tmp_path):
    store = CurveStore(spark, tmp_path / "cohorts", tmp_path / "curve")
    store.create(
        cases_df(
            spark,
            [make_case("2025-05-01", 1, src_file=OLD_FILE), make_case("2025-01-01", 0)],
        )
    )
    download_df = cases_df(
        spark, [make_case("2025-01-01", 0), make_case("2025-08-29", 0)]
    )
    assert sorted_rows(store.refresh(download_df))[0] == (
        0,
        0.5,
        2,
        "2025-08-29",
        1.0,
        1,
    )
    assert sorted_rows(store.refresh(download_df))[0][:4] == (0, 0.5, 2, "2025-08-29")
    assert read_published(tmp_path / "curve")[0] == {
        "dias": "0",
        "f": "0.5",
        "n_base": "2",
        "snapshot": "2025-08-29",
    }

    files_before = read_all_files(tmp_path)
    with pytest.raises(NoMatureCasesError):
        store.refresh(cases_df(spark, [make_case(delay=None)]))
    assert read_all_files(tmp_path) == files_before


def test_refresh_preserves_file_with_same_name_in_other_folder(
    spark, tmp_path, members
):
    def make_folder_df(folder_id: int, fever: str):
        return cases_df(spark, [make_case(delay=130, febre=fever)]).withColumn(
            "folder_id", lit(folder_id)
        )

    store = CaseStore(spark, tmp_path / "cases")
    initial_df = make_folder_df(1, "old").union(make_folder_df(2, "other"))
    for download_df in (initial_df, make_folder_df(1, "new")):
        store.refresh(download_df)
        refresh_outputs(download_df, members, tmp_path / "state", tmp_path)
    assert sorted_rows(store.read(), "febre") == [("new",), ("other",)]
    assert sorted(
        row["FEBRE"] for row in read_published(tmp_path / EXTRACT_FOLDER)
    ) == ["new", "other"]
    assert read_published(tmp_path / CURVE_FOLDER)[0]["n_base"] == "2"


def test_republished_extract_matches_full_rebuild(spark, tmp_path, odd_data):
    dataset = Dataset(spark, odd_data)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("republished-extract-*"))
    refreshes.republish_extract_after_refresh(spark, str(odd_data))
    [output_dir] = set(checkpoint_dir.glob("republished-extract-*")) - existing_dirs
    current_df = dataset.cases.join(
        dataset.refresh, "src_file", "left_anti"
    ).unionByName(dataset.refresh)
    publish_extract(current_df, dataset.members, tmp_path)
    republished = read_published(output_dir)
    rebuilt = read_published(tmp_path)
    assert [(row["ANO_EPI"], row["SE"]) for row in republished] == [
        (row["ANO_EPI"], row["SE"]) for row in rebuilt
    ]
    assert sorted(map(repr, republished)) == sorted(map(repr, rebuilt))


def test_refresh_that_would_empty_extract_fails_without_changes(
    spark, tmp_path, members
):
    refresh_outputs(
        cases_df(spark, [make_case(delay=130)]),
        members,
        tmp_path / "state",
        tmp_path / "out",
    )
    files_before = read_all_files(tmp_path)
    out_of_region_df = cases_df(
        spark, [make_case(delay=140, id_municip=FAR_CITY, id_mn_resi=FAR_CITY)]
    )
    with pytest.raises(EmptyExtractError):
        refresh_outputs(out_of_region_df, members, tmp_path / "state", tmp_path / "out")
    assert read_all_files(tmp_path) == files_before


@pytest.mark.parametrize("n_files", [0, 1, MAX_NAMES_IN_FILTER + 1])
def test_diff_compares_only_downloaded_files(spark, n_files):
    old_rows = [make_case(src_file=f"CHIKBR{i}.csv") for i in range(n_files + 1)]
    diff_df = refresh_diff(cases_df(spark, old_rows), cases_df(spark, old_rows[1:] * 2))
    assert sorted_rows(diff_df, "n_old", "n_new") == [(1, 2)] * n_files


def test_diff_counts_records_with_bounded_shuffle_size(spark):
    old_rows = [make_case(nu_idade_n=str(4000 + age)) for age in range(100)]
    diff_df = refresh_diff(
        cases_df(spark, old_rows), cases_df(spark, [*old_rows[1:], make_case()])
    )
    assert sorted_rows(diff_df, "nu_idade_n", "n_old", "n_new") == [
        ("4000", 1, 0),
        (None, 0, 1),
    ]
    assert 0 < shuffled_bytes(diff_df) < 200 * 250


@pytest.mark.parametrize("n_cases", [1000, 4000])
def test_diff_groups_per_task_stay_bounded_as_input_grows(spark, monkeypatch, n_cases):
    monkeypatch.setattr(revisions, "ROWS_PER_TASK", 200)
    cases = [make_case(nu_idade_n=str(i)) for i in range(n_cases + 1)]
    diff_df = refresh_diff(
        *(cases_df(spark, rows).coalesce(1) for rows in (cases[:-1], cases[1:]))
    )
    assert sorted_rows(diff_df, "nu_idade_n", "n_old", "n_new") == [
        ("0", 1, 0),
        (str(n_cases), 0, 1),
    ]
    assert 0 < groups_per_task(diff_df) <= 200


def test_diff_counts_duplicates_exactly_without_shuffling_them(spark, monkeypatch):
    monkeypatch.setattr(revisions, "ROWS_PER_TASK", 200)
    unchanged_rows = [make_case(febre="1")] * 1000 + [make_case(febre="2")]
    old_rows = [make_case()] * 1000 + [
        make_case(febre="NA"),
        make_case(febre="9"),
        *unchanged_rows,
    ]
    new_rows = [make_case(febre="")] * 2000 + [make_case(), *unchanged_rows]
    diff_df = refresh_diff(
        *(cases_df(spark, rows).coalesce(2) for rows in (old_rows, new_rows))
    )
    assert sorted_rows(diff_df, "febre", "n_old", "n_new") == [
        ("9", 1, 0),
        (None, 1001, 2001),
    ]
    assert 0 < shuffled_bytes(diff_df) < 20 * 250


def test_diff_detects_text_shifted_to_adjacent_column(spark):
    # Synthetic values that contain the ASCII unit separator.
    old_rows = [
        make_case(febre="1\x1f", mialgia="2"),
        make_case(febre="1"),
        make_case(febre="\x1f", mialgia="NA"),
    ]
    new_rows = [
        make_case(febre="1", mialgia="\x1f2"),
        make_case(mialgia="1"),
        make_case(febre="\x1f", mialgia=""),
    ]
    assert sorted_rows(
        refresh_diff(cases_df(spark, old_rows), cases_df(spark, new_rows)),
        "febre",
        "mialgia",
        "n_new",
    ) == [
        ("1", "\x1f2", 1),
        ("1", None, 0),
        ("1\x1f", "2", 0),
        (None, "1", 1),
    ]
