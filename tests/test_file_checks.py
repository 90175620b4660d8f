"""Tests that file checks return the same results for files on disk and for a table of file contents."""

import pytest

from casewatch.dataset import Dataset
from casewatch.operators import file_checks
from casewatch.sources import csv_text
from casewatch.sources.files import list_files, extract_partition_value
from casewatch.sources.yearly_csv import yearly_pieces
from tests.builders import write_files
from tests.comparing import sorted_rows


@pytest.fixture(scope="module")
def packed(spark, odd_data):
    return Dataset(spark, odd_data).files


@pytest.fixture(scope="module")
def listed(spark, tmp_path_factory, packed):
    files = {
        f"folder_id={row.folder_id}/id={row.file_id}/{row.file_name}": row.content
        for row in packed.collect()
    }
    landing_dir = write_files(tmp_path_factory.mktemp("landing"), files)
    return list_files(spark, landing_dir).withColumn(
        "file_id", extract_partition_value("id").cast("bigint")
    )


@pytest.mark.parametrize(
    "check",
    [
        file_checks.missing_years,
        file_checks.stray_files,
        file_checks.schema_drift,
        file_checks.record_audit,
    ],
)
def test_file_reports_match_across_sources(packed, listed, check):
    assert sorted_rows(check(listed)) == sorted_rows(check(packed))


def test_folder_validation_matches_across_sources(packed, listed, members):
    assert sorted_rows(file_checks.validate_folders(listed, members)) == sorted_rows(
        file_checks.validate_folders(packed, members)
    )


def test_splitting_files_preserves_record_counts(packed, listed, monkeypatch):
    unsplit_rows = sorted_rows(file_checks.record_audit(packed))
    monkeypatch.setattr(csv_text, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(
        file_checks,
        "yearly_pieces",
        lambda files_df: yearly_pieces(files_df, piece_bytes=2000),
    )
    for files_df in (packed, listed):
        assert file_checks.yearly_pieces(files_df).count() > 10 * len(unsplit_rows)
        assert sorted_rows(file_checks.record_audit(files_df)) == unsplit_rows
