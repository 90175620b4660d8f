"""Tests for auditing, reading and ingesting archives. The corrupt archives are synthetic."""

import os
import random
import zipfile
from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from casewatch import folders
from casewatch.errors import MissingInputError
from casewatch.operators.file_checks import download_regressions
from casewatch.plans.ingest import ingest_archives
from casewatch.sources import storage
from casewatch.sources.archives import audit_archives, list_archives, read_zipped_cases
from tests.builders import (
    HEADER,
    make_case,
    make_csv,
    read_all_files,
    write_files,
    make_zip,
)
from tests.comparing import sorted_rows

CASE_CSV = make_csv([make_case()])
VALID_ZIP = make_zip({"any.csv": CASE_CSV})
ZIP_WITH_CORRUPT_SIDECAR = make_zip(
    {"a.csv": CASE_CSV, "b.txt": "intact"}, zipfile.ZIP_STORED
).replace(b"intact", b"broken")
AUDIT_TEST_CASES = [
    (
        make_zip({"old.csv/": "", "sub/DATA.CSV": CASE_CSV, "a.csv.txt": "x"}),
        "ok",
        1,
        "sub/DATA.CSV",
        len(CASE_CSV),
    ),
    (make_zip({"a.csv": "NU_ANO\n"}, zipfile.ZIP_BZIP2), "ok", 1, "a.csv", 7),
    (b"", "empty_archive", None, None, None),
    (b"<html>503</html>", "corrupt", None, None, None),
    (VALID_ZIP[:-30], "corrupt", None, None, None),
    (VALID_ZIP[30:], "corrupt", None, None, None),
    (ZIP_WITH_CORRUPT_SIDECAR, "corrupt", None, None, None),
    (make_zip({}), "wrong_csv_count", 0, None, None),
    (
        make_zip({"a.csv": CASE_CSV, "b.Csv": CASE_CSV}),
        "wrong_csv_count",
        2,
        None,
        None,
    ),
    (make_zip({"a.csv": ""}), "empty_csv", 1, "a.csv", 0),
]


def archive_path(archive_id: int, day: int, year: int = 25) -> str:
    return f"folder_id=1/fetched_at=2026-05-{day:02d}T10_00_00/archive_id={archive_id}/CHIKBR{year}.csv.zip"


def test_invalid_archives_get_expected_status_and_yield_no_rows(spark, tmp_path):
    write_files(
        tmp_path,
        {
            archive_path(i, 1): test_case[0]
            for i, test_case in enumerate(AUDIT_TEST_CASES)
        },
    )
    archives_df = list_archives(spark, tmp_path)
    audit_rows = sorted_rows(
        audit_archives(archives_df),
        "archive_id",
        "zip_bytes",
        "status",
        "n_csv",
        "csv_member",
        "csv_bytes",
    )
    assert audit_rows == [
        (i, len(content), *expected)
        for i, (content, *expected) in enumerate(AUDIT_TEST_CASES)
    ]
    assert sorted_rows(
        read_zipped_cases(archives_df), "archive_id", "src_file", "sem_pri"
    ) == [(0, "CHIKBR25.csv", "202502")]


def test_single_byte_corruption_does_not_fail_job_or_alter_records(spark, tmp_path):
    rng = random.Random(3)
    corrupted_zips = [
        VALID_ZIP[:i] + bytes([VALID_ZIP[i] ^ rng.randint(1, 255)]) + VALID_ZIP[i + 1 :]
        for i in range(len(VALID_ZIP))
    ]
    write_files(
        tmp_path,
        {archive_path(i, 1): content for i, content in enumerate(corrupted_zips)},
    )
    archives_df = list_archives(spark, tmp_path)
    valid_archives = sorted_rows(
        audit_archives(archives_df).filter("status = 'ok'"), "archive_id"
    )
    assert 0 < len(valid_archives) < len(corrupted_zips) / 4
    assert sorted_rows(read_zipped_cases(archives_df), "archive_id", "sem_pri") == [
        (*row, "202502") for row in valid_archives
    ]


def test_parsing_large_archive_in_blocks_matches_unsplit_result(spark, tmp_path):
    large_cases = [
        make_case(nu_ano=str(i), ds_obs="remark\n" * 5000) for i in range(200)
    ]
    contents = [
        *(test_case[0] for test_case in AUDIT_TEST_CASES),
        make_zip({"a.csv": make_csv(large_cases, [*HEADER, "DS_OBS"])}),
    ]
    write_files(
        tmp_path, {archive_path(i, 1): content for i, content in enumerate(contents)}
    )
    archives_df = list_archives(spark, tmp_path)
    unsplit_rows = sorted_rows(read_zipped_cases(archives_df))
    assert len(unsplit_rows) == 1 + len(large_cases)
    assert sorted_rows(read_zipped_cases(archives_df, split_above=20)) == unsplit_rows


def test_worker_crash_during_copy_leaves_no_partial_files(spark, tmp_path, monkeypatch):
    open_to_replace = storage.open_to_replace

    @contextmanager
    def crash_on_first_attempt(uri, staging):
        with open_to_replace(uri, staging) as stream:
            yield stream
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                os._exit(1)

    monkeypatch.setattr(storage, "open_to_replace", crash_on_first_attempt)
    ingest_archives(
        spark,
        write_files(tmp_path / "in", {archive_path(1, 1): VALID_ZIP}),
        tmp_path / "out",
        [2025],
    )
    assert (tmp_path / "died").exists()
    assert read_all_files(tmp_path / "out") == {
        "folder_id=1/CHIKBR25.csv": CASE_CSV.encode()
    }


def test_ingest_uses_latest_valid_download_and_is_idempotent(spark, tmp_path):
    downloads = {
        archive_path(9, 1): make_zip({"a.csv": "oldest"}),
        archive_path(3, 2): make_zip({"a.csv": "tied"}),
        archive_path(4, 2): make_zip({"other/name.CSV": b"winner \xff\r\n"}),
        archive_path(5, 3): b"newest but broken",
        archive_path(6, 1, year=24): b"",
        archive_path(7, 1, year=19): VALID_ZIP,
    }
    archive_dir = write_files(tmp_path / "archives", downloads)
    landing_dir = tmp_path / "landing"
    write_files(
        landing_dir,
        {
            "folder_id=1/CHIKBR24.csv": "landed earlier",
            "folder_id=1/CHIKBR25.csv": "outdated",
        },
    )
    for _ in range(2):
        result = ingest_archives(spark, archive_dir, landing_dir, [2023, 2024, 2025])
        outcomes = sorted_rows(
            result.years, "file_year", "status", "archive_id", "n_bad"
        )
        assert outcomes == [
            (2023, "absent", None, 0),
            (2024, "failed", None, 1),
            (2025, "landed", 4, 1),
        ]
        assert read_all_files(landing_dir) == {
            "folder_id=1/CHIKBR24.csv": b"landed earlier",
            "folder_id=1/CHIKBR25.csv": b"winner \xff\r\n",
        }
    with pytest.raises(MissingInputError, match="2023 .* 2024 "):
        result.check_complete()


def test_flags_regression_in_latest_download(spark, tmp_path):
    delays_by_download = {
        21: [[1], [1, 2]],
        22: [[1, 2], [2]],
        23: [[5], [1, 2]],
        24: [[1], []],
        25: [[]],
    }
    for year, versions in delays_by_download.items():
        for day, delays in enumerate(versions, 1):
            csv_text = make_csv([make_case(delay=delay) for delay in delays])
            write_files(
                tmp_path,
                {
                    archive_path(10 * year + day, day, year): make_zip(
                        {"a.csv": csv_text}
                    )
                },
            )
    write_files(
        tmp_path,
        {archive_path(1, 9, year=21): b"broken", archive_path(2, 9, year=26): b""},
    )
    report_df = download_regressions(list_archives(spark, tmp_path))
    assert sorted_rows(
        report_df, "archive_id", "n_good", "n_records", "most_records", "regressed"
    ) == [
        (212, 2, 2, 2, False),
        (222, 2, 1, 2, True),
        (232, 2, 2, 2, True),
        (242, 2, 0, 1, True),
        (251, 1, 0, 0, False),
    ]


def test_downloads_without_fetched_at_are_ordered_by_mtime(spark, tmp_path):
    archive_dir = write_files(
        tmp_path / "in",
        {f"try={name}/CHIKBR25.csv.zip": make_zip({"a.csv": name}) for name in "abc"},
    )
    for name, mtime in zip("abc", [1e9, 1.2e9, 1.1e9]):
        os.utime(archive_dir / f"try={name}" / "CHIKBR25.csv.zip", (mtime, mtime))
    ingest_archives(spark, archive_dir, tmp_path / "out", [2025]).check_complete()
    assert read_all_files(tmp_path / "out") == {"folder_id=0/CHIKBR25.csv": b"b"}


def test_failed_copy_preserves_existing_file_and_leaves_no_partial_file(
    spark, tmp_path
):
    write_files(tmp_path, {"CHIKBR25.csv": "old"})
    with pytest.raises(OSError, match="disk full"), folders.temporary_folder(
        spark, tmp_path, "_staging"
    ) as staging:
        with storage.open_to_replace(
            f"file:{tmp_path}/CHIKBR25.csv", staging
        ) as target:
            target.write(b"half of the new")
            raise OSError("disk full")
    assert read_all_files(tmp_path) == {"CHIKBR25.csv": b"old"}
