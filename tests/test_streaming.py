"""Tests for streaming jobs fed incrementally, with a restart and a batch replay after each increment."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casewatch.cli import STREAMS
from casewatch.dataset import Dataset
from casewatch.errors import UnsafeOverwriteError
from casewatch.queries import sql
from casewatch.streaming import indicators, outputs, redelivery
from casewatch.streaming.archives import LiveCaseTable
from tests import builders
from tests.builders import (
    CAPITAL,
    make_case,
    case_table,
    make_csv,
    read_all_files,
    make_zip,
)
from tests.comparing import assert_matches_sql, sorted_rows
from tests.odd_tables import generate_edge_cases

# Maps each query to its CLI job name and a function that reads its output.
JOBS = {
    "stream_regional_extract": ("extract", outputs.current_extract),
    "stream_delay_curve": ("curve", outputs.current_curve),
    "stream_drop_redelivered": ("identities", redelivery.seen_identities),
    "stream_weekly_counts": (
        "weekly-counts",
        lambda spark, path: indicators.weekly_counts_table(path).read(spark),
    ),
    "stream_entry_windows": (
        "entry-windows",
        lambda spark, path: indicators.entry_windows_table(path).read(spark),
    ),
    "stream_transmission_spells": (
        "spells",
        lambda spark, path: indicators.spells_table(path).read(spark),
    ),
}


def append_parquet_part(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda commit: int(commit.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    dimensions = {
        "region_members": builders.MEMBERS,
        "municipal_population": builders.POPULATION,
    }
    return Dataset(
        spark,
        builders.write_tables(
            tmp_path / "data", notifications_refresh=case_table([]), **dimensions
        ),
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_and_restarts(spark, tmp_path, data, name):
    job, read_output = JOBS[name]
    cases = generate_edge_cases(600, date(2025, 12, 31))
    random.Random(1).shuffle(cases)
    for rows in ([make_case(delay=None, id_mn_resi=None)], cases[:590], cases[590:]):
        append_parquet_part(data.data_dir, "notifications", case_table(rows))
        STREAMS[job](data, tmp_path / "out", tmp_path / "checkpoint").awaitTermination()
        remove_last_commit(tmp_path / "checkpoint")
    assert_matches_sql(
        read_output(spark, tmp_path / "out"), sql.load_statements()[name], data.data_dir
    )


def test_late_arriving_case_merges_two_transmission_spells(spark, tmp_path, data):
    job, read_output = JOBS["stream_transmission_spells"]
    for onsets, n_spells in [
        (["2025-01-01", "2025-01-29", "2025-02-13"], 3),
        (["2025-01-15"], 2),
    ]:
        append_parquet_part(
            data.data_dir,
            "notifications",
            case_table([make_case(onset) for onset in onsets]),
        )
        STREAMS[job](data, tmp_path / "out", tmp_path / "checkpoint").awaitTermination()
        assert read_output(spark, tmp_path / "out").count() == n_spells
    assert sorted_rows(read_output(spark, tmp_path / "out"))[0] == (
        CAPITAL,
        date(2025, 1, 1),
        date(2025, 1, 29),
        3,
        0,
    )


def make_archive_row(
    archive_id: int,
    fetch_day: int,
    zip_data: bytes,
    year: int = 2025,
    folder_id: int = 1,
) -> dict:
    file_key = {"folder_id": folder_id, "file_year": pa.scalar(year, pa.int32())}
    return file_key | {
        "archive_id": archive_id,
        "fetched_at": datetime(2026, 5, fetch_day),
        "zip_data": zip_data,
    }


def make_zip_with_delays(*delays: int) -> bytes:
    return make_zip({"a.csv": make_csv([make_case(delay=delay) for delay in delays])})


def test_backlog_is_split_into_batches_and_case_writes_are_append_only(
    spark, tmp_path, data
):
    table = LiveCaseTable(str(tmp_path / "live"))
    cases_dir = tmp_path / "live" / "cases"

    def ingest_batches(*batches: list[dict]) -> None:
        for archives in batches:
            append_parquet_part(
                data.data_dir, "yearly_archives", pa.Table.from_pylist(archives)
            )
        table.start(
            data.archive_stream(batch_bytes=1), tmp_path / "checkpoint"
        ).awaitTermination()

    duplicate_batch = [
        make_archive_row(1, 5, make_zip_with_delays(0, 1)),
        make_archive_row(2, 5, make_zip_with_delays(0), folder_id=2),
    ]
    ingest_batches(
        duplicate_batch,
        duplicate_batch,
        [make_archive_row(3, 5, make_zip_with_delays(0), folder_id=3)],
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3
    assert sorted_rows(table.cases(spark), "archive_id") == [(1,), (1,), (2,), (3,)]

    files_before = read_all_files(cases_dir)
    ingest_batches(
        [
            make_archive_row(4, 6, make_zip_with_delays(0)),
            make_archive_row(5, 6, make_zip_with_delays(), folder_id=3),
        ]
    )
    assert files_before.items() < read_all_files(cases_dir).items()
    assert sorted_rows(table.cases(spark), "archive_id") == [(2,), (4,)]
    table.compact(spark)
    assert sorted_rows(table.cases(spark), "archive_id") == [(2,), (4,)]
    assert sorted_rows(
        spark.read.parquet(str(cases_dir)).select("archive_id").dropna()
    ) == [(2,), (4,)]
    with pytest.raises(UnsafeOverwriteError):
        table.start(data.archive_stream(), tmp_path / "another checkpoint")


def test_only_newer_valid_archive_replaces_its_year(spark, tmp_path, data):
    unrelated_archives = [
        make_archive_row(7, 5, make_zip_with_delays(0), folder_id=0),
        make_archive_row(2, 5, make_zip_with_delays(0), year=2024),
    ]
    unchanged_rows = [
        (0, 2025, 7, 1, date(2025, 1, 5)),
        (1, 2024, 2, 1, date(2025, 1, 5)),
    ]
    # The corrupt download is synthetic.
    steps = [
        (
            [make_archive_row(1, 5, make_zip_with_delays(1, 3)), *unrelated_archives],
            (1, 2, date(2025, 1, 8)),
        ),
        (
            [
                make_archive_row(3, 4, make_zip_with_delays(9)),
                make_archive_row(4, 6, b"broken"),
            ],
            (1, 2, date(2025, 1, 8)),
        ),
        (
            [
                make_archive_row(5, 5, make_zip_with_delays(2)),
                make_archive_row(6, 5, make_zip_with_delays()),
            ],
            (6, 0, None),
        ),
    ]
    table = LiveCaseTable(str(tmp_path / "live"))
    for archives, expected in steps:
        append_parquet_part(
            data.data_dir, "yearly_archives", pa.Table.from_pylist(archives)
        )
        STREAMS["cases"](data, table.path, tmp_path / "checkpoint").awaitTermination()
        remove_last_commit(tmp_path / "checkpoint")
        assert sorted_rows(table.summary(spark)) == [
            *unchanged_rows,
            (1, 2025, *expected),
        ]
    assert sorted_rows(table.cases(spark), "archive_id") == [(2,), (7,)]
    assert sorted_rows(table.quarantine(spark), "archive_id", "status") == [
        (4, "corrupt")
    ]
