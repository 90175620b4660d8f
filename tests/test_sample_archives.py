"""Compare the archive queries with Python reference implementations on the sample table."""

import csv
import hashlib
import io
import re
import zipfile
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime
from itertools import product

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casewatch.functions.epiweeks import VALID_YEARS, weeks_of_year
from casewatch.layout import EXPECTED_YEARS, MISSING_TOKENS, REQUIRED_COLUMNS
from casewatch.queries import ingestion, sql, streams
from tests.builders import HEADER, write_tables
from tests.comparing import assert_same_rows, connect, sort_nulls_last, sorted_rows


@pytest.fixture(scope="module")
def folder(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="module")
def downloads(folder) -> list[dict]:
    """Return each archive, oldest first, with its `audit` and, if valid, its CSV bytes (`table`) and `records`."""
    rows = pq.read_table(folder / "yearly_archives.parquet").to_pylist()
    for row in rows:
        zip_buffer = io.BytesIO(row["zip_data"])
        row["table"], row["audit"] = b"", (
            "corrupt" if row["zip_data"] else "empty_archive",
            None,
            None,
            None,
        )
        if (
            zipfile.is_zipfile(zip_buffer)
            and not (archive := zipfile.ZipFile(zip_buffer)).testzip()
        ):
            csv_names = [
                name for name in archive.namelist() if name.upper().endswith(".CSV")
            ]
            row["audit"] = ("wrong_csv_count", len(csv_names), None, None)
            if len(csv_names) == 1:
                row["table"] = archive.read(csv_names[0])
                row["audit"] = (
                    "ok" if row["table"] else "empty_csv",
                    1,
                    csv_names[0],
                    len(row["table"]),
                )
        row["records"] = list(
            csv.DictReader(io.StringIO(row["table"].decode("utf-8-sig"), newline=""))
        )
    return sorted(rows, key=lambda row: (row["fetched_at"], row["archive_id"]))


@pytest.fixture(scope="module")
def winners(downloads) -> dict:
    return {
        (row["folder_id"], row["file_year"]): row for row in downloads if row["table"]
    }


def test_audit_archives(spark, folder, downloads):
    audit_df = ingestion.audit_archives(spark, str(folder))
    actual = sorted_rows(
        audit_df,
        "archive_id",
        "zip_bytes",
        "status",
        "n_csv",
        "csv_member",
        "csv_bytes",
    )
    assert actual == sorted(
        (row["archive_id"], len(row["zip_data"]), *row["audit"]) for row in downloads
    )


def test_scan_zipped_cases(spark, folder, downloads):
    expected = [
        (row["archive_id"], row["file_name"].removesuffix(".zip"))
        + tuple(
            None if record.get(name) in MISSING_TOKENS else record.get(name)
            for name in HEADER
        )
        for row in downloads
        for record in row["records"]
    ]
    assert sorted_rows(
        ingestion.scan_zipped_cases(spark, str(folder))
    ) == sort_nulls_last(expected)


def test_ingest_yearly_archives(spark, folder, downloads, winners):
    n_invalid, expected = defaultdict(int), []
    for row in downloads:
        n_invalid[row["folder_id"], row["file_year"]] += not row["table"]
    for file_key in {
        (row["folder_id"], year) for row in downloads for year in EXPECTED_YEARS
    }:
        outcome = ("failed" if n_invalid[file_key] else "absent", None, None, None)
        if latest := winners.get(file_key):
            outcome = (
                "landed",
                latest["archive_id"],
                len(latest["table"]),
                hashlib.sha256(latest["table"]).hexdigest(),
            )
        expected.append(
            (
                *file_key,
                f"CHIKBR{file_key[1] - 2000}.csv",
                *outcome,
                n_invalid[file_key],
            )
        )
    assert sorted_rows(
        ingestion.ingest_yearly_archives(spark, str(folder))
    ) == sort_nulls_last(expected)


@pytest.mark.parametrize(
    "query", [streams.stream_archive_ingest, ingestion.download_regressions]
)
def test_selects_latest_valid_downloads(spark, folder, winners, query):
    expected = []
    for file_key, row in winners.items():
        raw_dates = pd.Series(
            [record.get("DT_DIGITA") for record in row["records"]], dtype=object
        )
        entry_dates = (
            pd.to_datetime(raw_dates, format="%Y-%m-%d", errors="coerce")
            .dropna()
            .dt.date
        )
        expected.append(
            (
                *file_key,
                row["archive_id"],
                len(raw_dates),
                max(entry_dates, default=None),
            )
        )
    actual = sorted_rows(
        query(spark, str(folder)),
        "folder_id",
        "file_year",
        "archive_id",
        "n_records",
        "last_entry",
    )
    assert actual == sorted(expected)


def read_csv_header(download: dict) -> set[str]:
    return set(next(csv.reader(download["table"].decode("utf-8-sig").splitlines())))


def filter_accepted_downloads(downloads) -> list[dict]:
    return [
        row
        for row in downloads
        if {name.upper() for name in REQUIRED_COLUMNS} <= read_csv_header(row)
    ]


def parse_case_records(accepted: list[dict]) -> list[dict]:
    records = (
        {name.lower(): record.get(name) for name in HEADER}
        for row in accepted
        for record in row["records"]
    )
    return [
        {
            name: None if text in MISSING_TOKENS else text
            for name, text in record.items()
        }
        for record in records
    ]


def run_sql_queries(
    tmp_path, folder, cases: list[dict], *query_names: str
) -> list[list[tuple]]:
    """Run the reference SQL for each named query, using `cases` as the notifications table."""
    dimensions = {
        name: pq.read_table(folder / f"{name}.parquet")
        for name in ("region_members", "municipal_population")
    }
    table = pa.Table.from_pylist(
        cases, pq.read_schema(folder / "notifications.parquet")
    )
    connection = connect(write_tables(tmp_path, notifications=table, **dimensions))
    return [
        connection.sql(sql.load_statements()[name]).fetchall() for name in query_names
    ]


def parse_iso_date(text: str, formats: list[str]) -> str | None:
    for date_format in formats:
        with suppress(ValueError):
            parsed = datetime.strptime(text, date_format)
            if (
                parsed.strftime(date_format) == text
                and "1677-09-22" <= parsed.date().isoformat() <= "2262-04-11"
            ):
                return parsed.date().isoformat()
    return None


def respelled(case: dict) -> dict:
    trimmed = {name: (text or "").strip() for name, text in case.items()}
    formats = [
        "%Y-%m-%d",
        "%Y%m%d",
        "%d/%m/%Y",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
    ]
    normalized = {
        name: parse_iso_date(trimmed[name], formats)
        for name in ("dt_notific", "dt_sin_pri", "dt_digita", "dt_encerra")
    }
    for name in ("id_municip", "id_mn_resi"):
        normalized[name] = (
            re.fullmatch(r"[0-9]{6,7}(\.0)?", trimmed[name]) and trimmed[name][:6]
        )
    if week := re.fullmatch("(2[01][0-9]{2})-?([0-9]{2})", trimmed["sem_pri"]):
        normalized["sem_pri"] = (
            week[1] + week[2] in weeks_of_year(int(week[1])) and week[1] + week[2]
        )
    return {name: normalized.get(name) or text for name, text in case.items()}


def test_pipeline_end_to_end(spark, tmp_path, folder, winners):
    cases = parse_case_records(accepted := filter_accepted_downloads(winners.values()))
    curve, extract = run_sql_queries(
        tmp_path, folder, cases, "national_delay_curve", "regional_extract"
    )
    published = sorted_rows(ingestion.archives_to_published_outputs(spark, str(folder)))
    assert_same_rows(
        published,
        [(*point, len(accepted), len(cases), len(extract)) for point in curve],
    )


def test_situation_report_uses_cleaned_cases(spark, tmp_path, folder, winners):
    cases = parse_case_records(filter_accepted_downloads(winners.values()))
    repaired = list(map(respelled, cases))
    deduplicated = list({tuple(case.values()): case for case in repaired}.values())
    valid_weeks = {week for year in VALID_YEARS for week in weeks_of_year(year)}
    valid_cases = [
        case
        for case in deduplicated
        if parse_iso_date(case["dt_sin_pri"] or "", ["%Y-%m-%d"])
        and case["sem_pri"] in valid_weeks
    ]
    n_repaired = sum(before != after for before, after in zip(cases, repaired))
    counts = (
        len(cases),
        n_repaired,
        len(cases) - len(deduplicated),
        len(deduplicated) - len(valid_cases),
        len(valid_cases),
    )
    [report] = run_sql_queries(tmp_path, folder, valid_cases, "situation_report")
    published = sorted_rows(ingestion.archives_to_situation_report(spark, str(folder)))
    assert_same_rows(published, [row + counts for row in report])


def test_each_release_matches_full_rebuild(spark, tmp_path, folder, downloads, winners):
    earliest = {
        (row["folder_id"], row["file_year"]): row
        for row in reversed(downloads)
        if row["table"]
    }
    expected = []
    for release_number, files in enumerate([earliest, winners], 1):
        cases = parse_case_records(
            accepted := filter_accepted_downloads(files.values())
        )
        for case, name in product(cases, ["dt_sin_pri", "dt_digita"]):
            case[name] = (
                parse_iso_date(case[name] or "", ["%d/%m/%Y", "%Y%m%d"]) or case[name]
            )
        query_names = (
            "national_delay_curve",
            "regional_extract",
            "silent_municipalities",
        )
        curve, extract, non_reporting = run_sql_queries(
            tmp_path, folder, cases, *query_names
        )
        n_replaced = sum(
            files[file_key] is not earliest[file_key] for file_key in files
        )
        missing_columns = sorted(
            {name for row in accepted for name in set(HEADER) - read_csv_header(row)}
        )
        missing_summary = non_reporting[0][-1] if non_reporting else None, ", ".join(
            missing_columns
        ) or None
        expected += [
            (
                release_number,
                *point,
                len(cases),
                len(extract),
                n_replaced,
                *missing_summary,
            )
            for point in curve
        ]
    assert_same_rows(
        sorted_rows(ingestion.publish_release_history(spark, str(folder))), expected
    )


def test_release_gate_matches_daily_replay(spark, folder, downloads):
    member_codes = set(
        pq.read_table(folder / "region_members.parquet")["cod6"].to_pylist()
    )
    daily_downloads = defaultdict(list)
    landed = defaultdict(dict)
    current_releases = {}
    expected = []
    for row in downloads:
        daily_downloads[row["folder_id"], row["fetched_at"].date()].append(row)

    def parse_case_dates(files: list[dict]) -> list[tuple]:
        raw_dates = (
            [case["dt_sin_pri"] or "", case["dt_digita"] or ""]
            for case in parse_case_records(files)
        )
        return [
            tuple(
                parse_iso_date(text, ["%Y-%m-%d"]) and date.fromisoformat(text)
                for text in pair
            )
            for pair in raw_dates
        ]

    def get_onsets_with_valid_delay(files: list[dict]) -> list[date]:
        return [
            onset
            for onset, entry in parse_case_dates(files)
            if onset and entry and 0 <= (entry - onset).days <= 200
        ]

    for (folder_id, day), fetched in daily_downloads.items():
        landed[folder_id] |= {row["file_year"]: row for row in fetched if row["table"]}
        files = dict(sorted(landed[folder_id].items()))
        accepted = filter_accepted_downloads(files.values())
        missing_years = [year for year in EXPECTED_YEARS if year not in files]
        rejected_years = [year for year, row in files.items() if row not in accepted]
        undated_years = [
            row["file_year"]
            for row in accepted
            if row["records"] and not get_onsets_with_valid_delay([row])
        ]
        n_extract = sum(
            not member_codes.isdisjoint([case["id_municip"], case["id_mn_resi"]])
            for case in parse_case_records(accepted)
        )
        snapshot = max(
            (entry for _, entry in parse_case_dates(accepted) if entry), default=None
        )
        n_base = sum(
            (snapshot - onset).days >= 120
            for onset in get_onsets_with_valid_delay(accepted)
        )
        contents, (released_contents, *release) = [
            row["table"] for row in files.values()
        ], current_releases.get(folder_id, [None] * 5)
        status_conditions = {
            "incomplete": missing_years,
            "missing_column": rejected_years,
            "empty_extract": not n_extract,
        }
        status_conditions |= {
            "no_mature_rows": not n_base,
            "unchanged": contents == released_contents,
            "released": True,
        }
        if (
            status := next(filter(status_conditions.get, status_conditions))
        ) == "released":
            _, *release = current_releases[folder_id] = (
                contents,
                day,
                n_extract,
                n_base,
                snapshot.isoformat(),
            )
        year_lists = (
            ", ".join(map(str, years)) or None
            for years in (missing_years, rejected_years, undated_years)
        )
        expected.append(
            (
                folder_id,
                day,
                sum(not row["table"] for row in fetched),
                *year_lists,
                status,
                *release,
            )
        )
    assert sorted_rows(
        ingestion.gate_scheduled_releases(spark, str(folder))
    ) == sort_nulls_last(expected)
    assert {"incomplete", "unchanged", "released"} <= {row[6] for row in expected}
