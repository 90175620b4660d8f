"""Tests for the release gate and open data publishing, using synthetic inputs and hand-computed expected results."""

from datetime import date

import pyarrow.csv
import pytest

from casewatch.cli import main
from casewatch.errors import SettingsMismatchError, EmptyExtractError, MissingInputError
from casewatch.plans import gate as gating
from casewatch.plans import open_data
from casewatch.plans.gate import LAST_RUN_FILE, ReleaseGate
from casewatch.sources.archives import list_archives
from tests import builders
from tests.builders import (
    CAPITAL,
    FAR_CITY,
    HEADER,
    SUBURB,
    VILLAGE,
    make_case,
    cases_df,
    make_csv,
    read_published,
)
from tests.comparing import sorted_rows

CSV_2024 = make_csv([make_case("2024-01-07", 3, sem_pri="202402")])
CSV_2025 = make_csv([make_case(delay=2), make_case(sem_pri="202301")])
OUT_OF_REGION_CSV = make_csv(
    [make_case(delay=150, id_municip=FAR_CITY, id_mn_resi=FAR_CITY)]
)
# (folder_id, day, year, CSV content); None simulates a download that returned an HTML error page.
DOWNLOADS = [
    (1, 1, 24, CSV_2024),
    (1, 1, 25, None),
    (1, 2, 25, CSV_2025),
    (1, 3, 25, make_csv([make_case()], [name for name in HEADER if name != "SEM_PRI"])),
    (1, 4, 25, CSV_2025),
    (1, 5, 25, make_csv([make_case(dt_digita="08/01/2025")])),
    (1, 6, 25, OUT_OF_REGION_CSV),
    (2, 1, 24, OUT_OF_REGION_CSV),
    (2, 1, 25, OUT_OF_REGION_CSV),
    (3, 6, 24, "ID_MUNICIP\n1\n"),
]
FIRST_RELEASE = date(2026, 5, 2), 3, 1, "2025-01-07"
EXPECTED_DECISIONS = [
    (1, 1, 1, "2025", None, None, "incomplete", *[None] * 4),
    (1, 2, 0, None, None, None, "released", *FIRST_RELEASE),
    (1, 3, 0, None, "2025", None, "missing_column", *FIRST_RELEASE),
    (1, 4, 0, None, None, None, "unchanged", *FIRST_RELEASE),
    (1, 5, 0, None, None, "2025", "no_mature_rows", *FIRST_RELEASE),
    (1, 6, 0, None, None, None, "released", date(2026, 5, 6), 1, 2, "2025-06-04"),
    (2, 1, 0, None, None, None, "empty_extract", *[None] * 4),
    (3, 6, 0, "2025", "2024", None, "incomplete", *[None] * 4),
]


def write_downloads(base_dir, downloads: list[tuple]):
    paths = (
        f"folder_id={n}/fetched_at=2026-05-0{day}T23_30_00/CHIKBR{year}.csv.zip"
        for n, day, year, _ in downloads
    )
    contents = (
        builders.make_zip({f"{day}.csv": text}) if text else b"<html>"
        for _, day, _, text in downloads
    )
    return builders.write_files(base_dir, dict(zip(paths, contents)))


def decisions_by_day(decisions) -> list[tuple]:
    return [
        (folder_id, run_date.day, *rest)
        for folder_id, run_date, *rest in sorted_rows(decisions)
    ]


def stop(*_) -> None:
    raise InterruptedError


def test_gate_command_blocks_invalid_candidates_and_reports_reasons(
    spark, tmp_path, capsys, caplog
):
    pyarrow.csv.write_csv(builders.MEMBERS, tmp_path / "members.csv")
    args = (
        write_downloads(tmp_path / "in", DOWNLOADS),
        tmp_path / "out",
        "--members",
        tmp_path / "members.csv",
    )
    for _ in range(2):
        assert main(["gate", *map(str, args), "--years", "2024", "2025"]) == 1
    assert (tmp_path / "out" / LAST_RUN_FILE).read_text() == "1\n"
    stdout = capsys.readouterr().out
    assert (
        "CHIKBR25.csv.zip\tcorrupt" in stdout
        and "CHIKBR24.csv.zip\tID_MN_RESI" in stdout
    )
    assert (
        "folder 3 on 2026-05-06: incomplete; absent years 2025; rejected files of 2024"
        in caplog.text
    )
    assert (
        "2026-05-05T23_30_00/CHIKBR25.csv.zip has records but no valid delay"
        in caplog.text
    )
    assert "fewer than 1000 mature cases" in caplog.text

    gate = ReleaseGate(spark, str(tmp_path / "out"))
    assert decisions_by_day(gate.decisions()) == EXPECTED_DECISIONS
    since, extract, curve = gate.current_release(1)
    assert (since.day, sorted_rows(extract, "sem_pri"), sorted_rows(curve)[3]) == (
        6,
        [("202402",)],
        (3, 0.5, 2, "2025-06-04"),
    )
    assert all(
        "/folder_id=1/run_date=2026-05-06/" in file
        for file in extract.inputFiles() + curve.inputFiles()
    )
    previous_extract = read_published(
        tmp_path / "out/runs/1/extracts/folder_id=1/run_date=2026-05-02"
    )
    assert [row["SEM_PRI"] for row in previous_extract] == [
        "202301",
        "202402",
        "202502",
    ]
    with pytest.raises(MissingInputError):
        gate.current_release(2)


def test_interrupted_runs_and_late_arriving_archives_yield_same_releases(
    spark, tmp_path, members, monkeypatch
):
    gate = ReleaseGate(spark, str(tmp_path / "out"), (2024, 2025))
    with pytest.raises(MissingInputError):
        gate.decisions()
    first_batch = list_archives(
        spark,
        write_downloads(
            tmp_path / "first", [DOWNLOADS[0], DOWNLOADS[4], *DOWNLOADS[7:]]
        ),
    )
    late_batch = list_archives(
        spark, write_downloads(tmp_path / "later", DOWNLOADS[1:4] + DOWNLOADS[5:7])
    )
    gate.judge(first_batch, members)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gating, "write_csv", stop)
        gate.judge(late_batch, members)
    assert gate.current_release(1).since.day == 4

    # Archives processed by earlier runs are never re-read, so corrupting one has no effect.
    write_downloads(tmp_path / "first", [(*DOWNLOADS[0][:3], None)])
    assert decisions_by_day(gate.judge(late_batch, members)) == EXPECTED_DECISIONS
    assert sorted_rows(gate.current_release(1).extract, "sem_pri") == [("202402",)]
    with pytest.raises(SettingsMismatchError):
        gate.judge(late_batch, members.limit(3))


def test_day_with_only_an_error_page_is_marked_incomplete(spark, tmp_path, members):
    gate = ReleaseGate(spark, str(tmp_path / "out"), (2024, 2025))
    decisions = gate.judge(
        list_archives(spark, write_downloads(tmp_path / "in", [(1, 1, 25, None)])),
        members,
    )
    assert decisions_by_day(decisions) == [
        (1, 1, 1, "2024, 2025", None, None, "incomplete", *[None] * 4)
    ]


def test_cases_are_published_at_lowest_k_anonymous_generalization_level(
    spark, tmp_path, members, monkeypatch
):
    demographics = {"cs_sexo": "F", "nu_idade_n": "4034"}
    cases = [
        *(make_case(**demographics, febre=answer) for answer in "112"),
        *(make_case(**demographics, sem_pri=week) for week in ("202503", "202504")),
        *(
            make_case(**demographics, id_mn_resi=residence)
            for residence in (SUBURB, VILLAGE)
        ),
        *(make_case(id_mn_resi=None, sem_pri="202554", cs_sexo=sex) for sex in "FM"),
        *(
            make_case(sem_pri="202402", src_file=f"copy {i}", febre=[None, "NA"][i % 2])
            for i in range(9)
        ),
    ]
    open_df, n_suppressed = open_data.publish_open_cases(
        cases_df(spark, cases), members, tmp_path, min_group_size=2
    )
    assert n_suppressed == 9
    assert [row[:5] for row in sorted_rows(open_df)] == [
        *[(0, CAPITAL, "202502", "30-39", "F")] * 3,
        *[(1, CAPITAL, "2025", "30-39", "F")] * 2,
        *[(2, "BB", "2025", "30-39", "F")] * 2,
        *[(3, "other", "unknown", "all", "all")] * 2,
    ]
    published = [tuple(row.values()) for row in read_published(tmp_path / "a")]
    assert published == sorted(published) and {len(row) for row in published} == {26}

    with pytest.raises(EmptyExtractError):
        open_data.publish_open_cases(cases_df(spark, []), members, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(open_data, "write_csv", stop)
        open_data.publish_open_cases(cases_df(spark, cases), members, tmp_path)
    assert open_data.read_open_cases(spark, tmp_path).count() == 9
    open_df, n_suppressed = open_data.publish_open_cases(
        cases_df(spark, cases), members, tmp_path, min_group_size=6
    )
    assert (open_df.count(), n_suppressed) == (0, 18)
