"""Tests for CLI commands, their reports and exit codes. The downloads are synthetic."""

import pyarrow.csv
import pytest

from casewatch.cli import main
from casewatch.plans.publish import CURVE_FOLDER, EXTRACT_FOLDER
from tests.builders import (
    HEADER,
    MEMBERS,
    POPULATION,
    make_case,
    make_csv,
    read_published,
    write_files,
    make_zip,
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @name to a path under tmp_path and returns (exit code, stdout)."""
    pyarrow.csv.write_csv(MEMBERS, tmp_path / "members.csv")
    downloads = {
        "CHIKBR23.csv.zip": b"<html>404</html>",
        "CHIKBR24.csv.zip": make_zip({"x.csv": "ID_MUNICIP\n1\n"}),
        "CHIKBR25.csv.zip": make_zip(
            {
                "x.csv": make_csv(
                    [make_case(dt_digita="08/01/2025"), make_case(delay=150)]
                )
            }
        ),
    }
    write_files(tmp_path / "archives", downloads)

    def run(command_line: str) -> tuple[int, str]:
        exit_code = main(
            [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        )
        return exit_code, capsys.readouterr().out

    return run


def test_runs_pipeline_steps_individually(command, tmp_path, caplog):
    exit_code, stdout = command("ingest @archives @landing --years 2023 2024 2025")
    assert exit_code == 1
    assert "did not land: 2023" in caplog.text
    assert "CHIKBR23.csv.zip\tcorrupt" in stdout and "CHIKBR25.csv\tlanded" in stdout

    exit_code, stdout = command(
        "check @landing --members @members.csv --years 2023 2024 2025"
    )
    assert exit_code == 0
    assert (
        "1\tCHIKBR23.csv" in stdout
        and "missing_column\tCHIKBR24.csv\tID_MN_RESI" in stdout
    )

    assert command("land @landing @table --strict")[0] == 1
    assert "CHIKBR24.csv lacks the required column ID_MN_RESI" in caplog.text

    curve_options = "--max-delay 10 --snapshot 2026-01-01 --date-format DD/MM/YYYY"
    exit_code, stdout = command(
        f"publish @landing @out --members @members.csv {curve_options}"
    )
    assert exit_code == 0
    assert "extract_rows\tall\t2.0" in stdout and "CHIKBR24.csv\tID_MN_RESI" in stdout
    expected_last_row = {
        "dias": "10",
        "f": "1.0",
        "n_base": "1",
        "snapshot": "2026-01-01",
    }
    assert read_published(tmp_path / "out" / CURVE_FOLDER)[-1] == expected_last_row


def test_run_fails_on_invalid_files_only_in_strict_mode(command, tmp_path):
    assert command("run @archives @out --members @members.csv --strict")[0] == 1
    assert (
        command("run @archives @out --members @members.csv --strict --years 2024 2025")[
            0
        ]
        == 1
    )
    assert command("run @nowhere @out --members @members.csv")[0] == 1
    assert not (tmp_path / "out").exists()
    assert command("run @archives @out --members @members.csv")[0] == 0
    assert len(read_published(tmp_path / "out" / EXTRACT_FOLDER)) == 2


def test_refresh_updates_outputs_after_new_download_of_one_year(command, tmp_path):
    initial_files = {
        "CHIKBR24.csv": make_csv([make_case("2024-01-01", 5)]),
        "CHIKBR25.csv": make_csv([make_case(febre="old")]),
    }
    for name, files in [
        ("first", initial_files),
        ("later", {"CHIKBR25.csv": make_csv([make_case(delay=130, febre="new")])}),
    ]:
        write_files(tmp_path / name, files)
        assert command(f"land @{name} @table")[0] == 0
        exit_code, stdout = command("refresh @table @state @out --members @members.csv")
    assert exit_code == 0 and "2025\t2\t1\t1\t2" in stdout
    assert sorted(
        row["FEBRE"] for row in read_published(tmp_path / "out" / EXTRACT_FOLDER)
    ) == ["", "new"]
    assert read_published(tmp_path / "out" / CURVE_FOLDER)[0]["n_base"] == "2"


def test_publish_uses_stable_file_names_and_reports_missing_data(
    command, spark, tmp_path
):
    header = [name for name in HEADER if name not in ("FEBRE", "RENAL")]
    write_files(
        tmp_path / "landing", {"CHIKBR25.csv": make_csv([make_case(delay=130)], header)}
    )
    stdout = command("publish @landing @out --members @members.csv")[1]
    assert "CHIKBR25.csv\tFEBRE, RENAL" in stdout and "Vila Queda\t120040" in stdout

    assert command(
        "--reports @reports publish @landing @out --members @members.csv"
    ) == (0, "")
    assert spark.read.parquet(str(tmp_path / "reports" / "silent_members")).count() == 5
    assert [file.name for file in (tmp_path / "out" / CURVE_FOLDER).glob("*.csv")] == [
        "curve.csv"
    ]
    extract_dir = tmp_path / "out" / EXTRACT_FOLDER
    assert (extract_dir / "_parts.txt").read_text().split() == sorted(
        file.name for file in extract_dir.glob("*.csv")
    )


def test_reports_file_with_unexpected_date_format(command, tmp_path, caplog):
    files = {
        "CHIKBR24.csv": make_csv([make_case(dt_digita="08/01/2025")] * 2),
        "CHIKBR25.csv": make_csv([make_case(delay=130)]),
    }
    write_files(tmp_path / "landing", files | {"CHIKBR26.csv": make_csv([])})
    exit_code, stdout = command("publish @landing @out --members @members.csv")
    assert (
        exit_code == 0
        and "# Undated files\nsrc_file\trows_read\n0/CHIKBR24.csv\t2\n\n" in stdout
    )
    assert caplog.text.count("has records but no valid delay") == 1


def test_refresh_preserves_published_curve_settings(command, tmp_path):
    cases = [make_case(dt_digita="08/01/2025"), make_case(dt_digita="20250109")]
    write_files(tmp_path / "landing", {"CHIKBR25.csv": make_csv(cases)})
    format_options = "--date-format DD/MM/YYYY --date-format YYYYMMDD"
    assert (
        command(
            f"publish @landing @out --members @members.csv --max-delay 10 --maturity 4 {format_options}"
        )[0]
        == 0
    )
    published = read_published(tmp_path / "out" / CURVE_FOLDER)
    assert command("land @landing @table")[0] == 0
    assert command("refresh @table @state @out --members @members.csv")[0] == 0
    assert (
        command("refresh @table @state @out --members @members.csv --max-delay 20")[0]
        == 1
    )
    assert read_published(tmp_path / "out" / CURVE_FOLDER) == published
    assert (
        command(
            "refresh @table @state @out --members @members.csv --snapshot 2025-02-01"
        )[0]
        == 0
    )
    assert read_published(tmp_path / "out" / CURVE_FOLDER) == [
        row | {"snapshot": "2025-02-01"} for row in published
    ]


def test_release_situation_cube_and_share_commands(command, tmp_path):
    pyarrow.csv.write_csv(POPULATION, tmp_path / "people.csv")
    assert command("rerelease @archives @history")[0] == 1
    exit_code, stdout = command(
        "release @archives @history --members @members.csv --strict"
    )
    assert exit_code == 1 and "CHIKBR23.csv.zip\tcorrupt" in stdout
    assert command("release @archives @history --members @members.csv")[0] == 0
    assert command("rerelease @archives @history")[0] == 0
    assert (tmp_path / "history" / "current.txt").read_text() == "1\n"

    exit_code, stdout = command(
        "situation @archives @out --members @members.csv --population @people.csv"
    )
    assert exit_code == 0
    assert (
        "CHIKBR23.csv.zip\tcorrupt" in stdout and "CHIKBR24.csv\tID_MN_RESI" in stdout
    )
    assert command("cube @out/clean_cases @cube --members @members.csv")[0] == 0
    assert (tmp_path / "cube" / "a" / "place_role=notifier" / "area=all").is_dir()
    assert (
        command(
            "share @out/clean_cases @open --members @members.csv --min-group-size 2"
        )[0]
        == 0
    )
    assert len(read_published(tmp_path / "open" / "a")) == 2


def test_stream_processes_available_data_and_exits(command, tmp_path, odd_data):
    assert command(f"stream {odd_data} @curve @checkpoint --job curve")[0] == 0
    assert len(read_published(tmp_path / "curve")) == 201


def test_lists_and_runs_named_queries(command, spark, tmp_path, odd_data):
    assert "silent_municipalities" in command("queries")[1]
    assert command(f"query silent_municipalities {odd_data} --output @result")[0] == 0
    assert (
        spark.read.parquet(str(tmp_path / "result")).first().all_names
        == "Vila Queda, Água Parada"
    )
