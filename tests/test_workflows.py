"""Tests for releases, the situation report and the dashboard cube, using synthetic data and hand-computed results."""

import logging

import pytest

from casewatch.errors import (
    EmptyExtractError,
    MissingColumnError,
    MissingInputError,
    NoMatureCasesError,
)
from casewatch.plans import situation
from casewatch.plans.dashboard import publish_cube, read_cube
from casewatch.plans.ingest import audit_folder
from casewatch.plans.releases import (
    CURRENT_CURVE_FILE,
    CURRENT_PARTS_FILE,
    ReleaseHistory,
)
from casewatch.plans.settings import CurveSettings
from tests import builders
from tests.builders import (
    CAPITAL,
    FAR_CITY,
    HEADER,
    SUBURB,
    make_case,
    cases_df,
    make_csv,
    read_published,
)
from tests.comparing import sorted_rows


def write_archive(
    folder, folder_id: int, day: int, cases: list[dict], header: list[str] = HEADER
):
    name = (
        f"folder_id={folder_id}/fetched_at=2026-05-{day:02d}T00_00_00/CHIKBR25.csv.zip"
    )
    return builders.write_files(
        folder, {name: builders.make_zip({"a.csv": make_csv(cases, header)})}
    )


def test_refresh_publishes_one_validated_release_with_previous_settings(
    spark, tmp_path, members, caplog
):
    caplog.set_level(logging.INFO, "casewatch")
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    history = ReleaseHistory(spark, str(output_dir))
    write_archive(
        input_dir,
        1,
        1,
        [make_case(delay=130)],
        [name for name in HEADER if name not in ("FEBRE", "ARTRITE")],
    )
    write_archive(
        input_dir,
        2,
        1,
        [
            make_case(dt_digita="08/01/2025", id_mn_resi=SUBURB),
            make_case(dt_digita=" 20250108"),
        ],
    )
    settings = CurveSettings(date_formats=("DD/MM/YYYY", "YYYYMMDD"))
    assert history.start(audit_folder(spark, input_dir), members, settings) == 1
    assert (
        "1/CHIKBR25.csv lacks the columns ARTRITE, FEBRE" in caplog.text
        and "Vila Queda" in caplog.text
    )

    with pytest.raises(NoMatureCasesError):
        history.refresh(
            audit_folder(spark, write_archive(input_dir, 1, 2, [make_case(delay=5)]))
        )
    assert (history.current(), read_published(output_dir)[0]["n_base"]) == (1, "2")

    audited = audit_folder(
        spark,
        write_archive(
            input_dir, 1, 3, [make_case(dt_digita="20250601"), make_case(delay=1)]
        ),
    )
    assert history.refresh(audited) == 2
    (output_dir / CURRENT_CURVE_FILE).unlink()
    assert history.refresh(audited) == 2
    assert read_published(output_dir)[0]["snapshot"] == "2025-06-01"
    parts = (output_dir / CURRENT_PARTS_FILE).read_text().split()
    assert sum((output_dir / part).read_text().count("\n") - 1 for part in parts) == 4

    non_reporting = "Sem Censo, Vila Nova, Vila Queda, Água Parada"
    assert sorted_rows(history.curves().filter("dias = 3")) == [
        (1, 3, 1 / 2, 2, "2025-05-15", 3, 3, 0, non_reporting, "ARTRITE, FEBRE"),
        (2, 3, 2 / 3, 3, "2025-06-01", 4, 4, 1, non_reporting, None),
    ]


def test_release_logs_missing_inputs_and_raises_in_strict_mode(
    spark, tmp_path, members, caplog
):
    input_dir = write_archive(tmp_path / "in", 1, 1, [make_case(delay=130)])
    lenient, strict = (
        ReleaseHistory(spark, str(tmp_path / "out"), (2024, 2025), is_strict)
        for is_strict in (False, True)
    )
    with pytest.raises(MissingInputError, match="did not land: 2024"):
        strict.start(audit_folder(spark, input_dir), members)
    with pytest.raises(MissingInputError, match="holds no release"):
        strict.curves()
    assert lenient.start(audit_folder(spark, input_dir), members) == 1
    assert "did not land: 2024 (in 1 folder(s)" in caplog.text

    def write_and_audit_prior_year(day: int, text: str):
        name = f"folder_id=1/fetched_at=2026-05-0{day}T00_00_00/CHIKBR24.csv.zip"
        return audit_folder(
            spark,
            builders.write_files(
                tmp_path / "later", {name: builders.make_zip({"a.csv": text})}
            ),
        )

    with pytest.raises(
        MissingColumnError, match="CHIKBR24.csv lacks the required column ID_MN_RESI"
    ):
        strict.refresh(write_and_audit_prior_year(2, "ID_MUNICIP\n1\n"))
    assert strict.current() == 1
    assert (
        strict.refresh(
            write_and_audit_prior_year(3, make_csv([make_case(dt_digita="08/01/2025")]))
        )
        == 2
    )
    assert "1/CHIKBR24.csv has records but no valid delay" in caplog.text


def test_cases_are_normalized_then_deduplicated_then_quarantined(
    spark, tmp_path, members, population
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_archive(
        input_dir,
        1,
        1,
        [
            make_case(),
            make_case(sem_pri="202554"),
            make_case("2024-01-08", sem_pri="202402"),
        ],
    )
    write_archive(
        input_dir,
        2,
        1,
        [
            make_case(id_mn_resi=f"{CAPITAL}7", dt_digita="05/01/2025", febre="NA"),
            make_case(sem_pri="202554"),
        ],
    )
    report = situation.publish_report_from_archives(
        input_dir, output_dir, members, population
    ).report
    assert sorted_rows(report)[0] == (
        CAPITAL,
        "Capital",
        1,
        0,
        0,
        0,
        pytest.approx(1 / 3),
        1,
        1,
        1.0,
        5,
        1,
        2,
        1,
        2,
    )
    quarantine = spark.read.parquet(str(output_dir / situation.QUARANTINE_FOLDER))
    assert sorted_rows(quarantine, "folder_id", "src_file", "reason") == [
        (1, "CHIKBR25.csv", "invalid_week")
    ]
    assert (
        spark.read.parquet(
            str(output_dir / situation.CLEAN_FOLDER / "epi_year=2024")
        ).count()
        == 1
    )

    with pytest.raises(MissingInputError):
        situation.publish_report_from_archives(
            tmp_path / "nowhere", output_dir, members, population
        )
    assert [row["n_cases"] for row in read_published(output_dir)] == ["1", *"00000"]


def test_cube_counts_each_role_separately_and_is_replaced_atomically(
    spark, tmp_path, members
):
    cross_municipality_case = make_case(
        id_mn_resi=SUBURB,
        sem_pri="202553",
        hospitaliz="1",
        nu_idade_n="4080",
        cs_sexo="F",
    )
    cube = publish_cube(
        cases_df(
            spark,
            [cross_municipality_case, make_case(id_mn_resi=None, sem_pri="202453")],
        ),
        members,
        tmp_path,
    )
    totals = cube.filter(
        "area = 'all' AND case_class = 'all' AND sex = 'all' AND age_band = 'all'"
    )
    assert sorted_rows(
        totals.filter("place_role = 'notifier'"),
        "period",
        "n_cases",
        "n_hospitalized",
        "n_cross",
    ) == [
        ("2025", 1, 1, 1),
        ("202553", 1, 1, 1),
        ("all", 2, 1, 2),
        ("unknown", 1, 0, 1),
    ]
    residence_rows = sorted_rows(cube.filter("place_role = 'residence'"))
    assert (len(residence_rows), residence_rows[0]) == (
        48,
        ("residence", SUBURB, "2025", "all", "F", "80+", 1, 1, 0, 1),
    )

    publish_cube(cases_df(spark, [make_case()]), members, tmp_path)
    with pytest.raises(EmptyExtractError):
        publish_cube(
            cases_df(spark, [make_case(id_municip=FAR_CITY, id_mn_resi=FAR_CITY)]),
            members,
            tmp_path,
        )
    assert sorted_rows(read_cube(spark, tmp_path).select("area").distinct()) == [
        (CAPITAL,),
        ("all",),
    ]
