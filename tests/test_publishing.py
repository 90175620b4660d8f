"""Tests for the published extract and delay curve, using two synthetic files with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from casewatch.errors import (
    EmptyExtractError,
    MissingColumnError,
    NoMatureCasesError,
    UnsafeOverwriteError,
)
from casewatch.operators.delay import CurveRules
from casewatch.operators.extract import EXTRACT_COLUMNS, regional_extract
from casewatch.plans.publish import (
    CURVE_FOLDER,
    EXTRACT_FOLDER,
    publish_curve,
    publish_extract,
    read_extract,
)
from casewatch.plans.regions import publish_regions, read_regions
from casewatch.plans.surveillance_run import run_from_files
from tests.builders import (
    CAPITAL,
    FAR_CITY,
    make_case,
    cases_df,
    make_csv,
    read_all_files,
    read_published,
    write_files,
)
from tests.comparing import sorted_rows

# CS_RACA labels each row. The second file has a different column order and no FEBRE column.
YEARLY_FILES = {
    "CHIKBR25.csv": """\
NU_ANO,SEM_PRI,DT_SIN_PRI,DT_DIGITA,ID_MUNICIP,ID_MN_RESI,FEBRE,CS_RACA,EXTRA
2025,202502,2025-01-05,2025-01-05,110010,110010,1,delay 0,x
2025,202502,2025-01-05,2025-01-12,110010,120020,2,two members,x
2025,202502,2025-01-05,2025-07-24,210010,120030,1,delay 200,x
2025,202502,2025-01-05,2025-07-25,130060,210010,1,delay 201,x
2025,202452,2024-12-28,2024-12-27,110010,,NA,negative delay,x
2025,202502,2025-01-05,2025-01-12,210010,210010,1,outside,x
2025,,2025-02-30,2025-03-01,110010,110010,1,no week,x
2025,202502,2025-01-05,,1200407,1200407,1,seven digits,x
""",
    "CHIKBR26.csv": """\
ID_MN_RESI,ID_MUNICIP,SEM_PRI,NU_ANO,DT_DIGITA,DT_SIN_PRI,CS_RACA
120020,110010,202553,2026,2026-01-17,2026-01-03,week 53
210010,210010,202610,2026,2026-04-04,2026-03-14,120 days old
110010,110010,202611,2026,2026-03-16,2026-03-15,119 days old
,,,2026,2026-07-12,,sets the snapshot
""",
}


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return write_files(
        tmp_path_factory.mktemp("out"),
        {f"{EXTRACT_FOLDER}/part-earlier.csv": "CS_RACA\nstale\n"},
    )


@pytest.fixture(scope="module")
def publication(spark, tmp_path_factory, members, output):
    return run_from_files(
        spark, write_files(tmp_path_factory.mktemp("in"), YEARLY_FILES), output, members
    )


def test_extract_is_labelled_and_sorted(publication, output):
    rows = read_published(output / EXTRACT_FOLDER)
    assert list(rows[0]) == [name.upper() for name in EXTRACT_COLUMNS]
    assert [row["ANO_EPI"] + row["SE"] for row in rows] == [
        "202452",
        *["202502"] * 4,
        "202553",
        "202611",
        "",
    ]
    assert {
        row["CS_RACA"]: (row["FEBRE"], *list(row.values())[-4:]) for row in rows
    } == {
        "delay 0": ("1", "Capital", "Capital", "AA", "0"),
        "two members": ("2", "Capital", "São Brás d'Oeste", "BB", "1"),
        "delay 200": ("1", "", "Vila Nova", "BB", "1"),
        "delay 201": ("1", "Sem Censo", "", "", "1"),
        "negative delay": ("", "Capital", "", "", "1"),
        "no week": ("1", "Capital", "Capital", "AA", "0"),
        "week 53": ("", "Capital", "São Brás d'Oeste", "BB", "1"),
        "119 days old": ("", "Capital", "Capital", "AA", "0"),
    }


def test_curve_is_single_file_built_from_mature_cases(publication, output):
    assert len(list((output / CURVE_FOLDER).glob("*.csv"))) == 1
    cumulative_counts = [1] * 7 + [3] * 7 + [4] * 7 + [5] * 179 + [6]
    assert read_published(output / CURVE_FOLDER) == [
        {"dias": str(day), "f": str(n / 6), "n_base": "6", "snapshot": "2026-07-12"}
        for day, n in enumerate(cumulative_counts)
    ]


def test_report_includes_metrics_for_every_file(publication):
    file_2025 = "0/CHIKBR25.csv"
    file_2026 = "0/CHIKBR26.csv"
    expected = {
        "rows_read": {file_2025: 8, file_2026: 4},
        "rows_regional": {file_2025: 6, file_2026: 2},
        "year_mismatch": {file_2025: 2, file_2026: 1},
        "columns_absent": {file_2025: 35, file_2026: 36},
        "extract_rows": {"all": 8},
        "valid_delays": {"all": 7},
        "mature_rows": {"all": 6},
        "snapshot": {"2026-07-12": None},
        "epi_year_rows": {"2024": 1, "2025": 5, "2026": 1},
        "entered_pct": {
            "7": 50,
            "14": 400 / 6,
            "21": 500 / 6,
            "28": 500 / 6,
            "42": 500 / 6,
        },
        "silent_member": {"120040": 1, "120050": 1},
    }
    flattened = {
        (metric, item): value
        for metric, items in expected.items()
        for item, value in items.items()
    }
    assert {
        (metric, item): value for metric, item, value in sorted_rows(publication.report)
    } == pytest.approx(flattened)


@pytest.mark.parametrize(
    ("row", "error"),
    [
        (
            make_case(delay=150, id_municip=FAR_CITY, id_mn_resi=f"{CAPITAL}7"),
            EmptyExtractError,
        ),
        (make_case(delay=119), NoMatureCasesError),
        (make_case(delay=None), NoMatureCasesError),
    ],
)
def test_failed_validation_preserves_existing_outputs(
    spark, tmp_path, members, row, error
):
    existing_files = {
        f"{EXTRACT_FOLDER}/part-0.csv": b"extract",
        f"{CURVE_FOLDER}/part-0.csv": b"curve",
    }
    output = write_files(tmp_path / "out", existing_files)
    with pytest.raises(error):
        run_from_files(
            spark,
            write_files(tmp_path / "in", {"CHIKBR25.csv": make_csv([row])}),
            output,
            members,
        )
    assert read_all_files(output) == existing_files


@pytest.mark.parametrize("target", [".", "folder_id=1", "folder_id=1/CHIKBR25.csv"])
def test_output_path_with_unrelated_files_is_not_overwritten(spark, tmp_path, target):
    write_files(tmp_path, {"folder_id=1/CHIKBR25.csv": "precious"})
    with pytest.raises(UnsafeOverwriteError):
        publish_curve(cases_df(spark, [make_case(delay=120)]), tmp_path / target)
    assert read_all_files(tmp_path) == {"folder_id=1/CHIKBR25.csv": b"precious"}


def test_published_values_round_trip(spark, tmp_path, members):
    values = [" padded ", "a,b", '"', 'say "hi"', "\\", '\\"', "#", "São", "007"]
    values += ["two\nlines", "two\r\nlines", "ends\r"]
    published_df = publish_extract(
        cases_df(spark, [make_case(nu_ano=value) for value in values]),
        members,
        tmp_path,
    )
    assert sorted(row["NU_ANO"] for row in read_published(tmp_path)) == sorted(values)
    assert (
        sorted_rows(published_df, "nu_ano")
        == sorted_rows(read_extract(spark, tmp_path), "nu_ano")
        == sorted(zip(values))
    )


def test_extract_allows_missing_columns_only_if_optional(spark, members):
    header = ["ID_MUNICIP", "ID_MN_RESI", "SEM_PRI", "NU_ANO"]
    minimal_df = spark.createDataFrame([(CAPITAL, CAPITAL, "2025", "2025")], header)
    extract_df = regional_extract(minimal_df.withColumn("FEBRE", lit("NA")), members)
    assert extract_df.columns == list(EXTRACT_COLUMNS)
    assert sorted_rows(extract_df, "febre", "mialgia", "ano_epi", "se") == [
        (None, None, "2025", None)
    ]
    with pytest.raises(MissingColumnError, match="sem_pri"):
        regional_extract(minimal_df.drop("SEM_PRI"), members)


def test_duplicate_members_do_not_duplicate_cases(spark, members):
    assert (
        regional_extract(cases_df(spark, [make_case()]), members.union(members)).count()
        == 1
    )


@pytest.mark.parametrize(("n_mature", "warns"), [(999, True), (1000, False)])
def test_warns_on_small_sample_size(spark, tmp_path, caplog, n_mature, warns):
    publish_curve(cases_df(spark, [make_case(delay=120)] * n_mature), tmp_path)
    assert ("may be unstable" in caplog.text) == warns


def test_curve_respects_custom_rules_and_snapshot(spark, tmp_path):
    input_df = cases_df(
        spark,
        [
            make_case(delay=0),
            make_case(delay=2),
            make_case(delay=3),
            make_case("2025-01-06", 1),
            make_case(delay=900),
        ],
    )
    curve_df = publish_curve(
        input_df,
        tmp_path,
        CurveRules(maturity=10, max_delay=2),
        snapshot=date(2025, 1, 15),
    )
    assert sorted_rows(curve_df) == [
        (day, fraction, 2, "2025-01-15") for day, fraction in enumerate([0.5, 0.5, 1.0])
    ]


def test_output_is_partitioned_by_region_and_fully_overwritten(spark, tmp_path):
    input_df = cases_df(
        spark, [make_case(febre="home"), make_case(febre="away", id_mn_resi=FAR_CITY)]
    )
    catalog_df = spark.createDataFrame(
        [("Sertão/Sul", CAPITAL), ("Litoral", FAR_CITY)], "regiao string, cod6 string"
    )
    publish_regions(input_df, catalog_df, tmp_path)
    assert sorted_rows(read_regions(spark, tmp_path, "Sertão/Sul"), "febre") == [
        ("away",),
        ("home",),
    ]
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "region_key=Litoral")), "febre"
    ) == [("away",)]
    publish_regions(input_df, catalog_df.filter("regiao = 'Litoral'"), tmp_path)
    assert sorted_rows(read_regions(spark, tmp_path), "regiao") == [("Litoral",)]
