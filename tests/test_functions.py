from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from casewatch.functions import codes, dates, epiweeks, measures, text
from casewatch.operators.timeline import StudyPeriod
from tests.odd_tables import MALFORMED_DATES, to_epi_week


@pytest.fixture
def evaluate(spark):
    def apply(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(df.select("value", function(col("value"))).collect())

    return apply


def test_valid_date_accepts_only_iso_dates_in_range(evaluate):
    valid = ["1677-09-22", "1950-06-01", "2024-02-29", "2262-04-11"]
    parsed = evaluate(
        dates.valid_date,
        [*MALFORMED_DATES, *valid, "2023-02-29", "2262-04-12", "", None],
    )
    assert {value: day for value, day in parsed.items() if day} == {
        value: date.fromisoformat(value) for value in valid
    }


def test_parse_date_accepts_only_specified_formats(evaluate):
    valid = ["05.01.2025", " 05.01.2025\t", "20250105 23:59"]
    invalid = [
        "2025-01-05",
        "05/01/2025",
        "31.02.2025",
        "05.01.2925",
        "x05.01.2025",
        "20250105",
        "",
        None,
    ]
    parsed = evaluate(
        lambda value: dates.parse_date(value, ["DD.MM.YYYY", "YYYYMMDD hh:mm"]),
        valid + invalid,
    )
    assert parsed == dict.fromkeys(valid, date(2025, 1, 5)) | dict.fromkeys(invalid)
    with pytest.raises(ValueError, match="once each"):
        dates.checked_format("dd/MM/yyyy")


def test_week_functions_match_reference_over_forty_years(evaluate):
    days = [date(1995, 12, 20) + timedelta(days=offset) for offset in range(14_700)]
    assert evaluate(epiweeks.epi_week_of, days, "date") == {
        day: to_epi_week(day) for day in days
    }
    assert evaluate(epiweeks.iso_week_of, days, "date") == {
        day: day.strftime("%G%V") for day in days
    }
    week_starts = {to_epi_week(day): day for day in days if day.isoweekday() == 7}
    assert evaluate(epiweeks.week_start, week_starts) == week_starts
    candidates = [
        f"{year}{week_number:02d}"
        for year in range(1996, 2036)
        for week_number in range(56)
    ]
    assert evaluate(epiweeks.is_valid_week, candidates) == {
        week: week in week_starts for week in candidates
    }


def test_epi_week_handles_year_boundaries(evaluate):
    weeks = evaluate(
        epiweeks.epi_week_of,
        [date(2026, 1, 3), date(2026, 1, 4), date(2024, 12, 29)],
        "date",
    )
    assert list(weeks.values()) == ["202553", "202601", "202501"]


@pytest.mark.parametrize(
    ("snapshot", "n_weeks", "last"),
    [
        (None, 0, []),
        (date(2021, 1, 2), 0, []),
        (date(2021, 1, 3), 1, ["202101"]),
        (date(2026, 1, 3), 261, ["202553"]),
    ],
)
def test_study_period_ends_in_snapshot_week(snapshot, n_weeks, last):
    weeks = StudyPeriod(snapshot).weeks
    assert (len(weeks), weeks[-1:]) == (n_weeks, last)


def test_month_ends_bounds_are_inclusive(evaluate):
    start_dates = [date(2024, 1, 31), date(2024, 4, 1)]
    month_ends = evaluate(
        lambda start: dates.month_ends(start, date(2024, 3, 31)), start_dates, "date"
    )
    assert list(month_ends.values()) == [
        [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)],
        None,
    ]


def test_in_region_accepts_both_code_lengths_whitespace_and_numeric_codes(evaluate):
    def is_member(code):
        return text.in_region(code, ["110010"])

    accepted = ["110010", "1100107", "1100109", " 110010 ", "\t\u2003110010.0"]
    rejected = [None, "", "11001", "210010"]
    assert evaluate(is_member, accepted + rejected) == dict.fromkeys(
        accepted, True
    ) | dict.fromkeys(rejected, False)
    assert evaluate(is_member, [110010, 1100107, 11001], "int") == {
        110010: True,
        1100107: True,
        11001: False,
    }


def test_string_array_preserves_quotes_and_backslashes(spark):
    values = ["d'Oeste", "back\\slash", "", "'); --"]
    assert spark.range(1).select(
        text.string_array(values), text.string_array([])
    ).first() == (values, [])


def test_yearly_file_name_uses_two_digit_year(evaluate):
    assert evaluate(text.yearly_file_name, [2026, 2105], "int") == {
        2026: "CHIKBR26.csv",
        2105: "CHIKBR05.csv",
    }
    assert evaluate(
        lambda year: text.yearly_file_name(year, zipped=True), [2026], "int"
    ) == {2026: "CHIKBR26.csv.zip"}


def test_age_years_decodes_unit_prefix(spark):
    expected = {
        "1023": 0,
        "3999": 0,
        "4000": 0,
        "4120": 120,
        "4121": None,
        "0999": None,
        "35": None,
        "+400": None,
    }
    df = spark.createDataFrame([(code,) for code in expected], "nu_idade_n string")
    assert dict(df.select("nu_idade_n", codes.age_years()).collect()) == expected


@pytest.mark.parametrize("scale", [1, 10**9])
def test_percent_rounds_half_to_even(evaluate, scale):
    percentages = evaluate(
        lambda n: measures.percent(n * scale, lit(2000 * scale)),
        [1, 3, 7, 125, 1999],
        "bigint",
    )
    assert percentages == {1: 0.0, 3: 0.2, 7: 0.4, 125: 6.2, 1999: 100.0}


def test_converts_bytes_to_mebibytes(evaluate):
    assert evaluate(measures.mebibytes, [0, 262_144, 1_572_864], "bigint") == {
        0: 0.0,
        262_144: 0.2,
        1_572_864: 1.5,
    }
