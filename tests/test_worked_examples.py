"""Boundary tests for the indicators, using a few synthetic cases with hand-computed results.

Epi week 202502 starts on Sunday 5 January 2025, 202553 on 28 December, and 202601 on 4 January 2026.
"""

from datetime import date

import pytest

from casewatch.queries.catalog import QUERIES
from tests import builders
from tests.builders import (
    CAPITAL,
    FAR_CITY,
    SILENT_SPRING,
    SILENT_TOWN,
    SUBURB,
    VILLAGE,
    make_case,
)
from tests.comparing import assert_same_rows, sorted_rows


def make_snapshot_row(snapshot_date: str) -> dict:
    """Build a row that only sets the snapshot date, with no municipality, epi week or onset date."""
    return {"src_file": "CHIKBR26.csv", "dt_digita": snapshot_date}


def make_weekly_cases(weekly_counts: dict[int, int], **fields) -> list[dict]:
    return [
        make_case(sem_pri=str(week), **fields)
        for week, count in weekly_counts.items()
        for _ in range(count)
    ]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(
        query_name: str, cases: list[dict], predicate: str = "true"
    ) -> list[tuple]:
        dimensions = {
            "region_members": builders.MEMBERS,
            "municipal_population": builders.POPULATION,
        }
        builders.write_tables(
            tmp_path, notifications=builders.case_table(cases), **dimensions
        )
        return sorted_rows(QUERIES[query_name](spark, str(tmp_path)).filter(predicate))

    return run_query


def test_closure_is_on_time_on_day_60_and_late_on_day_61(ask):
    closure_dates = [
        "2025-01-01",
        "2025-03-02",
        "2025-03-03",
        "2024-12-31",
        "2025-02-30",
    ]
    cases = [
        make_case(dt_notific="2025-01-01", dt_encerra=closure_date)
        for closure_date in closure_dates
    ]
    not_yet_due = make_case(dt_notific="2025-01-02", dt_encerra="2025-01-03")
    cases += [not_yet_due, make_snapshot_row("2025-03-02")]
    assert ask("closure_timeliness", cases) == [("AA", 2025, 5, 2, 1, 1, 1, 0.4)]


def test_open_case_is_overdue_from_day_61(ask):
    intervals = [
        ("2025-01-06", None),
        ("2025-01-07", "2025-03-09"),
        ("2025-03-08", "2025-03-08"),
        ("2025-03-03", "2025-03-02"),
    ]
    cases = [
        make_case(dt_notific=opened, dt_encerra=closed) for opened, closed in intervals
    ] + [make_snapshot_row("2025-03-09")]
    assert ask("open_case_backlog", cases, "uf = 'AA' AND epi_week >= '202509'") == [
        ("AA", "202509", 0, 0, 2, 0),
        ("AA", "202510", 1, 1, 2, 1),
        ("AA", "202511", 0, 1, 1, 1),
    ]


def test_reporting_triangle_covers_lags_0_to_28(ask):
    cases = [make_case(delay=days) for days in (-1, 0, 6, 7, 202, 203)]
    assert ask("reporting_triangle", cases) == [
        ("AA", "202502", 0, 2, 2, 0.5),
        ("AA", "202502", 1, 1, 3, 0.75),
        ("AA", "202502", 28, 1, 4, 1.0),
    ]


def test_delay_percentiles_use_nearest_rank(ask):
    cases = [
        make_case(delay=days, dt_notific="2025-01-06")
        for days in (0, 1, 7, 8, 200, 201)
    ]
    assert ask("notifier_timeliness", cases) == [
        (CAPITAL, "notification_to_entry", 4, 53.0, 6, 199, 0.75),
        (CAPITAL, "onset_to_entry", 4, 54.0, 7, 200, 0.5),
        (CAPITAL, "onset_to_notification", 4, 1.0, 1, 1, 1.0),
    ]


def test_incidence_ranking_breaks_ties_by_case_count_then_code(ask):
    residence_codes = [SILENT_TOWN, VILLAGE, SILENT_SPRING, *[SUBURB] * 25]
    cases = [make_case(id_mn_resi=code) for code in residence_codes] + [
        make_case(id_mn_resi=SILENT_TOWN, classi_fin="5")
    ]
    assert ask("top_incidence_municipalities", cases) == [
        ("BB", 2025, 1, SUBURB, "São Brás d'Oeste", 25, 50.0),
        ("BB", 2025, 2, VILLAGE, "Vila Nova", 1, 50.0),
        ("BB", 2025, 3, SILENT_TOWN, "Vila Queda", 1, 50.0),
    ]


def test_cumulative_incidence_resets_after_week_53(ask):
    cases = [
        *make_weekly_cases(
            {202453: 7, 202501: 1, 202553: 2, 202601: 1}, id_mn_resi=VILLAGE
        ),
        make_snapshot_row("2026-01-04"),
    ]
    assert ask(
        "weekly_incidence", cases, f"cod6 = '{VILLAGE}' AND epi_week >= '202552'"
    ) == [
        (VILLAGE, "202552", "Vila Nova", 0, 0, 0.0, 50.0),
        (VILLAGE, "202553", "Vila Nova", 2, 0, 100.0, 150.0),
        (VILLAGE, "202601", "Vila Nova", 1, 0, 50.0, 50.0),
    ]


def test_trend_includes_week_53_without_prior_year_value(ask):
    cases = [
        *make_weekly_cases({202452: 9, 202501: 5, 202550: 2, 202553: 4, 202601: 2}),
        make_snapshot_row("2026-01-04"),
    ]
    assert ask("weekly_trend", cases, "uf = 'AA' AND epi_week >= '202553'") == [
        ("AA", "202553", 4, 1.5, None, None),
        ("AA", "202601", 2, 1.5, 3.0, 5),
    ]


def test_week_53_baseline_falls_back_to_week_52_in_shorter_years(ask):
    cases = [
        *make_weekly_cases({202252: 2, 202352: 4, 202452: 8, 202552: 5, 202553: 6}),
        make_snapshot_row("2025-12-31"),
    ]
    assert ask(
        "endemic_channel", cases, f"cod6 = '{CAPITAL}' AND epi_week >= '202551'"
    ) == [
        (CAPITAL, "202551", 0, 0.0, 0.0, 0.0, "usual"),
        (CAPITAL, "202552", 5, 1.5, 3.0, 5.0, "alert"),
        (CAPITAL, "202553", 6, 1.5, 3.0, 5.0, "epidemic"),
    ]


def test_outbreak_spans_year_boundary_and_ends_at_exactly_twice_the_mean(ask):
    weekly_counts = {202108: 9, 202310: 2, 202552: 4, 202553: 6, 202601: 6, 202602: 4}
    assert ask(
        "outbreak_episodes",
        [*make_weekly_cases(weekly_counts), make_snapshot_row("2026-01-11")],
    ) == [(CAPITAL, "202552", "202601", 3, 16, "202553", 6)]


def test_transitively_linked_duplicates_form_one_cluster(ask):
    notifications = [
        ("2025-01-01", "2025-01-10", "a"),
        ("2025-01-02", "2025-01-10", "a"),
        ("2025-01-02", "2025-01-11", "b"),
        ("2025-01-03", "2025-01-11", "b"),
        ("2025-01-04", "2025-01-11", "NA"),
        ("2025-01-05", "2025-01-11", "NA"),
    ]
    cases = [
        make_case(onset, dt_notific=day, id_unidade=unit, cs_sexo="F", ano_nasc="1980")
        for onset, day, unit in notifications
    ]
    assert ask("duplicate_case_clusters", [*cases, cases[0] | {"cs_sexo": "f"}]) == [
        (CAPITAL, "F", "1980", date(2025, 1, 1), date(2025, 1, 3), 4, 2)
    ]


def test_clinical_profile_counts_only_yes_and_no_as_answers(ask):
    cases = [
        make_case(classi_fin="13", febre=answer)
        for answer in ("1", "2", "9", " 1", None)
    ]
    out_of_region_fields = {"id_municip": FAR_CITY, "id_mn_resi": None}
    out_of_region_cases = [
        make_case(classi_fin="13", febre="1", **out_of_region_fields)
    ] * 2 + [make_case(febre="9", **out_of_region_fields)]
    assert ask(
        "clinical_profile", cases + out_of_region_cases, "finding = 'febre'"
    ) == [
        ("national", "confirmed", "febre", 3, 4, 3, 0.75),
        ("national", "other", "febre", 0, 0, 1, None),
        ("regional", "confirmed", "febre", 1, 2, 3, 0.5),
    ]


def test_adjusted_risk_ratio_removes_age_confounding(ask):
    outcomes = [
        ("4019", "1", "1222"),
        ("4010", "2", "11222222"),
        ("4080", "1", "1111"),
        ("4099", "2", "11"),
    ]
    cases = [
        make_case(nu_idade_n=age, renal=renal, hospitaliz=code)
        for age, renal, codes in outcomes
        for code in codes
    ]
    assert_same_rows(
        ask("comorbidity_risk", cases, "comorbidity = 'renal'"),
        [("renal", 8, 5, 10, 4, 1.5625, 1.0)],
    )


def test_nowcast_divides_by_delay_curve_of_cohorts_at_least_120_days_old(ask):
    history = [("2025-01-01", 1), *[("2025-01-01", 2)] * 3, ("2025-01-02", 0)]
    cases = [
        make_case(*cohort, id_municip=FAR_CITY, id_mn_resi=FAR_CITY)
        for cohort in history
    ]
    cases += [
        make_case("2025-05-01", 0),
        make_case("2025-04-30", 1),
        make_case("2025-04-30", -1),
    ]
    assert ask("nowcast_regional_daily", cases, "age_days <= 2") == [
        (date(2025, 4, 29), 2, 0, 1.0, 0.0),
        (date(2025, 4, 30), 1, 1, 0.25, 4.0),
        (date(2025, 5, 1), 0, 1, 0.0, None),
    ]
