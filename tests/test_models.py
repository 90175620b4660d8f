"""Tests that validate fitted models against brute-force searches, known parameters and held-out data."""

import math
from datetime import date
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from casewatch.dataset import Dataset
from casewatch.errors import UnsettledFitError
from casewatch.models import delay_distribution, forecast, interval_nowcast
from casewatch.models.clinical_pictures import symptom_clusters, weighted_k_means
from casewatch.models.fitting import FitWarning, maximize
from casewatch.models.smoothing import fit_gamma_prior
from casewatch.queries import estimates, sql
from casewatch.queries.catalog import QUERIES
from tests.builders import make_case, cases_df
from tests.comparing import assert_same_rows, connect, sorted_rows
from tests.odd_tables import write_edge_case_tables

SYMPTOM_LIST = "[febre, mialgia, cefaleia, artralgia, artrite, exantema, dor_retro, nausea, vomito, conjuntvit]"
SYMPTOM_DIGITS = (
    f"array_to_string([IF(answer = '1', 1, 0) FOR answer IN {SYMPTOM_LIST}], '')"
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic(request, sample_data) -> str:
    return str(sample_data / request.param)


def run_sql(data_dir: str, statement: str):
    return connect(data_dir).sql(sql.with_shared_ctes(statement))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def assert_is_local_maximum(objective, point, limits=(0, math.inf)):
    for x_scale in (0.5, 0.999, 1, 1.001, 2):
        for y_scale in (0.5, 0.999, 1, 1.001, 2):
            if limits[0] <= point[0] * x_scale <= limits[1]:
                assert (
                    objective(point[0] * x_scale, point[1] * y_scale)
                    <= objective(*point) + 1e-7
                )


def test_smoothing_uses_maximum_likelihood_prior(spark, data_dir):
    smoothed = estimates.smoothed_incidence(spark, data_dir).toPandas()
    counts = run_sql(
        data_dir,
        """SELECT cod6, epi_year, populacao, sum(n_cases)::BIGINT AS n_cases FROM municipal_weeks WHERE populacao > 0
           GROUP BY cod6, epi_year, populacao QUALIFY sum(sum(n_cases)) OVER (PARTITION BY epi_year) > 0""",
    ).df()
    merged = smoothed.merge(counts)
    assert len(merged) == len(smoothed) == len(counts)
    for _, group in merged.groupby("epi_year"):
        shape, rate = fit_gamma_prior(
            group.n_cases.to_numpy(float), group.populacao.to_numpy(float)
        )
        assert np.allclose(group.raw_incidence, 1e5 * group.n_cases / group.populacao)
        assert np.allclose(
            group.smoothed_incidence,
            1e5 * (group.n_cases + shape) / (group.populacao + rate),
            rtol=1e-4,
        )
        observations = list(zip(group.n_cases, group.populacao))

        def log_likelihood(a, b, observations=observations):
            return sum(
                math.lgamma(n + a)
                - math.lgamma(a)
                + a * math.log(b / (b + size))
                + n * math.log(size / (b + size))
                for n, size in observations
            )

        assert_is_local_maximum(log_likelihood, (shape, rate), limits=(0.01, 1000))


@pytest.mark.parametrize(
    ("counts", "limit"), [([5.0] * 500, 1000), ([0.0] * 499 + [900.0], 0.01)]
)
def test_gamma_prior_shape_is_bounded(counts, limit):
    shape, rate = fit_gamma_prior(np.array(counts), np.full(500, 1000.0))
    assert (shape, shape / rate) == pytest.approx(
        (limit, np.mean(counts) / 1000), rel=1e-5
    )


def test_gamma_prior_fit_is_stable_for_large_counts():
    risks = np.random.default_rng(1).gamma(2.0, 1.0, 2000)
    populations = np.ones(2000)
    shape_1e6, shape_1e12 = (
        fit_gamma_prior(np.rint(risks * scale), populations)[0] for scale in (1e6, 1e12)
    )
    assert shape_1e6 == pytest.approx(2, rel=0.1)
    assert shape_1e12 == pytest.approx(shape_1e6, rel=1e-4)


def test_delay_fits_maximize_likelihood(spark, data_dir):
    delays_sql = """SELECT notifying_uf, list([delay, least(200, snapshot - onset)]) FROM cases
                  WHERE timed AND notifying_uf IS NOT NULL
                  GROUP BY notifying_uf HAVING count(*) >= 100 AND count(DISTINCT delay) >= 3"""
    delays_by_state = dict(run_sql(data_dir, delays_sql).fetchall())
    for fit in estimates.fit_delay_distribution(spark, data_dir).collect():
        rows = delays_by_state.pop(fit.uf)

        def log_likelihood(median, sigma, rows=rows):
            cdf = [
                0,
                *(
                    NormalDist(math.log(median), sigma).cdf(math.log(day))
                    for day in range(1, 202)
                ),
            ]
            return sum(
                math.log((cdf[d + 1] - cdf[d]) / cdf[h + 1] + 1e-300) for d, h in rows
            )

        assert fit.n_rows == len(rows)
        assert_is_local_maximum(log_likelihood, (fit.median_days, fit.sigma))
    assert not delays_by_state


def test_lognormal_fit_recovers_parameters_under_heavy_truncation():
    rng = np.random.default_rng(1)
    delays = rng.lognormal(math.log(30), 0.8, 400_000).astype(int)
    horizons = rng.integers(0, 60, 400_000)
    marginal_counts = (
        np.bincount(days[delays <= horizons], minlength=60)
        for days in (delays, horizons)
    )
    assert delay_distribution.fit_truncated_lognormal(
        np.arange(60), *marginal_counts
    ) == pytest.approx((30, 0.8), rel=0.03)


def test_bootstrap_band_matches_resampled_quantiles(spark, data_dir):
    band = (
        estimates.regional_curve_bootstrap(spark, data_dir)
        .toPandas()
        .sort_values("dias")
    )
    mature = run_sql(data_dir, "SELECT delay, regional FROM cases WHERE mature").df()
    regional, national = (
        np.bincount(pdf.delay, minlength=201)
        for pdf in (mature[mature.regional], mature)
    )
    n = regional.sum()
    assert (band.n_base == n).all()
    assert np.allclose(band.f_region, regional.cumsum() / n)
    assert np.allclose(band.f_national, national.cumsum() / national.sum())
    resampled = (
        np.random.default_rng(1).multinomial(n, regional / n, 20_000).cumsum(axis=1) / n
    )
    tolerance = 1.01 / n + 0.1 * np.sqrt(band.f_region * (1 - band.f_region) / n)
    assert (
        abs(band.band_low - np.quantile(resampled, 0.025, axis=0)) <= tolerance
    ).all()
    assert (
        abs(band.band_high - np.quantile(resampled, 0.975, axis=0)) <= tolerance
    ).all()


def test_cluster_inertia_is_no_worse_than_any_two_symptom_split(spark, data_dir):
    clusters = estimates.symptom_clusters(spark, data_dir).toPandas()
    all_answered = f"len([1 FOR answer IN {SYMPTOM_LIST} IF answer IN ('1', '2')]) = 10"
    patterns = run_sql(
        data_dir,
        f"SELECT {SYMPTOM_DIGITS}, count(*) FROM cases WHERE probable AND {all_answered} GROUP BY ALL",
    )
    assert_same_rows(zip(clusters.symptoms, clusters.n_cases), patterns.fetchall())
    case_rows = clusters.loc[clusters.index.repeat(clusters.n_cases)]
    points = pd.DataFrame(map(list, case_rows.symptoms)).astype(int)
    labels = case_rows.cluster_no.to_numpy()

    def inertia(assignments):
        return (
            ((points - points.groupby(assignments).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert set(labels) == {0, 1, 2, 3}
    assert (
        inertia(labels)
        <= min(inertia(2 * points[a] + points[b]) for a, b in combinations(points, 2))
        + 1e-6
    )
    distances = (
        (points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert np.allclose(distances[np.arange(len(labels)), labels], distances.min(axis=1))


@pytest.mark.parametrize("n_points", [1, 4, 5])
def test_k_means_produces_no_empty_clusters(spark, n_points):
    points = spark.createDataFrame(
        [(1 << axis, axis + 1) for axis in range(n_points)], ["bits", "weight"]
    )
    assert {row.cluster_no for row in weighted_k_means(points, 10, 4).collect()} == set(
        range(min(n_points, 4))
    )


def test_clusters_are_independent_of_partitioning(spark, odd_data):
    cases = Dataset(spark, odd_data).cases
    assert sorted_rows(symptom_clusters(cases)) == sorted_rows(
        symptom_clusters(cases.repartition(5))
    )


def test_fit_raises_on_non_convergence_and_warns_at_bound():
    with pytest.raises(UnsettledFitError, match="did not settle"):
        maximize(lambda point: point[0], [(0.0,)], [0.0], [np.inf])
    with pytest.warns(FitWarning, match="bound"):
        delay_distribution.fit_truncated_lognormal(
            np.array([0, 1, 200]), np.array([99, 1, 99]), np.array([0, 0, 199])
        )


def test_convergence_error_in_task_propagates_to_driver(spark):
    def fit(pdf):
        return pdf.assign(
            id=maximize(lambda point: point[0], [(0.0,)], [0.0], [np.inf])[0]
        )

    with pytest.raises(PythonException, match="UnsettledFitError"):
        spark.range(1).groupBy("id").applyInPandas(fit, "id double").collect()


def test_confirmation_scores_are_calibrated_and_meet_baseline_auc(spark, realistic):
    result = estimates.confirmation_model(spark, realistic)
    cases = run_sql(
        realistic,
        f"""SELECT sem_pri, id_mn_resi, {SYMPTOM_DIGITS} AS symptoms,
                   CASE classi_fin WHEN '13' THEN 1 WHEN '5' THEN 0 END AS label
            FROM notifications SEMI JOIN study_weeks ON epi_week = sem_pri""",
    )
    assert_same_rows(
        sorted_rows(result.drop("p_confirmed")),
        cases.filter("sem_pri >= '202501'").fetchall(),
    )
    train = cases.filter("sem_pri < '202501'").df()
    scored = result.toPandas().dropna(subset="label")
    baseline = scored.symptoms.map(train.groupby("symptoms").label.mean()).fillna(
        train.label.mean()
    )
    assert scored.p_confirmed.mean() == pytest.approx(scored.label.mean(), abs=0.05)
    assert area_under_curve(scored.label, scored.p_confirmed) >= area_under_curve(
        scored.label, baseline
    )


def test_admission_scores_are_calibrated_and_beat_comorbidity_count_baseline(
    spark, realistic
):
    result = estimates.hospitalization_risk_model(spark, realistic)
    expected_sql = """SELECT sem_pri, age,
                     len([1 FOR answer IN [hipertensa, diabetes, renal, auto_imune, hepatopat, acido_pept, hematolog]
                          IF answer = '1']),
                     CASE hospitaliz WHEN '1' THEN 1 WHEN '2' THEN 0 END
              FROM cases WHERE probable AND study_week >= '202501'"""
    assert_same_rows(
        sorted_rows(result.drop("p_admitted")),
        run_sql(realistic, expected_sql).fetchall(),
    )
    scored = result.toPandas().dropna(subset="label")
    assert scored.p_admitted.between(0, 1).all()
    assert 0.7 <= scored.p_admitted.mean() / scored.label.mean() <= 1.4
    assert area_under_curve(scored.label, scored.p_admitted) > area_under_curve(
        scored.label, scored.n_comorbidities
    )


def test_predicted_delays_beat_median_baseline(spark, realistic):
    result = estimates.entry_delay_model(spark, realistic)
    mature = run_sql(
        realistic,
        """SELECT id_municip, onset, delay FROM notifications
           NATURAL JOIN (SELECT DISTINCT dt_sin_pri, dt_digita, onset, delay FROM cases WHERE mature)""",
    )
    assert_same_rows(
        sorted_rows(result.drop("predicted_days")),
        mature.filter("year(onset) >= 2025").fetchall(),
    )
    scored = result.toPandas()
    median = mature.filter("year(onset) < 2025").df().delay.median()
    assert scored.predicted_days.between(0, 200).all()
    assert (scored.predicted_days - scored.delay_days).abs().mean() < 0.95 * (
        median - scored.delay_days
    ).abs().mean()


def test_forecasts_beat_naive_baseline(spark, realistic):
    result = estimates.weekly_case_forecast(spark, realistic)
    expected_sql = """SELECT uf, epi_week, sum(n_cases), lag(sum(n_cases), 2) OVER (PARTITION BY uf ORDER BY epi_week)
               FROM municipal_weeks GROUP BY uf, epi_week QUALIFY epi_week LIKE '2025%'"""
    assert_same_rows(
        sorted_rows(result.drop("forecast")),
        run_sql(realistic, expected_sql).fetchall(),
    )
    errors = result.selectExpr(
        "sum(abs(forecast - n_actual)) model", "sum(abs(n_naive - n_actual)) naive"
    ).first()
    assert errors.model < 0.9 * errors.naive


def test_forecasts_have_no_leakage_from_last_two_weeks(spark, sample_data):
    data = Dataset(spark, sample_data / "sf0.01")
    with_future, without_future = (
        forecast.forecast_year(cases, data.population, data.period, 2025).where(
            "epi_week = '202501'"
        )
        for cases in (data.cases, data.cases.where("sem_pri <= '202451'"))
    )
    assert_same_rows(
        sorted_rows(with_future, "uf", "forecast"),
        sorted_rows(without_future, "uf", "forecast"),
    )


def test_nowcast_intervals_are_accurate_and_narrow(spark, realistic):
    result = estimates.probabilistic_nowcast(spark, realistic)
    expected_sql = """SELECT uf, sunday, count(*) FILTER (entry <= '2025-04-12'), count(entry) FROM states
                JOIN all_weeks ON sunday BETWEEN '2025-02-16' AND '2025-04-06'
                LEFT JOIN (FROM cases WHERE timed) ON notifying_uf = uf AND onset - sunday BETWEEN 0 AND 6
                GROUP BY uf, sunday"""
    assert_same_rows(
        sorted_rows(result, "uf", "week_start", "n_known", "n_final"),
        run_sql(realistic, expected_sql).fetchall(),
    )
    nowcasts = result.toPandas()
    n_unreported = (nowcasts.n_final - nowcasts.n_known).sum()
    assert (
        nowcasts[["n_known", "band_low", "estimate", "band_high"]]
        .diff(axis=1)
        .iloc[:, 1:]
        >= 0
    ).all(axis=None)
    assert (nowcasts.estimate - nowcasts.n_final).abs().sum() < 0.7 * n_unreported
    assert (
        nowcasts.n_final.between(nowcasts.band_low, nowcasts.band_high).mean() >= 0.85
    )
    assert (nowcasts.band_high - nowcasts.band_low).sum() <= 3 * n_unreported


def test_nowcasts_ignore_cases_entered_after_as_of_date(spark, sample_data):
    data = Dataset(spark, sample_data / "sf0.01")
    with_future, without_future = (
        interval_nowcast.nowcast_with_intervals(
            cases, data.population, date(2025, 4, 12)
        ).drop("n_final")
        for cases in (data.cases, data.cases.where("dt_digita <= '2025-04-12'"))
    )
    assert_same_rows(sorted_rows(with_future), sorted_rows(without_future))


def test_nowcasts_use_all_historical_cohorts(spark, population):
    recent = [make_case("2024-10-01", 0)] * 20 + [make_case("2025-04-07", 0)] * 5
    old_delayed = [make_case("2021-02-01", 90)] * 200
    without_old, with_old = (
        interval_nowcast.nowcast_with_intervals(
            cases_df(spark, cases), population, date(2025, 4, 12)
        )
        .where("n_known = 5")
        .first()
        for cases in (recent, recent + old_delayed)
    )
    assert without_old.estimate == pytest.approx(5)
    assert with_old.estimate > 6


@pytest.fixture(scope="module", params=[0, 12])
def scant_data(request, tmp_path_factory) -> str:
    return str(
        write_edge_case_tables(
            tmp_path_factory.mktemp("scant"), request.param, date(2025, 12, 31)
        )
    )


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == estimates.__name__],
)
def test_models_return_finite_non_negative_values_on_minimal_data(
    spark, scant_data, name
):
    result = QUERIES[name](spark, scant_data)
    numeric_rows = sorted_rows(
        result,
        *(column for column, dtype in result.dtypes if dtype in ("double", "bigint")),
    )
    assert all(
        math.isfinite(value) and value >= 0 for row in numeric_rows for value in row
    )
