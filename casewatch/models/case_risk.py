"""Logistic regression models that train on earlier notifications and score recent ones, including open cases.

All predictors are discrete, so the training cases are aggregated into one weighted row per predictor combination.
The regression iterates over those rows, and the case table is read once for training and once for scoring.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bit_count, coalesce, col, count, lit

from casewatch.columns import with_columns_evaluated_once
from casewatch.functions import codes
from casewatch.functions.epiweeks import week_number
from casewatch.layout import COMORBIDITIES, SYMPTOMS, TRIMESTERS
from casewatch.models.fitting import fit_regression, seasonal_features
from casewatch.operators.incidence import probable_cases, study_cases
from casewatch.operators.timeline import StudyPeriod


def confirmation_scores(
    cases: DataFrame, period: StudyPeriod, from_week: str
) -> DataFrame:
    """Predict the confirmation probability of each notification from `from_week` onward.

    The features are symptoms, pairwise symptom interactions and seasonality.
    """
    features_df = with_columns_evaluated_once(
        study_cases(cases, period),
        symptom_bits=codes.answer_bitmask(SYMPTOMS),
        week_no=week_number(col("sem_pri")),
        label=(codes.final_classification() == "confirmed").cast("int"),
    )
    main_effects = _bit_features("symptom_bits", SYMPTOMS)
    features = [
        *main_effects,
        *map(" AND ".join, combinations(main_effects, 2)),
        *seasonal_features("week_no"),
    ]
    is_recent = col("sem_pri") >= from_week
    probability = _fit_probability(
        features_df.filter(~is_recent), ["symptom_bits", "week_no"], features
    )
    symptoms = codes.format_bitmask(col("symptom_bits"), SYMPTOMS)
    return features_df.filter(is_recent).select(
        "sem_pri",
        "id_mn_resi",
        symptoms.alias("symptoms"),
        "label",
        probability.alias("p_confirmed"),
    )


def admission_scores(
    cases: DataFrame, period: StudyPeriod, from_week: str
) -> DataFrame:
    """Predict the hospital admission probability of each probable case from `from_week` onward.

    The features are patient demographics and clinical findings.
    """
    age = codes.age_years()
    predictors = {
        "decade": coalesce(codes.age_decade(age), lit(-1)),
        "male": col("cs_sexo").eqNullSafe("M"),
        "pregnant": col("cs_gestant").isin(*TRIMESTERS.values()).eqNullSafe(True),
        "n_symptoms": bit_count(codes.answer_bitmask(SYMPTOMS)),
        "comorbidity_bits": codes.answer_bitmask(COMORBIDITIES),
    }
    label = codes.parse_yes_no("hospitaliz").cast("int")
    features_df = with_columns_evaluated_once(
        probable_cases(cases, period), age_years=age, label=label, **predictors
    )
    features = [
        *(f"decade = {decade}" for decade in range(0, codes.OLDEST_AGE_BAND + 1, 10)),
        "male",
        "pregnant",
        "n_symptoms",
        *_bit_features("comorbidity_bits", COMORBIDITIES),
    ]
    is_recent = col("sem_pri") >= from_week
    probability = _fit_probability(
        features_df.filter(~is_recent), list(predictors), features
    )
    n_comorbidities = bit_count("comorbidity_bits")
    return features_df.filter(is_recent).select(
        "sem_pri",
        "age_years",
        n_comorbidities.alias("n_comorbidities"),
        "label",
        probability.alias("p_admitted"),
    )


def _bit_features(bitmask_col: str, names: Sequence[str]) -> list[str]:
    return [f"{bitmask_col} & {codes.get_bit_value(name, names)} > 0" for name in names]


def _fit_probability(
    training_df: DataFrame, predictors: Sequence[str], features: Sequence[str]
) -> Column:
    """Return the fitted probability that `label` is 1, or the common rate if it is the same in every group."""
    labelled_df = training_df.dropna(subset="label")
    group_rates = labelled_df.groupBy(*predictors).agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    probability = fit_regression(group_rates, features, "binomial")
    if probability is None:
        return lit(group_rates.agg(coalesce(avg("label"), lit(0.5))).first()[0])
    return probability
