"""Clinical and demographic metrics: age and sex, symptoms, comorbidities, pregnancy and laboratory results."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    try_divide,
)

from casewatch.functions import codes
from casewatch.functions.measures import conditional_counts, sum_columns
from casewatch.functions.text import string_array
from casewatch.layout import COMORBIDITIES, LAB_TESTS, NO, SYMPTOMS, TRIMESTERS, YES
from casewatch.operators.incidence import probable_cases, study_cases
from casewatch.operators.places import (
    RESIDENCE_COLUMN,
    each_scope,
    with_roles,
    with_state,
)
from casewatch.operators.timeline import StudyPeriod

FINDINGS = SYMPTOMS + COMORBIDITIES


def age_sex_severity(
    cases: DataFrame, members: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Count probable cases by scope, epi year, age band and sex, with hospitalization and fatality rates."""
    is_hospitalized = codes.parse_yes_no("hospitaliz")
    outcome_counts = conditional_counts(
        n_hospitalized=is_hospitalized,
        n_answered=is_hospitalized.isNotNull(),
        n_deaths=codes.died_of_disease(),
    )
    return (
        with_roles(probable_cases(cases, period), members)
        .groupBy(
            "regional",
            "epi_year",
            "nu_idade_n",
            coalesce(codes.sex(), lit("unknown")).alias("sex"),
        )
        .agg(count("*").alias("n_cases"), *outcome_counts)
        .transform(each_scope)
        .withColumn("age", codes.age_years())
        .withColumn("decade", codes.age_decade(col("age")))
        .groupBy(
            "scope", "epi_year", codes.age_band(col("decade")).alias("age_band"), "sex"
        )
        .agg(*sum_columns("n_cases", "n_hospitalized", "n_answered", "n_deaths"))
        .select(
            "scope",
            "epi_year",
            "age_band",
            "sex",
            "n_cases",
            (
                col("n_cases")
                / F.sum("n_cases").over(Window.partitionBy("scope", "epi_year"))
            ).alias("share"),
            "n_hospitalized",
            try_divide("n_hospitalized", "n_answered").alias("hospitalization_rate"),
            "n_deaths",
            try_divide("n_deaths", "n_cases").alias("fatality_rate"),
        )
    )


def clinical_profile(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the prevalence of each symptom and comorbidity per scope for confirmed, discarded and other cases."""
    classified_cases = with_roles(cases, members).withColumn(
        "case_class", coalesce(codes.final_classification(), lit("other"))
    )
    return (
        each_scope(
            _answer_counts(
                classified_cases, ["regional", "case_class"], FINDINGS, "finding"
            )
        )
        .selectExpr(
            "*", "n_yes + n_no AS n_answered", "n_rows - n_yes - n_no AS n_unanswered"
        )
        .groupBy("scope", "case_class", "finding")
        .agg(*sum_columns("n_yes", "n_answered", "n_unanswered"))
        .withColumn("prevalence", try_divide("n_yes", "n_answered"))
    )


def symptom_cooccurrence(cases: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for each symptom pair among confirmed cases.

    Cases are pre-aggregated by answer pattern, which yields at most 3^10 rows.
    """
    pairs_sql = ", ".join(
        f"('{a}', '{b}', {codes.get_bit_value(a, SYMPTOMS)}, {codes.get_bit_value(b, SYMPTOMS)})"
        for a, b in combinations(sorted(SYMPTOMS), 2)
    )
    zero_count_row = cases.sparkSession.range(1).selectExpr(
        "0 AS yes", "0 AS no", "0L AS count"
    )
    return (
        cases.filter(codes.is_confirmed())
        .groupBy(
            codes.answer_bitmask(SYMPTOMS, YES).alias("yes"),
            codes.answer_bitmask(SYMPTOMS, NO).alias("no"),
        )
        .count()
        .unionByName(zero_count_row)
        .selectExpr("*", f"inline(array({pairs_sql})) AS (symptom_a, symptom_b, a, b)")
        .selectExpr("*", "IF((yes | no) & (a | b) = a | b, count, 0) AS n_base")
        .selectExpr(
            "*",
            "IF(yes & a = a, n_base, 0) AS n_a",
            "IF(yes & b = b, n_base, 0) AS n_b",
            "IF(yes & (a | b) = a | b, n_base, 0) AS n_both",
        )
        .groupBy("symptom_a", "symptom_b")
        .agg(*sum_columns("n_base", "n_a", "n_b", "n_both"))
        .withColumn(
            "lift", expr("try_divide(double(n_both) * n_base, double(n_a) * n_b)")
        )
    )


def comorbidity_risk(cases: DataFrame) -> DataFrame:
    """Compute crude and age-adjusted (Mantel-Haenszel) hospitalization risk ratios for each comorbidity."""
    patients = (
        cases.filter(codes.is_probable())
        .withColumns(
            {"age": codes.age_years(), "admitted": codes.parse_yes_no("hospitaliz")}
        )
        .dropna(subset=["age", "admitted"])
        .withColumn("decade", codes.age_decade(col("age")))
    )
    strata = (
        _answer_counts(patients, ["decade", "admitted"], COMORBIDITIES, "comorbidity")
        .groupBy("comorbidity", "decade")
        .agg(
            expr("sum(n_yes) AS n_exposed"),
            expr("sum(IF(admitted, n_yes, 0)) AS n_exposed_admitted"),
            expr("sum(n_no) AS n_unexposed"),
            expr("sum(IF(admitted, n_no, 0)) AS n_unexposed_admitted"),
        )
        .selectExpr(
            "*",
            "n_exposed_admitted * try_divide(n_unexposed, n_exposed + n_unexposed) AS exposed_term",
            "n_unexposed_admitted * try_divide(n_exposed, n_exposed + n_unexposed) AS unexposed_term",
        )
    )
    all_comorbidities = cases.sparkSession.range(1).select(
        explode(string_array(COMORBIDITIES)).alias("comorbidity")
    )
    count_columns = (
        "n_exposed",
        "n_exposed_admitted",
        "n_unexposed",
        "n_unexposed_admitted",
    )
    risks = [
        try_divide(f"n_{group}_admitted", f"n_{group}")
        for group in ("exposed", "unexposed")
    ]
    return (
        strata.unionByName(all_comorbidities, allowMissingColumns=True)
        .groupBy("comorbidity")
        .agg(*sum_columns(*count_columns, "exposed_term", "unexposed_term"))
        .select(
            "comorbidity",
            *count_columns,
            try_divide(*risks).alias("crude_ratio"),
            try_divide("exposed_term", "unexposed_term").alias("adjusted_ratio"),
        )
    )


def lab_positivity(cases: DataFrame, period: StudyPeriod) -> DataFrame:
    """Compute weekly tested counts, positive counts and positivity for each laboratory test and for 'any' test."""
    test_columns_sql = ", ".join(LAB_TESTS)
    overall_result = expr(
        f"CASE WHEN '{YES}' IN ({test_columns_sql}) THEN '{YES}' WHEN '{NO}' IN ({test_columns_sql}) THEN '{NO}' END"
    )
    case_results = study_cases(cases, period).withColumn("any", overall_result)
    return _answer_counts(
        case_results, ["epi_week"], (*LAB_TESTS, "any"), "test_name"
    ).selectExpr(
        "epi_week",
        "test_name",
        "n_rows AS n_notified",
        "n_yes + n_no AS n_tested",
        "n_yes AS n_positive",
        "try_divide(n_yes, n_yes + n_no) AS positivity",
    )


def pregnancy_cases(
    cases: DataFrame, population: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Count probable cases in women per state of residence and epi year, with pregnancies by trimester."""
    pregnancy_code = col("cs_gestant")
    is_pregnant = pregnancy_code.isin(*TRIMESTERS.values())
    return (
        with_state(
            probable_cases(cases, period).filter("cs_sexo = 'F'"),
            population,
            RESIDENCE_COLUMN,
        )
        .groupBy("uf", "epi_year")
        .agg(
            count("*").alias("n_female"),
            *conditional_counts(
                **{
                    f"n_{name}": pregnancy_code == code
                    for name, code in TRIMESTERS.items()
                }
            ),
            count_if(is_pregnant & codes.is_yes("hospitaliz")).alias(
                "n_pregnant_admitted"
            ),
            (count_if(is_pregnant) / count("*")).alias("pregnant_share"),
        )
    )


def frequent_patterns(cases: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the exact combinations of findings seen in at least `min_percent` of confirmed or of discarded cases.

    There are at most 2^17 combinations, so exact counting costs no more than an approximate sketch.
    """
    finding_names_sql = ", ".join(
        f"IF(bits & {codes.get_bit_value(name, FINDINGS)} > 0, '{name}', NULL)"
        for name in FINDINGS
    )
    return (
        cases.select(
            codes.final_classification().alias("case_class"),
            codes.answer_bitmask(FINDINGS).alias("bits"),
        )
        .filter("case_class IS NOT NULL")
        .groupBy("case_class", "bits")
        .agg(count("*").alias("n_estimate"))
        .withColumn(
            "n_total", F.sum("n_estimate").over(Window.partitionBy("case_class"))
        )
        .filter(col("n_estimate") * 100 >= col("n_total") * min_percent)
        .selectExpr(
            "case_class",
            f"IF(bits = 0, 'none', concat_ws('+', {finding_names_sql})) AS findings",
            "n_estimate",
            "n_total",
        )
    )


def _answer_counts(
    df: DataFrame, keys: list[str], questions: tuple[str, ...], label_column: str
) -> DataFrame:
    """Compute n_rows, n_yes and n_no per group and question, aggregating before unpivoting to avoid row explosion."""
    counts = df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        _answer_count_aggregates(questions, label_column).alias("tallies"),
    )
    return counts.select(*keys, "n_rows", inline("tallies"))


def _answer_count_aggregates(questions: tuple[str, ...], label_column: str) -> Column:
    return array(
        *(
            expr(
                f"('{name}' AS {label_column}, count_if(`{name}` = '{YES}') AS n_yes, count_if(`{name}` = '{NO}') AS n_no)"
            )
            for name in questions
        )
    )
