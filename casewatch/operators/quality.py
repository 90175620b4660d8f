"""Data quality checks for the case table: parsing, consistency, completeness and code lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    substring,
    when,
    year,
)

from casewatch.columns import unpivot_rows, with_columns_evaluated_once
from casewatch.functions import codes
from casewatch.functions.dates import matches_iso_format, valid_date
from casewatch.functions.epiweeks import (
    epi_week_of,
    epi_year,
    is_valid_week,
    iso_week_of,
    week_number,
)
from casewatch.functions.measures import sum_columns
from casewatch.functions.text import (
    is_digits,
    present,
    nullify_missing_sql,
    string_array,
)
from casewatch.layout import (
    CODE_LISTS,
    DATE_COLUMNS,
    DEATH_OUTCOMES,
    LISTED_COLUMNS,
    TRIMESTERS,
)
from casewatch.operators.places import NOTIFIER_COLUMN, RESIDENCE_COLUMN, with_state
from casewatch.operators.timeline import with_dates, with_delay
from casewatch.workspace import materialize


def quarantine_reason() -> Column:
    """Return 'invalid_onset' or 'invalid_week' for a case with an invalid onset date or week, otherwise null."""
    has_valid_week = coalesce(is_valid_week(col("sem_pri")), lit(False))
    return when(valid_date(col("dt_sin_pri")).isNull(), "invalid_onset").when(
        ~has_valid_week, "invalid_week"
    )


def typed_cases(cases: DataFrame) -> DataFrame:
    """Return cases with a valid onset date and week, parsing raw strings into dates, numbers and labels."""
    return (
        with_delay(cases.filter(is_valid_week(col("sem_pri"))), "notified", "closing")
        .filter("onset IS NOT NULL")
        .select(
            "src_file",
            epi_year(col("sem_pri")).alias("epi_year"),
            week_number(col("sem_pri")).alias("week_no"),
            *(
                col(name).alias(f"{name}_date")
                for name in ("onset", "notified", "entry", "closing")
            ),
            col("delay").alias("delay_days"),
            when(is_digits(col(NOTIFIER_COLUMN), 6), col(NOTIFIER_COLUMN)).alias(
                "notifier"
            ),
            when(is_digits(col(RESIDENCE_COLUMN), 6), col(RESIDENCE_COLUMN)).alias(
                "residence"
            ),
            codes.age_years().alias("age_years"),
            codes.sex().alias("sex"),
            codes.case_class().alias("case_class"),
            codes.parse_yes_no("hospitaliz").alias("hospitalized"),
        )
    )


def quarantined_cases(cases: DataFrame) -> DataFrame:
    """Return the raw rows that `typed_cases` rejects, with the quarantine `reason`."""
    return with_columns_evaluated_once(cases, reason=quarantine_reason()).filter(
        "reason IS NOT NULL"
    )


def date_parse_audit(cases: DataFrame) -> DataFrame:
    """Count missing, valid, impossible and non-ISO values per file and date column, with the range of valid dates."""
    raw_value = col("raw_value")
    parsed_date = col("day")
    parse_status = (
        when(present("raw_value").isNull(), "n_missing")
        .when(parsed_date.isNotNull(), "n_valid")
        .when(matches_iso_format(raw_value), "n_impossible")
        .otherwise("n_other_format")
    )
    return (
        _value_counts(cases, list(DATE_COLUMNS.values()))
        .withColumn("day", valid_date(raw_value))
        .withColumn("verdict", parse_status)
        .groupBy("src_file", "column_name")
        .agg(
            *_verdict_count_aggregates(
                "n_missing", "n_valid", "n_impossible", "n_other_format"
            ),
            F.min(parsed_date).alias("earliest"),
            F.max(parsed_date).alias("latest"),
        )
    )


def epi_week_audit(cases: DataFrame) -> DataFrame:
    """Compare the reported onset week with the epi week and ISO week of the onset date, counting results per file."""
    week = col("sem_pri")
    expected_week = epi_week_of(col("onset"))
    iso_week = iso_week_of(col("onset"))
    is_skipped = col("onset").isNull() | present("sem_pri").isNull()
    match_status = (
        when(is_skipped, "n_skipped")
        .when(week == expected_week, "n_agree")
        .when(week == iso_week, "n_iso")
        .when(is_valid_week(week), "n_other_week")
        .otherwise("n_malformed")
    )
    return (
        with_dates(
            cases.groupBy("src_file", "dt_sin_pri", "sem_pri").agg(
                count("*").alias("n_rows")
            ),
            "onset",
        )
        .withColumn("verdict", match_status)
        .withColumn(
            "n_conventions_differ",
            when(~is_skipped & (expected_week != iso_week), col("n_rows")),
        )
        .groupBy("src_file")
        .agg(
            *_verdict_count_aggregates(
                "n_skipped", "n_agree", "n_iso", "n_other_week", "n_malformed"
            ),
            *sum_columns("n_conventions_differ"),
        )
    )


def field_completeness(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the share of non-missing values per file, notifying state and listed column."""
    filled_counts = [
        expr(f"count({nullify_missing_sql(name)}) AS {name}") for name in LISTED_COLUMNS
    ]
    return (
        with_state(cases, population, NOTIFIER_COLUMN, unknown="unknown")
        .groupBy("src_file", "uf")
        .agg(count("*").alias("n_rows"), *filled_counts)
        .unpivot(["src_file", "uf", "n_rows"], None, "column_name", "n_filled")
        .selectExpr(
            "src_file",
            "uf",
            "column_name",
            "n_rows",
            "n_filled",
            "n_filled / n_rows AS filled_share",
        )
    )


def coded_value_profile(cases: DataFrame) -> DataFrame:
    """Profile each coded column's non-missing values, with their frequency and whether they are in the code list."""
    value_counts = materialize(
        _value_counts(cases, list(CODE_LISTS))
        .filter(present("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_files"))
    )
    # One row per coded column, so it is safe to broadcast.
    column_totals = value_counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_filled")
    )
    allowed_codes = string_array(
        f"{name}={code}" for name, code_list in CODE_LISTS.items() for code in code_list
    )
    return value_counts.join(broadcast(column_totals), "column_name").select(
        "column_name",
        "raw_value",
        "n_rows",
        (col("n_rows") / col("n_filled")).alias("share"),
        array_contains(allowed_codes, concat_ws("=", "column_name", "raw_value")).alias(
            "in_code_list"
        ),
        "n_files",
    )


def consistency_rules() -> dict[str, Column]:
    """Return named predicates over a case and its parsed dates: true if violated, false if met, null if inapplicable."""
    residence = when(is_digits(col(RESIDENCE_COLUMN), 6), col(RESIDENCE_COLUMN))
    return {
        "onset_after_notification": expr("onset > notified"),
        "notification_after_entry": expr("notified > entry"),
        "notification_after_closing": expr("notified > closing"),
        "onset_after_death": expr("onset > death"),
        "death_without_date": when(
            col("evolucao").isin(*DEATH_OUTCOMES), col("death").isNull()
        ),
        "pregnant_male": when(
            col("cs_gestant").isin(*TRIMESTERS.values()), col("cs_sexo").eqNullSafe("M")
        ),
        "state_mismatch": present("sg_uf") != substring(residence, 1, 2),
        "year_mismatch": present("nu_ano") != year("notified").cast("string"),
    }


def violation_counts(cases: DataFrame) -> DataFrame:
    """Count the checked and failed rows per file and consistency rule."""
    rules = consistency_rules()
    agg_exprs = [
        expr(f"struct(count({name}) AS checked, count_if({name}) AS failed) AS {name}")
        for name in rules
    ]
    per_rule = {
        name: {"n_checked": col(f"{name}.checked"), "n_failed": col(f"{name}.failed")}
        for name in rules
    }
    counts_by_file = (
        _with_rule_results(cases, rules).groupBy("src_file").agg(*agg_exprs)
    )
    return counts_by_file.select("src_file", unpivot_rows("rule_name", per_rule))


def violating_cases(cases: DataFrame) -> DataFrame:
    """Return the raw rows that violate any consistency rule, with the violated rule names in `broken_rules`."""
    rules = consistency_rules()
    names_sql = ", ".join(f"IF({name}, '{name}', NULL)" for name in rules)
    violations_sql = f"split(concat_ws(' ', {names_sql}), ' ') AS broken_rules"
    return (
        _with_rule_results(cases, rules)
        .filter(" OR ".join(rules))
        .selectExpr(*cases.columns, violations_sql)
    )


def _with_rule_results(cases: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return with_columns_evaluated_once(
        with_dates(cases, "onset", "notified", "entry", "closing", "death"), **rules
    )


def _value_counts(cases: DataFrame, columns: list[str]) -> DataFrame:
    """Count rows per file, column and value, so that validation runs once per distinct value instead of per row."""
    return (
        cases.selectExpr(
            "src_file",
            f"posexplode(array({', '.join(columns)})) AS (position, raw_value)",
        )
        .groupBy("src_file", "position", "raw_value")
        .agg(count("*").alias("n_rows"))
        .withColumn("column_name", get(string_array(columns), "position"))
    )


def _verdict_count_aggregates(*statuses: str) -> list[Column]:
    return [
        expr(f"sum(IF(verdict = '{name}', n_rows, 0)) AS {name}") for name in statuses
    ]
