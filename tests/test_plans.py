"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from casewatch import workspace
from casewatch.dataset import Dataset
from casewatch.operators import delay, duplicates, extract, places
from casewatch.queries.catalog import QUERIES
from tests.builders import MEMBERS, make_case, cases_df
from tests.comparing import sorted_rows

# Queries that need only one scan of the case table once the snapshot date is known.
SINGLE_PASS_QUERIES = """
    age_sex_severity case_definition_counts cases_by_epi_year clinical_profile closure_timeliness comorbidity_risk
    date_parse_audit delay_base_funnel delay_checkpoints delay_curve_as_of delay_curve_by_state delay_drift_by_year
    endemic_channel epi_week_audit field_completeness file_funnel frequent_clinical_patterns incidence_rollup
    lab_positivity lenient_region_match modal_year_mismatch notifier_timeliness observed_codes open_case_backlog
    outbreak_episodes patient_flow_matrix pregnancy_cases reporting_gaps reporting_triangle season_summary
    silent_municipalities snapshot_candidates symptom_cooccurrence top_incidence_municipalities
    truncation_adjusted_curve unknown_municipality_codes weekly_incidence weekly_trend
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, sample_data) -> Dataset:
    return Dataset(spark, sample_data / "sf0.01")


def operators_from_case_scan(plan: str) -> list[str]:
    """Return the names of the operators above the case table scan, ordered from the scan to the plan root."""
    nodes = [
        (len(indent), node)
        for indent, node in re.findall(r"^([ :+-]*)(\w.*)$", plan, re.MULTILINE)
    ]
    [scan_index] = [
        i
        for i, (_, node) in enumerate(nodes)
        if node.startswith("FileScan") and "notifications" in node
    ]
    operators, depth = [], nodes[scan_index][0]
    for indent, node in reversed(nodes[:scan_index]):
        if indent < depth:
            operators = [*operators, re.match(r"\w+", node)[0]]
            depth = indent
    return operators


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_cases_are_scanned_once_in_the_jvm_and_aggregated_before_any_shuffle(
    spark, data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data.data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|ds_obs", plan
    )
    assert (
        next(
            op
            for op in operators_from_case_scan(plan)
            if re.search("Aggregate|Exchange", op)
        )
        == "HashAggregate"
    )


def test_delay_curve_scans_and_parses_two_date_columns_once(data, plan_of):
    plan = plan_of(delay.delay_curve(data.cases), "formatted")
    assert plan.count("ReadSchema") == 1
    assert "ReadSchema: struct<dt_sin_pri:string,dt_digita:string>" in plan
    assert plan.count("try_cast") == 2


def test_regional_extract_does_not_shuffle_cases(data, plan_of):
    operators = operators_from_case_scan(
        plan_of(extract.regional_extract(data.cases, data.members))
    )
    assert operators.count("BroadcastHashJoin") == 2
    assert "Exchange" not in operators


@pytest.mark.parametrize("cut", [extract.regional_extract, places.regional_cases])
def test_region_filter_is_pushed_down_without_members_size_statistics(
    spark, data, plan_of, cut
):
    regional_df = cut(data.cases, spark.createDataFrame(MEMBERS.to_pylist()))
    assert re.search(
        r"PushedFilters: .*Or\(.*In\(id_municip.*In\(id_mn_resi",
        plan_of(regional_df, "formatted"),
    )
    assert "Exchange" not in operators_from_case_scan(plan_of(regional_df))


def test_population_join_without_size_statistics_does_not_shuffle_cases(
    spark, data, plan_of
):
    joined_df = places.with_state(
        data.cases, spark.createDataFrame(MEMBERS.to_pylist()), places.NOTIFIER_COLUMN
    )
    assert "Exchange" not in operators_from_case_scan(plan_of(joined_df))


def test_extract_is_unchanged_when_region_exceeds_filter_limit(data, monkeypatch):
    expected = sorted_rows(extract.regional_extract(data.cases, data.members))
    monkeypatch.setattr(places, "MAX_CODES_IN_FILTER", 3)
    assert sorted_rows(extract.regional_extract(data.cases, data.members)) == expected


def test_study_week_filter_is_pushed_down_to_scan(spark, data, plan_of):
    plan = plan_of(QUERIES["weekly_trend"](spark, data.data_dir), "formatted")
    assert re.search(r"PushedFilters: .*In\(sem_pri", plan)


def test_deduplication_aggregates_before_shuffle(data, plan_of):
    operators = operators_from_case_scan(
        plan_of(duplicates.deduplicate_cases(data.cases))
    )
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_sort_splits_skewed_week_across_partitions(spark, members):
    skewed_df = extract.regional_extract(
        cases_df(spark, [make_case()] * 4000), members
    ).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_sizes = (
            extract.sort_by_epi_week(skewed_df).groupBy(spark_partition_id()).count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] <= 1500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_broadcast_hint_is_applied_only_within_row_limit(spark, plan_of):
    small_df = spark.range(workspace.MAX_BROADCAST_ROWS)
    large_df = spark.range(workspace.MAX_BROADCAST_ROWS + 1)
    assert "broadcast" in plan_of(workspace.broadcast_if_small(small_df), "extended")
    assert "broadcast" not in plan_of(
        workspace.broadcast_if_small(large_df), "extended"
    )
