import pytest

from casewatch import workspace
from casewatch.llm.key_filter import KeyFilter, join_with_bloom_filter
from tests.llm.corpora import normalize_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = KeyFilter(spark.range(0, 100_000, 10))
    df = spark.range(100_000)
    n_true_positives, n_passed = (
        key_filter.suspects(df, "id")
        .selectExpr("count_if(id % 10 = 0)", "count(*)")
        .first()
    )
    assert n_true_positives == 10_000 < n_passed < 10_900
    assert key_filter.others(df, "id").count() == 100_000 - n_passed


@pytest.mark.parametrize("max_rows", [0, 10_000])
def test_join_results_match_with_and_without_broadcast(spark, monkeypatch, max_rows):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", max_rows)
    left_df = spark.range(9000).selectExpr("nullif(id, 0) AS id")
    ids = [None, *range(1, 9000)]
    right_df = spark.range(0, 20_000, 3).selectExpr("id", "-id AS value")
    values = {n: -n for n in range(0, 20_000, 3)}
    expected = {
        "left": [(key, values.get(key)) for key in ids],
        "left_semi": [(key,) for key in ids if key in values],
        "left_anti": [(key,) for key in ids if key not in values],
    }
    for how, expected_rows in expected.items():
        assert normalize_rows(
            join_with_bloom_filter(left_df, right_df, how).collect()
        ) == normalize_rows(expected_rows)
