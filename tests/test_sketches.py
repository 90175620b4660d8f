"""Check that approximate indicators stay within their stated error bounds of the exact results."""

from casewatch.queries import indicators, sql
from tests.comparing import connect


def test_entry_delay_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_sql = """SELECT id_unidade, list(entry - notified) FROM cases
               WHERE id_unidade IS NOT NULL AND entry >= notified GROUP BY ROLLUP (id_unidade)"""
    delays_by_unit = dict(
        connect(data_dir).sql(sql.with_shared_ctes(exact_sql)).fetchall()
    )
    for row in indicators.approx_delay_quantiles(spark, data_dir).collect():
        delays = delays_by_unit.pop(
            row.id_unidade if row.area_level == "unit" else None
        )
        assert row.n_rows == len(delays)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in delays
            assert sum(delay < value for delay in delays) <= (quantile + 0.01) * len(
                delays
            )
            assert sum(delay <= value for delay in delays) >= (quantile - 0.01) * len(
                delays
            )
    assert not delays_by_unit


def test_unit_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """SELECT (notifying_uf, span), (count(*), count(DISTINCT id_unidade))
               FROM (SELECT *, unnest([study_week, study_year::VARCHAR, 'all']) AS span FROM cases)
               WHERE notifying_uf IS NOT NULL AND study_week IS NOT NULL AND id_unidade IS NOT NULL
               GROUP BY notifying_uf, span"""
    exact_counts = dict(
        connect(data_dir).sql(sql.with_shared_ctes(exact_sql)).fetchall()
    )
    for row in indicators.approx_reporting_units(spark, data_dir).collect():
        n_rows, n_units = exact_counts.pop((row.uf, row.time_span))
        assert row.n_rows == n_rows
        assert abs(row.n_units - n_units) <= max(2, 0.05 * n_units)
    assert not exact_counts
