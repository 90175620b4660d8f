"""Compare every exact query with its reference SQL on sample, edge-case and nearly empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from casewatch.errors import NoMatureCasesError
from casewatch.queries import sql
from casewatch.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_edge_case_tables

STATEMENTS = sql.load_statements()
DATASETS_WITHOUT_HISTORY = ["no cases", "five weeks"]
# Queries that generate their own rows, or that depend on historical data or a delay curve.
QUERIES_REQUIRING_HISTORY = [
    "comorbidity_risk",
    "delay_base_funnel",
    "delay_checkpoints",
    "delay_curve_as_of",
    "endemic_channel",
    "extract_all_regions",
    "incidence_rollup",
    "nowcast_backtest",
    "nowcast_municipal_weekly",
    "nowcast_regional_daily",
    "open_case_backlog",
    "referral_catchments",
    "situation_report",
    "stream_delay_curve",
    "symptom_cooccurrence",
    "truncation_adjusted_curve",
    "weekly_trend",
]
COMPARISONS = [
    *((name, tables) for name in STATEMENTS for tables in ("sample", "odd")),
    *(
        (name, tables)
        for name in QUERIES_REQUIRING_HISTORY
        for tables in (*DATASETS_WITHOUT_HISTORY, "far future")
    ),
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_data, odd_data) -> dict:
    return {
        "sample": sample_data / "sf0.01",
        "odd": odd_data,
        "no cases": write_edge_case_tables(
            tmp_path_factory.mktemp("empty"), 0, date(2021, 2, 3)
        ),
        "five weeks": write_edge_case_tables(
            tmp_path_factory.mktemp("young"), 300, date(2021, 2, 3), max_age=40
        ),
        "far future": write_edge_case_tables(
            tmp_path_factory.mktemp("future"), 300, date(2205, 3, 31)
        ),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since each small query uses only one core."""

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, str(folders[tables])),
            STATEMENTS[name],
            folders[tables],
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (params["name"], params["tables"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), COMPARISONS)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("tables", DATASETS_WITHOUT_HISTORY)
@pytest.mark.parametrize(
    "name", ["national_delay_curve", "update_delay_curve_after_refresh"]
)
def test_curve_publishing_fails_without_history(spark, folders, name, tables):
    with pytest.raises(NoMatureCasesError):
        QUERIES[name](spark, str(folders[tables]))
