"""Tests for record linkage of case versions across downloads."""

from pyspark.sql.functions import col, count, count_if

from casewatch.dataset import Dataset
from casewatch.operators import linkage
from casewatch.operators.linkage import link_versions
from casewatch.workspace import materialize
from tests.builders import SUBURB, make_case, cases_df
from tests.comparing import sorted_rows
from tests.measuring import shuffled_bytes


def make_patient(name: str, **overrides) -> dict:
    """Build a synthetic case with `name` in three matching fields to make it distinct, and in `sem_pri` as a label."""
    return (
        make_case(
            sem_pri=name, id_unidade=name, ano_nasc=name, nu_idade_n=name, cs_sexo="F"
        )
        | overrides
    )


def test_link_versions_classifies_each_change_type(spark):
    blank_case = {"src_file": "CHIKBR25.csv", "sem_pri": "blank"}
    versions = [
        ([make_patient("same", febre="NA")], [make_patient("same")]),
        (
            [make_patient("closed")],
            [make_patient("closed", classi_fin="13", evolucao="1")],
        ),
        ([make_patient("moved")], [make_patient("moved", id_mn_resi=SUBURB)]),
        (
            [make_patient("split")] * 2,
            [
                make_patient("split", classi_fin="13"),
                make_patient("split", classi_fin="5"),
            ],
        ),
        ([make_patient("thinned")] * 3, [make_patient("thinned")]),
        (
            [make_patient("twins", febre="1"), make_patient("twins", febre="2")],
            [make_patient("twins", febre="9")],
        ),
        (
            [make_patient("nearest")],
            [make_patient("nearest", febre="1"), make_patient("nearest", cs_sexo="M")],
        ),
        ([blank_case], [blank_case | {"febre": "1"}]),
        ([make_patient("other file", src_file="CHIKBR24.csv")], [make_patient("new")]),
    ]
    old_df, new_df = (
        cases_df(spark, [row for rows in side for row in rows])
        for side in zip(*versions)
    )
    columns = (
        "sem_pri",
        "link_kind",
        "n_cases",
        "class_after",
        "reclassified",
        "changed_columns",
    )
    assert sorted_rows(link_versions(old_df, new_df), *columns) == [
        ("blank", "added", 1, "open", False, None),
        ("blank", "removed", 1, None, False, None),
        ("closed", "revised", 1, "confirmed", True, "classi_fin, evolucao"),
        ("moved", "revised", 1, "open", False, "id_mn_resi"),
        ("nearest", "added", 1, "open", False, None),
        ("nearest", "revised", 1, "open", False, "febre"),
        ("new", "added", 1, "open", False, None),
        ("same", "unchanged", 1, "open", False, None),
        ("split", "revised", 1, "confirmed", True, "classi_fin"),
        ("split", "revised", 1, "discarded", True, "classi_fin"),
        ("thinned", "removed", 2, None, False, None),
        ("thinned", "unchanged", 1, "open", False, None),
        ("twins", "added", 1, "open", False, None),
        ("twins", "removed", 1, None, False, None),
        ("twins", "removed", 1, None, False, None),
    ]


def test_sparse_records_are_unmatchable_unless_min_filled_fields_is_lowered(spark):
    old_df, new_df = (cases_df(spark, [make_case(febre=answer)]) for answer in "12")
    assert sorted_rows(link_versions(old_df, new_df), "link_kind", "unmatchable") == [
        ("added", True),
        ("removed", True),
    ]
    assert sorted_rows(
        link_versions(old_df, new_df, min_filled_fields=4), "link_kind", "unmatchable"
    ) == [("revised", False)]


def test_every_row_of_both_downloads_is_counted_once(spark, data_dir):
    data = Dataset(spark, data_dir)
    totals = link_versions(data.cases, data.refresh).selectExpr(
        "sum(n_cases) FILTER (WHERE old_record IS NOT NULL)",
        "sum(n_cases) FILTER (WHERE new_record IS NOT NULL)",
    )
    assert totals.first() == (
        data.cases.join(data.refresh, "src_file", "semi").count(),
        data.refresh.count(),
    )


def test_links_corrected_sample_cases_with_high_precision_and_recall(
    spark, sample_data
):
    # sem_pri is not used for matching, so it can hold each case's ground-truth ID.
    sample = (
        Dataset(spark, sample_data / "sf0.001")
        .cases.drop("src_file")
        .distinct()
        .collect()
    )
    old_rows = [
        row.asDict() | {"src_file": "CHIKBR25.csv", "sem_pri": str(i)}
        for i, row in enumerate(sample)
    ]
    corrected_columns = ["classi_fin", "id_mn_resi", "dt_sin_pri", "cs_sexo"]
    new_rows = [
        row | {corrected_columns[i % 4]: "corrected"} for i, row in enumerate(old_rows)
    ]
    links = link_versions(cases_df(spark, old_rows), cases_df(spark, new_rows)).filter(
        "link_kind = 'revised'"
    )
    n_linked, n_false_matches = links.agg(
        count("*"), count_if(col("changed_columns").contains("sem_pri"))
    ).first()
    assert n_linked >= 0.98 * len(old_rows)
    assert n_false_matches <= 0.002 * n_linked


def test_download_comparison_shuffles_few_bytes_per_record(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        linkage, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    old_df, new_df = (
        cases_df(spark, [make_patient(str(i), febre=answer) for i in range(100)])
        for answer in "12"
    )
    assert (
        sorted_rows(link_versions(old_df, new_df), "link_kind", "changed_columns")
        == [("revised", "febre")] * 100
    )
    assert 0 < shuffled_bytes(captured_dfs[0]) < 200 * 250
