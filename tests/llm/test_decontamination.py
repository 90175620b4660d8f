import re

import duckdb
import pytest

from casewatch.llm import decontamination, queries
from casewatch.llm.decontamination import benchmark_overlap, drop_contaminated
from casewatch.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_df,
    normalize_rows,
    generate_prose,
    shuffled_columns,
    with_conflicting_columns,
)

BENCHMARK_TEXT = " ".join(f"w{i}" for i in range(20))
BENCHMARK_ITEMS = [
    (9, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT.upper()),
    (10, BENCHMARK_TEXT),
    (11, "two words"),
    (12, "ÉTÉ"),
    (13, "again " * 15),
    (14, " ... "),
    (15, None),
    (None, generate_prose(7, 15)),
    (16, " ".join(generate_prose(9, 40_000).split()[-14:])),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, ", ".join(BENCHMARK_TEXT.split()[:13])),
    (
        21,
        " ".join(BENCHMARK_TEXT.split()[:12])
        + " x "
        + " ".join(BENCHMARK_TEXT.split()[8:]),
    ),
    (22, f"a {BENCHMARK_TEXT} b {BENCHMARK_TEXT[3:]}"),
    (23, "TWO-words " + "x " * 38),
    (24, "two words " + "x " * 39),
    (25, "été words two"),
    (26, "again " * 40),
    (26, "again " * 40),
    (None, "two words"),
    (
        27,
        " ".join(
            f"two{chr(code)}words" for code in [*range(256), 0x2028, 0x212A, 0x1F600]
        ),
    ),
    (28, "\x00two\x00\x7f words\x00"),
]


def words_of(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_overlap(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        ngram_size = min(len(item := words_of(item)), 13)
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_overlap_matches_brute_force_ngram_search(
    spark, benchmark, monkeypatch, is_broadcast
):
    if not is_broadcast:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    overlap_df = benchmark_overlap(
        with_conflicting_columns(documents_df(spark, ROWS)), benchmark
    )
    rows = overlap_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert normalize_rows(rows) == normalize_rows(
        reference_overlap(*row) for row in ROWS
    )


def test_large_benchmark_does_not_shuffle_words_before_candidate_selection(
    spark, benchmark, monkeypatch
):
    materialized = []
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized.append(df) or materialize(df),
    )
    rows = [
        (doc_id, f"{generate_prose(doc_id, 30)} {'two words' * (doc_id % 3 == 0)}")
        for doc_id in range(100, 400)
    ]
    overlap_df = benchmark_overlap(documents_df(spark, rows), benchmark).filter(
        "n_hit = 2"
    )
    assert sorted(row.doc_id for row in overlap_df.collect()) == list(
        range(102, 400, 3)
    )

    [counts_df] = (df for df in materialized[:3] if df.columns == ["token", "count"])
    [candidates_df] = (df for df in materialized if "spans" in df.columns)
    token_shuffles = [
        columns
        for df in (counts_df, candidates_df)
        for columns in shuffled_columns(df)
        if "token" in columns
    ]
    assert set().union(*token_shuffles) == {
        "key",
        "n_words",
        "position",
        "token",
        "salt",
        "count",
        "offset",
        "length",
    }
    # Only candidate documents are rescanned, and their shared hot token is salted across all partitions.
    assert candidates_df.count() == 100
    assert candidates_df.selectExpr("explode(spans.salt)").distinct().count() == 8


def test_drops_documents_with_at_least_five_percent_overlap(spark, benchmark):
    docs = with_conflicting_columns(documents_df(spark, ROWS))
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    rows = clean_df.select("doc_id", "text").collect()
    assert normalize_rows(rows) == normalize_rows(
        row for row in ROWS if not reference_overlap(*row)[-1]
    )
    assert {row.doc_id for row in rows} & {23, 24} == {24}


def test_empty_inputs_have_no_overlap(spark, benchmark):
    assert benchmark_overlap(documents_df(spark, []), benchmark).count() == 0
    assert (
        benchmark_overlap(
            documents_df(spark, [(1, BENCHMARK_TEXT)]), benchmark.limit(0)
        )
        .first()
        .n_hit
        == 0
    )


def test_contamination_report_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert sorted(
        queries.benchmark_contamination(spark, corpus_dir).collect()
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
