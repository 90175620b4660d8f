import zlib

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_df,
    generate_prose,
    with_conflicting_columns,
)

# The insult and the password are synthetic test data.
INJECTED_ROWS = [
    (20, f"{generate_prose(20, 50)} you idiot"),
    (21, generate_prose(21, 2000)),
    (22, generate_prose(21, 2000) + " more"),
    (23, f"{generate_prose(23, 50)} {generate_prose(99, 20)}"),
    (24, f"{generate_prose(24, 50)} password=hunter22"),
]


def write_tables(spark, data_dir, rows) -> str:
    metadata_values = [(None, "x")[i % 2] for i in range(len(rows))]
    docs = documents_df(
        spark, rows, lang=metadata_values, source=metadata_values
    ).withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, generate_prose(99, 20))], ["item_id", "text"]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    spark.createDataFrame(
        [(6, 1, 0)], "doc_id long, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_its_target_content(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, EDGE_CASE_ROWS + INJECTED_ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        assert name == "packing" or result.dtypes == docs.dtypes
        result.write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        rows_by_stage[name] = docs.collect()

    injected_ids_by_stage = {
        name: {row.doc_id for row in rows} & set(range(20, 25))
        for name, rows in rows_by_stage.items()
    }
    assert list(injected_ids_by_stage.values()) == [
        {21, 22, 23, 24},
        {21, 23, 24},
        {21, 24},
        {21, 24},
        {21, 24},
    ]
    assert len(rows_by_stage["toxicity"]) == len(EDGE_CASE_ROWS) + 4
    [masked] = set(rows_by_stage["secrets"]) - set(rows_by_stage["decontamination"])
    assert (masked.text, masked.n_chars) == (
        f"{generate_prose(24, 50)} [SECRET]",
        len(masked.text),
    )
    assert sum(row.piece == 0 for row in rows_by_stage["packing"]) == len(
        rows_by_stage["secrets"]
    )


def test_written_sequences_contain_every_piece_with_matching_checksum(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark,
        write_tables(spark, tmp_path, EDGE_CASE_ROWS + INJECTED_ROWS),
        f"{tmp_path}/out",
    ).collect()
    sequences_df = spark.read.parquet(
        f"{tmp_path}/out/{corpus_pipeline.SEQUENCES_FOLDER}"
    )
    sequences = {row.sequence_id: row for row in sequences_df.collect()}
    assert (
        sum(len(row.token_ids) for row in sequences.values())
        == 4 * sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert (
            zlib.crc32(
                sequence.token_ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            )
            == piece.ids_crc32
        )


@pytest.mark.parametrize("rows", [[], INJECTED_ROWS[:1]])
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).collect() == []
    )
