import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def mixed_rows(sample_data) -> list[tuple]:
    """Return the smallest sample's documents followed by the edge-case rows."""
    sample_rows = pq.read_table(
        sample_data / "sf0.001" / "documents.parquet"
    ).to_pylist()
    return [(row["doc_id"] + 100, row["text"]) for row in sample_rows] + EDGE_CASE_ROWS
