"""Selection of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from casewatch.workspace import broadcast_if_small, materialize

N_FOLDS = 5
MAX_TRAINING_ROWS = 50_000


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Documents with a null id are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0, lit(False)
    )


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id`, ignoring values other than 0 and 1 and resolving conflicts to 1."""
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` valid labels, ordering by a hash of `doc_id` so that the sample is deterministic."""
    sampled = (
        deduplicate_labels(labels, label_col)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return broadcast_if_small(materialize(sampled), max_rows)
