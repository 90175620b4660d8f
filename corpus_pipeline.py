"""Transform raw documents into packed training sequences.

Every stage is a function of (spark, docs, sf_dir), where `sf_dir` is the folder containing the `documents`,
`labels` and `benchmark` tables. All stages except the last preserve their input columns.

Texts are never truncated, and null text is treated as empty. Texts with no words are near duplicates of each
other, as are duplicate rows, so only one is kept. Nulls and name conflicts in other columns have no effect.
Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from casewatch.llm import packing, queries
from casewatch.llm.decontamination import drop_contaminated
from casewatch.llm.secret_scan import redact_secrets
from casewatch.llm.simhash import drop_near_duplicates
from casewatch.llm.toxicity import drop_toxic
from casewatch.llm.toxicity_training import learn_toxicity
from casewatch.workspace import new_folder

SEQUENCES_FOLDER = "sequences"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the training labels and drop the documents it flags as toxic."""
    return drop_toxic(
        docs, learn_toxicity(docs, queries.training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. The rest of the document is still useful, so it is kept."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token IDs, a position in a training sequence."""
    packed_df = packing.pack(queries.pieces_with_checksums(docs)).pieces
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the packed chunks with their positions, token IDs and checksums.

    Each stage's result is written as Parquet under its name in `output_dir` (by default a new path in the shared
    folder) and read by the next stage. The final training sequences go to `SEQUENCES_FOLDER` there, one per row.
    """
    docs = queries.table(spark, sf_dir)
    folder = output_dir or new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    packing.assemble_sequences(docs).write.parquet(f"{folder}/{SEQUENCES_FOLDER}")
    return docs
