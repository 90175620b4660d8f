"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from casewatch import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 250_000


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="casewatch-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for results that must remain readable by the caller."""
    return folders.qualify_path(
        spark, f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder under the shared folder and delete it on exit."""
    with folders.temporary_folder(spark, shared_folder(spark), label) as folder:
        yield folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and truncate the lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def prepare_lookup(dimension_df: DataFrame) -> DataFrame:
    """Prepare a dimension table for joining to cases.

    Spark already knows the size of a file-backed table; any other is counted and broadcast if small.
    """
    return (
        dimension_df if dimension_df.inputFiles() else broadcast_if_small(dimension_df)
    )


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small; otherwise joins shuffle it."""
    n_rows = rows.count() if n_rows is None else n_rows
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows
