"""Tests for writing partitioned tables."""

from contextlib import ExitStack

import pyarrow as pa
import pytest

from casewatch.sources import stored_tables
from tests.comparing import sorted_rows


@pytest.mark.parametrize(
    "write", [stored_tables.write_table, stored_tables.replace_partitions]
)
def test_task_writes_incrementally_without_buffering_all_rows(spark, tmp_path, write):
    def generate_batches_until_files_exist(_):
        for _ in range(50):
            yield pa.record_batch(
                {
                    "src_file": ["CHIKBR24.csv", "CHIKBR25.csv"] * 500,
                    "ds_obs": ["x" * 1000] * 1000,
                }
            )
            if len(list(tmp_path.rglob("part-*"))) == 2:
                yield pa.record_batch(
                    {"src_file": ["CHIKBR24.csv"], "ds_obs": ["both files are open"]}
                )
                return

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches_until_files_exist, "src_file string, ds_obs string"
    )
    original_conf = spark.conf.getAll
    write(df, tmp_path, ["src_file"])
    assert (
        spark.read.parquet(str(tmp_path))
        .filter("ds_obs = 'both files are open'")
        .count()
        == 1
    )
    assert spark.conf.getAll == original_conf


def test_no_rows_are_lost_when_partitions_exceed_open_file_limit(spark, tmp_path):
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", f"id % {stored_tables.MAX_OPEN_FILES + 3} AS folder_id"
    )
    stored_tables.write_table(df, tmp_path, ["folder_id"])
    assert sorted_rows(
        stored_tables.read_table(spark, tmp_path, df.schema)
    ) == sorted_rows(df)


def test_config_is_restored_only_after_last_concurrent_write(spark):
    with ExitStack() as first_write, ExitStack() as second_write:
        for stack in (first_write, second_write):
            stack.enter_context(stored_tables._concurrent_output_writers(spark))
        first_write.close()
        assert spark.conf.get(stored_tables.OPEN_FILES_SETTING) == str(
            stored_tables.MAX_OPEN_FILES
        )
    assert spark.conf.get(stored_tables.OPEN_FILES_SETTING, None) is None
