"""Tests for CSV output partitioned by release. The edge-case values are synthetic."""

import pytest

from casewatch.sources.published_csv import write_csv
from tests.builders import read_all_files
from tests.comparing import sorted_rows


def test_writes_one_file_per_release_and_overwrites_previous_output(spark, tmp_path):
    for n_releases in (5, 3):
        df = spark.range(30_000, numPartitions=1).selectExpr(
            f"id % {n_releases} AS folder_id", "-id AS dias"
        )
        write_csv(df, tmp_path / "out", ["folder_id"])
    part_files = {
        name: content
        for name, content in read_all_files(tmp_path).items()
        if "_SUCCESS" not in name
    }
    expected = [
        "".join(f"{line}\n" for line in ["dias", *range(-folder_id, -30_000, -3)])
        for folder_id in range(3)
    ]
    assert [content.decode() for _, content in sorted(part_files.items())] == expected
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_partitioned_files_are_byte_identical_to_unpartitioned_output(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a\t",
        'say "no", twice',
        "a\r\nb\n",
        "back\\slash",
        "#1",
        "São Brás",
        "\x00",
    ]
    partition_keys = ["a b/c=%+:é", None]
    rows = [
        (key, first, last, 1e-5)
        for key in partition_keys
        for first in values
        for last in values
    ]
    df = spark.createDataFrame(
        rows, "key string, first string, last string, f double"
    ).coalesce(1)
    write_csv(df, tmp_path / "split", ["key"])
    write_csv(df.filter("key IS NULL").drop("key"), tmp_path / "plain")
    [unpartitioned_file] = tmp_path.glob("plain/part-*")
    assert [part.read_bytes() for part in tmp_path.glob("split/*/part-*")] == [
        unpartitioned_file.read_bytes()
    ] * 2
    actual_keys = (
        spark.read.csv(str(tmp_path / "split"), header=True).select("key").distinct()
    )
    assert sorted_rows(actual_keys) == [(key,) for key in partition_keys]


def test_failed_write_leaves_no_success_marker(spark, tmp_path):
    df = spark.range(9).selectExpr(
        "id AS folder_id", "IF(id = 8, raise_error('lost'), id) AS dias"
    )
    with pytest.raises(Exception, match="lost"):
        write_csv(df, tmp_path / "out", ["folder_id"])
    assert not (tmp_path / "out" / "_SUCCESS").exists()
