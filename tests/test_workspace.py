"""Tests for the storage and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from casewatch import folders, workspace
from casewatch.sources import files, storage
from tests.builders import write_files


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_folder(spark, "result").startswith(
        f"file:{checkpoint_dir}/result-"
    )
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized = workspace.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized.count() == 3


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(KeyError), workspace.scratch_folder(spark, "scratch") as folder:
        folders.touch(spark, f"{folder}/part")
        raise KeyError
    assert not folders.exists(spark, folder)


def test_write_text_overwrites_without_leaving_extra_files(spark, tmp_path):
    assert folders.read_text(spark, tmp_path / "current") is None
    for text in ("first", "São"):
        folders.write_text(spark, tmp_path / "current", text)
        assert folders.read_text(spark, tmp_path / "current") == text
    assert [file.name for file in tmp_path.iterdir()] == ["current"]


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == [folder]
    assert Path(folder).is_dir()


@pytest.mark.parametrize(
    "path",
    ["/data/50% off", "/data/50% off/", "file:/data/50% off", "file:///data/50% off/"],
)
def test_equivalent_paths_resolve_to_same_location(spark, path):
    assert (
        storage.resolve_filesystem(folders.qualify_path(spark, path))[1]
        == "/data/50% off"
    )


def test_large_unpacking_folder_is_deleted_in_parallel_without_affecting_siblings(
    spark,
):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    with workspace.scratch_folder(spark, "files") as sibling_folder:
        with files.unpacking_folder(spark, "files") as folder:
            names = (
                f"folder_id={folder_id}/CHIKBR25.csv"
                for folder_id in range(files.MAX_SEQUENTIAL_DELETES + 1)
            )
            write_files(
                Path(storage.resolve_filesystem(folder)[1]), dict.fromkeys(names, "")
            )
            job_ids_before = set(get_job_ids())
        assert set(get_job_ids()) - job_ids_before
        assert not folders.exists(spark, folder) and folders.exists(
            spark, sibling_folder
        )
