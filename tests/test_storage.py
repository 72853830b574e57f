from types import SimpleNamespace

import pytest

from gatewright import FolderTable
from gatewright.sources.scratch import (
    SHARED_FOLDER_CONF,
    get_shared_folder,
    materialize,
)


def session_without_shared_folder(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(SHARED_FOLDER_CONF) in path for path in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF):
        get_shared_folder(session_without_shared_folder(master))


def test_local_mode_does_not_require_shared_folder_config():
    assert get_shared_folder(session_without_shared_folder("local[4]"))


def test_existing_paths_are_not_overwritten_or_marked_for_deletion(folder):
    (folder / "note").create_text("é")
    with pytest.raises(FileExistsError):
        (folder / "note").create_text("other")
    with pytest.raises(FileExistsError):
        folder.create_temporary_folder()
    assert (folder / "note").read_text() == "é"


@pytest.mark.parametrize("name", ["..", "../other", "", "a/b", "*"])
def test_named_after_prevents_path_traversal(folder, name):
    child = str(folder.named_after(name)).removeprefix(f"{folder}/")
    assert child and not set(child) & set("/.*")


@pytest.mark.parametrize("name", ["thesis.txt", "orders.parquet", "day=1"])
def test_replace_rejects_folder_with_unrelated_files(spark, folder, name):
    (folder / name).create_text("")
    with pytest.raises(FileExistsError, match=name):
        FolderTable(folder).replace(spark.range(1))
    assert (folder / name).exists()


def test_replace_detects_unrelated_file_after_many_part_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        folder,
        "children",
        lambda: iter([*(f"part-{n}" for n in range(500)), "thesis.txt"]),
    )
    with pytest.raises(FileExistsError, match="thesis"):
        FolderTable(folder).replace(spark.range(1))
