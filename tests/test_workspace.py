from pathlib import Path
from types import SimpleNamespace

import pytest

from shoptrail.sources.files import FileStore
from shoptrail.workspace import ScratchFolder, materialize, shared_folder


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_scratch_folder_is_removed_on_exception(spark):
    with pytest.raises(ZeroDivisionError), ScratchFolder(spark, "test") as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        raise ZeroDivisionError
    assert not Path(scratch.folder).exists()


def test_file_store_does_not_remove_preexisting_folder(spark, tmp_path):
    file_store = FileStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        file_store.make_own_folder()
    file_store.remove_own_folder()
    (tmp_path / "inside").mkdir()
    with pytest.raises(PermissionError):
        file_store.remove_inside_own_folder(str(tmp_path / "inside"))
    assert (tmp_path / "inside").exists()
