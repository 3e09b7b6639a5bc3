from pathlib import Path
from types import SimpleNamespace

import pytest

from twoarm.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    scratch_folder,
    get_shared_dir,
)


def mock_session_without_scratch_dir(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_creates_unique_scratch_dirs_under_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_SETTING, str(tmp_path))
    scratch_dirs = {Path(scratch_folder(session, "trial")) for _ in range(2)}
    assert scratch_dirs == set(tmp_path.iterdir()) and len(scratch_dirs) == 2


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(mock_session_without_scratch_dir(master))


def test_local_session_reuses_temp_dir():
    session = mock_session_without_scratch_dir("local[2]")
    assert Path(get_shared_dir(session)).is_dir()
    assert get_shared_dir(session) == get_shared_dir(session)


def test_materialized_df_is_independent_of_source(spark, tmp_path):
    source_path = tmp_path / "numbers.txt"
    source_path.write_text("1\n2\n")
    numbers_df = materialize(spark.read.text(str(source_path)))
    source_path.write_text("")
    assert numbers_df.count() == 2
