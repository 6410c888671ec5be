"""Tests for the shared, work and scratch folders that hold intermediate data."""

from types import SimpleNamespace

import pytest

from tests.support import settings
from thermopeak.session import (
    SHARED_FOLDER_SETTING,
    scratch_folder,
    get_shared_folder,
    resolve_work_folder,
)
from thermopeak.sources.files import Folder


def make_stub_session(master: str, checkpoint_dirs: list[str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_default_work_folders_are_unique_and_under_shared_folder(spark, tmp_path):
    get_shared_folder(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            first = resolve_work_folder(spark)
            second = resolve_work_folder(spark)
    assert first != second
    assert first.startswith(f"{tmp_path}/")
    assert resolve_work_folder(spark, "chosen") == "chosen"


def test_scratch_folder_is_deleted_without_affecting_other_folders(spark):
    other_folder = Folder(spark, resolve_work_folder(spark))
    other_folder.write_text("kept", "")
    with scratch_folder(spark) as path:
        Folder(spark, path).write_text("temporary", "")
    assert (Folder(spark, path).names(), other_folder.names()) == ([], ["kept"])


def test_cluster_requires_configured_shared_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn", []))


def test_local_mode_falls_back_to_temporary_folder():
    checkpoint_dirs = []
    assert [
        get_shared_folder(make_stub_session("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs
