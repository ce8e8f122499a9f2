from types import SimpleNamespace

import pytest

from tests.support import get_query_plan
from tripflow import scratch
from tripflow.session import setting
from tripflow.storage import Location, staging_under
from tripflow.tables import catalog
from tripflow.workspace import Workspace, get_checkpoint_dir


def test_workspaces_use_unique_subdirectories_of_checkpoint_dir(spark):
    first, second = Workspace(spark), Workspace(spark)
    checkpoint_dir = Location.of(spark, spark.conf.get("spark.checkpoint.dir"))
    assert first.folder != second.folder
    assert first.folder.parent == second.folder.parent == checkpoint_dir
    catalog.replace_table(spark.range(1), first.table("numbers"))
    assert catalog.describe_table(
        spark, first.table("numbers")
    ).location.uri.startswith(first.folder.uri)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_staging_cleans_up_only_its_own_directory(spark, tmp_path):
    root = Location.of(spark, tmp_path)
    (root / "_staging/another_run/note").write_text("kept")
    with pytest.raises(ZeroDivisionError), staging_under(root) as staging:
        (staging.folder / "note").write_text("discarded")
        raise ZeroDivisionError
    assert [path.read_text() for path in tmp_path.rglob("note")] == ["kept"]


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    source, target = (
        Location.of(spark, tmp_path / name) for name in ("first", "second")
    )
    source.write_text("é")
    target.write_text("kept")
    with pytest.raises(FileExistsError):
        source.move_to(target)
    assert (source.read_text(), target.read_text()) == ("é", "kept")


def test_scratch_tables_are_deleted_on_exit_and_saved_tables_persist(spark):
    with scratch.scratch_tables(spark) as save:
        scratch_df = save(spark.range(3))
        scratch_files = scratch_df.inputFiles()
        saved_df = scratch.saved(scratch_df)
    assert not any(Location.of(spark, file).exists() for file in scratch_files)
    assert saved_df.count() == 3


def test_table_is_broadcast_only_within_size_limit(spark, monkeypatch):
    saved_df = scratch.saved(spark.range(100))

    def get_join_plan():
        return get_query_plan(
            spark.range(10).join(scratch.broadcast_if_small(saved_df), "id")
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "Broadcast" in get_join_plan()
        monkeypatch.setattr(scratch, "MAX_BROADCAST_FILE_BYTES", 10)
        assert "Broadcast" not in get_join_plan()
