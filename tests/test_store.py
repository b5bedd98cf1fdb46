from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortloom import TableStore, scratch
from cohortloom.operators.changes import compute_change_set
from cohortloom.operators.frames import create_local_dataframe
from cohortloom.sources import store as store_module
from cohortloom.sources.files import HadoopFileSystem
from tests.support import assert_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "a store")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, "id int, name string")


def test_multi_table_update_is_atomic_and_old_snapshots_stay_readable(
    spark, store, rows
):
    store.replace("a", rows((1, "old")))
    old_snapshot = store.snapshot()
    with store.update() as update:
        update.replace_all({"a": rows((1, "new")), "b": rows()})
        assert TableStore(spark, store.root).snapshot().folders(
            "a"
        ) == old_snapshot.folders("a")
    new_snapshot = TableStore(spark, store.root).snapshot()
    assert new_snapshot.names == ["a", "b"]
    assert_rows(new_snapshot.read("a"), [(1, "new")])
    old_snapshot.create_views()
    assert_rows(spark.sql("SELECT * FROM a"), [(1, "old")])


def test_interrupted_update_is_not_committed(store, rows):
    store.replace("a", rows((1, "kept")))
    with pytest.raises(KeyboardInterrupt), store.update() as update:
        update.replace("a", rows((1, "lost")))
        raise KeyboardInterrupt
    assert_rows(store.read("a"), [(1, "kept")])
    (orphaned_folder,) = store.unused_folders()
    assert Path(orphaned_folder).is_dir()


def test_upserts_insert_update_and_delete_across_compaction(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    states = [
        [(1, "a"), (2, "b")],
        [(1, None), (3, "c")],
        [(1, "a"), (2, "back"), (3, "c")],
        [(1, None), (2, "back")],
        [(4, "d"), (2, "back")],
    ]
    current_df = rows()
    for state in states:
        with store.update() as update:
            update.upsert(
                "t", compute_change_set(current_df, rows(*state), ["id"]), ["id"]
            )
        current_df = store.read("t")
        assert_rows(current_df, state)
    assert len(store.snapshot().folders("t")) == 1


def test_small_upserts_do_not_rewrite_large_table(spark, store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store.replace(
        "t", spark.range(20_000).selectExpr("int(id)", "md5(string(id)) AS name")
    )
    (base_folder,) = store.snapshot().folders("t")
    for i, name in enumerate("abcde"):
        with store.update() as update:
            update.upsert(
                "t",
                compute_change_set(rows((i + 1, "")), rows((0, name)), ["id"]),
                ["id"],
            )
    assert (
        store.snapshot().folders("t")[0] == base_folder
        and len(store.snapshot().folders("t")) <= 3
    )
    assert_rows(store.read("t").filter("id < 6"), [(0, "e")])


def test_expiring_deletes_only_its_own_intermediates_and_keeps_stores(spark, rows):
    existing_df = scratch.materialize(rows((1, "earlier")), "test")
    with scratch.expiring(spark):
        intermediate_df = scratch.materialize(rows((2, "step")), "test")
        stored_df = TableStore(spark).replace("result", intermediate_df)
    assert not any(
        HadoopFileSystem(spark).exists(path) for path in intermediate_df.inputFiles()
    )
    assert_rows(existing_df.union(stored_df), [(1, "earlier"), (2, "step")])


def test_appends_are_merged_and_compacted_without_data_loss(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LOOSE_APPENDS", 2)
    for i in range(5):
        with store.update() as update:
            assert_rows(update.append("log", rows((i, "x"))), [(i, "x")])
            update.note("log", last=i)
    assert len(store.snapshot().folders("log")) == 3
    store.compact("log")
    compacted = store.snapshot()
    assert (len(compacted.folders("log")), compacted.notes("log")) == (1, {"last": 4})
    assert_rows(compacted.read("log"), [(i, "x") for i in range(5)])


def test_stale_update_cannot_overwrite_concurrent_commit(spark, store, rows):
    store.replace("a", rows((1, "first")))
    with pytest.raises(
        store_module.ConcurrentUpdateError
    ), store.update() as stale_update:
        stale_update.append("a", rows((2, "slow")))
        TableStore(spark, store.root).replace("a", rows((3, "quick")))
    assert_rows(store.read("a"), [(3, "quick")])


def test_append_rejects_schema_mismatch(store, rows):
    store.replace("a", rows())
    with pytest.raises(
        ValueError, match="holds struct<id:int"
    ), store.update() as update:
        update.append("a", rows().drop("name"))


def test_cluster_requires_shared_checkpoint_dir():
    def make_mock_session(folder):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(
            sparkContext=context, conf={scratch.CHECKPOINT_DIR: folder}
        )

    folder = scratch.new_scratch_folder(make_mock_session("hdfs://shared/"), "index")
    assert folder.startswith("hdfs://shared/cohortloom/app/index-")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_checkpoint_folder(make_mock_session(None))
