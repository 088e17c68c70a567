"""Test that store commits are atomic and scratch tables are written to shared storage."""

import os
import subprocess
import sys
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from starcast.sources import files
from starcast.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationScratch,
    materialise,
    materialise_all,
    scratch_scope,
    get_shared_folder,
)
from starcast.sources.store import Store


def test_commit_overwrites_appends_or_retains_tables(spark, tmp_path):
    store = Store.open(spark, str(tmp_path)).commit(
        {"kept": spark.range(1)}, properties={"a": 1}
    )
    for n in range(1, 6):
        store = store.commit(
            {"new": spark.range(n), "log": spark.range(n)}, append=["log"]
        )
        assert Store.open(spark, str(tmp_path)) == store
    assert [store.read(name).count() for name in ("kept", "new", "log")] == [1, 5, 15]
    assert (store.version, store.properties) == (6, {"a": 1})


def test_failed_commit_keeps_previous_version(spark, tmp_path):
    store = Store.open(spark, str(tmp_path)).commit({"numbers": spark.range(3)})
    failing_df = spark.range(1).select(
        raise_error("the job stops here").cast("int").alias("x")
    )
    with pytest.raises(Exception, match="the job stops here"):
        store.commit({"numbers": spark.range(9), "other": failing_df})
    reopened_store = Store.open(spark, str(tmp_path))
    assert reopened_store.read("numbers").count() == 3
    with pytest.raises(FileNotFoundError):
        reopened_store.read("other")


def test_derived_tables_commit_atomically_with_source(spark, tmp_path):
    empty_store = Store.open(spark, str(tmp_path))
    source_dfs = {"numbers": spark.range(4)}
    with pytest.raises(FileNotFoundError):
        empty_store.commit(
            source_dfs, derived={"total": lambda staged: staged.read("missing")}
        )
    assert Store.open(spark, str(tmp_path)).version == 0
    derived_tables = {"total": lambda staged: staged.read("numbers").groupBy().sum()}
    store = empty_store.commit(source_dfs, derived=derived_tables)
    assert (store.version, store.read("total").first()[0]) == (1, 6)


def test_expired_folders_are_unreferenced_by_retained_versions(spark, tmp_path):
    first = Store.open(spark, str(tmp_path)).commit(
        {"kept": spark.range(1), "new": spark.range(1)}
    )
    latest = first.commit({"new": spark.range(2)}).commit({"new": spark.range(3)})
    assert latest.expired_folders(keep=2) == [
        f"{tmp_path}/{first.tables['new']['folders'][0]}"
    ]
    assert [len(latest.expired_folders(keep)) for keep in (0, 1, 3, 9)] == [2, 2, 0, 0]


def test_commit_metadata_stays_bounded_after_repeated_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starcast.sources.store.FOLDERS_PER_COMMIT", 2)
    store = Store.open(spark, str(tmp_path))
    for n in range(5):
        store = store.commit(
            {"log": spark.range(n, n + 1, numPartitions=1)}, append=["log"]
        )
        assert len(store.tables["log"]["folders"]) <= 2
    assert (
        sorted(Store.open(spark, store.root).read("log").collect())
        == spark.range(5).collect()
    )
    assert Store.open(spark, store.root, version=3).read("log").count() == 3
    assert store.expired_folders() == []
    assert len(store.commit({"log": spark.range(1)}).expired_folders()) == 5


def test_iteration_scratch_keeps_only_latest_iteration(spark):
    df = spark.range(3)
    scratch = IterationScratch(spark)
    written_files = []
    for _ in range(3):
        with scratch.next():
            df = materialise(df.selectExpr("id + 1 AS id"))
        written_files.append(df.inputFiles()[0])
    assert [files.exists(spark, file) for file in written_files] == [False, False, True]
    assert df.groupBy().sum().first()[0] == 12


def test_conflicting_commit_fails(spark, tmp_path):
    base_store = Store.open(spark, str(tmp_path))
    base_store.commit({"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        base_store.commit({"numbers": spark.range(2)})
    assert Store.open(spark, str(tmp_path)).read("numbers").count() == 1


def test_local_application_deletes_scratch_folder_on_exit(tmp_path):
    script = (
        "from starcast.session import build_session\n"
        "from starcast.sources import scratch\n"
        "spark = build_session(master='local[1]')\n"
        "spark.sparkContext.setCheckpointDir(None)\n"
        "scratch.CHECKPOINT_SETTING = 'a.setting.that.is.unset'\n"
        "print(scratch.scratch_path(spark, 'table'))"
    )
    env = {
        **os.environ,
        "TMPDIR": str(tmp_path),
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    # The JVM holds the pipes open, so this also waits for its shutdown.
    result = subprocess.run(
        [sys.executable, "-c", script], env=env, capture_output=True
    )
    assert f"{tmp_path}/starcast-" in result.stdout.decode()
    assert not list(tmp_path.glob("starcast-*"))


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    written_files = materialise(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert written_files and all(
        urlparse(checkpoint_dir).path in file for file in written_files
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = materialise_all(spark.range(4), spark.range(5))
        scoped_files = [df.inputFiles()[0] for df in scoped_dfs]
        assert all(files.exists(spark, file) for file in scoped_files)
    assert not any(files.exists(spark, file) for file in scoped_files)
    assert unscoped_df.count() == 3
