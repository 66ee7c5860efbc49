from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from curbwatch.session import session_options
from curbwatch.storage import (
    Folder,
    RollingTable,
    ScratchFolder,
    materialize,
    scratch_scope,
    get_shared_root,
    write_table,
)


def session_stub(master: str, **conf: str):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        get_shared_root(
            session_stub("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(session_stub(master))


def test_shared_root_reuses_temp_dir_in_local_mode():
    session = session_stub("local[2]")
    assert get_shared_root(session) == get_shared_root(session)


def test_materialize_writes_under_shared_root(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_discarding_scratch_folder_preserves_others_with_same_name(spark):
    first = ScratchFolder(spark, "same")
    second = ScratchFolder(spark, "same")
    first.discard()
    assert not first.exists() and second.exists()


def test_scratch_scope_cleans_up_only_its_own_folders_on_error(spark):
    before = ScratchFolder(spark, "before")
    with pytest.raises(KeyError), scratch_scope():
        inside = ScratchFolder(spark, "inside")
        raise KeyError
    after = ScratchFolder(spark, "after")
    assert [folder.exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_rolling_table_keeps_only_latest_version(spark):
    rolling_table = RollingTable("counting-up")
    df = spark.range(1)
    for _ in range(3):
        df = rolling_table.replace(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 3
    assert (
        sum(
            name.startswith("counting-up")
            for name in Folder(spark, get_shared_root(spark)).children()
        )
        == 1
    )


def test_write_table_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_failed_write_exposes_no_partial_output(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        folder.add_table(
            "broken",
            spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id"),
        )
    assert folder.children() == []


def test_session_options_are_restored_after_error(spark):
    with pytest.raises(KeyError), session_options(
        spark, {"spark.sql.shuffle.partitions": "3", "new.option": "1"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("new.option", None) is None
