import os
from types import SimpleNamespace

import pytest

from gridshade import scratch


def create_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_folder_uses_cluster_config():
    session = create_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    )
    assert scratch.get_checkpoint_folder(session) == "hdfs://shared/checkpoints"


def test_cluster_requires_configured_checkpoint_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(create_fake_session("yarn", {}))


def test_local_mode_creates_checkpoint_folder_when_unconfigured():
    assert (
        os.listdir(scratch.get_checkpoint_folder(create_fake_session("local[2]", {})))
        == []
    )


def test_materialized_dataframe_is_independent_of_source(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(3).write.parquet(source)
    materialized_df = scratch.materialize(spark.read.parquet(source), "copy")
    spark.range(0).write.mode("overwrite").parquet(source)
    assert materialized_df.count() == 3
