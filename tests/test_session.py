from pathlib import Path
from types import SimpleNamespace

import pytest

from adledger import session
from tests.support import Stop, stop


def fake_session(master, conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
    assert session.new_scratch_path(cluster_session, "archive").startswith(
        "hdfs:///work/archive-"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = fake_session("local[2]", {})
    assert Path(session.get_shared_dir(local_session)).is_dir()
    assert (
        session.get_shared_dir(local_session)
        == local_session.sparkContext.getCheckpointDir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(fake_session("yarn", {}))


def test_metrics_are_computed_directly_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(session, "OBSERVATION_WAIT_SECONDS", 0.1)
    observed_df, get_metrics = session.observe_metrics(spark.range(5), total="sum(id)")
    assert get_metrics() == {"total": 10}
    assert observed_df.count() == 5


def test_concurrent_steps_complete_when_one_fails(spark):
    results = []
    with pytest.raises(Stop):
        session.run_concurrently(
            spark, stop, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
