from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from frostline.errors import ArchiveError
from frostline.session import (
    WRITE_DEFAULTS,
    run_concurrently,
    durable,
    get_shared_dir,
    write_defaults,
)


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ArchiveError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_durable_writes_checkpoint_to_shared_dir(spark):
    get_shared_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    checkpointed_df = durable(spark.range(3))
    assert (
        set(checkpoint_dir.iterdir()) - existing_paths and checkpointed_df.count() == 3
    )


def test_write_defaults_respect_user_config_and_are_unset_on_exit(spark):
    unset_key, overridden_key = WRITE_DEFAULTS
    spark.conf.set(overridden_key, "INT96")
    with write_defaults(spark):
        effective_values = spark.conf.get(unset_key), spark.conf.get(overridden_key)
    spark.conf.unset(overridden_key)
    assert effective_values == (WRITE_DEFAULTS[unset_key], "INT96")
    assert spark.conf.get(unset_key, None) is None


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)], limit=2
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
