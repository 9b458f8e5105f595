"""Tests that intermediate results are staged in the shared checkpoint directory, which is required on a cluster."""

from pathlib import Path
from tempfile import gettempdir
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hoplake.paths import StorePath
from hoplake.scratch import create_scratch_folder, stage_with_count, staged_briefly


def test_staging_writes_to_checkpoint_dir(spark):
    staged_df, row_count = stage_with_count(spark.range(5))
    checkpoint_dir = urlparse(
        str(StorePath(spark, spark.conf.get("spark.checkpoint.dir", gettempdir())))
    ).path
    assert row_count == staged_df.count() == 5
    assert all(
        Path(urlparse(file_uri).path).is_relative_to(checkpoint_dir)
        for file_uri in staged_df.inputFiles()
    )


def test_temporary_staging_dir_is_removed_on_exit(spark):
    with staged_briefly(spark, spark.range(5)) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staging_dir.exists()
    assert not staging_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
