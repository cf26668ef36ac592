from types import SimpleNamespace

import pytest

from reelindex.runtime import (
    cached,
    resolve_job_dir,
    materialize,
    get_shared_dir,
    stage_as_parquet,
)


def test_temporary_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in resolve_job_dir(spark, None)
    assert resolve_job_dir(spark, None) != resolve_job_dir(spark, None)
    assert all(
        checkpoint_dir in path for path in stage_as_parquet(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)


def test_materialized_df_is_independent_of_source_and_cache(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("a\nb\n")
    with cached(spark.read.text(str(source))) as lines_df:
        materialized_df = materialize(lines_df)
    source.write_text("")
    assert not lines_df.is_cached
    assert [row.value for row in materialized_df.collect()] == ["a", "b"]
