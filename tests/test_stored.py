from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from viewcast.sources import workspace

SCHEMA = "ds date, views bigint"
JANUARY = date(2016, 1, 5)
FEBRUARY = date(2016, 2, 5)


def row(spark, day, views):
    return spark.sql(f"SELECT DATE '{day}' AS ds, {views}L AS views")


def test_save_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        workspace.save(spark.range(1), str(tmp_path))


def test_temp_path_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert workspace.new_temp_path(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "job"
    ).startswith("hdfs:///shared/viewcast/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_temp_path(mock_cluster_session({}), "job")
