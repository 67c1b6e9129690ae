"""Tests for scratch storage: checkpoints and temporary partitioned copies."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from repoledger.scratch import (
    checkpoint,
    new_scratch_path,
    partitioned_copy,
    get_scratch_dir,
)
from repoledger.sources.folders import Folder
from tests.building import SimulatedCrash, get_executed_plan
from tests.comparing import assert_same_rows, collect_rows


def test_scratch_data_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    checkpoint(spark.range(1))
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": tmp_path.as_uri()})
    checkpointed_dfs = [checkpoint(spark.range(3)) for _ in range(2)]
    assert [len(list(directory.glob("rdd-*"))) for directory in tmp_path.iterdir()] == [
        2
    ]
    assert checkpointed_dfs[0].count() == 3
    assert new_scratch_path(spark, "test").startswith(f"{tmp_path.as_uri()}/test-")


@pytest.mark.parametrize("n_rows", [0, 12])
def test_partitioned_copy_preserves_rows_and_supports_partition_pruning(spark, n_rows):
    source_df = spark.range(n_rows).selectExpr(
        "nullif(id % 3, 2) AS part", "id % 6 AS value"
    )
    with partitioned_copy(source_df, "part") as copy_df:
        assert copy_df.dtypes == source_df.dtypes
        assert_same_rows(copy_df, collect_rows(source_df))
        partition_filter = re.search(
            r"PartitionFilters: \[[^]]*= 1",
            get_executed_plan(copy_df.where("part = 1")),
        )
        assert partition_filter if n_rows else not copy_df.inputFiles()


@pytest.mark.parametrize(("chosen", "used"), [(None, "32"), ("2", "2")])
def test_partitioned_copy_sets_concurrent_writers_only_during_write(
    spark, configure, monkeypatch, chosen, used
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_values = []
    original_parquet = DataFrameWriter.parquet
    configure({config_key: chosen} if chosen else {})

    def parquet_spy(writer, path):
        observed_values.append(spark.conf.get(config_key))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    source_df = spark.range(20, numPartitions=1).selectExpr("id", "id % 5 AS part")
    with partitioned_copy(source_df, "part") as copy_df:
        assert (observed_values, spark.conf.get(config_key, None)) == ([used], chosen)
        assert_same_rows(copy_df, collect_rows(source_df))


def test_partitioned_copy_cleans_up_only_its_own_files_even_on_failure(spark):
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    with partitioned_copy(
        spark.range(4).selectExpr("id", "id % 2 AS part"), "part"
    ) as outer_df:
        entries = scratch_dir.glob("*")
        with pytest.raises(SimulatedCrash), partitioned_copy(outer_df, "id"):
            assert len(scratch_dir.glob("*")) == len(entries) + 1
            raise SimulatedCrash
        assert scratch_dir.glob("*") == entries and outer_df.count() == 4
    assert len(scratch_dir.glob("*")) == len(entries) - 1


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(spark)
