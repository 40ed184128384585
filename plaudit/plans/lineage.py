"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from plaudit.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session may do without the option."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="plaudit-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a path for an intermediate table in a new scratch directory that is deleted on application exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{temp_dir}/{name}"


def store(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, which is far smaller than a checkpoint, and read it back."""
    spark = rows.sparkSession
    path = new_temp_path(spark, name)
    writer = rows.write.option("parquet.compression.codec.zstd.level", 1)
    writer.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        )
    )
    return checkpointed_df, observation.get
