"""Helpers for directories and small JSON documents on any file system that Spark can write to."""

from __future__ import annotations

import json
import posixpath
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def claim_output_dir(spark: SparkSession, folder: str) -> str:
    """Mark ``folder`` as an output directory that reruns may overwrite, and return it.

    A hidden marker file next to the directory records that Plaudit owns it. Raises
    ``FileExistsError`` if the directory already exists without a marker.
    """
    parent, name = posixpath.split(folder.rstrip("/"))
    marker_path = posixpath.join(parent, f".{name}.plaudit")
    if not exists(spark, marker_path):
        if exists(spark, folder):
            raise FileExistsError(
                f"{folder} was not written by Plaudit, so it will not be replaced."
            )
        write_json(spark, marker_path, {})
    return folder


def fingerprint(spark: SparkSession, *paths: str) -> int | None:
    """Hash the path, size and modification time of the files at ``paths`` without reading their contents."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return listing_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(document, indent=2)}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the JSON document at ``path``, or None if it is missing or only partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_state(spark: SparkSession, path: str, state: dict[str, Any]) -> None:
    """Write ``state`` to a primary and a backup file, so one copy stays intact if the write is interrupted."""
    target_paths = (
        (f"{path}.spare", path) if read_json(spark, path) else (path, f"{path}.spare")
    )
    for target_path in target_paths:
        write_json(spark, target_path, state)


def read_state(spark: SparkSession, path: str) -> dict[str, Any] | None:
    return read_json(spark, path) or read_json(spark, f"{path}.spare")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
