"""Hadoop FileSystem helpers for listing and renaming files and handling small metadata files."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Object store calls are I/O-bound, so many can run concurrently.
_CONCURRENT_CALLS = 16


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence[Any]:
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match a glob pattern, in sorted order."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def get_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the last name :func:`list_matching_names` would list, without fetching the others."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[-1].getPath().getName() if statuses else None


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the input files that Spark discovers for a path or glob pattern."""
    return sorted(map(unquote, spark.read.text(path).inputFiles()))


def get_file_sizes(spark: SparkSession, paths: Sequence[str]) -> list[int]:
    """Return the size of each file in bytes."""

    def get_size(path: str) -> int:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.getFileStatus(hadoop_path).getLen()

    with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
        return list(pool.map(get_size, paths))


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Read only the first non-blank line of each plain or compressed file."""
    with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
        return list(pool.map(partial(_read_first_line, spark), paths))


def _read_first_line(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        lines = iter(
            getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine, None
        )
        return next(
            (line.removeprefix("\ufeff") for line in lines if line.strip()), None
        )
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises ``FileExistsError`` if ``target`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def rename_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Apply :func:`rename` concurrently to a mapping of source paths to target paths."""
    with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
        list(pool.map(partial(rename, spark), targets.keys(), targets.values()))


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON object from a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically create a small JSON file by writing a staging file and renaming it."""
    staging_path = f"{path.rpartition('/')[0]}/_writing-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)
