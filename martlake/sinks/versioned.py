"""Folders of immutable versions, each made visible by a marker file.

A writer puts every version into a new sub-folder and writes the marker last;
readers only see versions with a marker. A job that stops half-way leaves an
unmarked folder behind that no reader ever picks up, so a reader always sees
one complete version or none.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_marker(spark: SparkSession, folder: str, name: str = MARKER) -> None:
    fs, _, jvm = _fs(spark, folder)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}"), True)
    out.close()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    out = []
    for name in list_children(spark, folder):
        m = re.fullmatch(r"v=(\d+)", name)
        if m and exists(spark, f"{folder.rstrip('/')}/{name}/{MARKER}"):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(spark: SparkSession, folder: str) -> int | None:
    versions = committed_versions(spark, folder)
    return versions[-1] if versions else None


def version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/v={version:06d}"


def next_version_path(spark: SparkSession, folder: str) -> str:
    """A folder for the next version: after every existing one, marked or not."""
    taken = [int(m.group(1)) for n in list_children(spark, folder) if (m := re.fullmatch(r"v=(\d+)", n))]
    return version_path(folder, (max(taken) + 1) if taken else 1)
