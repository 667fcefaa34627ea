"""Commit markers, and a stored table kept as numbered versions in one folder.

A write becomes visible only through a marker recorded after its data has
been written: a job that dies half-way leaves data no marker names, which
readers never see, and a rerun writes afresh beside it. Nothing is deleted.

Parquet files cannot be overwritten while they are read, so every change to a
versioned table writes a complete new version next to the old ones; the
current version is the newest one with a marker. A version's marker is named by
its number alone and created only if absent, so two writers can't both commit it.

Markers are small files written through the Hadoop file system of the session
when the JVM is reachable, and tiny one-row text tables otherwise (for example
over Spark Connect); either way they are listed from the marker folder only.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v"


def _jvm_fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``, or None when the JVM is not reachable."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return None
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly below ``folder``; empty when it does not exist."""
    found = _jvm_fs(spark, folder)
    if found is not None:
        fs, p, _ = found
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]
    return _list_names_with_spark(spark, folder)


def _list_names_with_spark(spark: SparkSession, folder: str) -> list[str]:
    try:
        paths = [r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path").collect()]
    except AnalysisException:
        return []
    base = folder.rstrip("/") + "/"
    names = set()
    for p in paths:
        rest = p.split(base, 1)[1] if base in p else p.rsplit("/", 2)[-2]
        names.add(rest.split("/", 1)[0])
    return sorted(names)


def write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Record ``name`` in ``folder``, made visible whole (a rename, or a committed one-row write)."""
    found = _jvm_fs(spark, f"{folder}/{name}")
    if found is None:
        spark.createDataFrame([(text,)], "t string").coalesce(1).write.mode("errorifexists").text(f"{folder}/{name}")
        return
    fs, final, jvm = found
    temp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.{uuid.uuid4().hex}.tmp")
    out = fs.create(temp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(temp, final):
        raise OSError(f"could not record {name} in {folder}")


def markers(spark: SparkSession, folder: str) -> list[str]:
    """Names recorded with :func:`write_marker` in ``folder``."""
    return [n for n in list_names(spark, folder) if not n.startswith((".", "_"))]


def claim_marker(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Record ``name`` in ``folder`` unless it is there; of several writers at once only one gets True.

    Needs a file system that refuses to rename a file onto another, as HDFS does; on local disks a hard link does the same.
    """
    found = _jvm_fs(spark, f"{folder}/{name}")
    if found is None:
        try:
            write_marker(spark, folder, name, text)
        except AnalysisException:
            return False
        return True
    fs, final, jvm = found
    temp = f".{name}.{uuid.uuid4().hex}.tmp"
    write_marker(spark, folder, temp, text)
    made = jvm.org.apache.hadoop.fs.Path(f"{folder}/{temp}")
    if fs.getUri().getScheme() == "file":
        try:
            os.link(made.toUri().getPath(), final.toUri().getPath())
        except FileExistsError:
            return False
        finally:
            fs.delete(made, False)
        return True
    if fs.exists(final) or not fs.rename(made, final):
        fs.delete(made, False)
        return False
    return True


def marker_text(spark: SparkSession, folder: str, name: str) -> str:
    """The text recorded with a marker."""
    found = _jvm_fs(spark, f"{folder}/{name}")
    if found is None:
        return spark.read.text(f"{folder}/{name}").first()[0]
    fs, path, jvm = found
    stream = fs.open(path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    found = _jvm_fs(spark, path)
    if found is None:
        return bool(_list_names_with_spark(spark, f"{path}/*"))
    fs, p, _ = found
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed versions, oldest first."""
    names = [name[len(VERSION_PREFIX) :] for name in markers(spark, f"{root}/_versions") if name.startswith(VERSION_PREFIX)]
    return sorted(int(number) for number in names if number.isdigit())


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def _marker_name(version: int) -> str:
    return f"{VERSION_PREFIX}{version:08d}"


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """A committed version of the table at ``root``."""
    return spark.read.parquet(f"{root}/{marker_text(spark, f'{root}/_versions', _marker_name(version))}")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version below {root}")
    return read_version(spark, root, version)


def _commit(df: DataFrame, root: str, version: int) -> bool:
    """Write ``df`` and commit it as ``version``; False when another writer has taken that number."""
    name = f"{_marker_name(version)}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/{name}")
    return claim_marker(df.sparkSession, f"{root}/_versions", _marker_name(version), name)


def write_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version, whatever the table holds, and return its number.

    A change that depends on the stored rows belongs in :func:`change_table`.
    """
    while True:
        version = (current_version(df.sparkSession, root) or 0) + 1
        if _commit(df, root, version):
            return version


def change_table(spark: SparkSession, root: str, change: Callable[[DataFrame], DataFrame], initial: DataFrame) -> DataFrame:
    """Replace the table at ``root`` by ``change`` of its rows (of ``initial`` while it has no version) and return it.

    When another writer commits in the meantime, the change is made again on that writer's version, so neither is lost.
    """
    while True:
        version = current_version(spark, root)
        stored = initial if version is None else read_version(spark, root, version)
        following = (version or 0) + 1
        if _commit(change(stored), root, following):
            return read_version(spark, root, following)
