"""Small text files and folder listings through Hadoop's FileSystem API.

The same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

COMMITTED = "_COMMITTED"


def file_system(spark: SparkSession, path: str):
    """A path and the file system that it lies on."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p))


def has_text(spark: SparkSession, path: str) -> bool:
    """Whether a marker file exists and holds something; an empty one is no marker."""
    p, fs = file_system(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).getLen() > 0


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a marker file whole: it gets its name only once its text is stored."""
    if has_text(spark, path):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    p, fs = file_system(spark, path)
    unfinished, _ = file_system(spark, f"{folder}/.{name}.{uuid.uuid4().hex[:12]}")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(unfinished, p):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = file_system(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what a folder holds; none for a missing folder."""
    p, fs = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def is_committed(spark: SparkSession, root: str) -> bool:
    return has_text(spark, f"{root.rstrip('/')}/{COMMITTED}")


def read_commit_info(spark: SparkSession, root: str) -> dict:
    return json.loads(read_text(spark, f"{root.rstrip('/')}/{COMMITTED}") or "{}")
