"""Locations, existence checks and versioned tables on any Hadoop-compatible file system.

Paths go through the cluster's Hadoop ``FileSystem`` so the same code works on HDFS,
object stores and local disks. Work folders live under the session's
``spark.checkpoint.dir``, the shared folder every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Paths of the files in a folder, or the file itself, whose names end in ``suffix``."""
    fs, hpath = file_system(spark, path)
    return sorted(str(s.getPath()) for s in fs.listStatus(hpath) if s.isFile() and s.getPath().getName().endswith(suffix))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hpath = file_system(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself."""
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the session's warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, under the shared work root."""
    return f"{work_root(spark)}/eodlake/{name}-{uuid.uuid4().hex[:12]}"


# -- versioned tables -------------------------------------------------------------
#
# A versioned table is a folder of immutable snapshots ``v=000001``, ``v=000002`` ...
# A snapshot counts once Spark's job committer has written its ``_SUCCESS`` file, so
# a reader sees either the previous or the next complete version, never a mix.


def latest_version(spark: SparkSession, root: str, at_most: int | None = None) -> int | None:
    """The newest complete version, or the newest one up to ``at_most``."""
    numbers = sorted((int(name[2:]) for name in list_dirs(spark, root) if name.startswith("v=")), reverse=True)
    wanted = (n for n in numbers if at_most is None or n <= at_most)
    return next((n for n in wanted if path_exists(spark, f"{version_path(root, n)}/_SUCCESS")), None)


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:06d}"


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    version = latest_version(spark, root)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, version))


def commit_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as the next snapshot (or as ``version``, replacing a partial one)."""
    spark = df.sparkSession
    if version is None:
        current = latest_version(spark, root)
        version = 1 if current is None else current + 1
    df.write.mode("overwrite").parquet(version_path(root, version))
    return version
