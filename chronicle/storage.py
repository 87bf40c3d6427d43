"""Locations for written results and small file-system helpers.

Every job that writes intermediate or final tables places them under the
shared folder the cluster names in ``spark.checkpoint.dir``. The session is
the only source of that setting: library code never invents a local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared root, for one run's outputs."""
    return "/".join([shared_root(spark), "chronicle", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once below the shared root and read back.

    The planner then knows their real size, and they are not computed again.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever file system it names."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def written_at(spark: SparkSession, folder: str) -> int | None:
    """When Spark finished writing ``folder``, in milliseconds since 1970; None if it did not."""
    fs, marker = _hadoop_path(spark, f"{folder}/_SUCCESS")
    return int(fs.getFileStatus(marker).getModificationTime()) if fs.exists(marker) else None


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, compressed or not, without reading the rest."""
    fs, hpath = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    codec = codecs.getCodec(hpath)
    stream = fs.open(hpath)
    try:
        data = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(data, "UTF-8")).readLine() or ""
    finally:
        stream.close()
