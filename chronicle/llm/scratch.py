"""Intermediate tables, written once to the folder that all executors share.

Writing a table cuts its lineage, so that a lost executor costs one stage and
not the whole job, and it tells the planner the table's real size.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chronicle.storage import shared_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current: dict[str, str] = {}
_passing: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """The path of a new folder below ``spark.checkpoint.dir``, removed when Python ends."""
    folder = f"{shared_root(spark)}/tables-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, folder)
    return folder


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_path(spark: SparkSession) -> str:
    """A path for a new intermediate table."""
    app = spark.sparkContext.applicationId
    if app not in _current:
        _current[app] = shared_folder(spark)
    return f"{_current[app]}/{uuid.uuid4().hex}"


def written(df: DataFrame, keep: bool = False) -> DataFrame:
    """The same rows, written as Parquet and read back.

    The table stays until Python ends or, unless it is to ``keep``, until the
    ``passing_tables`` around this call end.
    """
    path = new_path(df.sparkSession)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    if _passing and not keep:
        _passing[-1].append(path)
    # What other queries shuffled goes when the driver's garbage collector finds it unused. A large
    # driver rarely collects by itself, and the disks of the executors would fill up.
    df.sparkSession._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove what the queries inside shuffle as soon as each of them ends.

    Otherwise the data stays on the executors' disks beside that of the next steps.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables written inside at the end, but for those to keep.

    What leaves the block must not need them any more: a result is written with ``keep``.
    """
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            _remove(spark, path)


@contextmanager
def separate_tables(spark: SparkSession) -> Iterator[None]:
    """Give the tables written inside a folder of their own, and remove it at the end."""
    app = spark.sparkContext.applicationId
    before = _current.get(app)
    own = _current[app] = shared_folder(spark)
    try:
        yield
    finally:
        _current.pop(app)
        if before:
            _current[app] = before
        _remove(spark, own)
