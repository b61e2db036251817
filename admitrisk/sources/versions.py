"""Tables that are replaced while others read them, and names that only one writer gets.

Each version of a table has a folder of its own, ``<path>/v<number>``.  An empty file under
``<path>/_current`` is made once a version is complete, and the highest one counts.  A stopped
write so leaves the table as it was, and whoever reads an earlier version can go on.  Old versions
stay until someone deletes their folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The path and its file system, as the session's storage layer knows them."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def create_once(spark: SparkSession, path: str) -> bool:
    """Make an empty file that must not exist yet; False if another writer was first."""
    location, files = _located(spark, path)
    if files.getUri().getScheme() == "file":
        local = location.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            open(local, "x").close()
        except FileExistsError:
            return False
        return True
    try:
        files.create(location, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def numbers_in(spark: SparkSession, path: str) -> list[int]:
    """The numbers that name files under ``path``, in order."""
    location, files = _located(spark, path)
    if not files.exists(location):
        return []
    names = [status.getPath().getName() for status in files.listStatus(location)]
    return sorted(int(name) for name in names if name.isdigit())


def claim_number(spark: SparkSession, path: str, least: int = 1) -> int:
    """The first number from ``least`` on that no other writer has claimed under ``path``."""
    return next(number for number in count(least) if create_once(spark, f"{path}/{number}"))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete version, or None before the first."""
    numbers = numbers_in(spark, f"{path}/_current")
    return f"{path}/v{numbers[-1]}" if numbers else None


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Have ``write`` fill the folder of a new version, make it the current one and return it."""
    taken = numbers_in(spark, f"{path}/_claimed")
    number = claim_number(spark, f"{path}/_claimed", taken[-1] + 1 if taken else 1)
    write(folder := f"{path}/v{number}")
    create_once(spark, f"{path}/_current/{number}")
    return folder


def table_replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back; its earlier versions stay readable."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    return df.sparkSession.read.parquet(publish(df.sparkSession, path, writer.parquet))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as :func:`table_replace` left it last, or None."""
    folder = current_version(spark, path)
    return None if folder is None else spark.read.parquet(folder)
