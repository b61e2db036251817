"""Where jobs keep intermediate and published tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` so that a lost executor never takes a needed file with
it.  Only a local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made reliable-checkpoint ready."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.getCheckpointDir() is not None:
            configured = sc.getCheckpointDir()
        elif sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="admitrisk-")
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job."""
    return f"{shared_dir(spark)}/admitrisk/{name}-{uuid.uuid4().hex[:12]}"


def keyed_folder(spark: SparkSession, name: str, *key: object) -> str:
    """A folder fixed by ``key``, so that a restarted job finds what it wrote before."""
    digest = hashlib.sha1("|".join(map(str, key)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/admitrisk/{name}-{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where one result feeds several later plans (the cohort, the training
    set) so that neither a re-use nor a lost executor recomputes it from the inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def code_fingerprint() -> str:
    """A digest of this package's source, so restartable output is never reused across code changes."""
    digest = hashlib.sha1()
    for source in _sources(resources.files(__package__)):
        digest.update(source.name.encode())
        digest.update(source.read_bytes())
    return digest.hexdigest()[:16]


def _sources(folder: Traversable) -> Iterator[Traversable]:
    """The package's Python files in name order, installed as a folder or as a zip."""
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.is_dir():
            yield from _sources(entry)
        elif entry.name.endswith(".py"):
            yield entry


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the paths, sizes and modification times of the files under an input folder.

    Spark lists the files, so any storage that it can read is covered; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(data_dir)
    number = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.sum(number)).first()))
