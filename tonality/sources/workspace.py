"""Shared folders for side tables, checkpoints and job outputs.

Jobs that write (side tables, checkpoints that cut lineage, streaming state) put their files
under the session's checkpoint folder, ``spark.checkpoint.dir``, which on a cluster names shared
storage that survives the loss of any executor. Only a local session without that setting gets
a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating one only for a local session that lacks it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonality-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run has used, under the workspace root."""
    return f"{workspace_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application, by sending
    a zip of it with ``addPyFile`` (what ``--py-files`` does). Needed by Arrow UDFs."""
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(tempfile.mkdtemp(prefix="tonality-pkg-"), "tonality.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(app)


#: Folders that this process wrote with ``materialize``, by their names.
_MATERIALIZED: dict[str, str] = {}


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the workspace and return a reader of it.

    Operators that use their input several times (counts, offsets, then the rows themselves)
    would otherwise re-run the input's whole plan, scan and shuffles included, for each use.
    The written table is computed exactly once, cuts the lineage so that a lost executor does
    not force a recomputation from the source, and keeps column pruning for later readers.
    """
    spark = df.sparkSession
    path = new_folder(spark, job)
    _MATERIALIZED[path.rpartition("/")[2]] = path
    df.write.parquet(path)
    return spark.read.parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files behind a table that ``materialize`` wrote in this process and that no
    other DataFrame needs any more. Any other table is left alone."""
    for folder in {file.rpartition("/")[0] for file in df.inputFiles()}:
        written = _MATERIALIZED.pop(folder.rpartition("/")[2], None)
        if written:
            _delete(df.sparkSession, written)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Deletes, when the block ends, what jobs wrote with ``materialize`` inside it.

    Results are often read from such copies, so write them to their place within the block. Copies
    of jobs that other threads run meanwhile are deleted as well."""
    before = set(_MATERIALIZED)
    try:
        yield
    finally:
        for name in _MATERIALIZED.keys() - before:
            _delete(spark, _MATERIALIZED.pop(name))


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
