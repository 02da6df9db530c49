"""Where jobs write their tables.

Jobs that must persist something (clean tables, vocabularies, model
parameters, streaming checkpoints) write under the session's shared
checkpoint folder, which on a cluster is a distributed file system path.  A
job never guesses a machine-local folder on a cluster: if the session names
no checkpoint folder and the caller passes none, it fails loudly.  Only a
local-mode session (one machine, where local disk is the shared disk) gets a
fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


#: Lets Spark remove an execution's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

#: Parquet looks at a page's size only after this many rows.  By default these are 100, and each page is
#: compressed in native memory as a whole.
PAGE_CHECK = "parquet.page.size.row.check.min"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every write inside the block once it has ended."""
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
def shuffled_into(spark: SparkSession, least: int) -> Iterator[None]:
    """Shuffle into at least ``least`` partitions inside the block, so that a task's share stays small on large tables."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(max(int(before), least)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the session uses for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = os.path.join(tempfile.mkdtemp(prefix="run-"), "checkpoints")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "No shared folder for job output: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) or pass an output folder."
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """Return a fresh, unique folder for one run of ``job``.

    Each run takes a new folder, so a run never overwrites or removes output
    of another run.
    """
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/nextcart/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system it names (any Hadoop FS)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, table_path: str) -> bool:
    """True if a table folder was fully written (its commit marker exists)."""
    return path_exists(spark, f"{table_path.rstrip('/')}/_SUCCESS")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the path, length and time of every file of the listed inputs.

    Restartable jobs key their folders by it, so a rerun over unchanged
    inputs resumes, while changed inputs start a fresh run.
    """
    parts = []
    for p in sorted(paths):
        if not path_exists(spark, p):
            parts.append(f"{p}:absent")
            continue
        # Only the listing is read: the files' content is not selected.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
        one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        parts.append(f"{p}:{files.agg(F.count('*'), F.sum(one)).first()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def restartable_folder(spark: SparkSession, job: str, key: str, base: str | None = None) -> str:
    """The folder of a restartable job, fixed by ``job`` and ``key``.

    Unlike :func:`run_folder`, a rerun with the same key gets the same
    folder, so it can pick up the committed steps of an earlier, stopped run.
    """
    root = (base or checkpoint_root(spark)).rstrip("/")
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{root}/nextcart/{job}/{digest}"


def committed_attempt(spark: SparkSession, table_path: str, last_part: str = "") -> str | None:
    """The first fully written attempt folder under ``table_path``, if any.

    Restartable jobs write each table into a fresh ``attempt-<id>`` folder
    below its path, so an attempt cut short by a stop is never overwritten
    or removed; it simply has no commit marker and is passed over.  Where an
    attempt holds several tables, ``last_part`` names the one written last.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory() and st.getPath().getName().startswith("attempt-")
    )
    for name in names:
        candidate = f"{table_path.rstrip('/')}/{name}"
        if committed(spark, f"{candidate}/{last_part}"):
            return candidate
    return None


def write_attempt(df, table_path: str, partition_by: list[str] | None = None, rows_per_file: int = 0) -> str:
    """Write ``df`` as a new attempt of ``table_path`` and return the attempt folder.

    ``rows_per_file`` is for tables of large rows: a reader holds thousands of
    a file's rows at once.
    """
    path = f"{table_path.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    writer = df.write.option("maxRecordsPerFile", rows_per_file).option(PAGE_CHECK, 1)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def ensure_table(spark: SparkSession, table_path: str, build, partition_by: list[str] | None = None, rows_per_file: int = 0) -> str:
    """Path of a committed attempt of ``table_path``, writing ``build()`` if none exists."""
    found = committed_attempt(spark, table_path)
    if found is not None:
        return found
    df = build()
    with shuffles_removed(spark):
        return write_attempt(df, table_path, partition_by, rows_per_file)
