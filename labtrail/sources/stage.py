"""Stage tables kept as files, and the shared work folder.

Stage tables (``messages``, ``lab_obs``, ``medications``, ``recovered_meds``)
are written in replace mode, so a rerun never appends, and read back with the
schema stored in the files. Parquet is the default format; any format Spark
can write (``orc``, ``avro`` when its package is installed) and any filesystem
URI work the same way.

Work folders live under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``; a machine-local temporary folder
would be invisible to other executors. Each job uses a folder of its own,
``<checkpoint dir>/labtrail/<job>-<id>``. Results are read from there, so delete
these folders once the results have been consumed or stored elsewhere.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When it is unset and Spark runs in local mode, a fresh folder is made
    under the system temporary folder and recorded in the session, so that
    stage tables and ``DataFrame.checkpoint`` share it. On a cluster the
    setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="labtrail-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root or work_root(spark))


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the shared root; never reused."""
    return f"{work_root(spark)}/labtrail/{job}-{uuid.uuid4().hex[:12]}"


def stage_root(spark: SparkSession, job: str, root: str | None = None) -> str:
    """``root`` if the caller names a place for stage tables, which a rerun then
    replaces, and otherwise a new work folder."""
    return root.rstrip("/") if root else new_work_dir(spark, job)


def stage_to_files(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> None:
    """Replace the stage table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


# Column and number of the folders that a table is split over by a key, so that
# a job reads or replaces only those that it needs.
BUCKET, BUCKETS = "_bucket", 64


def write_buckets(df: DataFrame, key: str, path: str) -> None:
    """Replace the table at ``path`` with ``df``, split by a hash of ``key``."""
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    stage_to_files(df.withColumn(BUCKET, bucket), path, partition_by=[BUCKET])


def buckets_of(df: DataFrame) -> list[int]:
    """The buckets that rows of ``df`` are in."""
    return [row[0] for row in df.select(BUCKET).distinct().collect()]


def read_stage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stage table back with the schema stored in its files."""
    return spark.read.format(fmt).load(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside delete their shuffle files when they end, instead of
    when Spark next collects its garbage."""
    before = spark.conf.get(FREE_SHUFFLES_KEY, "false")
    spark.conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES_KEY, before)


def stage_and_reload(df: DataFrame, path: str, fmt: str = "parquet", free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as a stage table and return the table read back.

    The returned DataFrame starts from the files, so the lineage above it is
    cut: a later failure recomputes from the stage, not from raw input. With
    ``free_shuffles``, the shuffle files that the write needed go at once; this
    suits jobs whose stages are large.
    """
    with shuffles_freed(df.sparkSession) if free_shuffles else nullcontext():
        stage_to_files(df, path, fmt)
    return read_stage(df.sparkSession, path, fmt)
