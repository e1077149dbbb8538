"""Session helpers: a local session for tests and the shared staging folder for jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The staged tables of every open ``temporary_stages`` block, the innermost last.
_open_blocks: list[list[str]] = []


def local_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "kinora") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables: ``spark.checkpoint.dir``
    of the session configuration, else the SparkContext's checkpoint folder.

    A session on one machine that names none uses its table warehouse; a cluster must name one."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_kinora_checkpoints"
    if not root:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only where none is configured."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get(CHECKPOINT_CONF, None) or fallback)
    return checkpoint_root(spark)


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one staged table of one run."""
    return f"{checkpoint_root(spark)}/kinora-staged/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str, fmt: str = "parquet", outer: bool = False) -> DataFrame:
    """Write ``df`` as a staged table and read it back, cutting the lineage.

    Survives executor loss: the staged files live in the shared checkpoint folder, so a
    later stage re-reads them instead of recomputing the upstream plan.  With ``outer``, the table
    outlives the innermost ``temporary_stages`` block and belongs to the one around it, if any.
    """
    spark = df.sparkSession
    path = staging_path(spark, name)
    blocks = _open_blocks[:-1] if outer else _open_blocks
    if blocks:
        blocks[-1].append(path)
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are staged inside the block when it ends, whether it fails or not.

    Jobs return DataFrames that still read staged tables, so write or collect them inside the block::

        with temporary_stages(spark):
            jobs.build_films(spark, "/data/landed").write.parquet("/data/films")

    What a job publishes itself, such as a warehouse or streaming state, stays.  Blocks are for one run
    at a time: tables staged meanwhile by other threads belong to the block too.
    """
    staged: list[str] = []
    _open_blocks.append(staged)
    try:
        yield
    finally:
        _open_blocks.remove(staged)
        hadoop = spark._jvm.org.apache.hadoop.fs
        for path in map(hadoop.Path, staged):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def dropped_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """What is written or collected inside the block leaves no shuffle files behind.

    Otherwise they stay on the executors' disks until the driver happens to collect its garbage, so that
    those of several steps add up.  For jobs that stage each result before they use it again.
    """
    return _setting(spark, CLEANUP_CONF, "true")


def small_batches(spark: SparkSession, size: int = 1 << 20) -> AbstractContextManager[None]:
    """What runs inside the block passes rows to and from Python functions ``size`` bytes at a time.

    Spark's usual batches of up to 10,000 rows take much memory outside the heap where rows are large,
    and an executor keeps most of it afterwards.  A larger row makes a batch of its own.
    """
    return _setting(spark, BATCH_CONF, str(size))


def run_concurrently(tasks: Sequence[Callable[[], T]], max_workers: int = 4) -> list[T]:
    """Run independent Spark actions from several driver threads; results in task order.

    Each action is a separate Spark job, and Spark schedules concurrent jobs side by side, so
    small jobs (a dimension staged, a batch checked) share the executors instead of queuing
    behind each other.  The tasks must not depend on each other's results.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
