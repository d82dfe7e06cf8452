"""Session settings, shared storage and size-checked broadcasts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: adaptive execution with skew handling, UTC
# timestamps, Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Generated methods above 8000 bytes of bytecode are never JIT-compiled; such
    # stages (the wide panel aggregate) run faster as separately generated operators.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "natalis", extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings, for tests and trial runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf["spark.driver.memory"] = "8g"
    # Small local inputs: split files by row group so every core gets work.
    conf["spark.sql.files.openCostInBytes"] = str(256 * 1024)
    conf["spark.sql.files.maxPartitionBytes"] = str(32 * 1024 * 1024)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Jobs write their persisted tables and cut lineage there, so it must be a folder
    every executor can reach. A cluster session must name it; only a local-mode
    session without one gets a fresh folder of its own on this machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for persisted tables")
        import tempfile
        d = tempfile.mkdtemp(prefix="natalis-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return (sc.getCheckpointDir() or d).rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder for a named output table."""
    return "/".join([checkpoint_dir(spark), "natalis", *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    return output_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast-hint ``df`` only if it has at most ``max_rows`` rows.

    The table is cached while its rows are counted up to the bound; beyond the
    bound it is released and returned unhinted, and Spark plans a shuffle join.
    """
    df = df.cache()
    # Counting stops at the bound: a table over it is never counted or kept whole.
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    df.unpersist()
    return df


# Folders a task writes at the same time; rows of further ones are sorted by folder first.
MAX_OPEN_FOLDERS = 64


# Bytes of generated code up to which the JVM compiles a method; it interprets longer ones, many times slower.
MAX_COMPILED_METHOD = 8000


@contextmanager
def _setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def folders_side_by_side(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, tables partitioned into folders are written without sorting their rows by folder.

    Sorting wide rows before a write spills most of them to disk, many times their size in the written files.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FOLDERS)


def wide_steps_compiled(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, steps with very many expressions run as separate operators, whose code the JVM compiles.

    The setting counts when a job runs, so the job must run inside the block.
    """
    return _setting(spark, "spark.sql.codegen.hugeMethodLimit", MAX_COMPILED_METHOD)


def persist_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    Used to cut lineage at job boundaries: the written table survives executor loss
    and later stages read it instead of recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def env_path(name: str) -> str:
    """Path named by an environment variable; raises if it is unset."""
    v = os.environ.get(name)
    if not v:
        raise RuntimeError(f"environment variable {name} is not set")
    return v
