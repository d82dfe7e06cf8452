"""Table access by name under a base folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_in_file_order(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table with its position in the files, for "first row" semantics.

    Adds ``_file`` and ``_row`` (the row's index inside its Parquet file), which
    order rows exactly as delivered, whatever the split into partitions.
    """
    df = spark.read.parquet(table_path(base, name))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def stream_path(base: str, name: str) -> str:
    """A glob that matches exactly the table's Parquet file or folder.

    Streaming file sources watch folders or globs; a glob over the last character
    lets one delivered file be read as a stream without copying it.
    """
    p = table_path(base, name)
    return f"{p[:-1]}[{p[-1]}]"


def input_version(spark: SparkSession, base: str, names: list[str]) -> str | None:
    """A fingerprint of the named tables' files (paths, sizes, modification times).

    Lets a job reuse a table it derived earlier in the session from the same inputs.
    Returns None where the file system cannot be asked (then nothing is reused).
    """
    import hashlib

    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        parts = []
        for n in names:
            p = jvm.org.apache.hadoop.fs.Path(table_path(base, n))
            fs = p.getFileSystem(conf)
            status = fs.getFileStatus(p)
            entries = fs.listStatus(p) if status.isDirectory() else [status]
            for st in entries:
                parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()
    except Exception:
        return None
