"""Delimited text: reading with explicit schemas and writing dated, compressed exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _escape_glob(path: str) -> str:
    """Escape glob characters so a literal path with brackets reads as itself."""
    return re.sub(r"([\[\]{}*?])", r"\\\1", path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   null_value: str = "NA", literal_path: bool = True) -> DataFrame:
    """Read delimited text with a header (plain or gzip) under an explicit schema.

    ``NA`` and empty fields are missing. Ids should be declared as strings in
    ``schema`` so leading zeros survive.
    """
    p = _escape_glob(path) if literal_path else path
    return (spark.read.option("header", True).option("sep", sep)
            .option("nullValue", null_value).option("emptyValue", None)
            .option("mode", "PERMISSIVE").schema(schema).csv(p))


def write_delimited(df: DataFrame, path: str, sep: str = ",", gzip: bool = False,
                    run_date: str | None = None, null_value: str = "NA",
                    mode: str = "overwrite") -> str:
    """Write ``df`` as delimited text with a header line.

    With ``run_date`` the files go to ``<path>/run_date=<date>``, and writing again
    on the same date replaces only that date's folder. Returns the folder written.
    """
    target = f"{path.rstrip('/')}/run_date={run_date}" if run_date else path
    w = (df.write.mode(mode).option("header", True).option("sep", sep)
         .option("nullValue", null_value))
    if gzip:
        w = w.option("compression", "gzip")
    w.csv(target)
    return target
