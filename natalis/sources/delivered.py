"""Delivered birth files: yearly text files into a births table that keeps each year's latest delivery.

A delivery lies in ``<folder>/ano=<year>/source_file=<name>/loaded_us=<microseconds since 1970>/`` as compressed text with a header. A record of
every file ever loaded lies beside the births table, so a report needs no file twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis import specs
from natalis.session import folders_side_by_side, persist_table, scratch_path
from natalis.sources.births import MAX_RECORDS_PER_FILE

FILE = ["ano", "source_file", "loaded_at"]
FOLDERS = ["ano", "source_file", "loaded_us"]
# A quote within a field is doubled and a backslash is a letter like any other. Fields keep their
# outer spaces and line breaks.
TEXT_FORMAT = {"header": True, "sep": ",", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_birth_files(births: DataFrame, folder: str) -> None:
    """Write births as delivered files, one set of compressed text files for each load."""
    with folders_side_by_side(births.sparkSession):
        (births.select(*specs.RAW_BIRTH_FIELDS, "ano", "source_file", F.unix_micros("loaded_at").alias("loaded_us"))
         .write.options(**TEXT_FORMAT, quoteAll=True, nullValue="", emptyValue="", compression="gzip",
                        maxRecordsPerFile=MAX_RECORDS_PER_FILE)
         .partitionBy(*FOLDERS).csv(folder))


def read_birth_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all delivered files in a folder; empty fields and the text ``NA`` are missing."""
    text = ", ".join(f"{c} string" for c in specs.RAW_BIRTH_FIELDS)
    rows = (spark.read.schema(f"{text}, ano int, source_file string, loaded_us long")
            .options(**TEXT_FORMAT, multiLine=True, mode="FAILFAST", maxCharsPerColumn=-1).csv(folder))
    missing = lambda c: F.when(~F.col(c).isin("", "NA"), F.col(c)).alias(c)
    return rows.select("ano", "source_file", F.timestamp_micros("loaded_us").alias("loaded_at"),
                       *map(missing, specs.RAW_BIRTH_FIELDS))


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one before anything was loaded."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def births_table(spark: SparkSession, table: str) -> DataFrame:
    """The births loaded so far, partitioned by year: a filter on ``ano`` reads that year's files only."""
    text = ", ".join(f"{c} string" for c in specs.RAW_BIRTH_FIELDS)
    return _table(spark, f"{table}/births", f"source_file string, loaded_at timestamp, {text}, ano int")


def _replace_years(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in place of what the table holds for their years; other years stay."""
    with folders_side_by_side(rows.sparkSession):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("ano").parquet(path))


def _fingerprint() -> Column:
    """128 bits that stand for a record's 24 fields: their lengths (-1 if missing), then their text."""
    lengths = [F.coalesce(F.length(c), F.lit(-1)).cast("string") for c in specs.RAW_BIRTH_FIELDS]
    return F.unhex(F.md5(F.concat_ws("", F.concat_ws(",", *lengths), F.lit(":"), *specs.RAW_BIRTH_FIELDS)))


def count_records(files: DataFrame) -> DataFrame:
    """Records, records without facility and different records of each file.

    Records are told apart by a fingerprint, so 16 bytes of each are shuffled instead of 24 fields.
    """
    missing = F.count_if(F.col("CODESTAB").isNull())
    return (files.groupBy(*FILE, _fingerprint().alias("record")).agg(F.count("*").alias("n"), missing.alias("n_missing"))
            .groupBy(*FILE).agg(F.sum("n").alias("n_rows"), F.sum("n_missing").alias("n_without_facility"),
                                F.count("*").alias("n_distinct")))


def load_birth_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load all delivered files of ``folder`` into ``table`` and report on every file loaded there so far.

    Each year keeps only the files with its latest ``loaded_at``. So the order of loading doesn't matter, and a file loaded
    twice changes nothing. Columns: those of a file, ``n_rows``, ``n_loaded`` (its records now in the table: all or none),
    ``n_without_facility`` and ``n_distinct``. A load that stopped half-way is mended by running it again.
    """
    files = read_birth_files(spark, folder)
    record = f"{table}/files"
    new = persist_table(count_records(files), scratch_path(spark, "new-files"))

    stored = births_table(spark, table)
    held = stored.select(*FILE).distinct()
    latest = new.select(*FILE).unionByName(held).groupBy("ano").agg(F.max("loaded_at").alias("loaded_at"))
    # Years whose latest delivery has a file that the table lacks; lists of files are small.
    lacking = (new.select(*FILE).join(latest, ["ano", "loaded_at"]).join(held, FILE, "left_anti")
               .select("ano", "loaded_at").distinct())
    lacking = persist_table(lacking, scratch_path(spark, "years-to-load"))
    if not lacking.isEmpty():
        incoming = files.join(F.broadcast(lacking), ["ano", "loaded_at"], "left_semi")
        # Other files of the same delivery stay; they are copied first, as their folder is replaced.
        others = stored.join(F.broadcast(lacking), ["ano", "loaded_at"], "left_semi").join(
            F.broadcast(new.select(*FILE)), FILE, "left_anti")
        others = persist_table(others, scratch_path(spark, "rows-that-stay"))
        _replace_years(incoming.unionByName(others).select("source_file", "loaded_at", *specs.RAW_BIRTH_FIELDS, "ano"),
                       f"{table}/births")

    known = _table(spark, record, "source_file string, loaded_at timestamp, n_rows long, n_without_facility long, "
                                  "n_distinct long, ano int")
    known = known.join(new.select("ano"), "ano", "left_semi").join(new.select(*FILE), FILE, "left_anti")
    known = persist_table(known, scratch_path(spark, "known-files"))
    _replace_years(new.unionByName(known), record)
    return load_report(spark, table)


def load_report(spark: SparkSession, table: str) -> DataFrame:
    """What each file loaded so far brought, and how many of its records the table holds now."""
    loaded = births_table(spark, table).groupBy(*FILE).agg(F.count("*").alias("n_loaded"))
    return spark.read.parquet(f"{table}/files").join(loaded, FILE, "left").select(
        F.col("ano").cast("int"), "source_file", "loaded_at", "n_rows", F.coalesce("n_loaded", F.lit(0)).alias("n_loaded"),
        "n_without_facility", "n_distinct")
