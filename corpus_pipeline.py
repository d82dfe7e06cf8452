"""From raw documents to packed training sequences, stage by stage.

Each stage takes the rows that the one before it kept. A stage is a function of
``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of tables that holds the labels
and the benchmark; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.llm.common import stored
from natalis.llm.decontaminate import contamination
from natalis.llm.exact_dedup import exact_duplicates
from natalis.llm.near_dedup import near_duplicates
from natalis.llm.packing import pack_documents
from natalis.llm.queries import TOXICITY_SAMPLE, tokenizer_file
from natalis.llm.toxicity import labelled_sample, score_toxicity, train
from natalis.session import bounded_broadcast
from natalis.sources.tables import read_table

MAX_BROADCAST_ROWS = 1_000_000
# By the time texts are packed, the stages before have filled the executors' heaps: workers remember fewer words.
PACKING_MEMO = 80_000
# Rows that go to a Python worker at a time. Texts are long, and an executor holds a batch for each task
# outside its heap.
BATCH_ROWS = 1_000


def use_small_batches(spark: SparkSession) -> None:
    """Let the session send ``BATCH_ROWS`` rows at a time to Python workers from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    use_small_batches(spark)
    model = train(labelled_sample(docs, read_table(spark, sf_dir, "labels"), TOXICITY_SAMPLE))
    return score_toxicity(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space; a repeated row stays once."""
    kept = exact_duplicates(docs).where("kept")
    once = kept.where("group_size > 1").dropDuplicates(["doc_id", "text"])
    return kept.where("group_size = 1").unionByName(once).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 percent or more."""
    use_small_batches(spark)
    copies = near_duplicates(docs, length=5, threshold=0.8).where("not kept").select("doc_id").distinct()
    return docs.join(bounded_broadcast(copies, MAX_BROADCAST_ROWS), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word run of any benchmark item."""
    hit = (contamination(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
           .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(bounded_broadcast(hit, MAX_BROADCAST_ROWS), same, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens, none of which crosses documents."""
    use_small_batches(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), memo_entries=PACKING_MEMO)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each keeps is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
