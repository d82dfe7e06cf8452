"""The corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.llm.decontaminate import contamination
from natalis.llm.exact_dedup import exact_duplicates, squeezed
from natalis.llm.merkle import fold, path_digest, prove_rows
from natalis.llm.near_dedup import near_duplicates
from natalis.llm.packing import pack_documents
from natalis.llm.periodic_runs import longest_run, periodic_runs
from natalis.llm.quality import labelled_sample as quality_sample
from natalis.llm.quality import score_quality
from natalis.llm.quality import train as fit_network
from natalis.llm.records import read_token_records, write_token_records
from natalis.llm.repeated_text import remove_repeats
from natalis.llm.secrets import KINDS, find_secrets, fit_markov, labelled_samples
from natalis.llm.token_counts import count_tokens
from natalis.llm.toxicity import labelled_sample, score_toxicity, train
from natalis.llm.url_filter import host_and_path, judge_urls, longest_rule
from natalis.session import scratch_path
from natalis.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For each document, the one that stays of all texts equal but for white space."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "text", F.sha2(squeezed(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_records(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as binary token records, read them back and give each one's place."""
    folder = scratch_path(spark, "token-records")
    write_token_records(read_table(spark, base, "documents"), folder,
                        tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return read_token_records(spark, folder).select(
        "doc_id", F.col("first").alias("start"), "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Training sequences of at most 2048 tokens that hold every document's ids once."""
    packed = pack_documents(read_table(spark, base, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket")


# URL rules (host, path, verdict); the longest that fits decides.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Rows that a classifier or model is fitted to, at most.
URL_SAMPLE = 4_000
SECRET_SAMPLE = 2_000
TOXICITY_SAMPLE = 1_500  # of each kind
QUALITY_SAMPLE = 1_500  # of each kind


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in ten-word runs of benchmark items."""
    found = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by a classifier fitted to ruled URLs."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    verdict = longest_rule(host, path, URL_RULES)["verdict"]
    labelled = (pages.select("url", (verdict == "block").cast("int").alias("blocked")).where("blocked is not null")
                .distinct().orderBy(F.xxhash64("url"), "url").limit(URL_SAMPLE))
    return judge_urls(pages, labelled, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all places with their kind."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    sample = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SECRET_SAMPLE)
    ratios = fit_markov(labelled_samples(docs.join(F.broadcast(sample), "doc_id", "left_semi")))
    found = find_secrets(docs, ratios)
    kinds = F.array(*[F.lit(k) for k in KINDS])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(line(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        line(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for evaluation."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, base, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(docs, train(labelled_sample(docs, labels, TOXICITY_SAMPLE)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(read_table(spark, base, "documents"), model_file or tokenizer_file("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return near_duplicates(read_table(spark, base, "documents"), length=3, threshold=0.85)


def texts_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of each document that 200-byte strings found elsewhere cover, and what remains."""
    cut = remove_repeats(read_table(spark, base, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out for evaluation."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, base, "labels").select("doc_id", "quality").where(~held_out)
    scored = score_quality(docs, fit_network(quality_sample(docs, labels, QUALITY_SAMPLE)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: how many, the longest, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")])), "\n")
    longest = longest_run("runs")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[longest[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * longest["length"] / longest["period"]).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def manifest_report(leaves: DataFrame) -> DataFrame:
    """Place of each document in the dataset's hash tree, and whether its copy still belongs there.

    ``leaves`` has ``doc_id, lang``, the digest ``leaf`` of each row and the digest ``copy`` of what to check.
    """
    proved = prove_rows(leaves).withColumn("folded_root", fold(F.col("copy"), F.col("path")))
    return proved.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
