"""Benchmark decontamination with a distributed positional index.

Every run of ``window`` words of a benchmark item is looked for in the documents. Terms
are counted over the whole corpus first. The postings of each window's two rarest terms,
moved back by their offsets in the window, give the places where it may start; the
document's own words at that place decide. Postings are made from the texts as they are
read, and those of common words are never shuffled. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.llm.common import ascii_lower, stored
from natalis.session import bounded_broadcast

WINDOW = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_TERMS = 1_000_000


def words(text: Column) -> Column:
    """Words of a text: digits, a-z and letters outside ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every window of each item: ``item_id, first, words``; shorter items are one window."""
    n = F.size("words")
    return (items.select("item_id", words(F.col("text")).alias("words")).where(n > 0)
            .select("item_id", "words", F.explode(F.sequence(F.lit(0), F.greatest(n - window, F.lit(0)))).alias("first"))
            .select("item_id", "first", F.slice("words", F.col("first") + 1, window).alias("words")).distinct())


def postings(docs: DataFrame) -> DataFrame:
    """The positional index of a corpus: a row for each word, and one for a text without any."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
            .select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("position", "term")))


def rarest_terms(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """The two rarest terms of each window by their count in ``docs``.

    One row for each (window, term): ``term, offset`` in the window, ``rank``, how many
    ``lists`` the window has, and the window itself. Items may share an id, as pooled suites do.
    """
    terms = windows.select("item_id", "first", "words", F.posexplode("words").alias("offset", "term"))
    vocabulary = bounded_broadcast(terms.select("term").distinct(), MAX_BROADCAST_TERMS)
    counts = (docs.select(F.explode(words(F.col("text"))).alias("term"))
              .join(vocabulary, "term", "left_semi").groupBy("term").count())
    by_count = Window.partitionBy("item_id", "first", "words").orderBy(F.coalesce("count", F.lit(0)), "offset")
    return (terms.join(counts, "term", "left").withColumn("rank", F.row_number().over(by_count))
            .where("rank <= 2").select(
                "term", "offset", "rank", F.least(F.size("words"), F.lit(2)).alias("lists"),
                "item_id", "first", F.col("words").alias("phrase")))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where benchmark items occur: ``doc_id, text_key, n_words, n_hit, items, hits``.

    ``hits`` lists the exact phrase matches as (start, end) word positions, end exclusive;
    ``n_hit`` counts the words inside any of them; ``items`` holds the items that have one.
    Null texts have no words; items without words match nothing. What an item without an id
    matches counts in ``hits`` and ``n_hit``, but has no name in ``items``. Rows that repeat id and
    text give one row; rows that share only the id stay apart by ``text_key``.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    anchors = stored(rarest_terms(item_windows(items, window), docs), "rarest-terms")
    start = F.col("position") - F.col("offset")
    exact = F.when((start >= 0) & (F.col("rank") == 1),
                   F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    lists = (postings(docs).join(bounded_broadcast(anchors, MAX_BROADCAST_TERMS), "term", "left")
             .where("phrase is not null or position is null or position = 0")
             .select("doc_id", "text_key", F.greatest(F.size("words"), F.lit(0)).alias("n_words"), "item_id", "first",
                     start.alias("start"), F.size("phrase").alias("length"), "lists", "rank", exact.alias("exact")))
    # Windows of items that share an id can meet in one group. That is harmless: where one
    # of them stands whole, both its terms are met. So the phrases needn't be shuffled.
    starts = (lists.groupBy("doc_id", "text_key", "n_words", "item_id", "first", "start", "length", "lists")
              .agg(F.count_distinct("rank").alias("met"), F.max("exact").alias("exact")))
    found = (F.col("met") == F.col("lists")) & F.col("exact")
    span = F.struct(F.col("start").alias("start"), (F.col("start") + F.col("length")).alias("end"))
    out = starts.groupBy("doc_id", "text_key", "n_words").agg(
        F.array_sort(F.collect_set(F.when(found, span))).alias("hits"),
        F.array_sort(F.collect_set(F.when(found, F.col("item_id")))).alias("items"))
    covered = F.aggregate("hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, x: F.struct(
        (a["n"] + F.greatest(x["end"] - F.greatest(x["start"], a["end"]), F.lit(0))).alias("n"),
        F.greatest(a["end"], x["end"]).alias("end")))["n"]
    return out.select("doc_id", "text_key", F.col("n_words").cast("long"), covered.cast("long").alias("n_hit"),
                      "items", "hits")


def near_matches(docs: DataFrame, items: DataFrame, distance: int = 20, window: int = WINDOW) -> DataFrame:
    """Proximity matches: ``doc_id, item_id`` where both rarest terms of a window lie near.

    The two terms stand at most ``distance`` words apart, in any order. Positions meet by
    ranges of that length, so only neighbours are compared.
    """
    docs, items = docs.select("doc_id", "text"), items.select(F.col("item_id").cast("string"), "text")
    anchors = stored(rarest_terms(item_windows(items, window), docs), "rarest-terms").where("lists = 2")
    found = (postings(docs).drop("words").join(bounded_broadcast(anchors, MAX_BROADCAST_TERMS), "term")
             .select("doc_id", "text_key", "item_id", "phrase", "rank", "position",
                     F.floor(F.col("position") / distance).alias("range")).distinct())
    key = ["doc_id", "text_key", "phrase", "range"]
    a = found.where("rank = 1").withColumn("range", F.explode(F.array(*[F.col("range") + i for i in (-1, 0, 1)])))
    b = found.where("rank = 2").withColumnRenamed("position", "other").drop("rank", "item_id").distinct()
    return (a.join(b, key).where(F.abs(F.col("position") - F.col("other")).between(1, distance))
            .select("doc_id", "item_id").distinct())
