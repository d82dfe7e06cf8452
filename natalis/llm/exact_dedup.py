"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Two texts are equal when they are identical without their white space. A first pass
reduces every text to its length and the hash of a short prefix. Only texts that
share both with another one get a full hash; a bitmap of fixed size tells each row
whether it does, so no text is shuffled to find out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.common import ASCII_SPACE
from natalis.session import bounded_broadcast

PREFIX_CHARS = 64
# The bitmap of surviving (length, prefix) groups: 2**26 bits are 8 MB at most. More
# groups only make more rows look like survivors; their full hashes then decide.
BITMAP_BITS = 1 << 26
MAX_BROADCAST_GROUPS = 200_000


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def _slot(text: Column) -> Column:
    """Bitmap position of a text's (length, prefix hash) group."""
    return F.pmod(F.xxhash64(F.length(text), F.substring(text, 1, PREFIX_CHARS)), F.lit(BITMAP_BITS))


def _survivor_bitmap(slots: DataFrame) -> DataFrame:
    """Bitmap pages (bucket, bits) of the positions that more than one row has."""
    shared = slots.groupBy("slot").count().where("count > 1").withColumn("slot", F.col("slot") + 1)
    return shared.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept`` for each row.

    Of equal texts the row with the most characters in its original text stays, then
    the one with the smallest id (``keep_id``); ``group_size`` counts the group's rows,
    and ``kept`` says whether the row is the one that stays. Null texts count as
    empty and so equal each other. Rows that repeat id and text both count and share
    one answer. Columns of ``docs`` named like a result are replaced by it; an empty
    table gives an empty result.
    """
    docs = docs.drop(*[c for c in ("keep_id", "group_size", "kept") if c != id_col])
    text = F.col("_squeezed")
    rows = docs.withColumn("_squeezed", squeezed(F.col(text_col)))
    pages = _survivor_bitmap(rows.select(_slot(text).alias("slot")))
    rows = (rows.withColumn("_slot", _slot(text) + 1)
            .withColumn("_bucket", F.bitmap_bucket_number("_slot"))
            .withColumn("_bit", F.bitmap_bit_position("_slot"))
            .join(F.broadcast(pages), F.col("_bucket") == F.col("bucket"), "left"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    survives = F.coalesce(F.expr("pow(2, _bit % 8)").cast("int").bitwiseAND(byte) > 0, F.lit(False))
    # A text alone in its group needs no hash: its own id serves as its key.
    alone = F.concat(F.lit("id:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = rows.withColumn("_key", F.when(survives, F.sha2(text, 256)).otherwise(alone)) \
        .withColumn("_chars", F.length(F.coalesce(F.col(text_col), F.lit(""))))
    groups = (rows.where(F.col("_key").substr(1, 3) != "id:").groupBy("_key")
              .agg(F.min(F.struct((-F.col("_chars")).alias("c"), F.col(id_col).alias("id"))).alias("first"),
                   F.count("*").alias("_size"))
              .where("_size > 1").select("_key", F.col("first.id").alias("_keep"), "_size"))
    out = rows.join(bounded_broadcast(groups, MAX_BROADCAST_GROUPS), "_key", "left")
    size = F.coalesce(F.col("_size"), F.lit(1))
    keep = F.when(F.col("_size").isNull(), F.col(id_col)).otherwise(F.col("_keep"))
    return out.select(*[F.col(c) for c in docs.columns], keep.alias("keep_id"),
                      size.cast("long").alias("group_size"), keep.eqNullSafe(F.col(id_col)).alias("kept"))
