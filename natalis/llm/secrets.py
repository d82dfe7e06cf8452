"""Secrets in texts: known patterns, and random strings found by Markov models.

Two character models, one of random strings and one of ordinary identifiers, are fitted
to labelled samples. A long token whose likelihood ratio speaks for the first counts as
a secret besides those that patterns find. Built-in functions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Runs below the least length never match, and can't hide a longer run.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?!=)[A-Za-z0-9+/_=-]{20,}"  # "=" pads the end of a secret, and never starts one
KINDS = ("assign", "access", "hex", "random")
SPAN = "array<struct<start:int,kind:int,end:int>>"
LINES = ("-----", "_____", "/////", "+++++", "+---+---+", "+===+===+", "-=-=-=-")


STRETCH = 128  # items handled together, so that long lists aren't copied for each item


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas inside ``use`` refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _by_stretch(items: Column, move: Callable[[Column, Column], Column], work: Callable[[Column, Column], Column]) -> Column:
    """``work(at, stretch)`` for each stretch of a list that isn't empty.

    ``at`` is a place in the text: 0 at first, and then ``move(at, item)`` behind each item.
    """
    def cut(all_items: Column) -> Column:
        last = F.floor((F.size(all_items) - 1) / STRETCH).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_items, i * STRETCH + 1, F.lit(STRETCH)))

    def run(stretches: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(stretches, begin, lambda a, s: F.struct(
            F.aggregate(s, a["at"], move).alias("at"), F.concat(a["starts"], F.array(a["at"])).alias("starts")))["starts"]
        return F.zip_with(starts, stretches, work)

    return _let(_let(items, cut), run)


def _spans(text: Column, found: Column, pattern: str, kind: int) -> Column:
    """Places of all matches ``found`` of a pattern, in characters, end exclusive.

    The text between the matches gives their distances.
    """
    def work(at: Column, stretch: Column) -> Column:
        def step(a: Column, x: Column) -> Column:
            start = a["at"] + x["gap"]
            end = start + x["match"]
            span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
            return F.struct(end.alias("at"), F.concat(a["out"], span).alias("out"))

        return F.aggregate(stretch, F.struct(at.alias("at"), F.array().cast(SPAN).alias("out")), step)["out"]

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("match")))
    spans = F.flatten(_by_stretch(pairs, lambda at, x: at + x["gap"] + x["match"], work))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPAN))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of all ``spans``, so that every other character keeps its place."""
    further = lambda at, s: F.greatest(at, s["end"])

    def work(start: Column, stretch: Column) -> Column:
        def fill(part: Column) -> Column:
            def step(a: Column, s: Column) -> Column:
                end = further(a["at"], s)
                between = part.substr(a["at"] - start + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
                blank = F.repeat(F.lit(" "), end - F.greatest(a["at"], s["start"]))
                return F.struct(end.alias("at"), F.concat(a["out"], between, blank).alias("out"))

            return F.aggregate(stretch, F.struct(start.alias("at"), F.lit("").alias("out")), step)["out"]

        return _let(text.substr(start + 1, F.aggregate(stretch, start, further) - start), fill)

    filled = F.concat_ws("", _by_stretch(F.array_sort(spans), further, work))
    rest = text.substr(F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(filled, rest)).otherwise(text)


def _codes(c: Column) -> Column:
    return F.instr(F.lit(ALPHABET), c)


def fit_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from ``value, random`` (1 or 0).

    Counts are smoothed by one, so without samples of a kind its model is uniform. Pair (a, b)
    stands at ``a * (len(ALPHABET) + 1) + b``; position 0 is the start or another character.
    """
    size = len(ALPHABET) + 1
    chars = F.split("value", "")
    pairs = F.zip_with(F.concat(F.array(F.lit("")), F.slice(chars, F.lit(1), F.greatest(F.size(chars) - 1, F.lit(0)))), chars,
                       lambda a, b: F.when(a == "", 0).otherwise(_codes(a)) * size + _codes(b))
    counted = (samples.where("value <> '' and random is not null")
               .select(F.col("random").cast("int").alias("random"), F.explode(pairs).alias("pair"))
               .groupBy("random", "pair").count().collect())  # two rows a pair of characters at most
    counts = [[1.0] * size * size for _ in range(2)]
    for r in counted:
        counts[r["random"]][r["pair"]] += r["count"]
    rows = [[sum(c[a * size:(a + 1) * size]) for a in range(size)] for c in counts]
    return [math.log(counts[1][i] / rows[1][i // size]) - math.log(counts[0][i] / rows[0][i // size])
            for i in range(size * size)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier a string is under the random model, as a logarithm."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    begin = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.split(value, ""), begin, lambda a, c: F.struct(
        _codes(c).alias("last"),
        (a["sum"] + F.get(table, a["last"] * (len(ALPHABET) + 1) + _codes(c))).alias("sum")))["sum"]


def _identifiers(word: Column) -> Column:
    """A word as paths, constants, class names and settings write it, and ruled lines."""
    upper, title = F.upper(word), F.initcap(word)
    return F.array(F.concat(F.lit("/"), word, F.lit("/"), title, F.lit("/")), F.concat(upper, F.lit("_"), upper),
                   F.concat(title, title), F.concat(word, F.lit("="), word, F.lit("-"), word), *map(F.lit, LINES))


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``value, random`` from texts: values that patterns find, against long ordinary words and identifiers made of them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    secret = F.concat(F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), F.regexp_extract_all(text, F.lit(HEX), F.lit(0)),
                      F.filter(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= 16))
    plain = F.regexp_extract_all(text, F.lit(r"(?<![^\s])[A-Za-z_-]{6,}(?![^\s,.])"), F.lit(0))
    word = docs.select(F.explode(plain).alias("value"))
    written = word.distinct().select(F.explode(_identifiers(F.col("value"))).alias("value"))
    return (docs.select(F.explode(secret).alias("value"), F.lit(1).alias("random"))
            .unionByName(word.unionByName(written).withColumn("random", F.lit(0))))


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", least: float = 0.0) -> DataFrame:
    """``docs`` with ``spans``: every secret as (start, kind, end), by start, then kind.

    ``kind`` indexes ``KINDS``. Positions count characters. A random string is a token of 20
    characters or more with a log-likelihood ratio above ``least``. What patterns find is cut out
    of the text first, so a secret right beside a key's id is judged by itself. Null and empty
    texts have none. A column of ``docs`` named ``spans`` is replaced.
    """
    docs = docs.drop(*[c for c in ("spans",) if c != text_col])
    text = F.col("_text")
    every = lambda pattern, group=0: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = (docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
            .withColumns({"_assign": every(ASSIGN), "_access": every(ACCESS), "_hex": every(HEX)}))
    long_enough = F.zip_with(_spans(text, F.col("_assign"), ASSIGN, 0), every(ASSIGN, 2),
                             lambda s, v: F.when(F.length(v) >= 6, s))
    assign = F.when(F.size("_assign") > 0, F.filter(long_enough, lambda s: s.isNotNull())) \
        .otherwise(F.array().cast(SPAN))
    rows = rows.withColumn("_base", F.concat(assign, _spans(text, F.col("_access"), ACCESS, 1),
                                             _spans(text, F.col("_hex"), HEX, 2)))
    rest = F.col("_rest")
    rows = rows.withColumn("_rest", _blanked(text, F.col("_base")))
    rows = rows.withColumn("_random", F.regexp_extract_all(rest, F.lit(CANDIDATE), F.lit(0)))
    scored = F.zip_with(_spans(rest, F.col("_random"), CANDIDATE, 3), F.col("_random"),
                        lambda s, v: F.when(log_ratio(v, ratios) > least, s))
    added = F.when(F.size("_random") > 0, F.filter(scored, lambda s: s.isNotNull())).otherwise(F.array().cast(SPAN))
    return rows.select(*[F.col(c) for c in docs.columns], F.array_sort(F.concat("_base", added)).alias("spans"))
