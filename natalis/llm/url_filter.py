"""URL filter: host and path rules first, then a classifier on character n-grams.

The classifier is a logistic regression on hashed character n-grams of host and path,
fitted to a small table of labelled URLs. Built-in functions and Spark's own library of
learners only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.common import ascii_lower

N_FEATURES = 1 << 12
GRAMS = (3, 4)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    return (ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as (length, rule, verdict); null if none fits.

    ``rules`` is a short list of (host, path, verdict). A rule fits its host and all hosts
    below it if the path starts with the rule's.
    """
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(
        F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in rules]
    return F.greatest(none, none, *fitting)


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they come from."""
    def of(part: Column, mark: str, n: int) -> Column:
        s = F.concat(F.lit("^"), part, F.lit("$"))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - n + 1, F.lit(1))),
                           lambda i: F.concat(F.lit(mark), s.substr(i, F.lit(n))))
    return F.concat(*[of(part, mark, n) for part, mark in ((host, "h"), (path, "p")) for n in GRAMS])


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]],
               url_col: str = "url") -> DataFrame:
    """``urls`` with ``host, path, rule, verdict`` (allow or block).

    A URL that no rule fits gets the classifier's verdict. ``labelled`` is a small table of
    ``url, blocked`` (0 or 1); with labels of one kind only, all such URLs get that kind, and
    without any, allow. Null and malformed URLs are judged like empty ones. Columns of ``urls``
    named like a result are replaced.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF

    hashed = HashingTF(numFeatures=N_FEATURES, inputCol="_grams", outputCol="_features")
    host, path = host_and_path(F.col("url"))
    known = labelled.select(grams(host, path).alias("_grams"), F.col("blocked").cast("double").alias("label"))
    known = known.where("label is not null").coalesce(1).cache()
    kinds = [r["label"] for r in known.select("label").distinct().limit(2).collect()]

    urls = urls.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url_col])
    host, path = host_and_path(F.col(url_col))
    out = urls.withColumns({"host": host, "path": path})
    out = out.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    if len(kinds) == 2:
        model = LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_blocked",
                                   rawPredictionCol="_raw", probabilityCol="_p", maxIter=50, regParam=1e-3)
        fitted = model.fit(hashed.transform(known))
        out = fitted.transform(hashed.transform(out.withColumn("_grams", grams(F.col("host"), F.col("path")))))
    else:
        out = out.withColumn("_blocked", F.lit(kinds[0] if kinds else 0.0))
    known.unpersist()
    guess = F.when(F.col("_blocked") > 0.5, "block").otherwise("allow")
    return out.select(*[F.col(c) for c in urls.columns], "host", "path", F.col("_rule.rule").alias("rule"),
                      F.coalesce(F.col("_rule.verdict"), guess).alias("verdict"))
