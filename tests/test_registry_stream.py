"""Registry pages that arrive late, twice or around a stop."""

from __future__ import annotations

from pyspark.sql import functions as F

from natalis.sources import registry as R
from natalis.sources.tables import read_table
from natalis.streaming.registry import run_registry_stream


def deliver(pages, landing, name, condition):
    pages.where(condition).coalesce(1).write.parquet(f"{landing}/part={name}")


def same(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_pages_wait_for_a_late_header_and_a_restart_repeats_nothing(spark, data_dir, tmp_path):
    pages = read_table(spark, str(data_dir / "sf0.001"), "registry_pages")
    landing, table, progress = (str(tmp_path / name) for name in ("landing", "table", "progress"))
    run = lambda: run_registry_stream(spark, landing + "/*", pages.schema, table, progress)
    want = R.flatten_registry_pages(pages).select(*R.FLAT_ORDER)

    deliver(pages, landing, "later-pages", "page_no > 0")
    assert run().count() == 0
    odd_query = F.pmod(F.xxhash64("query_id"), F.lit(2)) == 1
    deliver(pages, landing, "some-headers", (F.col("page_no") == 0) & odd_query)
    assert same(run(), want.where(odd_query))
    deliver(pages, landing, "other-headers", (F.col("page_no") == 0) & ~odd_query)
    assert same(run(), want)
    # Every page comes again, with other cells: none is taken.
    again = pages.withColumn("rows", F.transform("rows", lambda r: F.transform(r, lambda c: F.lit("9"))))
    deliver(again, landing, "retries", "true")
    assert same(run(), want)
