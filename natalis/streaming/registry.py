"""Registry pages flattened as they arrive, retried copies ignored.

The stream keeps a small state for each paged query: the cell names, once page 0 has come,
the numbers of the pages taken, and the pages that still wait for those names. A batch
reads its own pages and the state of their queries only. The file sink commits a batch's rows as a whole, so
a run that was stopped goes on behind the last committed batch without writing a row twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from natalis.sources import registry as R

READY = "query_id string, page_no int, names string, rows string"
STATE = "names string, taken string, waiting string"


def take_pages(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pages of one query that can be flattened now: each page number once, in its first fetch.

    The state holds JSON: the cell names, the taken page numbers, and the waiting pages by number.
    """
    names, taken, waiting = state.get if state.exists else (None, "[]", "{}")
    taken, waiting = set(json.loads(taken)), json.loads(waiting)
    first, header = {}, None
    for pages in batches:
        for p in pages.itertuples(index=False):
            fetch = (p.fetched_at, p.page_id)
            if p.page_no == 0 and isinstance(p.names, str) and (header is None or fetch < header[0]):
                header = (fetch, p.names)
            if p.page_no not in taken and (p.page_no not in first or fetch < first[p.page_no][0]):
                first[p.page_no] = (fetch, p.rows)
    if names is None and header is not None:
        names = header[1]
    waiting |= {str(number): rows for number, (_, rows) in first.items()}
    taken |= {int(number) for number in first}
    ready, waiting = (waiting, {}) if names is not None else ({}, waiting)
    state.update((names, json.dumps(sorted(taken)), json.dumps(waiting)))
    yield pd.DataFrame({"query_id": [key[0]] * len(ready), "page_no": [int(n) for n in ready],
                        "names": [names] * len(ready), "rows": list(ready.values())})


def flatten_page_stream(pages: DataFrame) -> DataFrame:
    """A stream of registry rows from a stream of pages; pages wait for their query's cell names."""
    texts = pages.select("query_id", "page_no", "fetched_at", "page_id",
                         F.when(F.size("columns") > 0, F.to_json(F.transform("columns", lambda c: c["name"]))).alias("names"),
                         F.to_json("rows").alias("rows"))
    ready = texts.groupBy("query_id").applyInPandasWithState(take_pages, READY, STATE, "append", GroupStateTimeout.NoTimeout)
    cells = ready.select("query_id", "page_no", F.from_json("names", "array<string>").alias("names"),
                         F.posexplode(F.from_json("rows", "array<array<string>>")).alias("row_no", "cells"))
    return R.cells_to_columns(cells).select(*R.FLAT_ORDER)


def run_registry_stream(spark: SparkSession, source: str, schema, table: str, checkpoint: str) -> DataFrame:
    """Run the page stream until drained; return the flattened registry table.

    ``checkpoint`` holds the stream's progress and state. Calls with the same one go on where the last one stopped.
    """
    rows = flatten_page_stream(spark.readStream.schema(schema).parquet(source))
    query = (rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(table)
