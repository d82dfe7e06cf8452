"""Density clustering (DBSCAN), exact, on a grid of cells.

A cell's diagonal is ``eps`` long, so points of one cell are neighbours without measuring, and its core
points form one cluster. Distances are measured only between points of cells that lie close enough, and
clusters are the connected components of the cells that hold core points. All of it is joins and
aggregates; no group of points is gathered anywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.operators import ranks as RK
from natalis.session import persist_table, scratch_path

JOIN_AXES = 3  # close cells are found by their place on so many axes


def grid_points(points: DataFrame, id_col: str, cols: list[str], eps: float) -> DataFrame:
    """``id, x, cell``: each point with its cell's place on every axis."""
    side = eps / math.sqrt(len(cols))
    x = [F.col(c).cast("double") for c in cols]
    return points.select(F.col(id_col).cast("string").alias("id"), F.array(*x).alias("x"),
                         F.array(*[F.floor(c / side) for c in x]).alias("cell"))


def _distance(a: str, b: str, width: int, apart=lambda d: d) -> Column:
    """Euclidean distance of two arrays; ``apart`` turns the difference on an axis into what counts."""
    parts = [F.pow(apart(F.get(a, F.lit(i)) - F.get(b, F.lit(i))), F.lit(2)) for i in range(width)]
    return F.sqrt(sum(parts[1:], parts[0]))


def close_cells(cells: DataFrame, width: int) -> DataFrame:
    """Pairs ``cell, other`` of different cells that can hold neighbours, each in both orders.

    ``cells`` has each cell once. Cells meet by where they lie on the axes of greatest range, in strips as broad as
    neighbours can be apart, and then by their least distance.
    """
    reach = math.isqrt(width) + 1
    ranges = cells.agg(*[(F.max(F.get("cell", F.lit(i))) - F.min(F.get("cell", F.lit(i)))).alias(str(i)) for i in range(width)]).first()
    axes = sorted(range(width), key=lambda i: -(ranges[str(i)] or 0))[:JOIN_AXES]
    strip = lambda i: F.floor(F.get("cell", F.lit(i)) / reach)
    around = cells.select(F.col("cell"), *[strip(i).alias(f"s{i}") for i in axes])
    for i in axes:
        around = around.withColumn(f"s{i}", F.explode(F.array(*[F.col(f"s{i}") + d for d in (-1, 0, 1)])))
    others = cells.select(F.col("cell").alias("other"), *[strip(i).alias(f"s{i}") for i in axes])
    gap = lambda d: F.greatest(F.abs(d) - 1, F.lit(0))
    return (around.join(others, [f"s{i}" for i in axes]).where(F.col("cell") != F.col("other"))
            .where(_distance("cell", "other", width, gap) <= math.sqrt(width) * (1 + 1e-9)).select("cell", "other"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component: ``(id, comp)``.

    Each round takes the smallest label among a vertex's neighbours, then jumps to
    the label's own label. Labels only decrease, so the loop ends; each round's
    labels are checkpointed to the shared folder to cut the lineage.
    """
    und = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    und = und.checkpoint()
    lab = vertices.select("id", F.col("id").alias("comp")).checkpoint()
    if und.isEmpty():
        return lab
    while True:
        nbr = (und.join(lab.withColumnRenamed("id", "dst"), "dst")
               .groupBy(F.col("src").alias("id")).agg(F.min("comp").alias("nmin")))
        step = (lab.join(nbr, "id", "left")
                .select("id", F.least("comp", F.coalesce("nmin", "comp")).alias("comp")))
        jump = (step.alias("s").join(step.alias("t"), F.col("s.comp") == F.col("t.id"), "left")
                .select(F.col("s.id").alias("id"),
                        F.least(F.col("s.comp"), F.coalesce(F.col("t.comp"), F.col("s.comp"))).alias("comp")))
        jump = jump.checkpoint()
        changed = (jump.join(lab.withColumnRenamed("comp", "old"), "id")
                   .where(F.col("comp") != F.col("old")).limit(1).count())
        lab = jump
        if changed == 0:
            return lab


def dbscan(points: DataFrame, id_col: str, cols: list[str], eps: float = 1.18, min_pts: int = 4) -> DataFrame:
    """DBSCAN labels: ``(id, n_neighbours, is_core, cluster)``; noise is cluster 0.

    ``n_neighbours`` counts the points within ``eps``, the point itself included. Clusters are numbered 1, 2, ... in order of
    the smallest id among their core points; a border point joins the cluster of its smallest core neighbour.
    """
    spark, width = points.sparkSession, len(cols)
    table = lambda df, name: persist_table(df, scratch_path(spark, name))
    grid = table(grid_points(points, id_col, cols, eps), "grid-points")
    sizes = grid.groupBy("cell").agg(F.count("*").alias("n"))
    close = table(close_cells(sizes.select("cell"), width), "close-cells")

    def neighbours(left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs of ``left`` and ``right`` points within ``eps`` that lie in different cells."""
        right = right.select(F.col("id").alias("other_id"), F.col("x").alias("other_x"), F.col("cell").alias("other"))
        return left.join(close, "cell").join(right, "other").where(_distance("x", "other_x", width) <= eps)

    beyond = neighbours(grid, grid).groupBy("id").agg(F.count("*").alias("beyond"))
    counted = grid.join(sizes, "cell").join(beyond, "id", "left").select(
        "id", "x", "cell", (F.col("n") + F.coalesce("beyond", F.lit(0))).alias("n_neighbours"))
    counted = table(counted.withColumn("is_core", F.col("n_neighbours") >= min_pts), "counted-points")
    cores, others = counted.where("is_core"), counted.where("not is_core")

    # A cell with core points goes by the smallest of their ids, and so does a component of cells.
    core_cells = table(cores.groupBy("cell").agg(F.min("id").alias("first")), "core-cells")
    name = lambda cell, first: core_cells.select(F.col("cell").alias(cell), F.col("first").alias(first))
    edges = (neighbours(cores, cores).select("cell", "other").distinct()
             .join(name("cell", "src"), "cell").join(name("other", "dst"), "other").where("src < dst").select("src", "dst"))
    comp = connected_components(core_cells.select(F.col("first").alias("id")), edges)
    # First ids are distinct, so their rank numbers the clusters without sorting all of them in one task.
    numbered = RK.global_rank(comp.select("comp").distinct().withColumn("_first", F.col("comp")), "_first", "comp").select(
        "comp", F.col("rank").cast("int").alias("cluster"))
    of_cell = (core_cells.join(comp.withColumnRenamed("id", "first"), "first").join(numbered, "comp")
               .select("cell", "first", "cluster"))

    near = neighbours(others, cores).select("id", F.col("other_id").alias("core"), F.col("other").alias("cell"))
    near = near.unionByName(others.join(name("cell", "core"), "cell").select("id", "core", "cell"))
    border = near.groupBy("id").agg(F.min_by("cell", "core").alias("cell"))
    labels = cores.select("id", "cell").unionByName(border).join(of_cell, "cell").select("id", "cluster")
    return counted.join(labels, "id", "left").select(
        F.col("id").alias(id_col), "n_neighbours", "is_core", F.coalesce("cluster", F.lit(0)).alias("cluster"))
