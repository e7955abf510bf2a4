"""Group near-equal embedding vectors and keep one of each group.

Spherical k-means splits the vectors of a label into cells, and large cells again, until
each is small. A vector is at home in the cell of its nearest centre, and a guest in every
other cell where a near vector is likely to be at home: two unit vectors of cosine
``LIKENESS`` are at most ``REACH`` apart, and the part of that in the direction from one
centre to another is rarely above ``SPREAD`` times its usual size. With up to
``SPREAD ** 2`` dimensions no link is lost; with more, a few in a thousand are. Cells are
compared as matrix products of blocks of bounded size. Equal vectors are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.llm.columns import share_module_path
from revista.llm.components import connected_components
from revista.llm.words import mix
from revista.session import checkpoint_root, table_path

LIKENESS = 0.98
REACH = math.sqrt(2 - 2 * LIKENESS) + 1e-9
SPREAD = 3
SAMPLE = 4096  # vectors that the centres of a cell are learnt from, about
CELL = 500  # vectors wanted at home in a cell; twice as many are split
MOST_CENTRES = 256  # that a cell is split by at once
SLICE = 8192  # vectors of a cell that are placed in one step
ROUNDS = 8  # of splitting; cells that are still large are compared as they are
BLOCK = 1024  # vectors on each side of a matrix product
BROADCAST_ROWS = 1_000_000  # sizes of cells up to this many are broadcast


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_centres(rows: np.ndarray, cells: int, steps: int = 12) -> np.ndarray:
    """Centres of length 1 by spherical k-means; centres left without vectors stay."""
    centres = rows[np.random.default_rng(5).permutation(len(rows))[:cells]]
    for _ in range(steps):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centres)
    return centres


def cell_centres(table: pa.Table) -> pa.Table:
    """Centres to split a cell by, learnt from a sample of it.

    Of centres so close that near vectors could be around both, one is kept. A cell of
    near vectors has no other and is not split.
    """
    table = table.sort_by("node")
    centres = learn_centres(unit_rows(table["vector"]), min(table["parts"][0].as_py(), max(len(table) // 8, 1)))
    kept: list[int] = []
    for k, near in enumerate(centres @ centres.T):
        if (near[kept] < 1 - 2 * REACH**2).all():
            kept.append(k)
    kept = kept if len(kept) > 1 else []
    return pa.table({"cell": pa.array([table["cell"][0].as_py()] * len(kept), pa.int64()), "centre": pa.array(list(centres[kept]), pa.list_(pa.float64()))})


def place_rows(table: pa.Table, centres: pa.Table) -> pa.Table:
    """Rows of a cell in the cells that it is split into; without centres they stay."""
    if not len(table):
        return table
    if not len(centres):
        return table.set_column(table.column_names.index("open"), "open", pa.array(np.zeros(len(table), bool)))
    points = unit_rows(centres["centre"])
    points = points[np.lexsort(points.T)]
    near = unit_rows(table["vector"]) @ points.T
    home = near.argmax(1)
    gaps = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))
    margin = REACH * min(1, SPREAD / math.sqrt(points.shape[1]))
    row, place = np.nonzero(near.max(1, keepdims=True) - near <= margin * gaps[home] + 1e-12)
    placed = table.take(pa.array(row))
    cells = mix(placed["cell"].to_numpy().view(np.uint64) + place.astype(np.uint64) + np.uint64(1)).view(np.int64)
    at_home = placed["home"].to_numpy() & (place == home[row])
    columns = {name: placed[name] for name in table.column_names} | {"cell": pa.array(cells), "home": pa.array(at_home)}
    return pa.table(columns)


def split_cells(rows: DataFrame) -> DataFrame:
    """Split cells with many vectors at home by k-means until none is left."""
    schema = rows.schema
    for _ in range(ROUNDS):
        sizes = rows.where("open and home").groupBy("cell").agg(F.count("*").alias("size")).where(F.col("size") > 2 * CELL).checkpoint()
        if not (count := sizes.count()):
            break
        # There is one for every 2 * CELL vectors at most.
        large = rows.join(F.broadcast(sizes) if count <= BROADCAST_ROWS else sizes, "cell")
        chance = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30)
        sample = large.where(F.col("home") & (chance < SAMPLE / F.col("size")))
        sample = sample.select("cell", "node", "vector", F.least(F.lit(MOST_CENTRES), F.ceil(F.col("size") / CELL)).alias("parts"))
        centres = sample.groupBy("cell").applyInArrow(cell_centres, "cell long, centre array<double>").checkpoint()
        slices = F.ceil(F.col("size") / SLICE)
        dealt = large.withColumn("slice", F.pmod(F.xxhash64("node", F.lit("slice")), slices))
        spread = centres.join(F.broadcast(sizes) if count <= BROADCAST_ROWS else sizes, "cell")
        spread = spread.select("cell", "centre", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
        columns = schema.names
        placed = (
            dealt.groupBy("cell", "slice").cogroup(spread.groupBy("cell", "slice")).applyInArrow(lambda t, c: place_rows(t.select(columns), c), schema)
        )
        small = rows.join(F.broadcast(sizes) if count <= BROADCAST_ROWS else sizes, "cell", "left_anti").select(*columns)
        rows = small.unionByName(placed).checkpoint()
    return rows


def compare_cell(table: pa.Table) -> pa.Table:
    """For a block or pair of blocks of a cell: each home vector's links, and the classes."""
    rows, nodes, copies = unit_rows(table["vector"]), table["node"].to_numpy(), table["copies"].to_numpy()
    home, side = table["home"].to_numpy(), table["side"].to_numpy()
    near = rows @ rows.T >= LIKENESS
    np.fill_diagonal(near, True)
    if side.any():
        near &= side[:, None] != side
    links = np.where(home, near @ copies, 0)
    np.fill_diagonal(near, True)
    label = nodes.copy()
    while True:
        lower = np.where(near, label, np.iinfo(np.int64).max).min(1)
        if (lower == label).all():
            return pa.table({"a": nodes, "b": label, "links": links})
        label = lower


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Only vectors of one ``label`` (not null) and one length are compared. Null, empty and
    zero vectors and those with a null, infinite or NaN component link with nothing.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    share_module_path(spark)
    usable = F.expr(
        "label is not null and embedding is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector"))
    nodes = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    # Vectors of one label and length start in one cell.
    cell, yes = F.xxhash64("label", F.size("vector")).alias("cell"), F.lit(True)
    placed = split_cells(nodes.select("label", cell, "node", "copies", "vector", yes.alias("home"), yes.alias("open")))

    # A cell of n blocks is compared as n (n + 1) / 2 pairs of blocks.
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = placed.join(blocks, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select(
        "label", "cell", "node", "copies", "vector", "home", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).alias("side")
    )
    found = placed.groupBy("label", "cell", "i", "j").applyInArrow(compare_cell, "a long, b long, links long").checkpoint()
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = connected_components(found)
    named = nodes.join(links, "node").join(classes, "node", "left").select("label", "vector", "links", F.coalesce("component", "node").alias("component"))
    joined = rows.join(named, ["label", "vector"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding vector."""
    return near_vector_groups(spark.read.parquet(table_path(tables_dir, "embeddings")))
