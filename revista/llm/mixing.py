"""Mix the texts of several sources to target numbers of words.

Every source gets a target. Each document's rate, the number of copies it should
have on average, is ``exp(tilt * size)`` with one tilt for its source and at most
``MOST`` copies: of all rates that meet the target, these are the closest to one
copy each in relative entropy. The tilts solve a convex problem by Newton steps,
each a small Spark job over the counts of documents by source and size. Rates then
become whole copies so that the rounding errors of a source cancel out.

A mixture names its sources, so their totals and tilts (not their documents) are
handled on the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from revista.llm.columns import map_column, share_module_path
from revista.llm.words import Words
from revista.session import checkpoint_root, table_path

WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words of the mix per word of the sources
MOST = 2  # copies of a document, and words taken per word of a source
BUCKET_ROWS = 4000  # documents whose copies are rounded together


def source_targets(totals: dict[str | None, int], weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> dict[str | None, float]:
    """Words to take from each source, by weights repeated in the code-point order of the
    names (null last). What exceeds ``most`` times a source's words goes to the others."""
    order = sorted(totals, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = share * sum(totals.values())
    while len(targets) < len(order):
        rest = [name for name in order if name not in targets]
        each = left / sum(weight[name] for name in rest)
        full = [name for name in rest if each * weight[name] > most * totals[name]]
        for name in full or rest:
            targets[name] = float(most * totals[name]) if full else each * weight[name]
            left -= targets[name]
    return targets


def solve_tilts(counts: DataFrame, targets: list[float], totals: list[int], scales: list[float], steps: int = 60) -> list[float]:
    """The tilt of each source, by safeguarded Newton steps on all sources at once.

    ``counts`` holds ``rank`` (of the source), ``size`` and ``n`` documents. A tilt
    applies to a document's size divided by its source's scale.
    """
    tilts = [math.inf if target >= MOST * total else 0.0 for target, total in zip(targets, totals, strict=True)]
    low, high = [-math.inf] * len(tilts), [math.inf] * len(tilts)
    open_ranks = {k for k, tilt in enumerate(tilts) if totals[k] and tilt == 0}
    for _ in range(steps):
        if not open_ranks:
            break
        now = counts.sparkSession.createDataFrame([(k, tilts[k], scales[k]) for k in sorted(open_ranks)], "rank int, tilt double, scale double")
        rate = F.exp(F.col("tilt") * F.col("size") / F.col("scale"))
        words = F.col("n") * F.col("size") * F.least(rate, F.lit(float(MOST)))
        slope = F.when(rate < MOST, words * F.col("size") / F.col("scale")).otherwise(0.0)
        rows = counts.join(F.broadcast(now), "rank").groupBy("rank").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect()
        for k, words_now, slope_now in rows:
            miss = words_now - targets[k]
            if abs(miss) <= 1e-6 * targets[k]:
                open_ranks.discard(k)
                continue
            (high if miss > 0 else low)[k] = tilts[k]
            # A Newton step on the logarithm of the words, which is nearly straight.
            step = math.log(targets[k] / words_now) * words_now / slope_now if slope_now and words_now else math.copysign(4, -miss)
            tilt = tilts[k] + max(-4.0, min(4.0, step))
            if not low[k] < tilt < high[k]:
                tilt = (low[k] + high[k]) / 2
            tilts[k] = tilt
    return tilts


def round_copies(sizes: np.ndarray, rates: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whole copies whose total size follows that of the rates: largest documents first,
    each rounding passes its error on, so what is left is about half a smallest document."""
    copies, error = np.zeros(len(sizes), np.int64), 0.0
    for k in np.lexsort((ids, -sizes)):
        size = int(sizes[k])
        if size:
            wanted = error + rates[k] * size
            copies[k] = min(max(math.floor(wanted / size + 0.5), 0), MOST)
            error = wanted - copies[k] * size
    return copies


def mix_sources(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    ``keep`` names the columns to return besides (all by default).

    Needs ``doc_id``, ``source`` and ``text``; null and empty texts have size 0 and no
    copies; null is a source of its own; equal rows are rounded one by one. Columns
    of the four names are replaced.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    sized = map_column(documents, "text", "size long", lambda texts: {"size": Words(texts).counts}, keep)
    sized = sized.drop("source_size", "target", "copies", "rank")
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    rows = {
        r.source: r
        for r in counts.groupBy("source")
        .agg(F.sum(F.col("n") * F.col("size")).alias("total"), F.sum(F.col("n") * F.col("size") ** 2).alias("square"), F.sum("n").alias("rows"))
        .collect()
    }
    targets = source_targets({name: r.total for name, r in rows.items()})
    order = list(targets)
    totals = [rows[name].total for name in order]
    scales = [rows[name].square / max(rows[name].total, 1) or 1.0 for name in order]
    ranks = spark.createDataFrame([(name, k) for k, name in enumerate(order)], "source string, rank int")
    ranked = counts.join(F.broadcast(ranks), counts.source.eqNullSafe(ranks.source)).select("rank", "size", "n")
    tilts = solve_tilts(ranked, [targets[name] for name in order], totals, scales)

    buckets = [-(-rows[name].rows // BUCKET_ROWS) for name in order]
    settings = spark.createDataFrame(
        [(name, k, totals[k], targets[name], buckets[k]) for k, name in enumerate(order)],
        "mix_source string, rank int, source_size long, target double, buckets int",
    )
    joined = sized.join(F.broadcast(settings), F.col("source").eqNullSafe(F.col("mix_source"))).withColumn(
        "buckets", F.pmod(F.xxhash64("doc_id"), F.col("buckets")).cast("int")
    )
    schema = StructType([*sized.schema, settings.schema["source_size"], settings.schema["target"], StructField("copies", IntegerType())])

    def copy(table: pa.Table) -> pa.Table:
        sizes, rank = table["size"].to_numpy(), table["rank"][0].as_py()
        with np.errstate(over="ignore", invalid="ignore"):
            rates = np.minimum(np.exp(tilts[rank] * np.maximum(sizes, 1) / scales[rank]), MOST)
        copies = round_copies(sizes, rates, table["doc_id"].fill_null(-1).to_numpy())
        return table.select(schema.names[:-1]).append_column("copies", pa.array(copies, pa.int32()))

    share_module_path(spark)
    return joined.groupBy("rank", "buckets").applyInArrow(copy, schema)


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy of a document, without the columns of the mix."""
    copies = mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.drop("size", "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    mixed = mix_sources(documents, keep=["doc_id", "source"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
