"""Join texts that share most of their word sequences (n-gram Jaccard similarity).

A text's set holds its distinct runs of five words. Two texts link when the sets'
intersection is at least three quarters of their union; links make classes. Equal
sets are one node, however many texts have them.

Candidates come from multi-match prefixes. All sets are sorted alike, common shingles
last. Similar sets share at least ``m`` of their first ``n - ceil(0.75 n) + m``
shingles. Each text picks its own ``m``: the more candidates its prefix is expected to
meet, the longer the prefix and the more shared shingles are asked for before two sets
are compared in full. Groups of candidates are compared in blocks of bounded size, and
two sets already in one class are not compared again, so a group of many near copies
yields a few links for each text, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revista.llm.columns import map_column, share_module_path
from revista.llm.components import connected_components
from revista.llm.words import Words, gram_hashes, mix, slices
from revista.session import checkpoint_root, table_path

SHINGLE = 5
COMMON = 1 << 19  # most frequent shingles whose counts the tasks know: 8 MB
SIEVES = 3  # times that nodes without enough shared shingles are left out before grouping
BLOCK = 1024  # sets compared with each other in one task
BROADCAST_IDS = 500_000  # candidates whose ids are broadcast, to leave the other texts unshuffled: 12 MB


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, ASCII letters in lower case."""
    words = Words(texts, lower=True)
    hashes, first = words.hashes(), words.first
    grams = gram_hashes(hashes, SHINGLE)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            found.append(np.unique(grams[a : b - SHINGLE + 1]))
        else:  # too short for a shingle: all its words are one
            found.append(mix(gram_hashes(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else hashes[:0])
    return found


def repeated_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several of the texts have, sorted, and how many have each.

    All shingles are held at once, so they are sorted in place and only repeated ones copied.
    """
    found = np.concatenate([np.zeros(0, np.uint64), *(np.concatenate(shingle_sets(part)) for _, part in slices(texts))])
    found.sort()
    same = np.concatenate([[False], found[1:] == found[:-1], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])  # of each run of equal shingles: the first and the last
    return found[edges[::2]], edges[1::2] - edges[::2] + 1


def least_matches(size):
    """Shared prefix shingles that a set of this size asks for at least."""
    return 1 + size // 16


def needed(sizes):
    """Shingles that a set of this size shares with any similar one: three quarters, rounded up."""
    return (3 * sizes + 3) // 4


def common_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and about how many texts have each.

    All texts are counted; a shingle counts where two texts of one batch share it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, counts = repeated_shingles(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    share_module_path(documents.sparkSession)
    counts = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow()
    shingles, n = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order]


def prefix(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, int]:
    """The first shingles of a set, rarest first, and how many of them a similar set shares."""
    known, counts = common
    often = np.zeros(len(shingles), np.int64)
    if len(known) and len(shingles):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        often = np.where(known[at] == shingles, counts[at], 0)
    order = np.lexsort((shingles, often))
    spare = len(shingles) - int(needed(len(shingles)))
    cost = int(often[order[: spare + 1]].sum())
    matches = min(least_matches(len(shingles)) + cost.bit_length() // 2, int(needed(len(shingles))))
    return shingles[order[: spare + matches]], matches


def with_sets(documents: DataFrame, common, keep: list[str], whole: bool = False) -> DataFrame:
    """Adds each text's ``node`` (of its set; null if empty), ``n_shingles``, ``prefix`` and
    ``matches``, and with ``whole`` all its ``shingles``."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def sets(texts: pa.Array) -> dict:
        found = shingle_sets(texts)
        prefixes = [prefix(s, shared.value) for s in found]
        nodes = [int(mix(mix(s).sum(keepdims=True)).view(np.int64)[0]) if len(s) else None for s in found]
        made = {"node": nodes, "n_shingles": [len(s) for s in found], "matches": [m for _, m in prefixes]}
        made["prefix"] = [p.view(np.int64) for p, _ in prefixes]
        return made | ({"shingles": [s.tobytes() for s in found]} if whole else {})

    added = "node long, n_shingles long, matches int, prefix array<long>" + ", shingles binary" * whole
    return map_column(documents, "text", added, sets, keep)


def link_block(table: pa.Table) -> list[tuple[int, int]]:
    """Links that join the classes of the ``node``s of one block, or of a pair of blocks."""
    nodes, sizes, asked = (table[c].to_numpy() for c in ("node", "n_shingles", "matches"))
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    side = table["side"].to_numpy()
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    classes = table["component"].to_pylist()
    lengths = np.array([len(p) for p in table["prefix"].to_pylist()], np.int64)
    shingles = table["prefix"].combine_chunks().flatten().to_numpy()
    owner = np.repeat(np.arange(len(nodes)), lengths)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    last = np.searchsorted(shingles, shingles, "right")
    shared = np.zeros((len(nodes), len(nodes)), np.int32)
    for step in range(1, int((last - np.arange(len(last))).max(initial=1))):
        pairs = np.flatnonzero(np.arange(len(last)) + step < last)
        np.add.at(shared, (owner[pairs], owner[pairs + step]), 1)
    shared += shared.T
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    likely = (shared >= np.minimum.outer(asked, asked)) & (4 * small >= 3 * large)
    if side.any():
        likely &= side[:, None] != side
    left, right = np.nonzero(np.triu(likely, 1))
    links = []
    for k in np.argsort(-shared[left, right], kind="stable").tolist():
        a, b = int(left[k]), int(right[k])
        one, other = root(classes[a]), root(classes[b])
        if one != other:
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= 75 * (sizes[a] + sizes[b] - both):
                parent[one] = other
                links.append((int(nodes[a]), int(nodes[b])))
    return links


def compare(members: DataFrame, places: DataFrame, blocks: list[str]) -> DataFrame:
    """Links found within each of the ``blocks`` that ``places`` puts the nodes in.

    The sets are shuffled once, to their blocks, while the places are few enough to broadcast.
    """

    def links(table: pa.Table) -> pa.Table:
        found = link_block(table)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    share_module_path(members.sparkSession)
    places = places.checkpoint()
    places = F.broadcast(places) if places.count() <= BROADCAST_IDS else places
    return members.join(places, "node").groupBy(*blocks).applyInArrow(links, "a long, b long").checkpoint()


def numbered(places: DataFrame, order: list) -> DataFrame:
    """``places`` with ``block``, their place in the group in this order over ``BLOCK``."""
    place = F.row_number().over(Window.partitionBy("group").orderBy(*order)) - 1
    return places.withColumns({"block": (place / BLOCK).cast("long"), "side": F.lit(False)})


def candidate_links(shared: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that keep every two similar nodes in one group.

    ``shared`` has the prefix shingles that several nodes have. Similar nodes share at least
    ``asked`` of them, so a node with fewer, counting only those that a node of similar size
    has too, is like no other. Leaving out the ``asked - 1`` most frequent ones of each node
    still leaves similar nodes one in common: the rarest that they share.
    """
    by_size = Window.partitionBy("shingle").orderBy("n_shingles", "node")
    of_node = Window.partitionBy("node")
    # A similar set has at least the size needed, and asks for as many matches.
    asked = F.floor(F.floor((3 * F.col("n_shingles") + 3) / 4) / 16) + 1
    before, after = F.lag("n_shingles").over(by_size), F.lead("n_shingles").over(by_size)
    for _ in range(SIEVES):
        shared = shared.withColumns({"before": before, "after": after})
        shared = shared.where("4 * before >= 3 * n_shingles or 4 * n_shingles >= 3 * after")
        shared = shared.withColumn("met", F.count("*").over(of_node)).where(F.col("met") >= asked)
    shared = shared.withColumn("often", F.count("*").over(Window.partitionBy("shingle")))
    place = F.row_number().over(of_node.orderBy("often", "shingle"))
    shared = shared.withColumns({"met": F.count("*").over(of_node), "place": place}).where(F.col("place") <= F.col("met") - asked + 1)
    # Each run of similar sizes is a star around its first node.
    shared = shared.withColumn("before", before)
    centre = F.last(F.when(F.col("before").isNull() | F.expr("4 * before < 3 * n_shingles"), F.col("node")), ignorenulls=True).over(by_size)
    return shared.select(F.col("node").alias("a"), centre.alias("b")).where("a != b").distinct()


def similar_classes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    A class is named by its smallest ``doc_id``. Texts without words, empty and null texts
    link with nothing, those without an id with equal sets only. Repeated ids are returned
    as often as they occur.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    common = common_shingles(texts)
    rows = with_sets(texts, common, ["doc_id"]).checkpoint()

    # Nodes that may be similar are in one group of candidates.
    of_shingle = Window.partitionBy("shingle")
    posted = rows.where("node is not null").select("node", "n_shingles", F.explode("prefix").alias("shingle"))
    posted = posted.withColumns({"low": F.min("node").over(of_shingle), "high": F.max("node").over(of_shingle)})
    shared = posted.where("low < high").select("node", "n_shingles", "shingle").distinct().checkpoint()
    groups = connected_components(candidate_links(shared)).select("node", F.col("component").alias("group"))

    first = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    chosen = first.join(groups, "node").select("doc_id", "group").checkpoint()
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen
    members = with_sets(texts.join(chosen, "doc_id"), common, ["group"], whole=True).checkpoint()
    links = link_groups(members)
    classes = connected_components(links)
    ids = first.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = ids.join(lowest, "component").select("node", "component_id")
    joined = rows.select("doc_id", "node", "n_shingles").join(named, "node", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def link_groups(members: DataFrame) -> DataFrame:
    """Enough links (``a``, ``b``) between ``members`` to join every class of their groups.

    Groups of one block are done at once. In larger ones, two rounds of blocks, dealt
    differently, join most members; then all pairs of blocks are compared, except where
    both hold members of one and the same class only or no two sets of similar size.
    """
    places = members.select("node", "group", F.col("n_shingles").alias("size")).distinct().withColumn("component", F.col("node")).checkpoint()
    members = members.drop("group")
    links = compare(members, numbered(places, ["size", "node"]).drop("size"), ["group", "block"])
    large = places.groupBy("group").count().where(F.col("count") > BLOCK).select("group")
    places = places.join(large, "group").drop("component").checkpoint()
    if places.isEmpty():
        return links

    def placed(order: list, least=F.lit(0)) -> DataFrame:
        now = places.join(connected_components(links), "node", "left")
        now = now.withColumn("component", F.coalesce("component", "node")).withColumn("least", least)
        return numbered(now, order).drop("least")

    links = links.unionByName(compare(members, placed([F.xxhash64("node")]).drop("size"), ["group", "block"]))
    least = F.min("size").over(Window.partitionBy("group", "component"))
    now = placed(["least", "component", "node"], least).checkpoint()
    sizes = [F.min("size").alias("least"), F.max("size").alias("most")]
    blocks = now.groupBy("group", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"), *sizes)
    left, right = blocks.alias("l"), blocks.alias("r")
    apart = (F.col("l.group") == F.col("r.group")) & (F.col("l.block") <= F.col("r.block"))
    mixed = F.least("l.low", "r.low") != F.greatest("l.high", "r.high")
    alike = (4 * F.col("l.most") >= 3 * F.col("r.least")) & (4 * F.col("r.most") >= 3 * F.col("l.least"))
    pairs = left.join(right, apart & mixed & alike).select(F.col("l.group").alias("group"), F.col("l.block").alias("i"), F.col("r.block").alias("j"))
    sides = pairs.select("group", "i", "j", F.col("i").alias("block"), F.lit(False).alias("side")).unionByName(
        pairs.where("i < j").select("group", "i", "j", F.col("j").alias("block"), F.lit(True).alias("side"))
    )
    return links.unionByName(compare(members, now.drop("side", "size").join(sides, ["group", "block"]), ["group", "i", "j"]))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return similar_classes(spark.read.parquet(table_path(tables_dir, "documents")))
