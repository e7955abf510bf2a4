"""Tell how far the sources of a language differ in their words.

Every partition folds whole documents into stripes: for each word of a language, the number
of documents and the occurrences by source. Stripes leave a task when they fill its table
and are merged by word. Each merged stripe adds to the differences between all sources of
its language, so neither all words nor all documents of a source come together anywhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revista.llm.columns import share_module_path
from revista.llm.words import slices, string_bytes
from revista.session import checkpoint_root, table_path

LEAST_DOCUMENTS = 30  # documents of a language that a word must occur in
PRIOR = 5  # occurrences added to every word of every source
SCALE_STEPS = 3  # shares are whole numbers of 1000 ** SCALE_STEPS
TOP_TERMS = 50
TABLE_ROWS = 1 << 21  # rows of a task's table before it is folded, and left after folding before it is sent
BLOCK = 1 << 20  # shares computed at a time
STRIPE = np.dtype([("group", "<i8"), ("n", "<i8")])

# Letters of ASCII in lower case and all bytes of other characters; the rest separates words.
_SPELLING = np.arange(256, dtype=np.uint8)
_SPELLING[65:91] += 32
_SPELLING[[*range(65), *range(91, 97), *range(123, 128)]] = 0


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all texts, and the text of each."""
    data, offsets = string_bytes(texts)
    data = _SPELLING[data]
    inside = data > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    letters = np.concatenate([[0], np.cumsum(inside)])
    cuts = np.append(letters[starts], letters[-1]).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(data[inside])])
    return terms, np.searchsorted(offsets, starts, "right") - 1


def folded(texts: pa.Array, groups: np.ndarray) -> pa.Table:
    """For each word and group of documents, its documents and occurrences."""
    terms, owner = terms_of(texts)
    coded = terms.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    pairs, counts = np.unique(codes * len(texts) + owner, return_counts=True)
    codes, group = pairs // len(texts), groups[pairs % len(texts)]
    size = int(groups.max(initial=0)) + 1
    keys, place, docs = np.unique(codes * size + group, return_inverse=True, return_counts=True)
    n = np.bincount(place, counts, len(keys)).astype(np.int64)
    return pa.table({"group": keys % size, "term": coded.dictionary.take(pa.array(keys // size)), "docs": docs, "n": n})


def merged(tables: list[pa.Table]) -> pa.Table:
    """One row for each word and group."""
    total = pa.concat_tables(tables).group_by(["group", "term"]).aggregate([("docs", "sum"), ("n", "sum")])
    return pa.table({"group": total["group"], "term": total["term"], "docs": total["docs_sum"], "n": total["n_sum"]})


def packed(entries: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Stripes as binary values; one ends and the next begins at each edge."""
    cuts = (edges * STRIPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(entries.tobytes())])


def stripes_of(table: pa.Table, langs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's table as one stripe for each word of a language; ``langs`` has each group's language."""
    group, codes = table["group"].to_numpy(), table["term"].combine_chunks().dictionary_encode()
    size = int(langs.max(initial=0)) + 1
    keys = codes.indices.to_numpy().astype(np.int64) * size + langs[group]
    order = np.argsort(keys, kind="stable")
    keys, begins = np.unique(keys[order], return_index=True)
    entries = np.empty(len(order), STRIPE)
    entries["group"], entries["n"] = group[order], table["n"].to_numpy()[order]
    docs, edges = table["docs"].to_numpy()[order], np.append(begins, len(order))
    for low in range(0, len(keys), 1 << 16):
        high = min(low + (1 << 16), len(keys))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys[low:high] % size),
                codes.dictionary.take(pa.array(keys[low:high] // size)).cast(pa.large_string()).cast(pa.string()),
                pa.array(np.add.reduceat(docs[edges[low] : edges[high]], edges[low:high] - edges[low])),
                packed(entries[edges[low] : edges[high]], edges[low : high + 1] - edges[low]),
            ],
            ["lang", "term", "docs", "stripe"],
        )


def entries_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of some stripes, and the stripe of each."""
    data, offsets = string_bytes(column.combine_chunks())
    return np.frombuffer(data.tobytes(), STRIPE), np.repeat(np.arange(len(column)), np.diff(offsets) // STRIPE.itemsize)


def merge_sorted(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Merge the stripes of equal words, which follow each other, and keep words of ``least`` documents."""
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([last, table]) if last else table
        if not len(table):
            continue
        lang, term = table["lang"].to_numpy(), table["term"].combine_chunks()
        begins = np.ones(len(table), bool)
        begins[1:] = (lang[1:] != lang[:-1]) | pc.not_equal(term[1:], term[:-1]).to_numpy(zero_copy_only=False)
        starts, word = np.flatnonzero(begins), np.cumsum(begins) - 1
        entries, row = entries_of(table["stripe"])
        size = int(entries["group"].max(initial=0)) + 1
        keys, place = np.unique(word[row] * size + entries["group"], return_inverse=True)
        total = np.empty(len(keys), STRIPE)
        total["group"], total["n"] = keys % size, 0
        np.add.at(total["n"], place, entries["n"])
        edges = np.searchsorted(keys, np.arange(len(starts) + 1) * size)
        docs = np.add.reduceat(table["docs"].to_numpy(), starts)
        whole = pa.table([pa.array(lang[starts]), term.take(pa.array(starts)), pa.array(docs), packed(total, edges)], table.column_names)
        last = whole.slice(len(whole) - 1)  # its word may go on in the next batch
        yield from whole.slice(0, len(whole) - 1).filter(pa.array(docs[:-1] >= least)).to_batches()
    if last and last["docs"][0].as_py() >= least:
        yield from last.to_batches()


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + PRIOR) / (total + PRIOR * terms)), three digits at a time so that nothing overflows."""
    whole = total + PRIOR * terms
    result, rest = np.divmod(counts + PRIOR, whole)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digits
    return result + 1


class Differences:
    """Sums of differences between groups, and the words that stand out most in each."""

    def __init__(self, langs: np.ndarray, totals: np.ndarray, terms: np.ndarray):
        self.totals, self.terms = totals, terms
        self.members = [np.flatnonzero(langs == lang) for lang in range(len(terms))]
        self.place = np.arange(len(langs)) - np.searchsorted(langs, langs)  # within the language; groups are in its order
        self.sums = [np.zeros((len(m), len(m)), np.int64) for m in self.members]
        self.top: dict[int, list[tuple[int, bytes]]] = {}

    def add(self, batch: pa.RecordBatch) -> None:
        table = pa.Table.from_batches([batch])
        entries, row = entries_of(table["stripe"])
        lang = table["lang"].to_numpy()
        for k in np.unique(lang):
            rows, members = np.flatnonzero(lang == k), self.members[k]
            step = max(1, BLOCK // len(members))
            for low in range(0, len(rows), step):
                part = rows[low : low + step]
                own = np.isin(row, part)
                counts = np.zeros((len(part), len(members)), np.int64)
                counts[np.searchsorted(part, row[own]), self.place[entries["group"][own]]] = entries["n"][own]
                found = shares(counts, self.totals[members], self.terms[k])
                for a in range(len(members)):
                    self.sums[k][a] += np.abs(found - found[:, a : a + 1]).sum(0)
                above = found - shares(counts.sum(1), self.totals[members].sum(), self.terms[k])[:, None]
                above[counts == 0] = 0
                self.rank(members, above, table["term"].take(pa.array(part)))

    def rank(self, members: np.ndarray, above: np.ndarray, terms: pa.ChunkedArray) -> None:
        for group, values in zip(members.tolist(), above.T, strict=True):
            best = self.top.setdefault(group, [])
            least = -best[-1][0] if len(best) == TOP_TERMS else 1
            if (values >= least).sum() > TOP_TERMS:
                least = max(least, np.partition(values, -TOP_TERMS)[-TOP_TERMS])
            rows = np.flatnonzero(values >= least)
            names = terms.take(pa.array(rows)).to_pylist()
            fresh = [(-value, name.encode()) for value, name in zip(values[rows].tolist(), names, strict=True)]
            self.top[group] = heapq.nsmallest(TOP_TERMS, [*best, *fresh])

    def rows(self, names: list[tuple[str, str]]) -> Iterator[tuple[str, str, str, str, int]]:
        for members, sums in zip(self.members, self.sums, strict=True):
            for a, b in np.argwhere(sums).tolist():
                yield *names[members[a]], "pair", names[members[b]][1], int(sums[a, b])
        for group, best in self.top.items():
            for value, name in best:
                yield *names[group], "term", name.decode(), -value


def source_differences(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how sources differ in their words.

    Words are runs of letters and non-ASCII characters; those in at least ``least_documents``
    documents of their language count. A word's share is its part of a source's words in
    billionths, with ``PRIOR`` occurrences added. Part ``pair`` has, for every other source of
    the language, the sum of all differences between the two sources' shares; part ``term``
    the ``TOP_TERMS`` words whose share is furthest above that in the whole language.

    Null texts, languages and sources count as empty. Sources without words are compared too;
    without any frequent word all differences are 0. The names of all sources are held on the
    driver: the result has a row for each pair of them.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    share_module_path(spark)
    filled = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    names = sorted(tuple(row) for row in filled.select("lang", "source").distinct().collect())
    place, languages = {name: k for k, name in enumerate(names)}, sorted({lang for lang, _ in names})
    langs = np.array([languages.index(lang) for lang, _ in names], np.int64)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, rows = [], 0
        for batch in batches:
            groups = np.array([place[name] for name in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)], np.int64)
            for first, texts in slices(batch["text"]):
                tables.append(folded(texts, groups[first : first + len(texts)]))
                rows += len(tables[-1])
                if rows > TABLE_ROWS:
                    tables = [merged(tables)]
                    if len(tables[0]) > TABLE_ROWS // 2:
                        yield from stripes_of(tables.pop(), langs)
                    rows = sum(map(len, tables))
        if rows:
            yield from stripes_of(merged(tables), langs)

    schema = "lang long, term string, docs long, stripe binary"
    stripes = filled.mapInArrow(fold, schema).repartition("lang", "term").sortWithinPartitions("lang", "term")
    kept = stripes.mapInArrow(lambda batches: merge_sorted(batches, least_documents), schema).checkpoint()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(names), np.int64)
        for batch in batches:
            entries, _ = entries_of(pa.Table.from_batches([batch])["stripe"])
            np.add.at(sums, entries["group"], entries["n"])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(names))), pa.array(sums)], ["group", "n"])

    totals, terms = np.zeros(len(names), np.int64), np.zeros(len(languages), np.int64)
    for row in kept.mapInArrow(add_up, "group long, n long").groupBy("group").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    for row in kept.groupBy("lang").count().collect():
        terms[row[0]] = row[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        differences = Differences(langs, totals, terms)
        for batch in batches:
            differences.add(batch)
        if rows := list(differences.rows(names)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["lang", "source", "part", "item", "value"])

    found = kept.mapInArrow(compare, "lang string, source string, part string, item string, value long")
    one = spark.createDataFrame(names, "lang string, source string")
    other = one.select("lang", F.col("source").alias("item"))
    every = one.join(other, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    sums = found.unionByName(every).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return sums.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of every language differ, over all documents."""
    return source_differences(spark.read.parquet(table_path(tables_dir, "documents")))
