"""Fingerprints of texts that tell how much two versions share.

A text is cut at line breaks and after the word with the smallest hash of every ``WINDOW``
words in a row. No piece is longer than that, and an edit changes the pieces around it
only. The digests of all pieces go into the cells
of an invertible Bloom lookup table. Subtracting two tables leaves the pieces that differ;
peeling cells that hold a single one recovers them. When that fails, because too many
differ, the tables are built again four times as large.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.llm.columns import share_module_path
from revista.llm.words import Words, mix, slices
from revista.session import table_path

WINDOW = 8  # words in a row that hold a cut at least; pieces have about half as many
CELLS = 30  # cells of a fingerprint, a third for each of the three places of a digest
GROUP = 2000  # documents brought together with their neighbours


def smallest_in_windows(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each word, where the smallest hash of the ``WINDOW`` words up to it stands, the last of equal ones.

    ``place`` is a word's number in its text; windows at the start of a text are shorter.
    """
    best, smallest = np.arange(len(hashes)), hashes.copy()
    for back in range(1, min(WINDOW, len(hashes))):
        less = (hashes[:-back] < smallest[back:]) & (place[back:] >= back)
        at = np.flatnonzero(less) + back
        best[at], smallest[at] = at - back, hashes[at - back]
    return best


def piece_digests(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct digests of each text's pieces."""
    found = []
    for _, part in slices(texts):
        words = Words(part)
        hashes, starts = words.hashes(), words.starts
        line = np.cumsum(words.data == 10)[starts]
        after = np.zeros(len(hashes) + 1, bool)
        after[smallest_in_windows(hashes, np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)) + 1] = True
        cut = np.ones(len(hashes), bool)
        cut[1:] = (line[1:] != line[:-1]) | after[1:-1]
        cut[words.first[:-1][words.counts > 0]] = True
        begins = np.flatnonzero(cut)
        place = np.arange(len(hashes)) - np.repeat(begins, np.diff([*begins, len(hashes)]))
        sums = np.add.reduceat(mix(hashes + place.astype(np.uint64)), begins) if len(begins) else hashes
        edges = np.searchsorted(begins, words.first)
        found += [np.unique(mix(sums[a:b])) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return found


class Tables:
    """Lookup tables of several sets of digests, all of one size."""

    def __init__(self, sets: list[np.ndarray], cells: int = CELLS):
        self.cells, self.rows = cells, len(sets)
        self.counts = np.zeros(cells * len(sets), np.int64)
        self.keys, self.checks = (np.zeros(cells * len(sets), np.uint64) for _ in range(2))
        self.add(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([*sets, np.zeros(0, np.uint64)]), 1)

    def places(self, row: np.ndarray, digests: np.ndarray) -> list[np.ndarray]:
        third = self.cells // 3
        return [row * self.cells + k * third + (mix(digests + np.uint64(k)) % np.uint64(third)).astype(np.int64) for k in range(3)]

    def add(self, row: np.ndarray, digests: np.ndarray, sign) -> None:
        check = mix(digests ^ np.uint64(0x5851F42D4C957F2D))
        for at in self.places(row, digests):
            np.add.at(self.counts, at, sign)
            np.bitwise_xor.at(self.keys, at, digests)
            np.bitwise_xor.at(self.checks, at, check)

    def minus(self, other: Tables) -> Tables:
        self.counts -= other.counts
        self.keys ^= other.keys
        self.checks ^= other.checks
        return self

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """How many digests each difference holds, and whether all were recovered."""
        found = np.zeros(self.rows, np.int64)
        while True:
            pure = np.flatnonzero((np.abs(self.counts) == 1) & (self.checks == mix(self.keys ^ np.uint64(0x5851F42D4C957F2D))))
            one = np.unique(np.stack([pure // self.cells, self.keys[pure].view(np.int64), self.counts[pure]]), axis=1)
            if not one.size:
                break
            found += np.bincount(one[0], minlength=self.rows)
            self.add(one[0], one[1].view(np.uint64) if one[1].flags.c_contiguous else one[1].astype(np.int64).view(np.uint64), -one[2])
        left = (self.counts != 0) | (self.keys != 0)
        return found, ~left.reshape(self.rows, -1).any(1)

    def texts(self) -> list[str]:
        """Each table as hexadecimal text: a digest of its cells' counts, keys and checks, cell by cell."""
        cells = np.zeros(len(self.keys), [("n", "<u2"), ("key", "<u8"), ("check", "<u2")])
        cells["n"], cells["key"], cells["check"] = self.counts & 0xFFFF, self.keys, self.checks & np.uint64(0xFFFF)
        return [row.tobytes().hex() for row in cells.reshape(self.rows, self.cells)]


def likeness(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Share of pieces that the paired texts have in common: 1 for equal sets, 0 for disjoint ones."""
    sizes = np.array([len(a) + len(b) for a, b in zip(one, other, strict=True)])
    different, open_rows, cells = np.zeros(len(one), np.int64), np.arange(len(one)), CELLS
    while len(open_rows):
        left, right = ([sets[k] for k in open_rows] for sets in (one, other))
        found, whole = Tables(left, cells).minus(Tables(right, cells)).peel()
        different[open_rows[whole]] = found[whole]
        open_rows, cells = open_rows[~whole], cells * 4
    return np.where(sizes > 0, 1 - different / np.maximum(sizes, 1), 1.0)


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited version, and how alike they are.

    The version is ``edited`` with the next document by descending ``doc_id``, after the
    last the first. Null texts are empty; equal ids follow in the order of their texts;
    null ids come last.

    Documents are grouped by ranges of ids. The first one of a range also goes to the
    range before it, so each text is shuffled once.
    """
    share_module_path(documents.sparkSession)
    ids = documents.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"))
    groups = max(1, ids.count() // GROUP)
    bounds = np.unique(np.array(ids.approxQuantile("id", [k / groups for k in range(1, groups)], 0.1 / groups), np.float64)) if groups > 1 else np.zeros(0)

    def tops(batches):
        for batch in batches:
            key = batch["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(np.searchsorted(bounds, key)), batch["id"]], ["part", "id"])

    first = {r.part: r.id for r in ids.mapInArrow(tops, "part long, id long").groupBy("part").agg(F.max("id").alias("id")).collect()}
    parts = sorted(first)
    #: the range before (with larger ids) of each range's first document; of the very first, the last range
    before = {first[part]: parts[(k + 1) % len(parts)] for k, part in enumerate(parts)}

    def deal(batches):
        for batch in batches:
            for at, texts in slices(batch["text"]):
                key = batch["id"].slice(at, len(texts)).to_numpy()
                packed = [pa.compress(t, "zstd", asbytes=True) for t in texts.cast(pa.binary()).to_pylist()]
                part, size = np.searchsorted(bounds, key), pa.compute.binary_length(texts).to_numpy()
                guests = [k for k, i in enumerate(key.tolist()) if i in before]
                row = np.concatenate([np.arange(len(key)), np.array(guests, np.int64)])
                part = np.concatenate([part, np.array([before[int(key[k])] for k in guests], np.int64)])
                columns = [batch["doc_id"].slice(at, len(texts)).take(pa.array(row)), pa.array(key[row]), pa.array([packed[k] for k in row], pa.binary())]
                columns += [pa.array(size[row], pa.int64()), pa.array(part), pa.array(np.arange(len(row)) >= len(key))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "id", "packed", "size", "part", "guest"])

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        for row in rows:
            row["text"] = pa.decompress(row.pop("packed"), row["size"], "zstd", asbytes=True).decode()
        guests = sorted((r for r in rows if r["guest"]), key=lambda r: (r["id"] >= first[r["part"]], -r["id"], r["text"]))
        rows = sorted((r for r in rows if not r["guest"]), key=lambda r: (-r["id"], r["text"]))
        texts = [r["text"] for r in rows]
        following = [*texts[1:], guests[0]["text"]]
        changed = [edited(*pair) for pair in zip(texts, following, strict=True)]
        sets = piece_digests(pa.array([*texts, following[-1]], pa.large_string()))
        new = piece_digests(pa.array(changed, pa.large_string()))
        return pa.table(
            {
                "doc_id": pa.array([r["doc_id"] for r in rows], pa.int64()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
                "fingerprint": Tables(sets[:-1]).texts(),
                "edited_fingerprint": Tables(new).texts(),
                "near_edited": likeness(sets[:-1], new),
                "near_next": likeness(sets[:-1], sets[1:]),
            }
        )

    read = documents.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "text")
    dealt = read.mapInArrow(deal, "doc_id long, id long, packed binary, size long, part long, guest boolean")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.groupBy("part").applyInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and its likeness to an edited version and to the next one."""
    return compare_neighbours(spark.read.parquet(table_path(tables_dir, "documents")))
