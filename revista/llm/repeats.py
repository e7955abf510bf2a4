"""Remove passages that an earlier document already has, word for word.

A passage is repeated where ``WINDOW`` consecutive words also start in a document with a
smaller id. Any repeat of 13 words holds one of the other document's blocks of seven words
that start at multiples of seven, wherever the repeat lies. So the blocks are the index,
and all rolling windows of seven words probe it. Only around hits are the 13-word windows
compared, each with the smallest document that has it; neighbouring windows together are
the maximal repeats, whose words go.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.llm.chunks import PACKET, answers, chunked, find, packed, packet_table, short_keys, unpacked
from revista.llm.words import Words, gram_hashes, gram_starts
from revista.session import table_path

WINDOW, BLOCK = 13, 7
PROBE, TWICE, ANCHOR = 0, 1, 2  # notes: a probe, one with several places in the chunk, an indexed block
NO_ID = np.iinfo(np.int64).max


def chunk_grams(table: pa.Table, n: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a chunk, the hashes of its runs of ``n`` words and where those start."""
    words = Words(table["text"].combine_chunks().cast(pa.large_string()))
    grams = gram_hashes(words.hashes(), n)
    return words, grams, np.flatnonzero(gram_starts(words.first, n, len(grams)))


def ids_of(table: pa.Table, words: Words) -> np.ndarray:
    """The document id of every word."""
    return np.repeat(table["doc_id"].fill_null(NO_ID).to_numpy(), words.counts)


def probe(table: pa.Table, buckets: int) -> pa.Table:
    """A chunk's rolling windows, with the indexed blocks marked."""
    words, grams, starts = chunk_grams(table, BLOCK)
    keys, first, counts = np.unique(short_keys(grams[starts], buckets), return_inverse=True, return_counts=True)
    notes = np.where(counts > 1, TWICE, PROBE).astype(np.uint8)
    place = starts - np.repeat(words.first[:-1], words.counts)[starts]
    notes[first[place % BLOCK == 0]] |= ANCHOR
    return packed(table["chunk"][0].as_py(), keys, notes, buckets, short=True)


def hits(table: pa.Table) -> pa.Table:
    """For each chunk, those of its windows that are indexed and occur more than once."""
    packets = list(unpacked(table, np.uint32, np.uint8))
    blocks = np.unique(np.concatenate([keys[notes & ANCHOR > 0] for _, _, keys, notes in packets]))
    places = np.zeros(len(blocks), np.int64)
    found = [find(blocks, keys) for _, _, keys, _ in packets]
    for (at, there), (_, _, _, notes) in zip(found, packets, strict=True):
        places[at[there]] += 1 + (notes[there] & TWICE)
    rows = []
    for (at, there), (bucket, chunk, keys, _) in zip(found, packets, strict=True):
        hit = keys[there][places[at[there]] > 1] if len(blocks) else keys[:0]
        if len(hit):
            rows.append((bucket, chunk, hit, np.zeros(0, np.uint8)))
    return packet_table(rows)


def extend(table: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    """The 13-word windows around a chunk's hits, each with its smallest document there."""
    if not len(table):
        return packet_table([])
    words, grams, starts = chunk_grams(table, BLOCK)
    known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(k.astype(np.uint64) | np.uint64(b << 32) for b, _, k, _ in unpacked(replies, np.uint32, np.uint8))]))
    hit = np.zeros(len(words.starts) + 1, np.int64)
    hit[starts[find(known, short_keys(grams[starts], buckets))[1]] + 1] = 1
    hit = np.cumsum(hit)
    grams = gram_hashes(words.hashes(), WINDOW)
    starts = np.flatnonzero(gram_starts(words.first, WINDOW, len(grams)))
    starts = starts[hit[starts + WINDOW - BLOCK + 1] > hit[starts]]
    keys, lowest = lowest_ids(grams[starts], ids_of(table, words)[starts])
    return packed(table["chunk"][0].as_py(), keys, lowest, buckets, short=False)


def lowest_ids(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the smallest id of each."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys[first], ids[first]


def earliest(table: pa.Table) -> pa.Table:
    """For each chunk, its windows that a smaller document of another chunk has."""
    packets = list(unpacked(table, np.uint64, np.int64))
    keys, lowest = lowest_ids(np.concatenate([p[2] for p in packets]), np.concatenate([p[3] for p in packets]))
    rows = []
    for bucket, chunk, own, ids in packets:
        low = lowest[np.searchsorted(keys, own)]
        if (smaller := low < ids).any():
            rows.append((bucket, chunk, own[smaller], low[smaller]))
    return packet_table(rows)


def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
    """The documents of a chunk without their repeated words."""
    if not len(table):
        return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.string())})
    words, grams, starts = chunk_grams(table, WINDOW)
    ids = ids_of(table, words)[starts]
    keys, lowest = lowest_ids(grams[starts], ids)
    elsewhere, lower = answers(replies, np.uint64, np.int64, short=False)
    at, there = find(elsewhere, keys)
    lowest = np.where(there, np.minimum(lowest, lower[at]), lowest) if len(lower) else lowest
    repeated = starts[lowest[np.searchsorted(keys, grams[starts])] < ids]
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW, -1)
    keep = np.cumsum(edges)[:-1] == 0
    texts = [b" ".join(compress(t.encode().split(), keep[a:b])).decode() for t, a, b in zip(table["text"].to_pylist(), words.first[:-1], words.first[1:], strict=True)]
    gone = np.concatenate([[0], np.cumsum(~keep)])
    return pa.table({"doc_id": table["doc_id"], "n_words": words.counts, "n_removed": np.diff(gone[words.first]), "kept": pa.array(texts, pa.string())})


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words of each document.

    Null and empty texts have no words. Rows of one id do not take words from each other;
    rows without an id come last.
    """
    texts, buckets, _ = chunked(documents)
    probes = texts.groupBy("chunk").applyInArrow(lambda t: probe(t, buckets), PACKET)
    found = probes.groupBy("bucket").applyInArrow(hits, PACKET)
    windows = texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(lambda t, r: extend(t, r, buckets), PACKET)
    smaller = windows.groupBy("bucket").applyInArrow(earliest, PACKET)
    return texts.groupBy("chunk").cogroup(smaller.groupBy("chunk")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the rest."""
    kept = without_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
