"""Score how predictable each text is, given all other texts (stupid backoff).

A word's score is the share of the occurrences of the ``ORDER - 1`` words before it that it
follows. If it never follows them in another document, one word less is looked at, for
``BACKOFF`` times the score, down to the word's own frequency. A document's own n-grams are
taken out of the counts, else every text would predict itself.

Counts of n-grams are partitioned by hash and cover all texts; every chunk of documents
joins its distinct n-grams with them and sums up the scores of each document. Words and
word pairs are counted first. A longer n-gram can only occur in another chunk if all its
pairs do, so the others are not sent. Replies hold counts only, in the order of the n-grams
that the chunk sent, which it derives again from its texts. N-grams are told apart by short
hashes, so about one in ten thousand gets another's counts added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revista.llm.chunks import PACKET, chunked, find, packed, packet_table, short_keys
from revista.llm.columns import map_column
from revista.llm.words import Words, gram_hashes, gram_starts
from revista.session import table_path

BACKOFF = 0.4
ORDER = 5  # words of the longest n-grams
CHUNK_SCALE = 1.5  # larger chunks send fewer n-grams twice


def planes(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second ones; their size stands in front."""
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def numbers(data: bytes, kind) -> np.ndarray:
    """The numbers that ``planes`` has laid out."""
    data = pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def squeezed(packets: pa.Table) -> pa.Table:
    """Packets for the shuffle: sorted keys as steps from one to the next."""
    keys = [planes(np.diff(np.frombuffer(k, np.uint32), prepend=np.uint32(0))) for k in packets["keys"].to_pylist()]
    notes = [planes(np.frombuffer(n, np.uint32)) for n in packets["notes"].to_pylist()]
    return pa.table({"bucket": packets["bucket"], "chunk": packets["chunk"], "keys": pa.array(keys, pa.binary()), "notes": pa.array(notes, pa.binary())})


def compressed_texts(texts: pa.Array) -> dict:
    """Each text compressed, and its size in bytes."""
    values = texts.cast(pa.large_binary()).to_pylist()
    return {"packed": [pa.compress(value, "zstd", asbytes=True) for value in values], "n_bytes": list(map(len, values))}


def keys_of(hashes: np.ndarray, first: np.ndarray, n: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``n`` words, and which of them lie in one text."""
    grams = gram_hashes(hashes, n)
    return short_keys(grams, buckets), gram_starts(first, n, len(grams))


def chunk_words(table: pa.Table) -> Words:
    rows = zip(table["packed"].to_pylist(), table["n_bytes"].to_pylist(), strict=True)
    return Words(pa.array([pa.decompress(packed, size, "zstd", asbytes=True) for packed, size in rows], pa.large_binary()), lower=True)


def short_grams(hashes: np.ndarray, first: np.ndarray, buckets: int) -> np.ndarray:
    """Keys of a chunk's words and word pairs."""
    return np.concatenate([keys[inside] for keys, inside in (keys_of(hashes, first, n, buckets) for n in (1, 2))])


def long_grams(hashes: np.ndarray, first: np.ndarray, elsewhere: np.ndarray, buckets: int) -> np.ndarray:
    """Keys of a chunk's longer n-grams whose pairs are all among the sorted keys of ``elsewhere``."""
    pairs, inside = keys_of(hashes, first, 2, buckets)
    known = find(elsewhere, pairs)[1] & inside
    every, found = known, [np.zeros(0, np.uint64)]
    for n in range(3, ORDER + 1):
        every = every[:-1] & known[n - 2 :]
        found.append(short_keys(gram_hashes(hashes, n), buckets)[every])
    return np.concatenate(found)


def counted(chunk: int, keys: np.ndarray, buckets: int, after: int = 0) -> pa.Table:
    """Packets of how often a chunk has each n-gram; their buckets are numbered from ``after``."""
    found, counts = np.unique(keys, return_counts=True)
    packets = squeezed(packed(chunk, found, counts.astype(np.uint32), buckets, short=True))
    return packets.set_column(0, "bucket", pa.array(packets["bucket"].to_numpy() + after, pa.int64()))


def replied(replies: pa.Table) -> np.ndarray:
    """Counts in other chunks of all n-grams that a chunk sent, in the order of their keys."""
    order = np.argsort(replies["bucket"].to_numpy())
    notes = replies["notes"].to_pylist()
    return np.concatenate([np.zeros(0, np.int64), *(numbers(notes[k], np.int64) for k in order)])


def count(table: pa.Table, buckets: int) -> pa.Table:
    """How often a chunk has each word and word pair."""
    words = chunk_words(table)
    return counted(table["chunk"][0].as_py(), short_grams(words.hashes(), words.first, buckets), buckets)


def count_longer(table: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    """How often a chunk has each longer n-gram whose pairs all occur in other chunks."""
    if not len(table):
        return packet_table([])
    words = chunk_words(table)
    hashes = words.hashes()
    elsewhere = np.unique(short_grams(hashes, words.first, buckets))[replied(replies) > 0]
    return counted(table["chunk"][0].as_py(), long_grams(hashes, words.first, elsewhere, buckets), buckets, buckets)


def total(table: pa.Table) -> pa.Table:
    """For each chunk, the counts elsewhere of its n-grams, in the order it sent them."""
    packets = [(np.cumsum(numbers(k, np.uint32), dtype=np.uint32), numbers(n, np.uint32)) for k, n in zip(table["keys"].to_pylist(), table["notes"].to_pylist(), strict=True)]
    keys, place = np.unique(np.concatenate([p[0] for p in packets]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([p[1] for p in packets])).astype(np.int64)
    others = [counts[np.searchsorted(keys, own)] - here for own, here in packets]
    return pa.table({"bucket": table["bucket"], "chunk": table["chunk"], "keys": pa.array([b""] * len(table), pa.binary()), "notes": pa.array(list(map(planes, others)), pa.binary())})


def other_counts(keys: np.ndarray, owner: np.ndarray, elsewhere: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each n-gram of a chunk, its count in all documents but its own."""
    found, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    at, there = find(elsewhere[0], found)
    counts = counts + (np.where(there, elsewhere[1][at], 0) if len(elsewhere[0]) else 0)
    both = place.astype(np.int64) * (int(owner.max(initial=0)) + 1) + owner
    _, mine, own = np.unique(both, return_inverse=True, return_counts=True)
    return counts[place] - own[mine]


def score(table: pa.Table, replies: pa.Table, buckets: int, words_total: int) -> pa.Table:
    """Summed and mean logarithmic score of each document of a chunk."""
    if not len(table):
        return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "log_score": pa.array([], pa.float64())})
    words = chunk_words(table)
    hashes, counts = words.hashes(), replied(replies)
    sent = np.unique(short_grams(hashes, words.first, buckets))
    longer = np.unique(long_grams(hashes, words.first, sent[counts[: len(sent)] > 0], buckets))
    known = counts > 0
    sent, counts = np.concatenate([sent, longer])[known], counts[known]
    order = np.argsort(sent)
    elsewhere = sent[order], counts[order]
    owner = np.repeat(np.arange(len(table)), words.counts)
    follows = other_counts(keys_of(hashes, words.first, 1, buckets)[0], owner, elsewhere)
    # A word that no other document has counts as half an occurrence.
    scores = np.log(np.maximum(follows, 0.5) / max(words_total, 1))
    used = np.ones(len(scores), np.int64)
    for n in range(2, ORDER + 1):
        keys, inside = keys_of(hashes, words.first, n, buckets)
        before = follows[: len(keys)]
        # An n-gram of another document has both its shorter ones there.
        at = np.flatnonzero(inside & (before > 0) & (follows[1:][: len(keys)] > 0))
        follows = np.zeros(len(keys), np.int64)
        follows[at] = other_counts(keys[at], owner[at], elsewhere)
        at = np.flatnonzero(follows)
        scores[at + n - 1] = np.log(follows[at] / np.maximum(before[at], follows[at]))
        used[at + n - 1] = n
    place = np.arange(len(scores)) - np.repeat(words.first[:-1], words.counts)
    scores += np.log(BACKOFF) * (np.minimum(place + 1, ORDER) - used)
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    return pa.table({"doc_id": table["doc_id"], "n_words": words.counts, "log_score": np.diff(sums[words.first])})


def with_fluency(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score``, the sum of the words' logarithmic scores.

    ASCII letters count as lower case. Null and empty texts have no words and score 0;
    repeated rows are documents of their own.
    """
    small = map_column(documents, "text", "packed binary, n_bytes long", compressed_texts, ["doc_id"])
    texts, buckets, tasks = chunked(small, ["packed", "n_bytes"], documents.count(), CHUNK_SCALE)
    counts = texts.groupBy("chunk").applyInArrow(lambda t: count(t, buckets), PACKET)
    # Dealt like the texts, so that both uses below share one shuffle.
    totals = counts.groupBy("bucket").applyInArrow(total, PACKET).repartition(tasks, "chunk")
    longer = texts.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(lambda t, r: count_longer(t, r, buckets), PACKET)
    totals = totals.union(longer.groupBy("bucket").applyInArrow(total, PACKET).repartition(tasks, "chunk"))
    words_total = map_column(documents, "text", "n long", lambda part: {"n": Words(part).counts}, []).agg({"n": "sum"}).first()[0] or 0
    schema = "doc_id long, n_words long, log_score double"
    return texts.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(lambda t, r: score(t, r, buckets, words_total), schema)


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictability of every document from all others."""
    scored = with_fluency(spark.read.parquet(table_path(tables_dir, "documents")))
    return scored.selectExpr("doc_id", "n_words", "log_score", "log_score / nullif(n_words, 0) as mean_log_score")
