"""Look up n-grams of all texts without a row for each n-gram.

Texts are dealt into chunks of about ``CHUNK_ROWS`` documents. A chunk sends each of its
distinct n-grams once, packed by hash bucket, so an n-gram that a third of all texts share
costs one entry for each chunk. A bucket answers every chunk with what it needs to know.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revista.llm.columns import share_module_path

CHUNK_ROWS = 1000
BUCKET_ROWS = 750  # documents whose n-grams would fill a bucket
LEAST_BUCKETS = 64
PACKET = "bucket long, chunk long, keys binary, notes binary"


def chunked(documents: DataFrame, columns: list[str] | None = None, rows: int | None = None, scale: float = 1) -> tuple[DataFrame, int, int]:
    """``chunk``, ``doc_id`` and ``text`` (or other ``columns``) of all documents, dealt by chunk, and the numbers of buckets and of tasks.

    ``scale`` makes chunks and buckets larger.
    """
    share_module_path(documents.sparkSession)
    rows = documents.count() if rows is None else rows
    rows = int(rows / scale)
    chunks = rows // CHUNK_ROWS + 1
    chunk = F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.lit(chunks)).alias("chunk")
    tasks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), chunks // 8)
    return documents.select(chunk, "doc_id", *(columns or [F.coalesce("text", F.lit("")).alias("text")])).repartition(tasks, "chunk"), rows // BUCKET_ROWS + LEAST_BUCKETS, tasks


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Keys of 32 bits within their bucket, which stands above them.

    About one n-gram in ten thousand has the key of another one in its bucket.
    """
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | (hashes & np.uint64(0xFFFFFFFF))


def packed(chunk: int, keys: np.ndarray, notes: np.ndarray, buckets: int, short: bool) -> pa.Table:
    """One row for each bucket with the chunk's keys, sorted, and a note on each."""
    bucket = (keys >> np.uint64(32)) if short else keys % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, begins = np.unique(bucket[order], return_index=True)
    sent = keys[order].astype(np.uint32) if short else keys[order]
    parts = list(zip(begins, np.append(begins, len(order))[1:], strict=True))
    notes = notes[order]
    return pa.table(
        {
            "bucket": pa.array(found.astype(np.int64)),
            "chunk": pa.array(np.full(len(found), chunk, np.int64)),
            "keys": pa.array([sent[a:b].tobytes() for a, b in parts], pa.binary()),
            "notes": pa.array([notes[a:b].tobytes() for a, b in parts], pa.binary()),
        }
    )


def unpacked(table: pa.Table, key_type, note_type) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Bucket, chunk, keys and notes of each packet."""
    for row in table.to_pylist():
        yield row["bucket"], row["chunk"], np.frombuffer(row["keys"], key_type), np.frombuffer(row["notes"], note_type)


def answers(table: pa.Table, key_type, note_type, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """All keys that a chunk got an answer on, sorted, and the answers."""
    rows = list(unpacked(table, key_type, note_type))
    keys = [keys.astype(np.uint64) | np.uint64(bucket << 32 if short else 0) for bucket, _, keys, _ in rows]
    keys = np.concatenate([np.zeros(0, np.uint64), *keys])
    order = np.argsort(keys)
    return keys[order], np.concatenate([np.zeros(0, note_type), *(r[3] for r in rows)])[order]


def find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key lies in the sorted ``known`` ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def packet_table(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Packets as a table."""
    columns = list(zip(*rows, strict=True)) if rows else [(), (), (), ()]
    arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64())]
    arrays += [pa.array([a.tobytes() for a in column], pa.binary()) for column in columns[2:]]
    return pa.table(arrays, names=["bucket", "chunk", "keys", "notes"])
