"""Quality of texts, learnt by a small convolutional network over their bytes.

Learned filters look at overlapping chunks of eight bytes that cover the whole
text. The strongest response of each filter anywhere in the text counts, and a
logistic layer combines them into one probability, so a text of any length is
scored in one pass with the same few thousand weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.llm.columns import map_column
from revista.llm.words import string_bytes
from revista.session import table_path

WIDTH, STRIDE, DEPTH, FILTERS = 8, 2, 8, 16
BLOCK = 1 << 15  # chunks convolved at a time
SAMPLE_ROWS = 1500  # labelled texts of each class to learn from
SAMPLE_CHARS = 30_000  # longer texts are scored, but not learnt from
KEEP_SCORE = 0.3


class ByteFilters:
    """The network's weights, with scoring and training in numpy."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.weights = {
            "bytes": random.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            "filters": random.normal(0, 0.3, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": random.normal(0, 0.3, FILTERS).astype(np.float32),
            "base": np.zeros(1, np.float32),
        }

    def _chunks(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.weights["bytes"][data[starts[:, None] + np.arange(WIDTH)]].reshape(len(starts), -1)

    def _pooled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padded bytes, and for every text and filter the strongest response and where it starts."""
        data, offsets = string_bytes(texts)
        # Each text is followed by zeros: a short one fills a chunk, and no chunk crosses texts.
        lengths = np.diff(offsets)
        sizes = (lengths + WIDTH + STRIDE - 1) // STRIDE * STRIDE
        begins = np.concatenate([[0], np.cumsum(sizes)])
        padded = np.zeros(begins[-1] + WIDTH, np.uint8)
        # One flag for each byte takes an eighth of the memory of its position.
        filled = np.repeat(np.tile([True, False], len(lengths)), np.column_stack([lengths, sizes - lengths]).ravel())
        padded[: begins[-1]][filled] = data
        best = np.full((len(lengths), FILTERS), -np.inf, np.float32)
        where = np.zeros((len(lengths), FILTERS), np.int64)
        # A text's chunks start at its bytes' multiples of STRIDE; the last one reaches its end.
        chunks = np.maximum((lengths - WIDTH + STRIDE - 1) // STRIDE + 1, 1)
        edges = np.concatenate([[0], np.cumsum(chunks)])
        for low in range(0, edges[-1], BLOCK):
            high = min(low + BLOCK, edges[-1])
            first, last = np.searchsorted(edges, low, "right") - 1, np.searchsorted(edges, high, "left")
            cut = np.clip(edges[first : last + 1], low, high) - low
            text = np.repeat(np.arange(first, last), np.diff(cut))
            starts = begins[text] + (np.arange(low, high) - edges[text]) * STRIDE
            found = self._chunks(padded, starts) @ self.weights["filters"]
            top = np.maximum.reduceat(found, cut[:-1])
            if self.training:
                for k, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
                    at = starts[a + found[a:b].argmax(0)]
                    where[first + k] = np.where(top[k] > best[first + k], at, where[first + k])
            best[first:last] = np.maximum(best[first:last], top)
        return padded, best, where

    training = False

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality of each text."""
        _, best, _ = self._pooled(texts)
        hidden = np.maximum(best + self.weights["bias"], 0)
        return 1 / (1 + np.exp(-(hidden @ self.weights["out"] + self.weights["base"]).astype(np.float64)))

    def fit(self, texts: list[str], labels: list[int], epochs: int = 8, batch: int = 24, rate: float = 0.01) -> ByteFilters:
        """Learn from labelled texts by stochastic gradient steps (Adam)."""
        texts, labels = pa.array(texts, pa.string()), np.array(labels, np.float32)
        random, step = np.random.default_rng(11), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.training = True
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for low in range(0, len(order), batch):
                rows, step = order[low : low + batch], step + 1
                slopes = self._slopes(texts.take(pa.array(rows)), labels[rows])
                for k, slope in slopes.items():
                    mean, square = moments[k]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    self.weights[k] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
        self.training = False
        return self

    def _slopes(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        weights = self.weights
        padded, best, where = self._pooled(texts)
        hidden = np.maximum(best + weights["bias"], 0)
        miss = 1 / (1 + np.exp(-(hidden @ weights["out"] + weights["base"]))) - labels
        miss /= len(labels)
        back = miss[:, None] * weights["out"] * (hidden > 0)
        chunks = self._chunks(padded, where.ravel()).reshape(*where.shape, -1)
        to_bytes = np.zeros_like(weights["bytes"])
        spread = (back[:, :, None] * weights["filters"].T).reshape(-1, DEPTH)
        np.add.at(to_bytes, padded[where.ravel()[:, None] + np.arange(WIDTH)].ravel(), spread)
        return {
            "bytes": to_bytes,
            "filters": np.einsum("tf,tfi->if", back, chunks),
            "bias": back.sum(0),
            "out": miss @ hidden + 1e-4 * weights["out"],
            "base": miss.sum(keepdims=True),
        }


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learn_quality(documents: DataFrame, labels: DataFrame) -> ByteFilters:
    """Fit the network to at most ``SAMPLE_ROWS`` labelled texts of each class.

    Held-out, unlabelled and null texts are left aside. The sample is bounded, so
    it is learnt on the driver; without one of the classes every score is about 0.5.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality")
    picked = [
        usable.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * SAMPLE_ROWS)
        for kind in (0, 1)
    ]
    texts = documents.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    sample = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    rows: Iterator = [
        row
        for kind in (0, 1)
        for row in sample.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).collect()
    ]
    model = ByteFilters()
    return model.fit([r.text for r in rows], [r.quality for r in rows]) if len({r.quality for r in rows}) > 1 else model


def with_quality(df: DataFrame, model: ByteFilters, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``score``, the probability of good quality of each whole ``text``.

    Null and empty texts get the score of an empty text; rows are never dropped.
    """
    return map_column(df, "text", "score double", lambda texts: {"score": model.scores(texts)}, keep)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = learn_quality(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = with_quality(documents, model, ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
