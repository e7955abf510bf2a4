"""Tell the language of texts by naive Bayes over hashed character n-grams.

Words are lower-cased, and everything between two words counts as one space. Runs of one
to three characters are hashed into ``BUCKETS`` counters per language. The logarithms of
their shares form a matrix that every worker gets; a text's score for a language is the
sum over its n-grams plus the logarithm of how common the language is.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.llm.columns import map_column, share_module_path
from revista.llm.words import mix, slices
from revista.session import table_path

BITS = 15
BUCKETS = 1 << BITS
LONGEST = 3  # characters of 21 bits each fit into one number
SMOOTHING = 0.5  # added to every counter, so that unseen n-grams exclude no language
SAMPLE_TEXTS = 4000  # texts of each language to learn from, about
BLOCK = 1 << 20  # n-grams counted at a time
UNKNOWN = "und"


@cache
def character_kinds() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark that belongs to one, 0 for all others."""
    return np.fromiter(({"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(sys.maxunicode + 1)), np.uint8)


def spelled(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of the words of all texts, the text of each, and which texts have a letter."""
    padded = [f" {text.lower()} " for text in texts]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    kinds = character_kinds()[characters]
    kept = kinds > 0
    kept[:-1] |= kinds[1:] > 0  # the last character before a word stands for all between words
    kept[np.cumsum(sizes) - 1] = True
    owner = np.repeat(np.arange(len(texts)), sizes)
    letters = np.bincount(owner, kinds == 2, len(texts)) > 0
    return np.where(kinds > 0, characters, 32)[kept].astype(np.uint64), owner[kept], letters


def gram_counts(characters: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, bucket, count) of the hashed n-grams, a bounded number at a time; no n-gram crosses texts."""
    for size in range(1, LONGEST + 1):
        for low in range(0, len(characters) - size + 1, BLOCK):
            high = min(low + BLOCK, len(characters) - size + 1)
            keys = sum(characters[low + k : high + k] << np.uint64(21 * k) for k in range(size))
            text = owner[low:high]
            inside = text == owner[low + size - 1 : high + size - 1]
            places = (text << BITS) + (mix(keys) >> np.uint64(64 - BITS)).astype(np.int64)
            found, counts = np.unique(places[inside], return_counts=True)
            yield found >> BITS, found & (BUCKETS - 1), counts


@dataclass
class LanguageModel:
    """Languages, how common each is, and the logarithmic shares of its n-grams."""

    languages: list[str]
    common: np.ndarray
    shares: np.ndarray

    def predict(self, texts: list[str]) -> dict:
        """The likeliest language of each text and its probability, ``und`` and 0 without a letter."""
        characters, owner, letters = spelled(texts)
        sums = np.repeat(self.common[:, None], len(texts), axis=1)
        for text, bucket, counts in gram_counts(characters, owner):
            for row, shares in zip(sums, self.shares, strict=True):
                row += np.bincount(text, counts * shares[bucket], len(texts))
        if not self.languages:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        best = sums.argmax(0)
        score = 1 / np.exp(sums - sums.max(0)).sum(0)
        names = [self.languages[k] if known else UNKNOWN for k, known in zip(best, letters, strict=True)]
        return {"lang_pred": names, "score": np.where(letters, score, 0.0)}


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def learn_languages(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Count the n-grams of about ``sample_texts`` whole texts of every ``lang``.

    All texts of a rarer language are used. Held-out documents and those without a text,
    an id or a language are left aside. How common a language is comes from all others.
    The driver gets ``BUCKETS`` counters for each language, whatever the number of texts.
    """
    spark = documents.sparkSession
    share_module_path(spark)
    usable = documents.where("text is not null and lang is not null").where(~held_out())
    texts = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}
    languages = sorted(texts)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS)))
    place = {lang: k for k, lang in enumerate(languages)}
    part = F.create_map(*(F.lit(v) for lang in languages for v in (lang, min(1.0, sample_texts / texts[lang]))))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("languages")), F.lit(1 << 30)) / (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            owners = np.array([place[lang] for lang in batch["lang"].to_pylist()], np.int64)
            for first, values in slices(batch["text"]):
                characters, owner, _ = spelled(values.to_pylist())
                for text, bucket, counts in gram_counts(characters, owner):
                    np.add.at(totals, (owners[first + text], bucket), counts)
        row, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(bucket), pa.array(totals[row, bucket])], ["row", "bucket", "n"])

    sample = usable.where(chance < part[F.col("lang")]).select("lang", "text")
    found = sample.mapInArrow(count, "row long, bucket long, n long").groupBy("row", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    counts[found["row"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    common = np.array([texts[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(common / common.sum()), np.log(counts / counts.sum(1, keepdims=True)))


def with_language(df: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the language of each whole ``text`` and its probability.

    Null and empty texts and those without a letter get ``und`` and 0. Long texts get
    probabilities close to 1, as their n-grams count as independent. Rows are never dropped;
    columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return map_column(df, "text", "lang_pred string, score double", lambda texts: shared.value.predict(texts.to_pylist()), keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from those that are not held out."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    predicted = with_language(documents, learn_languages(documents), ["doc_id"])
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
