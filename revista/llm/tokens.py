"""Byte-pair encoding and decoding of texts by speculating and verifying.

The longest vocabulary entries that fit, taken from left to right, are a word's
proposed tokens. They are what merging would give exactly when each token encodes
to itself and each adjacent pair encodes to that pair, so all pairs are looked up
at once in a table of verdicts. Only words with a failing pair are merged step by
step. Distinct words are encoded once per worker while they are remembered.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revista.llm.columns import map_column
from revista.llm.words import string_bytes
from revista.session import table_path

END = "</w>"
REMEMBERED = 300_000  # distinct words and pairs that a worker keeps; then it starts anew
REMEMBERED_CHARACTERS = 8 << 20  # of these words; few long ones fill it as well
LONG = 100  # symbols from which merging keeps a queue of pairs


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def names_of(spec: dict) -> dict[int, str]:
    """The name of every token of a vocabulary."""
    return {i: name for name, i in spec["model"]["vocab"].items()} | {token["id"]: token["content"] for token in spec["added_tokens"]}


def joined_names(ids: np.ndarray, names: dict[int, str]) -> str:
    """The tokens' names with a space between them; unknown ids are left out."""
    return " ".join(names[i] for i in ids.tolist() if i in names)


class WordPairEncoder:
    """Encodes and decodes with a vocabulary file (JSON) of lower-case words with ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.ids, self.names = spec["model"]["vocab"], names_of(spec)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.longest = max(len(name.removesuffix(END)) for name in self.ids)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.piece = regex.compile(split["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes = byte_characters()
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}  # word to its place below
        self.characters = 0
        self.tokens, self.edges = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.pairs, self.verdicts = np.zeros(0, np.int64), np.zeros(0, bool)

    def merged(self, symbols: list[str]) -> list[str]:
        """Exact encoding: again and again, merge the leftmost pair that was learnt first."""
        if len(symbols) > LONG:
            return self.merged_in_queue(symbols)
        never, rank = len(self.ranks), self.ranks.get
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (first := min(ranks)) < never:
            k = ranks.index(first)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((symbols[k - 1], symbols[k]), never)
            if k < len(ranks):
                ranks[k] = rank((symbols[k], symbols[k + 1]), never)
        return symbols

    def merged_in_queue(self, symbols: list[str]) -> list[str]:
        """The same for long words: pairs wait in the order of their turn, so time grows with the length."""
        count, rank = len(symbols), self.ranks.get
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        queue = [(turn, k) for k, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if (turn := rank(pair)) is not None]
        heapify(queue)
        while queue:
            turn, k = heappop(queue)
            following = after[k]
            # Pairs that an earlier merge has changed are passed over.
            if not symbols[k] or following == count or rank((symbols[k], symbols[following])) != turn:
                continue
            symbols[k] += symbols[following]
            symbols[following] = ""
            after[k] = after[following]
            if after[k] < count:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < count and (turn := rank((symbols[left], symbols[after[left]]))) is not None:
                    heappush(queue, (turn, left))
        return [symbol for symbol in symbols if symbol]

    def symbols(self, token: str) -> list[str]:
        """The single characters of a token, the last with the word's end if it has one."""
        if not token.endswith(END) or token == END:
            return list(token)
        stem = token.removesuffix(END)
        return [*stem[:-1], stem[-1] + END]

    def proposed(self, word: str) -> list[int]:
        found, at, size = [], 0, len(word)
        while at < size:
            for end in range(min(size, at + self.longest), at, -1):
                token = self.ids.get(word[at:end] + END if end == size else word[at:end])
                if token is not None:
                    found.append(token)
                    at = end
                    break
            else:
                at += 1  # a character outside the vocabulary has no token
        return found

    def agrees(self, code: int) -> bool:
        """Whether a pair of tokens (or one token, if the first is -1) encodes to itself."""
        names = [self.names[i] for i in divmod(code, 1 << 32) if i != (1 << 30)]
        return self.merged([s for name in names for s in self.symbols(name)]) == names

    def learn(self, words: list[str]) -> None:
        """Encode words not seen before and remember them."""
        spelled = ["".join(map(self.bytes.__getitem__, word.encode())) for word in words]
        guesses = [self.proposed(word) for word in spelled]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, sizes.sum())
        owner, edges = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
        # A word's pairs: none before its first token (1 << 30 stands for that), which must encode to itself.
        before = np.concatenate([[1 << 30], flat[:-1]]) if len(flat) else flat
        before[(edges - sizes)[sizes > 0]] = 1 << 30
        codes = (before << 32) | flat
        fresh = np.setdiff1d(codes, self.pairs)
        verdicts = np.fromiter(map(self.agrees, fresh.tolist()), bool, len(fresh))
        order = np.argsort(known := np.concatenate([self.pairs, fresh]), kind="stable")
        self.pairs, self.verdicts = known[order], np.concatenate([self.verdicts, verdicts])[order]
        failed = np.unique(owner[~self.verdicts[np.searchsorted(self.pairs, codes)]]) if len(codes) else []
        for k in failed:
            guesses[k] = [self.ids[s] for s in self.merged(self.symbols(spelled[k] + END)) if s in self.ids]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        self.characters += sum(map(len, words))
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words)), strict=True))
        self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(guesses), np.uint32, sizes.sum())])
        self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(sizes)])

    def pieces(self, text: str) -> list[str]:
        """The words of a text in the vocabulary's spelling; special tokens stay whole."""
        if self.marks and self.marks.search(text):
            parts = self.marks.split(text)
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.plain(part))]
        return self.plain(text)

    def plain(self, text: str) -> list[str]:
        # Capital sigma is lowered alike everywhere, not by its place in the word.
        text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.piece.findall(text.lower())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.words) > REMEMBERED or len(self.pairs) > 2 * REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        if not self.words:
            self.words = {name: k for k, name in enumerate(self.special)}
            self.tokens = np.array(list(self.special.values()), np.uint32)
            self.edges = np.arange(len(self.special) + 1)
        pieces = [self.pieces(text) for text in texts]
        if new := list(set(chain.from_iterable(pieces)).difference(self.words)):
            self.learn(new)
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        at = np.fromiter(map(self.words.__getitem__, chain.from_iterable(pieces)), np.int64, counts.sum())
        sizes = self.edges[at + 1] - self.edges[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.tokens[np.repeat(self.edges[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[np.concatenate([[0], np.cumsum(counts)])]
        return [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        return joined_names(ids, self.names)


@cache
def encoder(definition: str) -> WordPairEncoder:
    """One encoder for each vocabulary and worker."""
    return WordPairEncoder(definition)


@cache
def token_names(definition: str) -> dict[int, str]:
    """Names only, for workers that decode."""
    return names_of(json.loads(definition))


def encode_texts(df: DataFrame, vocabulary: str, keep: list[str] | None = None, decode: bool = False) -> DataFrame:
    """``df`` with ``token_ids``: each whole text's ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of the vocabulary file. Null and empty texts have no ids.
    ``decode`` adds ``decoded``, the text that the ids stand for, in the same step.
    """
    definition = df.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())

    def encoded(texts: pa.Array) -> dict:
        known = encoder(definition.value)
        ids = known.encode(texts.to_pylist())
        made = {"token_ids": [part.astype("<u4").tobytes() for part in ids]}
        return made | ({"decoded": list(map(known.decode, ids))} if decode else {})

    return map_column(df, "text", "token_ids binary" + ", decoded string" * decode, encoded, keep)


def decode_tokens(df: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``decoded``, the text that the ``token_ids`` stand for (null: empty)."""
    definition = df.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())

    def decoded(column: pa.Array) -> dict:
        data, offsets = string_bytes(column)
        ids, cuts, names = data.view("<u4"), offsets // 4, token_names(definition.value)
        return {"decoded": [joined_names(ids[a:b], names) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]}

    return map_column(df, "token_ids", "decoded string", decoded, keep)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the decoded text."""
    vocabulary = vocabulary or default_vocabulary()
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_texts(documents, vocabulary, ["doc_id"], decode=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
