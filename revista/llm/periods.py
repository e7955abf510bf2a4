"""Find passages that repeat themselves, such as menus, chants and stuck generators.

A run is a stretch of words in which words one period apart are equal. Every run holds
Lyndon words of its period's length: words that are smaller than all their own endings,
in the order of words or in the reverse order. Sorting the endings of a text into groups,
the greatest first, gives the longest Lyndon word at each place as the length of the
group's common beginning. Where three such words of one length follow each other, the
stretch is extended both ways as far as words one period apart agree.

Only runs of at least ``LEAST_TURNS`` periods are wanted, and a word of such a run occurs
that often in it. Stretches between rarer words are therefore searched on their own, which
leaves little of ordinary prose to sort.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revista.llm.columns import map_column
from revista.llm.words import Words

LEAST_WORDS = 6
LEAST_TURNS = 4
SPLITS = 16
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Groups of places are visited from the greatest to the smallest. All places of a group
    begin with the same Lyndon word. The nearest place to the left that is still in a
    smaller group has its own beginning prolonged by that word, as often as it follows,
    and moves to a group of its own right above its old one.
    """
    count = len(ranks)
    lengths, left = [0] * count, list(range(-1, count - 1))  # left: where to look for the next place not yet visited
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    group, sizes = list(ranks), [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    now = len(members) - 1
    while now >= 0:
        size = sizes[now]
        own = [place for place in members[now] if group[place] == now]
        for place in own:
            lengths[place] = size
        hits: dict[int, int] = {}
        for place in own:
            at = left[place]
            while at >= 0 and lengths[at]:
                at = left[at]
            step = place
            while left[step] != at:  # shorten the way for later searches
                left[step], step = at, left[step]
            if at >= 0:
                hits[at] = hits.get(at, 0) + 1
        moved = defaultdict(list)
        for place, times in hits.items():
            moved[times, group[place]].append(place)
        for times, old in sorted(moved, reverse=True):
            new, places = len(members), moved[times, old]
            members.append(places)
            sizes.append(sizes[old] + times * size)
            for place in places:
                group[place] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new  # a smaller group always has one above it
            above[old] = new
        now = below[now]
    return lengths


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``words`` that are long enough."""
    places = {word: rank for rank, word in enumerate(sorted(set(words)))}
    ranks = [places[word] for word in words]
    count, found = len(words), set()
    for order in (ranks, [len(places) - 1 - rank for rank in ranks]):
        lengths, reach = lyndon_lengths(order), {}
        for start, period in enumerate(lengths):
            if start + 3 * period > count or start < reach.get(period, 0):
                continue
            if lengths[start + period] != period or lengths[start + 2 * period] != period:
                continue
            low = high = start
            while high + period < count and ranks[high] == ranks[high + period]:
                high += 1
            while low and ranks[low - 1] == ranks[low - 1 + period]:
                low -= 1
            reach[period] = max(high, start + 1)
            if high + period - low >= max(LEAST_WORDS, LEAST_TURNS * period):
                found.add((low, high + period - low, period))
    return sorted(found)


def repetitive_stretches(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold a run; texts begin at the places in ``first``.

    A stretch is split at every word that it has less than ``LEAST_TURNS`` times, again and
    again: no run holds such a word. What is left after ``SPLITS`` times is searched as it is.
    """
    kinds, words = np.unique(words, return_inverse=True)
    at, stretch = np.arange(len(words)), np.repeat(np.arange(len(first) - 1), np.diff(first))
    for _ in range(SPLITS):
        _, place, times = np.unique(stretch * len(kinds) + words[at], return_inverse=True, return_counts=True)
        frequent = times[place] >= LEAST_TURNS
        if frequent.all():
            break
        at, stretch = at[frequent], stretch[frequent]
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) > 1) | (np.diff(stretch) > 0)
        stretch = np.cumsum(begins) - 1
        long = np.bincount(stretch)[stretch] >= LEAST_WORDS if len(at) else begins
        at, stretch = at[long], stretch[long]
    begins = np.flatnonzero(np.diff(stretch, prepend=-1))
    return at[begins], at[np.append(begins[1:], len(at)) - 1] + 1 if len(at) else at


def find_runs(texts: pa.Array) -> dict:
    """Number of words, all runs, and the words left of each text."""
    words = Words(texts)
    hashes, first = words.hashes(), words.first
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    keep = np.ones(len(hashes), bool)
    for low, high in zip(*repetitive_stretches(hashes, first), strict=True):
        text = int(np.searchsorted(first, low, "right")) - 1
        for start, length, period in runs_of(hashes[low:high].tolist()):
            keep[low + start + period : low + start + length] = False
            runs[text].append({"start": int(low - first[text]) + start, "length": length, "period": period})
    for found in runs:
        found.sort(key=lambda run: (run["start"], run["period"]))
    split = (text.split() for text in texts.cast(pa.large_binary()).to_pylist())
    left = [b" ".join(compress(parts, keep[a:b])).decode() for parts, a, b in zip(split, first[:-1], first[1:], strict=True)]
    return {"n_words": words.counts, "runs": runs, "collapsed": left}


def with_runs(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``n_words``, ``runs`` and ``collapsed`` of each whole ``text``.

    ``runs`` lists where each passage that repeats itself starts (as a word number from 0),
    its length and its period, in words. ``collapsed`` is the text with one period left of
    each, and one space between words. Null and empty texts have no words and no runs.
    Columns of these names are replaced.
    """
    return map_column(df, "text", f"n_words long, runs {RUNS}, collapsed string", find_runs, keep)


def repetition_report(documents: DataFrame) -> DataFrame:
    """For each document its runs, the one with most turns, and a digest of the text without repetition."""
    # Most turns first; compared as products, since a quotient of large numbers would be rounded.
    order = """array_sort(runs, (a, b) -> case
        when a.length * b.period <> b.length * a.period then if(a.length * b.period > b.length * a.period, -1, 1)
        when a.start <> b.start then if(a.start < b.start, -1, 1)
        else int(sign(a.period - b.period)) end)"""
    found = with_runs(documents, ["doc_id"]).withColumn("top", F.expr(f"get({order}, 0)"))
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return found.selectExpr(
        "doc_id",
        "cast(size(runs) as bigint) as n_runs",
        "top.start as start",
        "top.length as length",
        "top.period as period",
        "1000 * top.length div top.period as exponent_milli",
        f"sha2({lines}, 256) as runs_sha256",
        "sha2(collapsed, 256) as collapsed_sha256",
    )
