"""Stretches of a text that repeat a phrase over and over.

A run is a stretch of words in which every word equals the one ``period`` words
before it, too long to be extended, and at least ``min_repeats`` periods long.
Runs are found by seed and extend. Every run with a period up to ``k`` repeats
its first ``k`` words one period later, so each document's k-grams are indexed
and each is paired with its next occurrence in the document. Such a pair is a
seed on the diagonal of its lag; it is extended word by word, and a table of
how far each lag is covered skips the seeds that lie on the same stretch. Short
periods use short k-grams; longer ones use the longest k-gram that their own
minimum length still guarantees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import ship_by_value

ship_by_value(__name__)

#: Words that are searched at once; a longer document is searched alone.
BATCH_WORDS = 1 << 17
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def seed_lengths(longest: int, min_words: int, min_repeats: int) -> Iterator[tuple[int, int]]:
    """``(shortest, k)``: k-grams of ``k`` words find all periods from
    ``shortest`` to ``k``, for texts of up to ``longest`` words."""
    shortest = 1
    while shortest * min_repeats <= longest:
        k = min(max(min_words, q * min_repeats) - q for q in range(shortest, max(shortest, min_words) + 1))
        yield shortest, k
        shortest = k + 1


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number the pairs ``left[i], right[i]`` that occur more than once; every
    other place gets -1, as a gram that never recurs can't start a run."""
    named = np.full(len(left), -1)
    at = np.flatnonzero((left >= 0) & (right >= 0))
    _, name, count = np.unique(left[at] * (right.max(initial=0) + 1) + right[at], return_inverse=True, return_counts=True)
    named[at] = np.where(count[name] > 1, name, -1)
    return named


def match_end(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word differs from the one ``lag``
    words later."""
    step = 32
    while True:
        later = words[at + lag : at + lag + step]
        differ = np.flatnonzero(words[at : at + len(later)] != later)
        if len(differ):
            return at + int(differ[0])
        at += len(later)
        if len(later) < step:
            return at
        step *= 2


def runs_in(words: np.ndarray, longest: int, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, where negative
    numbers, all different, part the documents. ``longest`` is the length of
    the longest document."""
    found: list[tuple[int, int, int]] = []
    grams, size = np.where(words < 0, -1, words), 1

    def longer(by: int) -> np.ndarray:
        return paired(grams, np.concatenate((grams[by:], np.full(min(by, len(grams)), -1))))

    for shortest, k in seed_lengths(longest, min_words, min_repeats):
        while size < k:
            by = min(size, k - size)
            grams, size = longer(by), size + by
        at = np.flatnonzero(grams >= 0)
        if not len(at):
            break
        at = at[np.argsort(grams[at], kind="stable")]
        lag = np.diff(at)
        seed = np.flatnonzero((np.diff(grams[at]) == 0) & (lag >= shortest) & (lag <= k))
        order = np.argsort(at[seed])
        covered: dict[int, int] = {}
        for start, period in zip(at[seed][order].tolist(), lag[seed][order].tolist()):
            if start < covered.get(period, 0):
                continue
            covered[period] = end = match_end(words, start + k, period)
            length = end + period - start
            if length >= max(min_words, min_repeats * period):
                found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def search(texts: list[list[bytes]], min_words: int, min_repeats: int) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text and its words without the repeats."""
    number: dict[bytes, int] = {}
    parts, starts, at = [], [], 0
    for i, words in enumerate(texts):
        parts.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)))
        parts.append(np.array([-1 - i]))
        starts.append(at)
        at += len(words) + 1
    found = runs_in(np.concatenate(parts), max(map(len, texts)), min_words, min_repeats)
    each: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length, period), i in zip(found, np.searchsorted(starts, [run[0] for run in found], "right") - 1):
        each[i].append((start - starts[i], length, period))
    return [(runs, b" ".join(without_repeats(words, runs) if runs else words)) for words, runs in zip(texts, each)]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of every run."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def find_runs(docs: DataFrame, text: str = "text", min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Add ``periodic``, a struct of ``runs`` and ``collapsed``, to every row.

    ``runs`` lists start (word number from 0), length and period of each run of
    at least ``min_words`` words and ``min_repeats`` (3 or more) periods, by
    start, then period. A run's period is the smallest it has, and runs of
    different periods may overlap. ``collapsed`` is the text with the words of
    each run after its first period left out and one space between words.

    Words are parted by ASCII white space and compared as they are. A null or
    empty text has no runs and an empty ``collapsed``; repeated rows are
    searched each on its own; a column called ``periodic`` is replaced, all
    others stay. Texts of any length are searched whole.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")

    def searched(texts: pd.Series) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
        batch: list[list[bytes]] = []
        size = 0
        for t in texts:
            words = (t or "").encode("utf-8", "surrogatepass").split()
            if batch and size + len(words) > BATCH_WORDS:
                yield from search(batch, min_words, min_repeats)
                batch, size = [], 0
            batch.append(words)
            size += len(words)
        if batch:
            yield from search(batch, min_words, min_repeats)

    @F.pandas_udf(FOUND)
    def periodic(texts: pd.Series) -> pd.DataFrame:
        rows = [([dict(zip(("start", "length", "period"), run)) for run in runs], kept.decode("utf-8", "replace")) for runs, kept in searched(texts)]
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn("periodic", periodic(F.col(text)))


def strongest(runs: Column) -> Column:
    """The run that repeats most often for its period, compared exactly; of
    equals the one that starts first, then the one of the shorter period. Null
    without runs."""

    def first(a: Column, b: Column) -> Column:
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(
            F.when(ahead != 0, ahead).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        ).cast("int")

    return F.get(F.array_sort(runs, first), F.lit(0))
