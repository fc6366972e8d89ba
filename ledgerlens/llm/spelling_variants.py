"""Words that differ by one letter, and the common form each variant stands for.

Comparing all words of a corpus with each other is out of reach, and so are all
words within one edit of each word over a full alphabet. Letters are therefore
hashed to a few symbols first. The whole neighbourhood of a reduced word (every
symbol inserted, deleted or replaced) is then small, and two words that differ
by one letter have reduced words that are equal or neighbours. Neighbourhoods
are joined with the reduced vocabulary, and what meets is verified on the
original words.

Reduced words travel as 64-bit hashes that an edit changes in constant time.
Unequal words with one hash only cost a comparison, as only the original words
decide. A bitmap of the reduced vocabulary, of a fixed size at most, drops
neighbours that no word has before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.llm.common import UPPER, ship_by_value

ship_by_value(__name__)

SYMBOLS = 8
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
#: Multipliers that pick the two bits of each hash in the bitmap.
MIXES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
#: The bitmap takes 16 to 32 bits for each word, up to 64 MB.
MAX_BITMAP_BITS = 29
#: Letters whose neighbours are worked out at once; a longer word goes alone.
BATCH_LETTERS = 1 << 18


class Reduced:
    """The reduced words of a batch, end to end: the symbol (from 1) of each
    letter, its place in its word, and hashes up to each letter. A hash is the
    sum of symbol times ``BASE ** place``, modulo 2**64."""

    def __init__(self, words: list[str]) -> None:
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(letters)) - self.starts[self.owner]
        self.symbol = (letters * np.uint64(0x9E3779B1) >> np.uint64(15)) % np.uint64(SYMBOLS) + np.uint64(1)
        powers = np.full(int(self.sizes.max(initial=0)) + 1, BASE, np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers)
        self.power = self.powers[self.place]
        summed = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.symbol * self.power)))
        before = summed[self.starts]
        self.upto = summed[:-1] - before[self.owner]
        self.whole = summed[self.starts + self.sizes] - before

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(owner, hash)`` of each reduced word itself and of everything one
        edit away, each result once."""
        yield np.arange(len(self.whole)), self.whole
        whole = self.whole[self.owner]
        rest = whole - self.upto
        same = np.zeros(len(self.symbol), bool)
        same[1:] = (self.symbol[1:] == self.symbol[:-1]) & (self.place[1:] > 0)
        yield self.owner[~same], (self.upto + (rest - self.symbol * self.power) * np.uint64(UNBASE))[~same]
        for new in range(1, SYMBOLS + 1):
            other = self.symbol != new
            put = (self.power * np.uint64(new))[other]
            yield self.owner[other], whole[other] - (self.symbol * self.power)[other] + put
            yield self.owner[other], self.upto[other] + put + rest[other] * np.uint64(BASE)
            yield np.arange(len(self.whole)), self.whole + self.powers[self.sizes] * np.uint64(new)


def spot(hashes: np.ndarray, bits: int, mix: int) -> np.ndarray:
    """One of the bits of the bitmap that stand for each hash."""
    return (hashes * np.uint64(mix) >> np.uint64(64 - bits)).astype(np.int64)


def among(known: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where ``hashes`` may be in the bitmap ``known``; it misses none."""
    hit = np.arange(len(hashes))
    for mix in MIXES:
        at = spot(hashes[hit], bits, mix)
        hit = hit[(known[at >> 6] >> (at & 63) & 1).astype(bool)]
    return hit


def batches(words: pa.Array) -> Iterator[list[str]]:
    held, letters = [], 0
    for word in words.to_pylist():
        if held and letters + len(word) > BATCH_LETTERS:
            yield held
            held, letters = [], 0
        held.append(word)
        letters += len(word)
    if held:
        yield held


def one_edit(a: str, b: str) -> bool:
    """Whether ``a`` and ``b`` differ by one letter inserted, deleted or
    replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = len(commonprefix((a, b)))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def word_counts(docs: DataFrame, text: str = "text", letters: str = r"A-Za-zÀ-ÿ", min_letters: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: maximal runs of at
    least ``min_letters`` of the given ``letters``, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{letters}]{{{min_letters},}}"), 0)
    found = docs.select(F.explode(runs).alias("word"))
    return found.select(F.translate("word", UPPER, UPPER.lower()).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``vocabulary``
    (distinct ``word``, with ``n``) that differ by one letter, both ways."""
    work_root(vocabulary.sparkSession)

    def reduced(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys = [Reduced(words).whole for words in batches(part["word"])]
            key = pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64))
            yield pa.RecordBatch.from_arrays([part["word"], part["n"], key], ["word", "n", "reduced"])

    keyed = vocabulary.select("word", F.col("n").cast("long").alias("n")).mapInArrow(reduced, "word string, n long, reduced long").checkpoint()
    bits = min(MAX_BITMAP_BITS, max(16, keyed.count().bit_length() + 4))

    def places(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            reduced = part["reduced"].to_numpy().view(np.uint64)
            at = np.concatenate([spot(reduced, bits, mix) for mix in MIXES])
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.left_shift(1, at & 63))], ["cell", "bit"])

    cells = keyed.select("reduced").mapInArrow(places, "cell long, bit long").groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    shared = vocabulary.sparkSession.sparkContext.broadcast(bitmap)

    def expand(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = 0
            for words in batches(part["word"]):
                source = part["source"][at : at + len(words)]
                at += len(words)
                for owner, keys in Reduced(words).neighbours():
                    hit = among(shared.value, keys, bits)
                    yield pa.RecordBatch.from_arrays([source.take(pa.array(owner[hit])), pa.array(keys[hit].view(np.int64))], ["source", "reduced"])

    # Words are short to read and long to expand, so they are dealt out again.
    # Neighbours carry a hash of the word they come from, as it may be long.
    named = keyed.select("word", F.xxhash64("word").alias("source"))
    neighbours = named.repartition("source").mapInArrow(expand, "source long, reduced long")
    others = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "reduced")

    @F.pandas_udf("boolean")
    def verified(words: pd.Series, nears: pd.Series) -> pd.Series:
        return pd.Series(map(one_edit, words, nears), dtype=bool)

    pairs = neighbours.join(others, "reduced").join(named, "source")
    return pairs.where(verified("word", "near")).select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each
    word of ``forms`` (``word``, ``form``). Each round doubles the steps taken,
    so the rounds grow with the logarithm of the longest chain."""
    chains = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = chains.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        chains = steps.drop("moved")
        if steps.where("moved").isEmpty():
            return chains


def group_variants(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """Group the words of ``docs`` with the common words they vary.

    A word is a run of at least ``min_letters`` letters (A-Z, a-z and U+00C0 to
    U+00FF, with A-Z lower-cased) that occurs ``min_count`` times or more in all
    texts. Returns one row per word: ``word``; ``n``, its occurrences;
    ``n_near``, how many words differ from it by one letter inserted, deleted or
    replaced; ``form``, the most frequent of these (of equals the first in
    code-point order) if it occurs at least ``dominance`` times as often as the
    word, otherwise null; ``form_n``, that form's occurrences; ``root``, the
    last word on the way from form to form, the word itself without a form.

    Null and empty texts hold no words, rows that repeat count each time, and
    columns other than ``text`` are not read. An empty table gives no rows.
    """
    work_root(docs.sparkSession)
    vocabulary = word_counts(docs, text, min_letters=min_letters).where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.n") >= dominance * F.col("n")
    formed = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
