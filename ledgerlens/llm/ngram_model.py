"""A three-word language model in Elias-Fano tries, mapped from shared files.

Training counts words, then triples of words. Every word has a number, its rank
among all words by hash. The triples are dealt out by their middle word, and
each part becomes a trie in one flat file: the words that follow a context
word, the words before it, and for each pair of these the words that follow.
The last are stored as ranks among all words that follow the context word, so
their numbers stay small. All levels are monotone sequences in Elias-Fano
coding and hold a quantised smoothed probability for each entry. The pairs'
keys are spaced evenly, so that a search takes few steps.

Scoring maps the files. Only the pages that a text needs are read, and the
system may drop them at any time, so the model may outgrow the memory. A
context word with very many occurrences is spread over several parts by the
word before it; its shares are then summed.

The probability of ``w`` after ``u v`` is ``(n(uvw) + m * p(w|v)) / (n(uv) +
m)``, where ``p(w|v)`` rests in the same way on the share of ``w`` in all words.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import new_work_dir
from ledgerlens.llm.common import ship_by_value

ship_by_value(__name__)

#: Added to the count of every word, and of one unknown word.
UNSEEN = 0.1
#: How many occurrences the shorter context weighs, after one and two words.
WEIGHTS = (4.0, 4.0)
#: The end of a text. It also stands before the first word.
END = b""
#: Tokens of a part of the model, and occurrences of a context word in one part.
PART_TOKENS, SPREAD_COUNT = 1 << 21, 1 << 20
COUNTED_TOKENS, SCORED_TOKENS = 1 << 20, 1 << 20
WORD_PARTS = 64
#: Letters of a word and the space behind it, about.
WORD_LETTERS = 6
#: Codes 1 to 255 stand for 1e-9 to 1 in equal steps of the logarithm.
DECADES = 9.0
#: Guesses by proportion before a search halves what is left.
GUESSES = 6
DECODED = np.concatenate(([0.0], 10.0 ** (DECADES * (np.arange(1, 256) / 255 - 1))))


def encoded(share: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(255 * (1 + np.log10(share) / DECADES)), 1, 255).astype(np.uint8)


def shared_path(uri: str) -> str:
    """The path under which every machine has mounted the folder ``uri``."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the model needs a shared folder that is mounted on every machine, not {uri}")
    return unquote(parts.path)


def select(words: np.ndarray, before: np.ndarray, k: np.ndarray, flip: int = 0) -> np.ndarray:
    """The place of the ``k``-th set bit (from 0) of ``words``; ``before`` holds
    the set bits ahead of each word. With all bits in ``flip``, the place of
    the ``k``-th zero, and ``before`` counts zeros."""
    word = np.searchsorted(before, k, side="right") - 1
    bits, rest, place = words[word] ^ np.uint64(flip), (k - before[word]).astype(np.uint8), np.zeros(len(k), np.uint8)
    for width in (32, 16, 8, 4, 2, 1):
        count = np.bitwise_count(bits & np.uint64((1 << width) - 1))
        skip = count <= rest
        rest -= count * skip
        skipped = skip * np.uint8(width)
        place += skipped
        bits >>= skipped
    return word * 64 + place


def windows(data: np.ndarray) -> np.ndarray:
    """The 64 bits from each byte of ``data`` on, without a copy."""
    return np.ndarray(data.nbytes - 7, "<u8", data, strides=(1,))


class Monotone:
    """A rising sequence in Elias-Fano coding. The low bits of each value are
    stored as they are; the rest is one bit for each value and step."""

    FIELDS = ("low", "high", "ones", "zeros", "shape")

    def __init__(self, parts: dict[str, np.ndarray], name: str) -> None:
        low, self.high, self.ones, self.zeros, shape = (parts[f"{name}.{x}"] for x in self.FIELDS)
        self.size, self.width, self.last = shape.tolist()
        self.lows, self.highs = windows(low), windows(self.high)
        self.mask = (1 << self.width) - 1

    @staticmethod
    def pack(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        last = int(values[-1]) if len(values) else -1
        width = max(0, (max(0, last) // max(1, len(values))).bit_length() - 1)
        bits = np.zeros(-(-(len(values) + (max(0, last) >> width) + 2) // 64) * 64 + 64, np.uint8)
        bits[(values >> width) + np.arange(len(values))] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)))[:-1]
        low = [np.packbits(values[at : at + 65536, None] >> np.arange(width) & 1, bitorder="little") for at in range(0, len(values), 65536)]
        fields = np.concatenate([*low, np.zeros(16, np.uint8)]), high, ones, 64 * np.arange(len(high)) - ones, np.array([len(values), width, last])
        return {f"{name}.{key}": value for key, value in zip(Monotone.FIELDS, fields)}

    def tail(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.width
        return (self.lows[bit >> 3] >> (bit & 7).astype(np.uint64)).view(np.int64) & self.mask

    def get(self, i: np.ndarray) -> np.ndarray:
        return (select(self.high, self.ones, i) - i) << self.width | self.tail(i)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first entry that is not below each value, and
        whether it is equal."""
        # Each value once and in order, so that neighbours share their pages.
        values, back = np.unique(values, return_inverse=True)
        start, hit = self.find_ordered(values)
        return start[back], hit[back]

    def find_ordered(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.size:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        asked, values = values, np.minimum(values, self.last)
        step, tail = values >> self.width, values & self.mask
        bit = np.where(step > 0, select(self.high, self.zeros, np.maximum(step - 1, 0), (1 << 64) - 1) + 1, 0)
        start = bit - step
        # The entries of a step are the set bits up to the next zero.
        ahead = self.highs[bit >> 3] >> (bit & 7).astype(np.uint64)
        end = start + np.bitwise_count((ahead ^ (ahead + np.uint64(1))) >> np.uint64(1))
        many = np.flatnonzero(end - start >= 56)
        end[many] = select(self.high, self.zeros, step[many], (1 << 64) - 1) - step[many]
        live = np.flatnonzero(start < end)
        hit, low, high, tails = np.zeros(len(values), bool), start[live], end[live], tail[live]
        # The entries of a step mostly lie evenly, so a guess by proportion is
        # close. Later rounds halve what is left.
        middle, turn = low + ((high - low) * (tails / (self.mask + 1))).astype(np.int64), 0
        slope = (high - low) / (self.mask + 1)
        while len(live):
            ahead = tails - self.tail(middle)
            low, high = np.where(ahead > 0, middle + 1, low), np.where(ahead > 0, high, middle)
            same = ahead == 0
            done = same | (low >= high)
            ended = live[done]
            start[ended], hit[ended] = np.where(same, middle, low)[done], same[done]
            left, turn = np.flatnonzero(~done), turn + 1
            live, low, high, tails = live[left], low[left], high[left], tails[left]
            if turn < GUESSES:
                slope = slope[left]
                middle = np.clip(middle[left] + (ahead[left] * slope).astype(np.int64), low, high - 1)
            else:
                middle = (low + high) >> 1
        over = asked > values
        return start + over, hit & ~over


def write_flat(path: str, parts: dict[str, np.ndarray]) -> None:
    """Write arrays to one file. It appears under its name when it is whole, so
    a task that runs twice does no harm."""
    about, at = {}, 0
    for name, values in parts.items():
        about[name] = (values.dtype.str, len(values), at)
        at += -(-values.nbytes // 8) * 8
    head = json.dumps(about).encode()
    head += b" " * (-len(head) % 8)
    with open(draft := f"{path}.{uuid.uuid4().hex}", "wb") as out:
        out.write(np.int64(len(head)).tobytes() + head)
        for values in parts.values():
            out.write(values.tobytes() + bytes(-values.nbytes % 8))
    os.replace(draft, path)


def map_flat(path: str) -> dict[str, np.ndarray]:
    data = np.memmap(path, np.uint8, "r")
    start = 8 + int(data[:8].view(np.int64)[0])
    about = json.loads(data[8:start].tobytes())
    return {name: np.ndarray(size, kind, data, start + at) for name, (kind, size, at) in about.items()}


@dataclass(frozen=True)
class Words:
    """The words of some texts: the distinct ones and, last, the end of a text;
    the place of each word among them; and how many words each text has."""

    distinct: list[bytes]
    places: np.ndarray
    sizes: np.ndarray


class Vocabulary:
    """Numbers and counts of the words of a model."""

    def __init__(self, folder: str) -> None:
        self.hashes, self.counts = (np.memmap(f"{folder}/{name}", np.int64, "r") for name in ("hashes", "counts"))

    def numbers(self, some: Words) -> np.ndarray:
        """The words of all texts by number, -1 if unknown. Each text begins
        with two ends of a text and ends with one."""
        hashes = np.fromiter(map(word_hash, some.distinct), np.int64, len(some.distinct))
        # In order, so that neighbours share their pages.
        order = np.argsort(hashes)
        hashes, known = hashes[order], np.empty_like(hashes)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known[order] = np.where(self.hashes[at] == hashes, at, -1)
        found = np.full(len(some.places) + 3 * len(some.sizes), known[-1])
        found[np.arange(len(some.places)) + np.repeat(3 * np.arange(len(some.sizes)) + 2, some.sizes)] = known[some.places]
        return found


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def split_words(texts: pd.Series) -> Words:
    """The words of texts, A-Z lower-cased. Null has none."""
    lower = pc.ascii_lower(pa.array(texts, pa.large_string(), from_pandas=True).fill_null(""))
    split = pc.ascii_split_whitespace(lower)
    coded = split.flatten().dictionary_encode()
    # White space at either end of a text leaves an empty word there.
    distinct, places = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False), coded.indices.to_numpy()
    full = np.array([word != b"" for word in distinct], bool)[places]
    upto = np.concatenate(([0], np.cumsum(full)))
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
    return Words([*distinct, END], places[full], np.diff(upto[ends]))


def split_batches(texts: pd.Series, tokens: int) -> Iterator[Words]:
    """The words of the texts, in batches of about ``tokens`` words; no
    text is split between two."""
    letters = np.fromiter((len(text or "") + 1 for text in texts), np.int64, len(texts))
    for _, some in texts.groupby(np.cumsum(letters) // (WORD_LETTERS * tokens), sort=False):
        yield split_words(some)


def triples(numbers: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the two before it. ``sizes`` are the words of each text."""
    ends = np.cumsum(sizes + 3)
    token = np.ones(len(numbers), bool)
    token[ends - sizes - 3] = token[ends - sizes - 2] = False
    at = np.flatnonzero(token)
    return numbers[at - 2], numbers[at - 1], numbers[at]


@dataclass(frozen=True)
class NgramModel:
    """Where a model lies and what it has learned from: all tokens, distinct
    ones, parts, and the context words that are spread over several parts with
    their number of further parts."""

    folder: str
    tokens: int
    words: int
    parts: int
    spread: tuple[tuple[int, int], ...]

    def slots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = np.array(self.spread, np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1], np.concatenate(([0], np.cumsum(pairs[:, 1])))

    def slot(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first slot of each context word and its number of slots. Slot
        ``s`` lies in part ``s % parts``."""
        spread, more, upto = self.slots()
        at = np.searchsorted(spread, word)
        several = np.append(more, 0)[at] * (np.append(spread, -1)[at] == word)
        return word + upto[at], 1 + several

    def word_of(self, slot: np.ndarray) -> np.ndarray:
        """The context word that has each slot."""
        spread, _, upto = self.slots()
        at = np.searchsorted(spread + upto[:-1], slot, side="right")
        return np.maximum(np.concatenate(([-1], spread))[at], slot - upto[at])


def even_keys(first: np.ndarray, head: np.ndarray, word: np.ndarray, words: int) -> np.ndarray:
    """A number for each pair of a context word and another word, rising as the
    pairs do. The entries of context word ``h`` begin at ``first[h]``, and each
    gets as much room as any other. As words are numbered by hash, the keys lie
    evenly, however many entries a context word has."""
    start = first[head].astype(np.int64)
    return start * words + word * (first[head + 1] - start)


def build_part(model: NgramModel, part: int, rows: np.ndarray) -> None:
    """Write the trie of one part. ``rows``: slot, word before, word after, count."""
    slot, before, after, count = rows
    heads = (model.words + sum(more for _, more in model.spread)) // model.parts + 1
    head = slot // model.parts
    following, after_at = np.unique(head * model.words + after, return_inverse=True)
    contexts, before_at = np.unique(head * model.words + before, return_inverse=True)
    first, first_context = (np.searchsorted(x, np.arange(heads + 1) * model.words).astype(np.int32) for x in (following, contexts))
    start = np.concatenate(([0], np.cumsum(np.diff(first)[contexts // model.words])))
    grams, gram_at = np.unique(start[before_at] + after_at - first[head], return_inverse=True)
    context_of = np.searchsorted(start, grams, side="right") - 1
    n_pair, n_context, n_gram = (np.bincount(at, count) for at in (after_at, before_at, gram_at))
    totals = np.memmap(f"{model.folder}/counts", np.int64, "r")[model.word_of(following // model.words * model.parts + part)]
    keys = [even_keys(at, *np.divmod(x, model.words), model.words) for at, x in ((first, following), (first_context, contexts))]
    levels = {"following": keys[0], "contexts": keys[1], "start": start, "grams": grams}
    shares = {
        "pair_share": encoded(n_pair / (totals + WEIGHTS[0])), "gram_share": encoded(n_gram / (n_context[context_of] + WEIGHTS[1])),
        "rest": encoded(WEIGHTS[1] / (n_context + WEIGHTS[1])),
    }
    write_flat(f"{model.folder}/part-{part}", {k: v for name, values in levels.items() for k, v in Monotone.pack(values, name).items()} | shares | {"first": first, "first_context": first_context})


class Trie:
    """One part of a model, mapped from its file."""

    def __init__(self, path: str) -> None:
        parts = map_flat(path)
        self.following, self.contexts, self.start, self.grams = (Monotone(parts, x) for x in ("following", "contexts", "start", "grams"))
        self.first, self.first_context, self.pair_share, self.gram_share, self.rest = (parts[x] for x in ("first", "first_context", "pair_share", "gram_share", "rest"))

    def shares(self, head: np.ndarray, words: int, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The share of ``after`` behind the context word, its share behind both
        words, and the weight left to the shorter context. A word of -1 is
        unknown."""
        pair, gram, rest = np.zeros(len(head)), np.zeros(len(head)), np.ones(len(head))
        at, hit = self.following.find(even_keys(self.first, head, np.maximum(after, 0), words))
        hit &= (after >= 0) & (self.first[head] < self.first[head + 1])
        pair[hit] = DECODED[self.pair_share[at[hit]]]
        context, seen = self.contexts.find(even_keys(self.first_context, head, np.maximum(before, 0), words))
        seen &= (before >= 0) & (self.first_context[head] < self.first_context[head + 1])
        rest[seen] = DECODED[self.rest[context[seen]]]
        both = np.flatnonzero(hit & seen)
        place, found = self.grams.find(self.start.get(context[both]) + at[both] - self.first[head[both]])
        gram[both[found]] = DECODED[self.gram_share[place[found]]]
        return pair, gram, rest


class Scorer:
    """A model mapped by one task."""

    def __init__(self, model: NgramModel) -> None:
        self.model, self.vocabulary = model, Vocabulary(model.folder)
        self.tries: dict[int, Trie] = {}

    def base(self, word: np.ndarray) -> np.ndarray:
        count = np.where(word >= 0, self.vocabulary.counts[word], 0)
        return (count + UNSEEN) / (self.model.tokens + UNSEEN * (self.model.words + 1))

    def probability(self, before: np.ndarray, context: np.ndarray, word: np.ndarray, base: np.ndarray) -> np.ndarray:
        model = self.model
        pair, gram, rest = np.zeros(len(word)), np.zeros(len(word)), np.ones(len(word))
        first, several = model.slot(context)
        own = np.maximum(before, 0) % several
        for turn in range(int(several.max(initial=1))):
            live = np.flatnonzero((context >= 0) & (several > turn))
            slot = first[live] + turn
            part = slot % model.parts
            # In the order of the tries, so that neighbours share their pages.
            order = np.argsort(part * ((1 << 62) // model.parts) + slot // model.parts * model.words + word[live])
            for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
                number, at = int(part[group[0]]), live[group]
                if number not in self.tries:
                    self.tries[number] = Trie(f"{model.folder}/part-{number}")
                shares = self.tries[number].shares(slot[group] // model.parts, model.words, before[at], word[at])
                pair[at] += shares[0]
                mine = own[at] == turn
                gram[at[mine]], rest[at[mine]] = shares[1][mine], shares[2][mine]
        total = np.where(context >= 0, self.vocabulary.counts[context], 0)
        return gram + rest * (pair + WEIGHTS[0] / (total + WEIGHTS[0]) * base)

    def score(self, some: Words) -> pd.DataFrame:
        sizes = some.sizes
        before, context, word = triples(self.vocabulary.numbers(some), sizes)
        base = self.base(word)
        chosen = [self.probability(*(x[at : at + SCORED_TOKENS] for x in (before, context, word, base))) for at in range(0, len(word), SCORED_TOKENS)]
        starts = np.cumsum(sizes + 1) - sizes - 1
        summed = [np.add.reduceat(x, starts) for x in (np.log10(np.concatenate(chosen)), np.log10(base), (word >= 0).astype(np.int64))]
        return pd.DataFrame({"score": summed[0], "base_score": summed[1], "n_known": summed[2], "n_tokens": sizes + 1})


def train(docs: DataFrame, text: str = "text") -> NgramModel:
    """Learn from all texts of ``docs`` and return the model, whose files lie in
    the session's work folder. That folder must be mounted on every machine.

    Words are parted by ASCII white space, A-Z lower-cased; the end of each
    text counts as a token, also of a null or empty one. Rows that repeat count
    each time. A table without rows gives a model that knows no words.
    """
    spark = docs.sparkSession
    folder = shared_path(new_work_dir(spark, "ngrams"))
    os.makedirs(folder)
    texts = docs.select(F.col(text).alias("text"))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in split_batches(batch["text"], COUNTED_TOKENS):
                counts = np.bincount(some.places, minlength=len(some.distinct))
                counts[-1] = len(some.sizes)
                found = pd.DataFrame({"hash": map(word_hash, some.distinct), "n": counts}, dtype="int64")
                yield found[found["n"] > 0]

    part = F.floor((F.col("hash") / 2.0**63 + 1) * (WORD_PARTS / 2)).cast("int")
    counted = texts.mapInPandas(words, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).withColumn("part", F.least(part, F.lit(WORD_PARTS - 1))).checkpoint()
    sizes = {r.part: (r.words, r.tokens) for r in counted.groupBy("part").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).collect()}
    offsets, total = {}, 0
    for key in sorted(sizes):
        offsets[key], total = total, total + sizes[key][0]
    for name in ("hashes", "counts"):
        with open(f"{folder}/{name}", "wb") as out:
            out.truncate(8 * max(1, total))

    def place(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows, at = rows.sort_values("hash", ignore_index=True), offsets[key[0]]
        for name, column in (("hashes", "hash"), ("counts", "n")):
            np.memmap(f"{folder}/{name}", np.int64, "r+", 8 * at, len(rows))[:] = rows[column]
        often = rows[rows["n"] > SPREAD_COUNT]
        return pd.DataFrame({"word": often.index + at, "more": often["n"] // SPREAD_COUNT})

    spread = counted.groupBy("part").applyInPandas(place, "word long, more long").collect()
    tokens = sum(n for _, n in sizes.values())
    model = NgramModel(folder, tokens, total, -(-tokens // PART_TOKENS) or 1, tuple(sorted((r.word, r.more) for r in spread)))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(folder)
        for batch in batches:
            for some in split_batches(batch["text"], COUNTED_TOKENS):
                before, context, word = triples(vocabulary.numbers(some), some.sizes)
                first, several = model.slot(context)
                pairs, pair = np.unique((first + before % several) * total + before, return_inverse=True)
                found, count = np.unique(pair * total + word, return_counts=True)
                pair = pairs[found // total]
                rows = np.stack((pair // total, pair % total, found % total, count))
                parts = rows[0] % model.parts
                order = np.argsort(parts, kind="stable")
                for group in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
                    yield pd.DataFrame({"part": parts[group[:1]], "rows": [packed(rows[:, group])]})

    def build(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        build_part(model, key[0], np.concatenate([unpacked(data) for data in rows["rows"]], axis=1))
        return pd.DataFrame({"part": key})

    built = texts.mapInPandas(grams, "part long, rows binary").unionByName(spark.range(model.parts).select(F.col("id").alias("part"), F.lit(None).cast("binary").alias("rows")))
    built.groupBy("part").applyInPandas(build, "part long").count()
    return model


def packed(rows: np.ndarray) -> bytes:
    """Four columns of numbers, byte by byte, as most high bytes are zero."""
    return zstandard.compress(np.ascontiguousarray(rows).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes | None) -> np.ndarray:
    if data is None:
        return np.zeros((4, 0), np.int64)
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(4, -1)


def log_probability(model: NgramModel, text: Column) -> Column:
    """A struct for each text: ``score``, the log10 probability of its words and
    its end; ``base_score``, the same by the share of each word alone;
    ``n_tokens`` and ``n_known``, the tokens and those the model has met.

    A null text counts as empty: only its end is scored.
    """

    @F.pandas_udf("score double, base_score double, n_known long, n_tokens long")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for texts in batches:
            found = [scorer.score(some) for some in split_batches(texts, SCORED_TOKENS)]
            yield pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=["score", "base_score", "n_known", "n_tokens"])

    return scored(text)
