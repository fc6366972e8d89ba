"""Language identification by unigram models over word pieces.

The pieces are those of a fixed public vocabulary; each language only learns
how probable they are. A word can be cut into pieces in many ways, and its
probability in a language is the sum over all of them, which the forward
algorithm gives in one walk over its letters. A text is the product of its
words.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import ship_by_value

ship_by_value(__name__)

LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"
UNKNOWN_LANGUAGE = "und"
#: Words whose scores a task remembers; it starts afresh beyond that.
KNOWN_WORDS = 150_000
WORDS_AT_ONCE = 100_000


def vocabulary_file(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def text_words(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case."""
    text = (text or "").lower()
    found = LETTERS.findall(text)
    # The pattern takes signs such as ½ and ² for letters.
    return found if "".join(found).isalpha() else "".join(c if c.isalpha() else " " for c in text).split()


HASH_BASE = 0x9E3779B97F4A7C15
HASH_SHIFT = 42


def piece_hash(piece: str) -> int:
    value = 0
    for letter in piece:
        value = (value * HASH_BASE + ord(letter)) % 2**64
    return value


class PieceModel:
    """Log-probabilities of pieces in each language, with one row more for
    letters outside the vocabulary."""

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = languages
        # Pieces are found by a 64-bit rolling hash, for all words at once.
        hashes = np.array([piece_hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << (64 - HASH_SHIFT), bool)
        self.maybe[hashes >> np.uint64(HASH_SHIFT)] = True
        self.longest = max(map(len, pieces), default=1)
        smooth = np.vstack([counts, np.zeros(len(languages))]) + 0.1
        self.chance = np.maximum(smooth / smooth.sum(axis=0), 1e-15)
        self.prior = np.log(documents / documents.sum())

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language over all its cuts."""
        out = np.empty((len(words), len(self.languages)))
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        for places in by_length.values():
            for at in range(0, len(places), 4096):
                some = places[at : at + 4096]
                out[some] = self._forward([START + words[i] for i in some])
        return out

    def _forward(self, words: list[str]) -> np.ndarray:
        length, unknown = len(words[0]), len(self.chance) - 1
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).T.astype(np.uint64)
        ways = [np.ones((len(words), len(self.languages)))]  # up to each of the last places
        scale = np.zeros_like(ways[0])
        for end in range(1, length + 1):
            total, value, power = np.zeros_like(scale), np.zeros(len(words), np.uint64), 1
            for size in range(1, min(end, self.longest) + 1):
                value += letters[end - size] * np.uint64(power)
                power = power * HASH_BASE % 2**64
                hit = np.flatnonzero(self.maybe[value >> np.uint64(HASH_SHIFT)])
                place = np.minimum(np.searchsorted(self.hashes, value[hit]), len(self.hashes) - 1)
                real = self.hashes[place] == value[hit]
                hit, piece = hit[real], self.order[place[real]]
                if size == 1:
                    total += ways[-1] * self.chance[unknown]
                    total[hit] = 0.0
                total[hit] += ways[-size][hit] * self.chance[piece]
            scale += np.log(total)
            ways = [w / total for w in ways[1 - self.longest :]] + [np.ones_like(total)]
        return scale


class WordScores:
    """Scores of the words a task has met, so each is walked through once."""

    def __init__(self, model: PieceModel):
        self.model, self.place, self.scores = model, {}, np.zeros((0, len(model.languages)))

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.place) > KNOWN_WORDS:
            self.place, self.scores = {}, self.scores[:0]
        if new := list(set(words).difference(self.place)):
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.scores = np.vstack([self.scores, self.model.word_scores(new)])
        return self.scores[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))]


def train(labelled: DataFrame, text: str, lang: str, vocabulary: str) -> PieceModel | None:
    """Count the pieces of all texts of each language; None without labelled
    text. Counts of the vocabulary's size for each language reach the driver."""
    from sentencepiece import SentencePieceProcessor

    with open(vocabulary, "rb") as file:
        stored = file.read()
    reader = SentencePieceProcessor(model_proto=stored)
    pieces = [reader.id_to_piece(i) for i in range(reader.get_piece_size())]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        cutter = SentencePieceProcessor(model_proto=stored)
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                words: Counter[str] = Counter()
                for at, t in enumerate(texts, 1):
                    words.update(text_words(t))
                    if len(words) >= WORDS_AT_ONCE or at == len(texts):
                        yield piece_counts(cutter, language, words)
                        words.clear()
                yield pd.DataFrame({"lang": [language], "piece": [-1], "n": [len(texts)]})

    def piece_counts(cutter, language: str, words: Counter[str]) -> pd.DataFrame:
        cuts, uses = cutter.encode(list(words), num_threads=1), list(words.values())
        ids = np.fromiter((i for cut in cuts for i in cut), np.int64)
        found = np.bincount(ids, np.repeat(uses, [len(cut) for cut in cuts])) if len(ids) else np.zeros(0)
        used = np.flatnonzero(found)
        return pd.DataFrame({"lang": language, "piece": used, "n": found[used].astype("int64")})

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    totals = rows.mapInPandas(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    if not languages:
        return None
    column = totals["lang"].map({c: i for i, c in enumerate(languages)}).to_numpy()
    piece, n = totals["piece"].to_numpy(), totals["n"].to_numpy()
    counts, documents = np.zeros((len(pieces), len(languages))), np.zeros(len(languages))
    documents[column[piece < 0]] = n[piece < 0]
    counts[piece[piece >= 0], column[piece >= 0]] = n[piece >= 0]
    return PieceModel(pieces, languages, counts, documents)


def identify(docs: DataFrame, model: PieceModel | None, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct column ``into``, in place of one of that name, with ``name``
    and ``score``, the posterior probability of that language. A text that is null or has no
    letter is ``und`` with score 0, as is every text without a model."""

    @F.pandas_udf("name string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(model) if model else None
        for texts in batches:
            names, sure = np.full(len(texts), UNKNOWN_LANGUAGE, object), np.zeros(len(texts))
            words: list[str] = []
            places, first = [], []
            for i, t in enumerate(texts if model else ()):
                if found := text_words(t):
                    places.append(i)
                    first.append(len(words))
                    words += found
                if places and (len(words) >= WORDS_AT_ONCE or i == len(texts) - 1):
                    total = model.prior + np.add.reduceat(known.of(words), first)
                    best = total.max(axis=1, keepdims=True)
                    names[places] = np.array(model.languages, object)[total.argmax(axis=1)]
                    sure[places] = 1 / np.exp(total - best).sum(axis=1)
                    words, places, first = [], [], []
            yield pd.DataFrame({"name": names, "score": sure})

    return docs.withColumn(into, guess(F.col(text)))
