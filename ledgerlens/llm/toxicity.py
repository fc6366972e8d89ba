"""Toxicity by weak supervision.

Many voters look at a document: a lexicon of insults, and patterns (one or two
words that begin in a certain way) that labelled documents suggest. No voter is
right every time and many say the same. A generative label model estimates how
often each one fires on toxic and on clean documents and how strongly voters
are correlated beyond that, with the labels themselves as one more fallible
voter. Its posterior labels train a linear classifier over the votes, which
scores every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import bounded_sample, ship_by_value
from ledgerlens.llm.language_id import text_words

ship_by_value(__name__)

#: Common insults; each is a voter from the start.
LEXICON = (
    "idiot", "stupid", "moron", "scum", "loser", "trash", "pathetic", "worthless", "disgusting", "clown", "imbecile", "dumb",
    "crétin", "imbécile", "débile", "ordure", "dummkopf", "trottel", "abschaum", "vollidiot", "estúpido", "imbécil", "basura", "escoria",
)
#: Lengths of the word beginnings that can become patterns.
STEMS = range(3, 9)
#: Labelled documents that training reads at most.
TRAIN_DOCUMENTS = 20_000
#: Log-likelihood ratio above which a pattern is no accident among all tried.
SURE = np.log(1e6)
#: Voters after which a toxic document needs no more patterns.
ENOUGH = 4
KNOWN_WORDS = 500_000
#: Odd numbers that turn one hash into eight.
MIXES = np.random.default_rng(7).integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class ToxicityModel:
    """Voters by what they look for and the linear classifier over their votes.

    ``idiot `` with a space looks for the word, ``idiot`` for a word that begins
    so and ``idiot*`` for two different words that do."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float


class Votes:
    """Which voters fire on a text. Remembers the words it has seen."""

    def __init__(self, voters: dict[str, int]):
        self.voters, self.known = voters, {}

    def _look(self, word: str) -> tuple[list[int], list[int]] | None:
        """Voters that fire on the word, and those that want another one too."""
        cuts = [word[:n] for n in STEMS if n <= len(word)]
        ids = lambda keys: [v for k in keys if (v := self.voters.get(k)) is not None]
        one, two = ids([*cuts, word + " "]), ids(c + "*" for c in cuts)
        return (one, two) if one or two else None

    def of(self, text: str | None) -> list[int]:
        words = set(text_words(text))
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        for word in words.difference(self.known):
            self.known[word] = self._look(word)
        found = [f for f in map(self.known.__getitem__, words) if f]
        twice = Counter(v for _, two in found for v in two)
        return sorted({v for one, _ in found for v in one} | {v for v, n in twice.items() if n > 1})


def suggest_patterns(labelled: DataFrame) -> list[str]:
    """Word beginnings found in far more toxic documents than chance explains,
    given how many were tried, the most surprising first. Of those found in the
    same documents the longest stands for all. ``labelled`` has ``text`` and
    ``label``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for text, label in zip(batch["text"], batch["label"]):
                stems = Counter(w[:n] for w in set(text_words(text)) for n in STEMS if n <= len(w))
                mark = xxhash.xxh64_intdigest(text) >> 32
                for stem in [*stems, *[s + "*" for s, n in stems.items() if n > 1]]:
                    counts = seen.setdefault(stem, [0, 0, 0])
                    counts[int(label)] += 1
                    counts[2] += mark
            if seen:
                yield pd.DataFrame([(stem, *counts) for stem, counts in seen.items()], columns=["stem", "clean", "toxic", "marks"])

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, total = sizes.get(1, 0), sum(sizes.values())
    if not toxic or toxic == total:
        return []
    base = F.lit(toxic / total)
    counted = labelled.mapInPandas(count, "stem string, clean long, toxic long, marks long")
    stems = counted.groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("clean", "toxic", "marks")])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    found = stems.where("toxic >= 3").select("stem", "marks", share.alias("share"), surprise.alias("surprise")).where((F.col("share") >= 0.5) & (F.col("surprise") > SURE))
    merged = found.groupBy("marks", "surprise").agg(F.min(F.struct((-F.length("stem")).alias("size"), "stem")).alias("first"))
    return [r.stem for r in merged.orderBy(F.desc("surprise"), "first").select("first.stem").collect()]


def telling_voters(votes: np.ndarray, labels: np.ndarray, given: int) -> list[int]:
    """The first ``given`` voters and those of the others that explain toxic
    documents which fewer than ENOUGH voters before them do, the most
    surprising first. Of equally good ones the first is taken."""
    clean, base = votes[labels == 0].sum(axis=0), labels.mean()
    left = votes[labels == 1]
    explained = left[:, :given].sum(axis=1)
    left, explained = left[explained < ENOUGH], explained[explained < ENOUGH]
    free = np.arange(votes.shape[1]) >= given
    kept = list(range(given))
    while len(left):
        toxic = left.sum(axis=0)
        share = np.clip(toxic / np.maximum(toxic + clean, 1), 1e-9, 1 - 1e-9)
        surprise = np.where(free & (toxic >= 3) & (share >= 0.5), toxic * np.log(share / base) + clean * np.log((1 - share) / (1 - base)), 0.0)
        best = int(surprise.argmax())
        if surprise[best] <= SURE:
            break
        kept.append(best)
        free[best] = False
        explained = explained + left[:, best]
        left, explained = left[explained < ENOUGH], explained[explained < ENOUGH]
    return kept


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each document is toxic under the label model, by
    expectation maximisation. ``votes`` has a row for each document; a voter
    that doesn't fire abstains. A label votes for its side with the accuracy
    that the rest of the model finds in it."""
    votes, side = votes.astype(float), 2.0 * labels - 1
    chance = 0.05 + 0.9 * labels
    for _ in range(rounds):
        both = np.array([1 - chance, chance])
        fires = np.clip((both @ votes + 0.05) / (both.sum(axis=1, keepdims=True) + 1.0), 1e-5, 1 - 1e-5)
        # What voters share beyond the class they agree on is counted once.
        rest = votes - both.T @ fires
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        alike = np.abs(rest.T @ rest / len(votes) / spread / spread[:, None])
        np.fill_diagonal(alike, 0.0)
        weight = 1 / (1 + np.where(alike > 0.1, alike, 0.0).sum(axis=0))
        right = np.clip(np.where(labels == 1, chance, 1 - chance).mean(), 0.6, 0.98)
        odds = np.log((both[1].mean() + 1e-6) / (both[0].mean() + 1e-6)) + side * np.log(right / (1 - right))
        chance = 1 / (1 + np.exp(-np.clip(odds + votes @ (weight * np.log(fires[1] / fires[0])), -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, chance: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities instead of labels, by Newton's
    method."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-5)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - chance) / len(x) + ridge * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + np.diag(ridge), slope)
        w -= np.clip(step, -2.0, 2.0)
    return w[:-1], float(w[-1])


def one_of_copies(labelled: DataFrame) -> DataFrame:
    """One row for each group of near copies with one label, so that the words
    of a text that was copied a thousand times don't pass for patterns. Texts
    count as near copies when eight independent hashes are each least for the
    same run of five words."""

    @F.pandas_udf("array<long>")
    def least_hashes(texts: pd.Series) -> pd.Series:
        def least(text: str) -> list[int]:
            words = text.lower().split()
            runs = np.array([xxhash.xxh64_intdigest(" ".join(words[i : i + 5])) for i in range(max(1, len(words) - 4))], np.uint64)
            return [int((runs * mix ^ runs >> np.uint64(31)).min() >> np.uint64(1)) for mix in MIXES]

        return texts.map(least)

    return labelled.groupBy(least_hashes("text").alias("like"), "label").agg(F.min("text").alias("text")).drop("like")


def train(labelled: DataFrame, doc_id: str, text: str, label: str, max_documents: int = TRAIN_DOCUMENTS) -> ToxicityModel | None:
    """Fit voters, label model and classifier on about ``max_documents`` rows
    with a label of 0 or 1 at most; None without such rows."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sample = one_of_copies(bounded_sample(rows, "id", max_documents).withColumn("text", F.coalesce("text", F.lit("")))).checkpoint()
    voters = {v: i for i, v in enumerate([w + " " for w in LEXICON] + suggest_patterns(sample))}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes = Votes(voters)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "fired": [votes.of(t) for t in batch["text"]]})

    cast = sample.mapInPandas(vote, "label int, fired array<int>").groupBy("label", "fired").count().toPandas()
    if cast.empty:
        return None
    cast = cast.assign(order=cast["fired"].map(tuple)).sort_values(["label", "order"])
    matrix = np.zeros((len(cast), len(voters)), bool)
    for i, fired in enumerate(cast["fired"]):
        matrix[i, list(fired)] = True
    repeat = np.repeat(np.arange(len(cast)), cast["count"])
    matrix, labels = matrix[repeat], cast["label"].to_numpy()[repeat]
    kept = telling_voters(matrix, labels, len(LEXICON))
    names, matrix = list(voters), matrix[:, kept]
    return ToxicityModel({names[v]: i for i, v in enumerate(kept)}, *fit_linear(matrix, posterior_labels(matrix, labels)))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, in place of
    a column of that name. An empty or null text gets no votes and scores low;
    without a model all score 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        votes = Votes(model.voters) if model else None
        for texts in batches:
            odds = np.array([model.bias + model.weights[votes.of(t)].sum() if model else -np.inf for t in texts])
            yield pd.Series(1 / (1 + np.exp(-np.maximum(odds, -700.0))) if model else np.zeros(len(texts)))

    return docs.withColumn("score", score(F.col(text)))
