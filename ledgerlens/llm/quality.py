"""Document quality by attention-based multiple-instance learning.

Only documents have labels, but what spoils a document may sit in a few of its
passages. Every passage is encoded on its own; gated attention, learned from
the document labels, weighs the passages, and the weighted sum of their
encodings is scored. Training runs on a bounded sample of labelled documents,
scoring on every passage of every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import bounded_sample, ship_by_value

ship_by_value(__name__)

PASSAGE_WORDS = 100
#: Labelled documents that training reads at most.
TRAIN_DOCUMENTS = 8_000
_SPACE = re.compile(r"\s*\n\s*")
_CLASSES = np.zeros(256, np.intp)  # 0: bytes of non-ASCII letters
for _kind, _bytes in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\v\f", b".,;:'\"()-", b"!?", b"#$%&*+<=>@[\\]^_`{|}~/"), 1
):
    _CLASSES[list(_bytes)] = _kind
_CLASSES[[*range(9), *range(14, 32), 127]] = 7
FEATURES = 8 + 9


def passages(text: str | None) -> np.ndarray:
    """One row of figures for each passage of up to PASSAGE_WORDS words: shares
    of character classes, and how long, varied and repetitive its words are."""
    words = (text or "").split()
    if not words:
        return np.zeros((1, FEATURES))
    lines = _SPACE.split((text or "").strip())
    repeated_lines = 1 - len(set(lines)) / len(lines)
    out, before = [], set()
    for at in range(0, len(words), PASSAGE_WORDS):
        part = words[at : at + PASSAGE_WORDS]
        raw = " ".join(part).encode("utf-8", "surrogatepass")
        shares = np.bincount(_CLASSES[np.frombuffer(raw, np.uint8)], minlength=8) / len(raw)
        sizes, kinds = list(map(len, part)), set(part)
        n = len(part)
        out.append([
            *shares, np.log1p(sum(sizes) / n), np.log1p(max(sizes)), len(kinds) / n, sum(a == b for a, b in zip(part, part[1:])) / n,
            sum(s <= 3 for s in sizes) / n, sum(s == 1 for s in sizes) / n, len(kinds & before) / len(kinds), repeated_lines, np.log(n),
        ])
        before = kinds
    return np.array(out)


class AttentionModel:
    """Gated attention over encoded passages, trained by gradient descent."""

    def __init__(self, center: np.ndarray, spread: np.ndarray, hidden: int = 16, attention: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        start = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape)
        self.center, self.spread = center, spread
        self.weights = {
            "encode": start(len(center), hidden), "shift": np.zeros(hidden), "value": start(hidden, attention), "gate": start(hidden, attention),
            "attend": start(attention, 1), "score": start(hidden, 1), "bias": np.zeros(1),
        }

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for the passages ``rows``, of which a document begins at
        each index of ``first``."""
        w = self.weights
        x = np.clip((rows - self.center) / self.spread, -8, 8)
        encoded = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(encoded @ w["value"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        weight = np.exp(np.clip((value * gate) @ w["attend"], -30, 30))
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
        weight /= np.add.reduceat(weight, first)[owner]
        pooled = np.add.reduceat(weight * encoded, first)
        chance = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["bias"], -30, 30)))
        return {"x": x, "encoded": encoded, "value": value, "gate": gate, "weight": weight, "owner": owner, "pooled": pooled, "chance": chance[:, 0]}

    def gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss."""
        w, f = self.weights, self.forward(rows, first)
        error = (f["chance"] - labels)[:, None] / len(labels)
        back = (error @ w["score"].T)[f["owner"]]
        gain = (back * (f["encoded"] - f["pooled"][f["owner"]])).sum(axis=1, keepdims=True) * f["weight"]
        value = gain @ w["attend"].T * f["gate"] * (1 - f["value"] ** 2)
        gate = gain @ w["attend"].T * f["value"] * f["gate"] * (1 - f["gate"])
        encoded = (back * f["weight"] + value @ w["value"].T + gate @ w["gate"].T) * (1 - f["encoded"] ** 2)
        return {
            "encode": f["x"].T @ encoded, "shift": encoded.sum(axis=0), "value": f["encoded"].T @ value, "gate": f["encoded"].T @ gate,
            "attend": (f["value"] * f["gate"]).T @ gain, "score": f["pooled"].T @ error, "bias": error.sum(axis=0),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 128, rate: float = 0.01, seed: int = 6) -> None:
        """Adam over random batches of documents."""
        draw = np.random.default_rng(seed)
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = draw.integers(0, len(bags), min(batch, len(bags)))
            rows = [bags[i] for i in some]
            first = np.concatenate(([0], np.cumsum([len(r) for r in rows])[:-1]))
            for k, slope in self.gradients(np.vstack(rows), first, labels[some]).items():
                slope = slope + 1e-4 * self.weights[k]
                a, b = moment[k]
                a += 0.1 * (slope - a)
                b += 0.01 * (slope**2 - b)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * a / (1 - 0.9**step) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)


def train(labelled: DataFrame, doc_id: str, text: str, label: str, max_documents: int = TRAIN_DOCUMENTS) -> AttentionModel | None:
    """Fit a model on about ``max_documents`` rows with a label of 0 or 1 at
    most; None without such rows."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(label).cast("double").alias("label"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "bag": [passages(t).astype("float32").tobytes() for t in batch["text"]]})

    sample = bounded_sample(rows, "id", max_documents).mapInPandas(encode, "label double, bag binary").toPandas()
    if not len(sample):
        return None
    sample = sample.sort_values(["bag", "label"])
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES).astype(float) for b in sample["bag"]]
    everything = np.vstack(bags)
    model = AttentionModel(everything.mean(axis=0), everything.std(axis=0) + 1e-3)
    model.fit(bags, sample["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, judged from all passages. An
    empty or null text is one empty passage; without a model all score 0.5."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([0.5 if model is None else float(model.forward(passages(t), np.zeros(1, int))["chance"][0]) for t in texts], dtype=float)

    return docs.withColumn("score", score(F.col(text)))
