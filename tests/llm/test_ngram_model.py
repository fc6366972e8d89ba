"""The mapped language model against plain counting over small tables built
here. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerlens.llm import ngram_model
from ledgerlens.llm.ngram_model import UNSEEN, WEIGHTS, Monotone, log_probability, train

SCHEMA = "doc_id long, text string, score string"


def texts(seed, n=120):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(40)] + ["Étage", "étage", "THE", "the"]
    made = [rnd.choice([" ", "\n\t"]).join(rnd.choices(vocab, range(len(vocab), 0, -1), k=rnd.choice([0, 1, 2, 9, 60]))) for _ in range(n)]
    return made + [None, "", "the " * 5000] + made[:9]


def tokens(text):
    return [w.lower() for w in (text or "").encode().split()] + [b""]


def by_hand(known, text):
    uni, pairs, ahead, grams, contexts = Counter(), Counter(), Counter(), Counter(), Counter()
    for t in known:
        u = v = b""
        for w in tokens(t):
            uni[w] += 1
            pairs[v, w] += 1
            ahead[v] += 1
            grams[u, v, w] += 1
            contexts[u, v] += 1
            u, v = v, w
    total, score, base, u, v = uni.total(), 0.0, 0.0, b"", b""
    for w in tokens(text):
        p = (uni[w] + UNSEEN) / (total + UNSEEN * (len(uni) + 1))
        base += math.log10(p)
        p = (pairs[v, w] + WEIGHTS[0] * p) / (ahead[v] + WEIGHTS[0])
        score += math.log10((grams[u, v, w] + WEIGHTS[1] * p) / (contexts[u, v] + WEIGHTS[1]))
        u, v = v, w
    return base, score, sum(w in uni for w in tokens(text)), len(tokens(text))


@pytest.mark.parametrize("spread", [1 << 20, 300])
def test_scores_match_plain_counting(spark, monkeypatch, spread):
    monkeypatch.setattr(ngram_model, "SPREAD_COUNT", spread)
    monkeypatch.setattr(ngram_model, "PART_TOKENS", 2000)
    known, asked = texts(1), texts(2, 40) + ["never seen words", "w1 never w2 w3"]
    model = train(spark.createDataFrame([(i, t, "x") for i, t in enumerate(known)], SCHEMA).repartition(4))
    assert bool(model.spread) == (spread == 300) and model.parts > 1
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(known + asked)], SCHEMA).repartition(3)
    rows = docs.select("doc_id", log_probability(model, docs["text"]).alias("p")).collect()
    assert len(rows) == len(known + asked)
    for r in rows:
        base, score, n_known, n_tokens = by_hand(known, (known + asked)[r.doc_id])
        assert (r.p.n_known, r.p.n_tokens) == (n_known, n_tokens)
        assert r.p.base_score == pytest.approx(base, rel=1e-9)
        # Probabilities are rounded to steps of 8.5 percent.
        assert abs(r.p.score - score) <= 0.02 * n_tokens


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train(none)
    assert none.select(log_probability(model, none["text"])).count() == 0
    one = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    assert one.select(log_probability(model, one["text"]).alias("p")).first().p.n_known == 0


@pytest.mark.parametrize("most", [3, 500, 10**6, 10**12])
def test_sequences_keep_their_values(most):
    rng = np.random.default_rng(4)
    values = np.unique(np.concatenate((rng.integers(0, most, 3000), np.arange(min(most, 700)) + most // 3)))
    coded = Monotone(Monotone.pack(values, "x"), "x")
    assert (coded.get(np.arange(len(values))) == values).all()
    asked = rng.integers(0, most + 9, 5000)
    at, hit = coded.find(asked)
    assert (at == np.searchsorted(values, asked)).all() and (hit == np.isin(asked, values)).all()


def test_pairs_are_found_in_few_steps(monkeypatch):
    # One context word has most of the entries and the others have one each.
    words, often = 100_000, 20_000
    rng = np.random.default_rng(4)
    head = np.concatenate((np.zeros(often, np.int64), np.arange(1, 20_001)))
    word = np.concatenate((np.sort(rng.choice(words, often, replace=False)), rng.integers(0, words, 20_000)))
    first = np.searchsorted(head, np.arange(20_002))
    keys = ngram_model.even_keys(first, head, word, words)
    assert (np.diff(keys) > 0).all()
    coded, looked = Monotone(Monotone.pack(keys, "x"), "x"), []
    tail = coded.tail
    monkeypatch.setattr(coded, "tail", lambda i: looked.append(len(i)) or tail(i))
    at, hit = coded.find(np.concatenate((keys, keys[::-1])))
    assert hit.all() and (at[: len(keys)] == np.arange(len(keys))).all() and sum(looked) < 2 * len(keys)


def test_words_are_parted_by_ascii_white_space():
    cases = [" Ab  c\x0b\x1cD\x85\u00a0É\n", "", None, "\t ", "c", "İ \x00 ab\r\x0cC"]
    some = ngram_model.split_words(pd.Series(cases))
    assert [some.distinct[i] for i in some.places] == [w for c in cases for w in tokens(c)[:-1]]
    assert some.sizes.tolist() == [len(tokens(c)) - 1 for c in cases] and some.distinct[-1] == b""
