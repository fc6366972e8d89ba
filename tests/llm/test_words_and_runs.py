"""Spelling variants and periodic runs against brute force over small tables
built here. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from ledgerlens.llm.periodic_runs import find_runs, strongest
from ledgerlens.llm.spelling_variants import Reduced, group_variants

SCHEMA = "doc_id long, text string, word string, periodic int"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)


def runs_by_hand(words, min_words, min_repeats):
    """Every stretch that can't be extended, tried period by period."""
    found = {}
    for p in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end - at + p
            if end > at and length >= max(min_words, min_repeats * p):
                found.setdefault((at, length), p)
            at = end + 1
    return sorted((at, length, p) for (at, length), p in found.items())


def repetitive_texts(seed=5):
    rnd = random.Random(seed)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "a b " * 6]
    for _ in range(150):
        vocab = [f"w{i}" for i in range(rnd.choice([1, 2, 2, 3, 50]))]
        words = []
        while len(words) < rnd.choice([5, 30, 120, 700]):
            phrase = rnd.choices(vocab, k=rnd.choice([1, 2, 3, 7, 20, 60]))
            words += (phrase * rnd.choice([1, 1, 3, 4, 5, 9]))[rnd.randrange(3) :]
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    return texts + texts[8:20] + ["long " * 40_000 + "end", " ".join(f"n{i % 9001}" for i in range(40_000))]


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (1, 3), (20, 3)])
def test_runs_match_brute_force(spark, min_words, min_repeats):
    texts = repetitive_texts()
    found = find_runs(docs_of(spark, texts), min_words=min_words, min_repeats=min_repeats)
    assert found.columns == ["doc_id", "text", "word", "periodic"]
    rows = found.select("doc_id", "periodic.*", strongest(found["periodic.runs"]).alias("top")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", texts[r.doc_id] or "") if w]
        got = [tuple(run) for run in r.runs]
        if len(words) < 10_000:
            assert got == runs_by_hand(words, min_words, min_repeats)
        dropped = {i for start, length, period in got for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(got, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        assert (tuple(r.top) if r.top else None) == best
    tops = {r.doc_id: r.runs for r in rows}
    assert [tuple(x) for x in tops[len(texts) - 2]] == [(0, 40_000, 1)]
    assert [tuple(x) for x in tops[len(texts) - 1]] == ([(0, 40_000, 9001)] if min_repeats < 4.5 else [])


def test_no_rows_have_no_runs_and_no_words(spark):
    none = docs_of(spark, ["a"]).limit(0)
    assert find_runs(none).count() == 0 and group_variants(none).count() == 0
    assert group_variants(docs_of(spark, [None, "", "short words"])).count() == 0


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def variants_by_hand(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2}
    letters = {c for w in counts for c in w}
    forms, rows = {}, {}
    for w, n in counts.items():
        near = [v for v in edits(w, letters) if v in counts]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
        rows[w] = (forms[w], n, len(near), counts[best] if forms[w] else None)
    for w in rows:
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (rows[w][0], root, *rows[w][1:])
    return rows


def test_variants_match_brute_force(spark):
    rnd = random.Random(11)
    words = ["".join(rnd.choices("abcdeéÈ×ÿxyz", k=rnd.choice([6, 7, 8, 12]))) for _ in range(60)]
    words += ["Windmill"] * 30 + ["windmil", "windmilll", "windmmil", "wimdmmil"] + ["q" * 5000]
    texts = [None, "", "1,2;3"]
    for w in words:
        for _ in range(rnd.choice([1, 2, 3, 25])):
            texts.append(f"{w}, {rnd.choice(words)}!")
            at = rnd.randrange(len(w))
            texts += [" ".join([w[:at] + rnd.choice(["", "a", w[at] + "b"]) + w[at + 1 :]] * rnd.choice([1, 2]))]
    texts += ["q" * 5001] * 2
    # A chain of forms, each ten times as frequent as the one before it.
    texts += ["chainedaaa " * 2, "chainedaab " * 20, "chainedabb " * 200, "chainedbbb " * 2000, "aaachained bbbchained " * 3]
    texts += texts[10:30]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(docs_of(spark, texts)).collect()}
    want = variants_by_hand([t.replace("q" * 1000, "q" * 7) if t else t for t in texts])
    short = lambda rows: {w: v for w, v in rows.items() if "qqq" not in w}
    assert short(got) == short(want) and got["q" * 5000][3] >= 1
    assert want["chainedaaa"][1] == "chainedbbb"


def test_each_neighbour_is_made_once():
    words = ["aab", "bbbb", "c", "abcabc"]
    reduced = Reduced(words)
    hashes = [set() for _ in words]
    for owner, keys in reduced.neighbours():
        for i, key in zip(owner.tolist(), keys.tolist()):
            assert key not in hashes[i]
            hashes[i].add(key)
    symbol = {w: [int(s) for s in Reduced([w]).symbol] for w in words}
    for w, keys in zip(words, hashes):
        s = "".join(map(str, symbol[w]))
        assert len(keys) == len(edits(s, "12345678")) + 1
