"""Exact duplicates, benchmark passages and source mixing against brute force
over small tables built here. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerlens.llm.decontamination import find_passages
from ledgerlens.llm.exact_dedup import chunk_index, chunk_recipes, exact_duplicates
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.queries import weights_in_turn

SCHEMA = "doc_id long, text string, size int, words string"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(5)


def corpus(seed=3, n=120):
    rnd = random.Random(seed)
    vocab = ["the", "of", "and", "Étage", "naïve", "42", "x-ray"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rnd.choices(vocab, k=rnd.choice([0, 1, 12, 13, 40, 900]))) for _ in range(n)]
    return texts + [None, None, "", " \t\n", "a" * 9000, "a" * 9000, "a" * 9001]


def test_equal_texts_form_one_group(spark):
    texts = corpus()
    texts += [t.replace(" ", "  \n") for t in texts[:20] if t] + texts[30:50]
    rows = list(enumerate(texts, 5)) + [(None, texts[3]), (None, "only without an id")]
    got = {(r.doc_id, r.text_sha256): r for r in exact_duplicates(docs_of(spark, rows)).collect()}
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {}
    for t, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, hashlib.sha256(t.encode()).hexdigest()] = (keep, len(ids), i == keep)
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == want


def test_repeated_rows_are_one_document(spark):
    got = exact_duplicates(docs_of(spark, [(1, "a b"), (1, "a b"), (1, "c")])).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in got) == [(1, 1, True), (1, 2, True)]


def test_recipes_rebuild_on_shared_chunks(spark):
    rnd = random.Random(1)
    body = " ".join(f"{rnd.randrange(10**6)}dusty" for _ in range(3000))
    recipes = chunk_recipes(docs_of(spark, [(1, body), (2, "a new start " + body)])).collect()
    one, two = ({bytes(c.name) for c in r.recipe} for r in recipes)
    assert sum(c.length for c in min(recipes, key=lambda r: r.doc_id).recipe) == len(body)
    assert len(one & two) > 0.8 * len(one)
    assert chunk_index(chunk_recipes(docs_of(spark, [(1, body)]))).where("not verified").isEmpty()


@pytest.mark.parametrize("operator", [exact_duplicates, lambda d: find_passages(d, d, item_id="doc_id")])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(docs_of(spark, []).select("doc_id", "text")).count() == 0


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_passages_match_a_scan_of_every_window(spark):
    rnd = random.Random(5)
    texts = corpus(7)
    items = [(i, " ".join(rnd.choices(["the", "of", "and", "w1", "w2", f"r{i}"], k=rnd.choice([0, 1, 2, 5, 13, 14, 30])))) for i in range(40)]
    items += [(None, "no Identifier here"), (7, "the second text of item seven"), (90, None)]
    for k, (_, t) in enumerate(items):
        w = (t or "").split()
        texts[k] = " ".join([texts[k] or "", *w[rnd.randrange(2):], "end", *w[:14], (t or "").upper()])
    rows = list(enumerate(texts)) + [(3, "the same id with no Identifier here"), (None, "no Identifier here, no identifier here")]
    item_table = spark.createDataFrame(items, "item_id long, text string")
    got = find_passages(docs_of(spark, rows), item_table).collect()
    assert len(got) == len(rows)
    want = []
    for i, t in rows:
        w, hits = plain_words(t), set()
        for item, passage in items:
            p = plain_words(passage)
            n = min(13, len(p))
            for a in range(len(p) - n + 1 if p else 0):
                hits |= {("" if item is None else str(item), s, n) for s in range(len(w) - n + 1) if w[s : s + n] == p[a : a + n]}
        want.append((str(i), len(w), sorted(hits)))
    assert sum(bool(h) for *_, h in want) > 30
    assert sorted((str(r.doc_id), r.n_words, sorted({tuple(h) for h in r.hits})) for r in got) == sorted(want)


def test_items_that_share_an_id_are_all_found(spark):
    ten = lambda k: " ".join(f"{k}q{i}" for i in range(10))
    long = " ".join(f"long{i}" for i in range(36))
    items = [(1, ten("a")), (1, ten("a")), (2, long), (2, long), *[(None, ten(k)) for k in "bcdef"]]
    passages = [ten(k) for k in "abcdef"] + [" ".join(long.split()[i : i + 13]) for i in range(24)]
    docs = docs_of(spark, [(i, f"before {p} after") for i, p in enumerate(passages)])
    got = {r.doc_id: {tuple(h) for h in r.hits} for r in find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {i: {("1", 1, 10) if i == 0 else ("", 1, 10) if i < 6 else ("2", 1, 13)} for i in range(len(passages))}


def fill(sizes, weights, total, epochs):
    capped = set()
    while True:
        free = [s for s in sizes if s not in capped]
        if not free:
            return {s: epochs * sizes[s] for s in sizes}
        level = (total - sum(epochs * sizes[s] for s in capped)) / sum(weights[s] for s in free)
        more = {s for s in free if epochs * sizes[s] < level * weights[s]}
        if not more:
            return {s: epochs * sizes[s] if s in capped else level * weights[s] for s in sizes}
        capped |= more


def test_mix_meets_its_targets(spark):
    rnd = random.Random(2)
    rows = [(i, "word " * rnd.randrange(1, 60), f"s{min(rnd.randrange(12), 7)}") for i in range(4000)]
    rows += [(5000 + i, "x y", None) for i in range(30)] + [(6000, None, "empty"), (6001, "", "empty"), (6002, "three more words", "Zz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs.withColumn("mix", docs.doc_id), weights_in_turn).collect()
    sizes = defaultdict(int)
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = fill(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, sum(sizes.values()), 3)
    taken = defaultdict(int)
    for r in got:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(want[r.source])
        assert 0 <= r.mix.times <= 3
        taken[r.source] += r.mix.times * r.mix.size
    assert len(got) == len(rows)
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 60, s
    again = mix_sources(docs.repartition(3), weights_in_turn).collect()
    assert {r.doc_id: r.mix.times for r in again} == {r.doc_id: r.mix.times for r in got}


def test_mix_fills_sources_without_ids_and_with_a_very_long_document(spark):
    rows = [(None, f"text{i} " * 10, "no ids") for i in range(600)] + [(i, "word " * 10, "filler") for i in range(1000)]
    for k in range(6):
        rows += [(2000 + 400 * k + i, "word " * (1500 if i == 0 else 10), f"long {k}") for i in range(301)]
    want = {"no ids": 2400, "filler": 27100} | {f"long {k}": 2250 for k in range(6)}
    weights = spark.createDataFrame(list(want.items()), "source string, weight long")
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), lambda sources: sources.join(weights, "source"))
    taken = dict.fromkeys(want, 0)
    for r in got.collect():
        taken[r.source] += r.mix.times * r.mix.size
    assert all(abs(taken[s] - want[s]) <= 10 for s in want), taken


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs, weights_in_turn).count() == 0
