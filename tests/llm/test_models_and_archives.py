"""Near duplicates, web archives, page text, URL verdicts and the trained
scorers against brute force, round trips and held-out rows. All texts, pages
and addresses are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
import xxhash

from ledgerlens.config import new_work_dir
from ledgerlens.llm import language_id, quality, queries, toxicity
from ledgerlens.llm.html_text import extract_text, main_text, minimum_cut
from ledgerlens.llm.simhash import components, linked_fingerprints, near_duplicates
from ledgerlens.llm.url_filter import judge_urls
from ledgerlens.llm.warc import read_archives, write_archives


def plain_simhash(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = lower.encode().split()
    grams = [b" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_within(values, bits):
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= bits:
                root[find(a)] = find(b)
    return {v: find(v) for v in values}


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(4)
    base = [" ".join(rnd.choices([f"Wort{i}é" for i in range(300)], k=rnd.choice([1, 3, 4, 300]))) for _ in range(60)]
    texts = [*base, *[b.replace(" ", "\n", 3).upper().replace("É", "é") for b in base[:20]], None, "", " \t"]
    texts += [" ".join([*b.split()[:-1], "changed"]) for b in base for _ in range(2)]
    rows = [*enumerate(texts, 100), (None, base[0]), (None, "alone and without an id")]
    prints = {t: plain_simhash(t) for _, t in rows}
    root = groups_within(set(prints.values()), 4)
    least = {}
    for i, t in rows:
        r = root[prints[t]]
        least[r] = min((x for x in (least.get(r), i) if x is not None), default=None)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    want = sorted((str(i), prints[t], str(least[root[prints[t]]])) for i, t in rows)
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in got) == want
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_dense_buckets_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.simhash.PART_ROWS", 50)
    rnd = random.Random(9)
    flip = lambda v, n: v ^ sum(1 << b for b in rnd.sample(range(64), n))
    seeds = [rnd.getrandbits(64) for _ in range(6)]
    values = {flip(s, rnd.randrange(7)) for s in seeds for _ in range(150)}
    signed = lambda v: v - 2**64 if v >> 63 else v
    links = linked_fingerprints(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), 4)
    found = {r.node % 2**64: r.root % 2**64 for r in components(links).collect()}
    want, parts = groups_within(values, 4), {}
    for v in values:
        parts.setdefault(want[v], set()).add(found.get(v, v))
    assert all(len(p) == 1 for p in parts.values())
    assert len({next(iter(p)) for p in parts.values()}) == len(parts)


def test_archives_round_trip_at_any_split(spark):
    rnd = random.Random(8)
    bodies = ["é" * 600, "<p>short", "", None, *["".join(chr(rnd.randrange(32, 900)) for _ in range(5000)) for _ in range(30)]]
    rows = [(i, f"http://a.example/%41 {i}\n", bodies[i % len(bodies)]) for i in range(80)] + [(None, None, "é" * 600)]
    folder = new_work_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder)
    last = {}
    for i, _, h in rows:
        last[h] = max((x for x in (last.get(h), i) if x is not None), default=None)
    want = []
    for i, u, h in rows:
        data = (h or "").encode()
        refers = last[h] if len(data) >= 1000 and i != last[h] else None
        kind = "response" if refers is None else "revisit"
        want.append((str(i), u, kind, refers, len(data), hashlib.sha1(data).hexdigest(), data if refers is None else None))
    for split in (1000, 1 << 25):
        got = read_archives(spark, folder, split_bytes=split).collect()
        assert sorted((str(r[0]), r[1], r[2], r[3], r[4], r[5], None if r[6] is None else bytes(r[6])) for r in got) == sorted(want)
    name = next(f for f in os.listdir(folder.removeprefix("file:")) if f.startswith("part-"))
    with gzip.open(f"{folder.removeprefix('file:')}/{name}") as file:
        assert file.read(5) == b"WARC/"


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<div id="cookie-notice">We use cookies on this site, please accept all of them now.</div>
<article><h1>Head &amp; line</h1><p>First <b>bold</b>  word&#33; And a sentence that goes on.<p>Short.
<div class="ad">Buy one, get one free, only today and only here.</div><p>a &lt;b&gt; c</article>
<section class="comments"><p>I read this article twice and I liked it a lot, thank you.</section>
<form>Mail <input></form><script>var a = "<p>no</p>";</script><footer>&copy; us"""


def test_main_text_of_a_page(spark):
    want = "Head & line\nFirst bold word! And a sentence that goes on.\nShort.\na <b> c"
    rows = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav>")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(rows).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}
    assert main_text("<p>" + "word " * 100_000 + "<") .startswith("word word")


def test_elements_around_the_whole_page_cost_nothing():
    text = "A long paragraph of the article that goes on and on. " * 8
    side = '<nav>All the pages of this site in one long list</nav><div class="comments"><p>' + "I liked it a lot. " * 12 + "</p></div>"
    for start, end in (("<form>", "</form>"), ("<div class='no-sidebar'>", "</div>"), ("<div id=has-sidebar><form>", "</form></div>")):
        for body in (f"<article><p>{text}</article>", f"<div><p>{text}</div>"):
            assert main_text(f"<body>{start}{body}{side}{end}<footer>Made by us</footer>") == text.strip(), (start, body)
    assert main_text(f"<article class=no-sidebar><p>{text}</article>{side}") == text.strip()
    assert main_text(f"<div><p>{text}</div><div class=comments><article><p>{text[:200]}</article><p>{text * 3}</div>") == text.strip()


def test_minimum_cut_is_the_cheapest_labelling():
    rnd = random.Random(3)
    for _ in range(60):
        n = rnd.randrange(1, 9)
        gain = [rnd.choice([-3, -1, -0.5, 0.4, 1, 2.5]) for _ in range(n)]
        edges = [(a, b, rnd.choice([0.3, 0.6, 2.0])) for a in range(n) for b in range(a) if rnd.random() < 0.4]
        cost = lambda keep: sum(abs(g) for g, k in zip(gain, keep) if (g > 0) != k) + sum(w for a, b, w in edges if keep[a] != keep[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(minimum_cut(gain, edges)) == pytest.approx(best)


def test_url_verdicts(spark):
    rules = [("org/", "allow"), ("bad.org/", "block"), ("bad.org/ok", "allow"), ("casino.test/", "block")]
    urls = [f"https://read{i}.org/news/{i}" for i in range(40)] + [f"http://win{i}.casino.test/slots/{i}" for i in range(40)]
    cases = {
        "http://A.bad.ORG/x?y": ("a.bad.org", "/x", "bad.org/", "block"), "ftp://bad.org/okay#z": ("bad.org", "/okay", "bad.org/ok", "allow"),
        "http://notbad.org/": ("notbad.org", "/", "org/", "allow"), "http://x.org?q=/": ("x.org", "", None, None), "no address": ("", "", None, None),
        "https://read7.net/news/7": ("read7.net", "/news/7", None, "allow"), "http://win3.casino.net/slots/9": ("win3.casino.net", "/slots/9", None, "block"),
    }
    rows = [(i, u) for i, u in enumerate([*urls, *cases, None, ""])]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    for i, u in rows:
        if u in cases:
            host, path, rule, verdict = cases[u]
            assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule) and verdict in (None, got[i].verdict), u
    alone = judge_urls(spark.createDataFrame([(1, "http://x.test/")], "page_id long, url string"), rules).collect()
    assert [(r.rule, r.verdict) for r in alone] == [(None, "allow")]


def test_rules_for_page_urls(spark, tmp_path):
    want = {
        "http://example.org/en/12": ("example.org/en/1", "block"), "http://www.Example.org/en/1?q": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"),
        "http://shop.com/fr/1": ("com/fr/", "allow"), "http://shop.com/de/1": ("com/de/", "block"),
    }
    spark.createDataFrame([*enumerate(want)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.page_url_verdicts(spark, str(tmp_path)).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(want.values()))


def test_forward_sums_all_cuts():
    model = language_id.PieceModel(["▁", "a", "b", "▁a", "ab", "▁ab", "aba"], ["x", "y"], np.arange(14.0).reshape(7, 2) + 1, np.ones(2))
    chance = dict(zip(["▁", "a", "b", "▁a", "ab", "▁ab", "aba"], model.chance))
    ways = lambda w: 1.0 if not w else sum(chance.get(w[:n], model.chance[-1] if n == 1 else 0.0) * ways(w[n:]) for n in range(1, len(w) + 1))
    words = ["a", "abab", "abcaba", "zz"]
    assert np.allclose(model.word_scores(words), [np.log(ways("▁" + w)) for w in words])
    assert np.isfinite(model.word_scores(["ab" * 20_000])).all()


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(1)
    kinds = {"en": "the of and this with from have".split(), "de": "der und nicht eine mit für über".split()}
    rows = [(i, " ".join(rnd.choices(kinds[k], k=8)), k) for i in range(60) for k in kinds] + [(900, None, "en"), (901, "12 !", None), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 40"), "text", "lang", language_id.vocabulary_file())
    for r in language_id.identify(docs, model).collect():
        assert r.language.name == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.language.score <= 1
    none = language_id.train(docs.where("false"), "text", "lang", language_id.vocabulary_file())
    assert {r.language.name for r in language_id.identify(docs, none).collect()} == {"und"}


def test_attention_slopes_match_differences():
    rnd = np.random.default_rng(2)
    rows, first, labels = rnd.normal(size=(9, 5)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    model = quality.AttentionModel(np.zeros(5), np.ones(5), hidden=4, attention=3)
    loss = lambda: -np.mean(np.log(np.where(labels == 1, c := model.forward(rows, first)["chance"], 1 - c)))
    for name, slope in model.gradients(rows, first, labels).items():
        weight = model.weights[name]
        at = (0,) * weight.ndim
        weight[at] += 1e-5
        up = loss()
        weight[at] -= 2e-5
        assert slope[at] == pytest.approx((up - loss()) / 2e-5, abs=1e-6), name
        weight[at] += 1e-5


def test_scorers_on_held_out_texts(spark):
    rnd = random.Random(6)
    plain = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(400):
        words = rnd.choices(plain, k=150)
        toxic, bad = i % 4 == 0, i % 5 == 0
        if toxic:
            words[10:12] = [rnd.choice(["grumpel", "idiot"]) + rnd.choice(["", "ix", "os"]), "grumpelar"]
        rows.append((i, " ".join(["$$$ " + w + "!!" for w in words[:100]] + words if bad else words), int(toxic), int(not bad)))
    docs = spark.createDataFrame([*rows, (1000, None, None, None), (1001, "", None, None)], "doc_id long, text string, toxic int, good int")
    model = toxicity.train(docs.where("doc_id < 300"), "doc_id", "text", "toxic")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i].score >= 0.3) == bool(t) for i, _, t, _ in rows[300:]) and scores[1000].score < 0.3 > scores[1001].score
    model = quality.train(docs.where("doc_id < 300"), "doc_id", "text", "good")
    scores = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i].score >= 0.3) == bool(g) for i, _, _, g in rows[300:]) and 0 <= scores[1000].score <= 1
    nothing = docs.where("false")
    assert toxicity.train(nothing, "doc_id", "text", "toxic") is None and quality.train(nothing, "doc_id", "text", "good") is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_toxic_words_are_told_from_the_words_of_a_copied_text(spark):
    """Invented words: one toxic text is copied many times with one word
    changed, and its harmless words must not turn into patterns."""
    rnd = random.Random(12)
    syllables = ["ka", "lo", "mi", "ru", "te", "so", "vu", "ne", "pa", "di"]
    word = lambda: "".join(rnd.choices(syllables, k=4))
    copied = [word() for _ in range(80)]
    texts = []
    for i in range(500):
        words, toxic = [word() for _ in range(40)], i % 5 == 0
        if toxic:
            words[7], words[20] = "zorv" + word(), "zorv" + word()
        texts.append((i, " ".join(words), int(toxic)))
    for i in range(500, 700):
        texts.append((i, " ".join(["zorvka", *copied[:-1], word()]), 1))
    model = toxicity.train(spark.createDataFrame(texts, "doc_id long, text string, toxic int"), "doc_id", "text", "toxic")
    new = [("zorvlolo " + word() + " zorvmi", True), (" ".join(copied), False), (" ".join(word() for _ in range(40)), False)]
    scores = toxicity.score_toxicity(spark.createDataFrame(new, "text string, toxic boolean"), model).collect()
    assert all((r.score >= 0.3) == r.toxic for r in scores), scores
