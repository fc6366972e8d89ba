"""Text operators and pipeline stages on batches, pages and columns that are
easy to trip over. All texts are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

import corpus_pipeline
from ledgerlens.llm import language_id, toxicity
from ledgerlens.llm.html_text import main_text
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.queries import weights_in_turn


def test_toxicity_learns_from_batches_of_one_class(spark):
    rnd = random.Random(8)
    words = ["".join(rnd.choices("bcdfgaeiou", k=7)) for _ in range(400)]
    rows = [(i, " ".join(rnd.choices(words, k=30) + ["zorgleflux"] * (i % 9 == 0)), int(i % 9 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartitionByRange(40, "toxic", "doc_id")
    model = toxicity.train(labelled, "doc_id", "text", "toxic")
    scores = toxicity.score_toxicity(labelled.withColumn("score", labelled["toxic"]), model)
    assert scores.columns == ["doc_id", "text", "toxic", "score"]
    assert all((r.score >= 0.3) == bool(r.toxic) for r in scores.collect())


def test_texts_that_share_one_passage_are_no_copies(spark):
    rnd = random.Random(9)
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(" ".join(f"own{rnd.random()}" for _ in range(60)) + " " + passage, 0) for _ in range(40)] + [(passage + " end", 1)] * 30
    assert toxicity.one_of_copies(spark.createDataFrame(rows, "text string, label int")).count() >= 37


@pytest.mark.parametrize(
    "page",
    [
        "<article>" + "".join(f"<p>Paragraph {i} with some words of its own.</p><a href=x>link</a>" for i in range(4000)),
        '<a href="x ' * 20_001, "<a " * 60_000, "<a" * 60_000, "<script>" + "</script " * 50_000, "<div>x" * 20_000,
    ],
    ids=["links", "quotes", "bare", "tight", "script", "deep"],
)
def test_no_page_takes_long(page):
    began = time.process_time()
    text = main_text(page)
    assert time.process_time() - began < 8
    assert text.count("Paragraph") == page.count("Paragraph")


def test_only_letters_make_words():
    assert [language_id.text_words(t) for t in (None, "½ ²", "x² ½a", "Éa-1b")] == [[], [], ["x", "a"], ["éa", "b"]]


CLASHING = "doc_id long, text string, lang string, source string, n_chars int, language string, mix string, _mix int, repetition int"
TEXT = "Some quite ordinary English words about nothing much, number {}, with a few more of them to follow"


def test_every_stage_handles_clashing_columns_repeats_and_missing_ids(spark, tmp_path):
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, TEXT.format(i * 7919), "en", f"s{i % 3}", 1, "kept", "kept", 5, 6) for i in range(9)]
    rows += [rows[0], (None, TEXT.format("none"), None, None, None, "kept", "kept", 5, 6), (20, None, "en", "s1", 0, "kept", "kept", 5, 6), (21, "½", "en", "s1", 0, "kept", "kept", 5, 6)]
    for docs in (spark.createDataFrame(rows, CLASHING), spark.createDataFrame([], CLASHING)):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns[: len(docs.columns)] == docs.columns, name
            found = kept.collect()
            assert all(r["language"] == r["mix"] == "kept" and r["_mix"] == 5 and r["repetition"] == 6 for r in found), name
            assert bool(found) == bool(docs.head(1)), name
            if name == "language identification":
                assert not {20, 21} & {r.doc_id for r in found}
    mixed = mix_sources(spark.createDataFrame(rows, CLASHING), weights_in_turn)
    assert mixed.columns == [c for c in CLASHING.replace(",", "").split()[::2] if c != "mix"] + ["mix"]
