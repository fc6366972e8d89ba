"""The text operators applied to the tables of a folder, one result each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import new_work_dir, work_root
from ledgerlens.llm import decontamination, exact_dedup, html_text, language_id, mixing, ngram_model, periodic_runs, quality, simhash, toxicity, url_filter, warc
from ledgerlens.operators.ordering import with_positions
from ledgerlens.sources.tables import read_table

#: A document is contaminated when a twentieth of its words repeat a benchmark.
CONTAMINATED_SHARE = 20
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark items."""
    return contamination(decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")))


def contamination(found: DataFrame) -> DataFrame:
    """Figures and verdict for each document, given its benchmark passages."""
    covered = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"), items.alias("items")
    ).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text and the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def weights_in_turn(sources: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 in turn over the sources by code point, null last."""
    placed = with_positions(sources, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("_pos") % len(SOURCE_WEIGHTS) + 1).cast("int"))
    return placed.select("source", "source_size", weight.alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the document sources takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, weights_in_turn)
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.times") * F.col("mix.size")).alias("taken")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages written to web archives, as read back from them."""
    archives = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page URLs to allow and which to block."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def fold(count: int, key: str = "doc_id") -> Column:
    """One of ``count`` equal parts of all documents, by a checksum of the id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % count


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(fold(3) != 1), "text", "lang", language_id.vocabulary_file())
    return language_id.identify(docs, model).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score"
    )


def labelled_documents(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of the documents that have one."""
    labels = read_table(spark, folder, "labels").where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    return read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from four fifths of the labels."""
    model = quality.train(labelled_documents(spark, folder, "quality").where(fold(5) != 0), "doc_id", "text", "label")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scored(quality.score_quality(docs, model), fold(5) == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labels."""
    work_root(spark)
    model = toxicity.train(labelled_documents(spark, folder, "toxic").where(fold(4) != 2), "doc_id", "text", "label")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scored(toxicity.score_toxicity(docs, model), fold(4) == 2)


def run_figures(found: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, the one that repeats most
    often, and digests of all runs and of the text without repeats."""
    runs = F.col("periodic.runs")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), periodic_runs.strongest(runs).alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("periodic.collapsed"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a language model that has learned from
    nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = ngram_model.train(docs.where(fold(10) != 0))
    held_out = F.coalesce(fold(10) == 0, F.lit(False)).alias("held_out")
    found = docs.select("doc_id", held_out, ngram_model.log_probability(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score"
    )
