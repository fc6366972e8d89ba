"""From raw documents to a training mix.

Each stage works on what the one before it kept, and its decisions take
effect: documents without a recognisable language go, of equal texts and of
near duplicates one stays, documents that repeat a benchmark go, and the last
stage repeats or leaves out documents so that sources meet their weights.

A row is known by its id and text together, so rows without an id and ids that
stand for several texts are handled like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import new_work_dir
from ledgerlens.llm import language_id, queries
from ledgerlens.llm.common import free_name, if_small
from ledgerlens.llm.decontamination import find_passages
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.sources.tables import read_table

KEY = "_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose key is among the ids of ``rejected``."""
    keys = rejected.select(F.col("doc_id").alias(KEY)).checkpoint()
    return keyed(docs).join(if_small(keys), KEY, "left_anti").drop(KEY)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without a letter go."""
    model = language_id.train(docs, "text", "lang", language_id.vocabulary_file())
    found = free_name(docs, "language")
    judged = language_id.identify(docs, model, into=found)
    return judged.where(F.col(found)["name"] != language_id.UNKNOWN_LANGUAGE).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id."""
    groups = exact_duplicates(keyed(docs).select(KEY, "text"), doc_id=KEY).checkpoint()
    kept = without(docs, groups.where("not kept"))
    # Rows that repeat both id and text are one document in the groups above.
    repeated = groups.where("kept").join(keyed(docs).groupBy(KEY).count().where("count > 1"), F.col("doc_id") == F.col(KEY), "left_semi")
    repeats = repeated.select(F.col("doc_id").alias(KEY)).checkpoint()
    once = keyed(kept).join(if_small(repeats), KEY, "left_semi").dropDuplicates([KEY]).drop(KEY)
    return without(kept, repeated).unionByName(once)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicates(keyed(docs).select(KEY, "text"), doc_id=KEY)
    return without(docs, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))


def clear_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a benchmark makes up a twentieth or more."""
    found = find_passages(keyed(docs).select(KEY, "text"), read_table(spark, sf_dir, "benchmark"), doc_id=KEY)
    return without(docs, queries.contamination(found).where("contaminated"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents as often as the mix takes them; ``repetition`` counts
    from 1, with underscores in front if the documents have such a column."""
    into = free_name(docs, "mix")
    mixed, times = mix_sources(docs, queries.weights_in_turn, into=into), F.col(into)["times"]
    return mixed.where(times > 0).select(*docs.columns, F.explode(F.sequence(F.lit(1), times)).alias(free_name(docs, "repetition")))


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clear_of_benchmarks),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Each stage's result is
    written as Parquet to the shared work folder and read by the next one."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
