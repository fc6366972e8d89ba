"""Finding benchmark passages in a corpus with a positional inverted index.

Looking up every word of every test item would touch half the corpus, since
test items are full of common words. So the corpus is counted first, each
window of a test item is anchored on its rarest words, and the index stores
the positions of those words only. Posting lists are intersected after
subtracting each word's offset in its item: an occurrence of a passage is a
set of postings that agree on where the item would begin. The few alignments
that survive are compared word by word with the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.llm.common import if_small, null_safe, words

#: Stands behind the last word of each document; its position is the length.
END = ""


def item_terms(items: DataFrame) -> DataFrame:
    """One row per word of an item: ``key``, ``at`` (0-based), ``term``,
    ``n`` (words of the item)."""
    return items.select("key", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")).select(
        "key", "n", "at", F.xxhash64("word").alias("term")
    )


def corpus_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` occurs in the texts of ``docs``."""
    tokens = docs.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term"))
    return tokens.join(if_small(terms.select("term").distinct()), "term").groupBy("term").agg(F.count(F.lit(1)).alias("uses"))


def rarest_terms(terms: DataFrame, counts: DataFrame, window: int, anchors: int) -> DataFrame:
    """The rows of ``terms`` that are among the ``anchors`` rarest words of any
    window of ``window`` words of their item."""
    last_start = F.greatest(F.col("n") - window, F.lit(0))
    starts = F.sequence(F.greatest(F.col("at") - window + 1, F.lit(0)), F.least(F.col("at"), last_start))
    rated = terms.join(counts, "term", "left").select("*", F.explode(starts).alias("start"))
    by_window = Window.partitionBy("key", "start").orderBy(F.coalesce("uses", F.lit(0)), "at")
    return rated.withColumn("rank", F.row_number().over(by_window)).where(F.col("rank") <= anchors).select("key", "n", "at", "term").distinct()


def posting_lists(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of ``terms``: ``term``, ``doc``, ``at``. The end of
    each document is stored as the position of the term ``END``."""
    ended = docs.select("doc", F.posexplode(F.array_append("words", F.lit(END))).alias("at", "word"))
    wanted = terms.select("term").union(terms.sparkSession.range(1).select(F.xxhash64(F.lit(END)))).distinct()
    return ended.select(F.xxhash64("word").alias("term"), "doc", "at").join(if_small(wanted), "term")


def find_passages(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = 13, anchors: int = 3,
) -> DataFrame:
    """Exact occurrences of test passages in documents.

    A passage is any ``window`` consecutive words of an item, or the whole item
    when it is shorter. Words are runs of ASCII-lower-cased letters, digits and
    non-ASCII characters. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words`` and ``hits``, an array of structs of ``item`` (the item's id as
    string, a null id being empty), ``start`` (0-based word of the document)
    and ``length``. A null or empty text has no words and no hits; an item
    without words matches nothing. Repeated ids and extra columns do no harm:
    every row is judged by its own text.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc"), words(F.col(text)).alias("words"))
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), words(F.col(item_text)).alias("words"))
    # Items may share an id or have none, so each is known by its id and words.
    items = items.where(F.size("words") > 0).distinct().withColumn("key", F.xxhash64("item", "words"))
    terms = item_terms(items)
    anchored = rarest_terms(terms, corpus_counts(docs, terms), window, anchors).checkpoint()
    index = posting_lists(docs, anchored).checkpoint()

    shifted = index.join(if_small(anchored), "term").select("doc", "key", (index["at"] - anchored["at"]).alias("begin"), "n")
    aligned = (
        shifted.groupBy("doc", "key", "begin", "n").agg(F.count(F.lit(1)).alias("agree"))
        .where(F.col("agree") >= F.least(F.lit(anchors), "n"))
        .join(items, "key")
        .groupBy("doc").agg(F.collect_set(F.struct("item", "begin", "words")).alias("aligned"))
        .checkpoint()
    )
    suspects = aligned.select("doc")
    lengths = index.where(F.col("term") == F.xxhash64(F.lit(END))).select("doc", F.col("at").cast("long").alias("n_words"))
    clean = null_safe(lengths, suspects, ["doc"], "left_anti")

    def occurrences(a):
        length = F.least(F.lit(window), F.size(a["words"]))
        same = lambda i: (a["begin"] + i >= 0) & (
            F.slice("words", F.greatest(a["begin"] + i, F.lit(0)) + 1, length) == F.slice(a["words"], i + 1, length)
        )
        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size(a["words"]) - length), same),
            lambda i: F.struct(a["item"].alias("item"), (a["begin"] + i).alias("start"), length.alias("length")),
        )

    # Only the texts of suspects are shuffled to meet their alignments.
    judged = null_safe(null_safe(docs, if_small(suspects), ["doc"], "left_semi"), aligned, ["doc"]).select(
        F.col("doc").alias("doc_id"), F.size("words").cast("long").alias("n_words"), F.flatten(F.transform("aligned", occurrences)).alias("hits")
    )
    none = F.lit(None).cast(judged.schema["hits"].dataType)
    return judged.unionByName(clean.select(F.col("doc").alias("doc_id"), "n_words", F.coalesce(none, F.array()).alias("hits")))
