"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own characters say so, which makes equal stretches
give equal chunks wherever they stand. Each chunk is named by its SHA-256, and
the names are verified over the whole corpus: chunks of one name must agree in
length and in a second, independent hash. A text is then the ordered list of
its chunk names, its recipe, and two texts are equal when their recipes are.
Only recipes are shuffled; the texts themselves are read once and never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import work_root

#: White space other than one single space, which is what needs replacing.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: A chunk ends at the first space behind one of a few characters after 512
#: characters; text without such a place is cut at 4096.
CHUNK = r"(?s).{511,4095}?[dkty.] |.{1,4096}"


def one_space(text: Column) -> Column:
    """``text`` with every run of white space turned into one space; null
    counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def chunk_recipes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_sha256`` of the text
    with even white space, and ``recipe``, its chunks in order as structs of
    ``name`` (SHA-256), ``witness`` (XXH64) and ``length``. An empty text has
    an empty recipe."""
    even = docs.select(F.col(doc_id).alias("doc_id"), one_space(F.col(text)).alias("even"))
    chunks = F.regexp_extract_all("even", F.lit(CHUNK), F.lit(0))
    named = F.transform(
        chunks,
        lambda c: F.struct(F.unhex(F.sha2(c, 256)).alias("name"), F.xxhash64(c).alias("witness"), F.length(c).alias("length")),
    )
    return even.select("doc_id", F.sha2("even", 256).alias("text_sha256"), named.alias("recipe"))


def chunk_index(recipes: DataFrame) -> DataFrame:
    """One row per chunk name with the number of times it is used, its length
    and ``verified``: whether all its uses agree in length and second hash."""
    uses = recipes.select(F.explode("recipe").alias("c")).select("c.*")
    return uses.groupBy("name").agg(
        F.count(F.lit(1)).alias("uses"),
        F.max("length").alias("length"),
        ((F.min("length") == F.max("length")) & (F.min("witness") == F.max("witness"))).alias("verified"),
    )


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents of equal text and say which one stays.

    Texts are equal when identical after every run of ASCII white space became
    one space; null counts as empty. Returns one row per document: ``doc_id``,
    ``keep_id`` (smallest id of its group), ``group_size`` (rows in the group),
    ``kept``, ``text_sha256``. Rows that repeat both id and text are one
    document and give one row, though ``group_size`` counts them. A null id is
    kept only when no other id has the text. Columns besides the two named
    ones are ignored.
    """
    work_root(docs.sparkSession)
    recipes = chunk_recipes(docs, doc_id, text).checkpoint()
    if not chunk_index(recipes).where(~F.col("verified")).isEmpty():
        raise ValueError("two different chunks share one SHA-256 name, so equal recipes would not prove equal texts")
    documents = (
        recipes.withColumn("names", F.col("recipe")["name"])
        .groupBy("doc_id", "names", "text_sha256")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    groups = documents.groupBy("names").agg(F.min("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    return documents.join(groups, "names").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
