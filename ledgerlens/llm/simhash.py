"""Near duplicates by SimHash, found with pivot distance tables.

A fingerprint has one bit for each of 64 majority votes over the hashes of a
text's word shingles, so texts that share most shingles differ in few bits.
Fingerprints within ``max_distance`` bits must agree on some blocks when the
64 bits are cut into more blocks than that; they meet in a bucket for those
blocks. Inside a bucket a table holds each fingerprint's Hamming distances to
fixed reference fingerprints, the pivots. Two fingerprints can't be closer
than any of their pivot distances differ, which discards nearly all pairs; the
rest are verified bit by bit. Buckets pass on a spanning forest of their links
instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.llm.common import if_small, ship_by_value

ship_by_value(__name__)

HASH_SEED = 42
#: Fingerprints of a bucket that one task compares with each other at most;
#: larger buckets are cut into parts and every two parts meet in one task.
PART_ROWS = 4096
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Shingles whose bits are counted at once, which bounds memory for long texts.
_VOTES = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    n = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8").view(np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _VOTES):
        votes += np.unpackbits(hashes[at : at + _VOTES], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fingerprint"))


def block_masks(distance: int, agreeing: int) -> list[int]:
    """Masks of every choice of ``agreeing`` blocks when 64 bits are cut into
    ``distance + agreeing`` blocks. Two values that differ in at most
    ``distance`` bits agree under at least one mask."""
    count = distance + agreeing
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(blocks, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``a[i]`` and ``b[i]``; every entry points to its root."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        if (low == high).all():
            return roots
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]


def forest(bucket: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``distance`` bits in each bucket:
    each linked fingerprint with the first of its tree."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    bucket, prints, table = bucket[order], prints[order], table[order]
    roots, left, step = np.arange(len(prints)), np.arange(len(prints)), 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        right = left + step
        # Rows are sorted by the first pivot, so a row is done once that differs too much.
        near = (bucket[left] == bucket[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[near], right[near]
        maybe = (np.abs(table[left] - table[right]) <= distance).all(axis=1)
        a, b = left[maybe], right[maybe]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        if close.any():
            roots = merge(roots, a[close], b[close])
    linked = roots != np.arange(len(prints))
    return prints[linked], prints[roots[linked]]


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``)
    whose connected components are those of all pairs within ``distance`` bits."""
    count = prints.count()
    agreeing = next((r for r in (2, 3) if count < 4 << (64 * r // (distance + r))), 4)
    masks = F.array(*map(F.lit, block_masks(distance, agreeing)))
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("masked", "mask")).select(
        "masked", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "fingerprint"
    )
    sizes = keyed.groupBy("masked", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.struct(F.least(mine, o).alias("low"), F.greatest(mine, o).alias("high")))
    units = keyed.join(if_small(sizes), ["masked", "bits"]).select(
        "fingerprint", F.explode(pairs).alias("pair"), "masked", "bits"
    ).select("fingerprint", F.xxhash64("masked", "bits", "pair.low", "pair.high").alias("unit"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"fingerprint": pd.Series(dtype="int64"), "unit": pd.Series(dtype="int64")})
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            last = rows["unit"] == rows["unit"].iloc[-1]
            held, done = rows[last], rows[~last]
            if len(done):
                yield links(done)
        if len(held):
            yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = forest(rows["unit"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return units.repartition("unit").sortWithinPartitions("unit").mapInPandas(compare, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of
    ``links`` (long columns ``a``, ``b``) that is not a root itself.

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours to the smallest one it knows. The number of
    rounds grows with the logarithm of the longest chain, and no step gathers
    the neighbours of a node.
    """
    edges, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        edges = small.distinct().checkpoint()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Words are split at ASCII white space with A-Z lower-cased; a text of fewer
    than ``shingle`` words is one shingle, and texts without words (null too)
    have fingerprint zero. Documents whose fingerprints differ in at most
    ``max_distance`` bits are linked, and links carry on through other
    documents. Returns one row per row of ``docs``: ``doc_id``,
    ``fingerprint`` (long), ``component_id`` (smallest id in the group; null
    only when the group has no other id).
    """
    work_root(docs.sparkSession)
    marked = fingerprints(docs, doc_id, text, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = components(linked_fingerprints(distinct.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
