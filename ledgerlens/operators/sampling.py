"""Reproducible row order and splits.

Both depend only on a seed and the row (or its key), never on partitioning,
task count or the other rows, so reruns on a resized cluster agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import seeded_hash32, seeded_row_hash, sequence_numbers

_HASH_RANGE = 1 << 32


def shuffle_rows(df: DataFrame, seed: int, seq_col: str = "seq") -> DataFrame:
    """Every row once, numbered 0..n-1 in a random order fixed by ``seed``
    and the row's values (a seeded 64-bit row hash, ties broken by the values
    themselves). The hash is uniform, so sampled hash ranges balance the
    numbering over tasks; the table is shuffled once."""
    cols = df.columns
    keyed = df.withColumn("_h", seeded_row_hash(seed, cols))
    ranked = sequence_numbers(keyed, "_h", [F.col("_h").asc(), *[F.col(c).asc() for c in cols]], "_seq")
    return ranked.select(F.col("_seq").cast("long").alias(seq_col), *cols)


def split_label(key_col: str, seed: int, train_fraction: float = 0.7) -> F.Column:
    """'train' or 'test' for a key: its seeded 32-bit hash falls below
    ``train_fraction`` of the hash range for training rows."""
    threshold = int(round(train_fraction * _HASH_RANGE))
    return F.when(seeded_hash32(seed, F.col(key_col)) < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key_col: str, seed: int = 42, train_fraction: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete train and test parts of ``df`` by key hash."""
    tagged = df.withColumn("_split", split_label(key_col, seed, train_fraction))
    train = tagged.where(F.col("_split") == "train").drop("_split")
    test = tagged.where(F.col("_split") == "test").drop("_split")
    return train, test
