"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything in ASCII but digits and lower-case letters separates words.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Rows of a few fixed-width columns that may be sent to every executor:
#: at most some 100 MB.
BROADCAST_ROWS = 1_000_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so other letters keep their spelling."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text: runs of lower-cased letters, digits and non-ASCII
    characters. A null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, which
    are counted first; a larger table is left to a shuffled join. Use it on
    tables of fixed-width columns whose rows are cheap to compute again."""
    return F.broadcast(df) if df.count() <= max_rows else df


def null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; the keys of ``left`` stay."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    cond = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])


def ship_by_value(module: str) -> None:
    """Send the functions of ``module`` to executors inside the tasks, so the
    package need not be installed there."""
    register_pickle_by_value(sys.modules[module])


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of ``key``: the
    same rows however the table is split, and all of a smaller table."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit(23), key), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1.0))


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as make it new to ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
