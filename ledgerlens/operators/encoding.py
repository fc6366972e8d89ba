"""Dummy (0/1) encoding of text columns.

Each text column becomes one int column ``<column>_<value>`` per distinct
non-null value as stored, except the smallest in binary order; a null gives
zeros in all of them. Numeric columns pass through. Levels are found in one
distributed distinct pass; the level lists reach the driver, because they are
the schema of the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column."""
    if not cols:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols]))
    found = df.select(pairs.alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    rows = found.collect()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        out[r["c"]].append(r["v"])
    # Binary (code point) order, as Spark and DuckDB compare strings.
    return {c: sorted(vs, key=lambda s: s.encode("utf-8")) for c, vs in out.items()}


def dummy_columns(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """The encoded table and the names of its numeric columns in order
    (pass-through numbers first, then dummies column by column)."""
    cols = list(cols) if cols is not None else text_columns(df)
    lv = levels(df, cols)
    passthrough = [c for c in df.columns if c not in set(cols)]
    dummies = []
    for c in cols:
        for v in lv[c][1:]:
            dummies.append(F.col(c).eqNullSafe(F.lit(v)).cast("int").alias(f"{c}_{v}"))
    out = df.select(*[F.col(f"`{c}`") for c in passthrough], *dummies)
    return out, out.columns


def distinct_names(names: Sequence[str]) -> list[str]:
    """``names`` with a number behind those that differ from an earlier one
    only in case, which Spark would take for the same column."""
    used: set[str] = set()
    out = []
    for name in names:
        free, n = name, 1
        while free.lower() in used:
            n += 1
            free = f"{name}_{n}"
        used.add(free.lower())
        out.append(free)
    return out


def dummy_encode(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Text columns (all of them by default) as 0/1 dummy columns."""
    out, names = dummy_columns(df, cols)
    return out.toDF(*distinct_names(names))
