"""Column and field name normalisation.

Export headers such as ``Row ID`` or ``Sub-Category`` become ``row_id`` and
``sub-category``: lower case, each space replaced by '_', every other
character kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    return name.lower().replace(" ", "_")


def normalize_key(c: Column) -> Column:
    """The same rule as an expression, for map keys of decoded messages."""
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column by ``normalize_name``; fails when two names collide."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for orig, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {orig!r} both normalise to {new!r}")
        seen[new] = orig
    return df.toDF(*names)
