"""Column selection and record cleaning.

- ``drop_if_present``: drop a deny list, ignoring names the table lacks.
- ``drop_columns``: drop names that must exist; a missing one is an error.
- ``features_and_target``: target first, then every other column but keys.
- ``fill_numeric_nulls``: zero-fill numeric columns only.
- ``cast_columns``: tolerant text-to-number casts by name.
- ``keep_labeled``: keep rows whose label casts to a usable integer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.functions.numbers import text_to_float, text_to_int

# Normalised names the order stream's clean stage removes: every descriptive
# field of an order line, plus the leftover index columns of the export.
ORDER_DENY_LIST = (
    "ship_mode", "segment", "country", "city", "state", "region", "category",
    "sub-category", "product_name", "order_id", "order_date", "ship_date",
    "customer_id", "product_id", "customer_name", "unnamed:_0", "unnamed:_0.1",
)

# Columns the exploratory report never uses: identifiers and names, the postal
# code, then city and region.
REPORT_UNUSED_COLUMNS = (
    "row_id", "order_id", "customer_id", "country", "product_id", "product_name",
    "customer_name", "postal_code", "city", "region",
)


def drop_if_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop each listed column the table has; absent names are ignored.
    Names are matched literally, so dotted or hyphenated names work."""
    deny = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in deny])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns; raises when any of them is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return drop_if_present(df, names)


def features_and_target(df: DataFrame, target: str, exclude: Sequence[str] = ()) -> DataFrame:
    """The target column first, then all other columns except ``exclude``,
    in table order."""
    if target not in df.columns:
        raise ValueError(f"target {target!r} not found")
    feats = [c for c in df.columns if c != target and c not in set(exclude)]
    return df.select(target, *feats)


def feature_names(df: DataFrame, target: str, exclude: Sequence[str] = ()) -> list[str]:
    return [c for c in df.columns if c != target and c not in set(exclude)]


def fill_numeric_nulls(df: DataFrame, value: float = 0, exclude: Sequence[str] = ()) -> DataFrame:
    """Replace nulls with ``value`` in numeric columns only; text columns and
    the excluded ones (such as a label) keep their nulls."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]
    return df.fillna(value, subset=numeric) if numeric else df


def cast_columns(df: DataFrame, ints: Sequence[str] = (), floats: Sequence[str] = ()) -> DataFrame:
    """Cast text columns in place: ``ints`` to 32-bit ints (through a double,
    truncated toward zero) and ``floats`` to 32-bit floats; junk gives null."""
    changes = {c: text_to_int(c) for c in ints}
    changes.update({c: text_to_float(c) for c in floats})
    return df.withColumns(changes) if changes else df


def keep_labeled(df: DataFrame, label: str, allowed: Sequence[int] | None = None) -> DataFrame:
    """Cast ``label`` to int as ``cast_columns`` does and keep rows where it is
    not null (and, when given, one of ``allowed``)."""
    out = df.withColumn(label, text_to_int(label)) if not _is_int(df, label) else df
    cond = F.col(label).isNotNull()
    if allowed is not None:
        cond = cond & F.col(label).isin(list(allowed))
    return out.where(cond)


def _is_int(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("integer", "long", "short", "byte")
