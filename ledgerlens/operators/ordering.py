"""Exact ranks and running totals without funnelling a table into one task.

A window with ``partitionBy(g).orderBy(v)`` puts every row of a group into one
task, and an unpartitioned window puts the whole table there. When one group
holds a third of all rows that task never finishes. The primitives here
keep the work spread out:

``with_positions``
    Range-partitions rows on (group, order) keys, so Spark's sampled range
    boundaries split a hot group over many tasks, sorts each partition, and
    numbers rows locally. A second, tiny aggregate of row counts per
    (partition, group) yields each partition's offset within its group; one
    join adds it. Result: the exact 0-based position of every row in its
    group plus the group size. One shuffle of the data, written once to the
    checkpoint folder so both branches agree on the partitions.

``running_counts``
    Running totals of a count column within groups, spread out in the same way.

``running_values``
    Running sums, minima and maxima within groups, spread out in the same way.

``running_sums``
    Cuts the order key into ranges of about a million rows at quantiles of a
    small random sample, computes in-range running sums with a window
    partitioned by range (one shuffle), and adds the totals of all earlier
    ranges from a small table whose size is the number of ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import shuffle_partitions, work_root

POS = "_pos"
SIZE = "_size"
UPTO = "_upto"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "inner")
    return joined.drop(*[right[k] for k in keys])


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (0-based position of the row within its group in
    ``order_by`` order) and ``_size`` (rows in the group).

    Rows that tie on every ordering key get consecutive positions in an
    unspecified order, so callers order by enough keys to make ties
    interchangeable. ``order_by`` holds plain ascending columns or sort
    expressions; ``group_by`` names columns (a null group is a group).
    """
    spark = df.sparkSession
    n_parts = num_partitions or shuffle_partitions(spark)
    group_cols = [F.col(g) for g in group_by]
    keys = group_cols + list(order_by)
    # The numbering and counting branches must see the same partitions.
    # Range boundaries come from sampling the input, whose partitioning and
    # order can differ between two evaluations (adaptive execution may plan
    # them apart), so the range-partitioned rows are written once to the
    # checkpoint folder and both branches read that copy.
    work_root(spark)
    ranged = df.repartitionByRange(n_parts, *keys).checkpoint(eager=True)

    # Local row number inside each sorted partition: the low 33 bits of the
    # monotonically increasing id count rows of the partition in order.
    numbered = (
        ranged.sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33),
        )
    )

    counts = ranged.groupBy(F.spark_partition_id().alias("_pid"), *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.unboundedPreceding
    if group_by:
        by_group = Window.partitionBy(*group_by).orderBy("_pid")
        by_part = Window.partitionBy("_pid").orderBy(*[F.col(g).asc_nulls_first() for g in group_by])
        offsets = counts.select(
            "_pid",
            *group_by,
            F.coalesce(F.sum("_cnt").over(by_group.rowsBetween(before, -1)), F.lit(0)).alias("_goff"),
            F.coalesce(F.sum("_cnt").over(by_part.rowsBetween(before, -1)), F.lit(0)).alias("_start"),
            F.sum("_cnt").over(Window.partitionBy(*group_by)).alias(SIZE),
        )
        # At most (partitions + groups) rows; AQE broadcasts it when small.
        joined = _null_safe_join(numbered, offsets, ["_pid", *group_by])
    else:
        whole = Window.orderBy("_pid")
        offsets = counts.select(
            "_pid",
            F.coalesce(F.sum("_cnt").over(whole.rowsBetween(before, -1)), F.lit(0)).alias("_goff"),
            F.lit(0).cast("long").alias("_start"),
            F.sum("_cnt").over(Window.partitionBy()).alias(SIZE),
        )
        # Exactly one row per partition: a proven bound, so broadcast it.
        joined = numbered.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(POS, F.col("_goff") + F.col("_local") - F.col("_start")).drop(
        "_pid", "_local", "_goff", "_start"
    )


def running_counts(df: DataFrame, count: str, order_by: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``_upto``, the sum of column ``count`` over the group's rows up to and
    including this one in ascending ``order_by`` order, in which no two rows of
    a group tie."""
    work_root(df.sparkSession)
    # Written once, as two evaluations could cut the ranges differently.
    ranged = df.repartitionByRange(*group_by, *order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.unboundedPreceding
    local = F.sum(count).over(Window.partitionBy("_range", *group_by).orderBy(*order_by).rowsBetween(before, 0))
    totals = ranged.groupBy("_range", *group_by).agg(F.sum(count).alias("_total"))
    earlier = F.sum("_total").over(Window.partitionBy(*group_by).orderBy("_range").rowsBetween(before, -1))
    offsets = totals.select("_range", *group_by, F.coalesce(earlier, F.lit(0)).alias("_offset"))
    joined = _null_safe_join(ranged.withColumn("_local", local), offsets, ["_range", *group_by])
    return joined.withColumn(UPTO, F.col("_offset") + F.col("_local")).drop("_range", "_local", "_offset")


def running_values(df: DataFrame, figures: Mapping[str, tuple[str, Column]], order_by: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Add running figures over each group's rows up to and including this one,
    in ascending ``order_by`` order, in which no two rows of a group tie.
    ``figures`` maps new columns to "sum", "min" or "max" and what they take."""
    work_root(df.sparkSession)
    kinds = {name: {"sum": F.sum, "min": F.min, "max": F.max}[kind] for name, (kind, _) in figures.items()}
    merged = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + b, "min": F.least, "max": F.greatest}
    valued = df.select("*", *[value.alias(f"_v_{name}") for name, (_, value) in figures.items()])
    # Written once, as two evaluations could cut the ranges differently.
    ranged = valued.repartitionByRange(*group_by, *order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.unboundedPreceding
    here = Window.partitionBy("_range", *group_by).orderBy(*order_by).rowsBetween(before, 0)
    local = ranged.select("*", *[add(f"_v_{name}").over(here).alias(f"_l_{name}") for name, add in kinds.items()])
    totals = ranged.groupBy("_range", *group_by).agg(*[add(f"_v_{name}").alias(f"_t_{name}") for name, add in kinds.items()])
    earlier = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(before, -1)
    offsets = totals.select("_range", *group_by, *[add(f"_t_{name}").over(earlier).alias(f"_o_{name}") for name, add in kinds.items()])
    joined = _null_safe_join(local, offsets, ["_range", *group_by])
    return joined.select(*df.columns, *[merged[kind](F.col(f"_o_{name}"), F.col(f"_l_{name}")).alias(name) for name, (kind, _) in figures.items()])


ROWS_PER_RANGE = 1_000_000
SAMPLE_PER_RANGE = 50


def range_cuts(df: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE, max_ranges: int | None = None) -> list[float]:
    """Cut points splitting numeric column ``key`` into ranges of about
    ``rows_per_range`` rows: none for small inputs, otherwise quantiles of a
    random sample of about 50 keys per range (the sample, bounded by the range
    count, is the only data that reaches the driver)."""
    n = df.count()
    cap = max_ranges or 4 * shuffle_partitions(df.sparkSession)
    num_ranges = min(cap, -(-n // rows_per_range))
    if num_ranges <= 1:
        return []
    fraction = min(1.0, SAMPLE_PER_RANGE * num_ranges / n)
    keys = sorted(
        r[0] for r in df.select(F.col(key).cast("double")).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=17).collect()
    )
    if not keys:
        return []
    cuts = {keys[min(len(keys) - 1, (i * len(keys)) // num_ranges)] for i in range(1, num_ranges)}
    return sorted(cuts)


def running_sums(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    sums: dict[str, Column],
    count_col: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add running (inclusive) sums in ``order_by`` order over the whole table.

    ``key`` is the leading numeric ordering column; rows are cut into ranges of
    it, so ``order_by`` must start with ``key`` ascending. ``sums`` maps output
    names to the expressions to accumulate; ``count_col`` names an optional
    running row count. Rows tied on all of ``order_by`` are accumulated in an
    unspecified order among themselves.
    """
    cuts = range_cuts(df, key, rows_per_range)
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        src = df.withColumn("_rkey", F.col(key).cast("double"))
        bucketed = Bucketizer(splits=splits, inputCol="_rkey", outputCol="_range", handleInvalid="keep").transform(src)
    else:
        bucketed = df.withColumn("_range", F.lit(0.0))

    values = dict(sums)
    if count_col:
        values[count_col] = F.lit(1).cast("long")
    staged = bucketed.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])

    in_range = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        "*", *[F.sum(f"_v_{n}").over(in_range).alias(f"_l_{n}") for n in values]
    )
    totals = staged.groupBy("_range").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in values]
    )
    # One row per range, bounded by the range count chosen above.
    out = local.join(F.broadcast(offsets), "_range")
    out = out.select(
        *df.columns, *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(n) for n in values]
    )
    return out


def sequence_numbers(df: DataFrame, key: str, order_by: Sequence[Column], seq_col: str = "seq") -> DataFrame:
    """Number rows 0..n-1 in ``order_by`` order (which must start with the
    numeric column ``key`` ascending): a running row count over sampled key
    ranges, so each row's range is a pure function of its key and the table
    is shuffled once."""
    counted = running_sums(df, key, order_by, {}, count_col="_seq1")
    return counted.withColumn(seq_col, F.col("_seq1") - 1).drop("_seq1")


def seeded_hash32(seed: int, key: Column) -> Column:
    """A portable 32-bit hash of ``key`` for seed ``seed``: the first 8 hex
    digits of md5('<seed>:<key>') as an integer. Depends only on the seed and
    the key, never on partitioning or other rows."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_row_hash(seed: int, cols: Sequence[str]) -> Column:
    """A 64-bit hash of a whole row's values for seed ``seed``."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
