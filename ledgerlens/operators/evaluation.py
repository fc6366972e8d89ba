"""Model quality measures computed as distributed jobs.

- ``roc_auc``: exact, unbinned area under the ROC curve (the probability that
  a random positive outscores a random negative, ties counting one half).
- ``running_errors``: cumulative MSE and MAE after each record in sequence
  order, the batch form of the stream's running metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.operators.ordering import running_sums

# Fixed-point type for accumulated errors.
SUM_TYPE = "decimal(38,10)"


def roc_auc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """One row: n_pos, n_neg and auc over rows with label 0 or 1 and a
    non-null score; auc is null when either class is empty.

    Rows are first collapsed to one row per distinct score (partial
    aggregation), then negatives below each score are accumulated with
    range-cut running sums, so no single task sorts the table."""
    lab = F.col(label_col)
    base = df.where(lab.isin(0, 1) & F.col(score_col).isNotNull()).select(
        lab.cast("int").alias("_y"), F.col(score_col).cast("double").alias("_s")
    )
    per = base.groupBy("_s").agg(
        F.count_if(F.col("_y") == 1).cast("long").alias("_pos"),
        F.count_if(F.col("_y") == 0).cast("long").alias("_neg"),
    )
    # Accumulating reads the table several times; the scores are computed once.
    work_root(df.sparkSession)
    per = per.checkpoint()
    cum = running_sums(per, "_s", [F.col("_s").asc()], {"_cneg": F.col("_neg")})
    below = F.col("_cneg") - F.col("_neg")
    # Twice the U statistic, in exact integer arithmetic.
    twice_u = F.col("_pos").cast("decimal(38,0)") * (2 * below + F.col("_neg")).cast("decimal(38,0)")
    agg = cum.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.sum(twice_u).alias("_u2"),
    )
    denom = (F.lit(2) * F.col("n_pos") * F.col("n_neg")).cast("double")
    return agg.select(
        "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u2").cast("double") / denom).alias("auc"),
    )


def running_errors(
    df: DataFrame,
    seq_col: str,
    target: Column | str,
    prediction: Column | str,
) -> DataFrame:
    """Cumulative metrics in ``seq_col`` order over rows with a non-null
    target: n (1-based position), the sequence value, mse and mae over the
    first n rows."""
    t = F.col(target) if isinstance(target, str) else target
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    scored = df.select(F.col(seq_col), t.cast("double").alias("_t"), p.cast("double").alias("_p")).where(
        F.col("_t").isNotNull()
    )
    err = F.col("_t") - F.col("_p")
    # Fixed-point sums: exact, so the series does not depend on how rows are
    # cut into ranges, and matches the stream's running metrics.
    cum = running_sums(
        scored, seq_col, [F.col(seq_col).asc()],
        {"_sq": (err * err).cast(SUM_TYPE), "_ab": F.abs(err).cast(SUM_TYPE)}, count_col="n",
    )
    return cum.select(
        F.col("n").cast("long").alias("n"), seq_col,
        (F.col("_sq").cast("double") / F.col("n")).alias("mse"), (F.col("_ab").cast("double") / F.col("n")).alias("mae"),
    )
