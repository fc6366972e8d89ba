"""Figures that show where and when a model on the order stream gets worse.

All of them are worked out on messages that the stream stages have stored, in
the order of their offsets. So they don't depend on how messages fell into
micro-batches, and nothing that follows a sequence needs it in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import running_values
from ledgerlens.streaming.metrics import SUM_TYPE

LATE = "INTERVAL '1' HOUR"
#: What an error may exceed the mean by before the drift grows, and the drift
#: in means at which the alarm goes off.
TOLERANCE, ALARM = 1.1, 50
NUMBER_TYPE = "decimal(18,4)"


def error_columns(n: Column | str = "n") -> list[Column]:
    """Mean squared and mean absolute error from the sums of ``error_sums``."""
    n = F.col(n) if isinstance(n, str) else n
    return [F.when(n > 0, F.col(total).cast("double") / n).alias(name) for total, name in (("_sq", "mse"), ("_ab", "mae"))]


def error() -> Column:
    return F.col("prediction") - F.col("sales")


def error_sums(where: Column | None = None) -> list[Column]:
    """Exact sums of squared and absolute errors, as aggregates."""
    kept = lambda value: value.cast(SUM_TYPE) if where is None else F.when(where, value.cast(SUM_TYPE))
    return [F.sum(kept(error() * error())).alias("_sq"), F.sum(kept(F.abs(error()))).alias("_ab")]


def windowed_errors(messages: DataFrame) -> DataFrame:
    """Errors per clock hour. ``messages`` holds all messages of a topic; those
    with a ``prediction`` count. A message is late when one at a lower offset of
    its partition has a timestamp over an hour above its own; late messages are
    counted apart and leave the errors alone."""
    seen = running_values(messages, {"_latest": ("max", F.col("timestamp"))}, ["offset"], ["partition"])
    scored = seen.where("prediction IS NOT NULL").withColumn("_late", F.col("timestamp") < F.col("_latest") - F.expr(LATE))
    hours = scored.groupBy(F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour")).agg(
        F.count_if(~F.col("_late")).alias("n"), F.count_if("_late").alias("n_late"), *error_sums(~F.col("_late"))
    )
    return hours.select("day", "hour", "n", *error_columns(), "n_late")


def drift(scored: DataFrame) -> DataFrame:
    """Running errors of each partition after every scored message, and how far
    errors have drifted above them.

    The drift adds up what each absolute error exceeds ``TOLERANCE`` times the
    running mean by, and never falls below 0. That is the sum so far less the
    least sum before it, so partial results of a partition can be merged."""
    exact = {"_sq": error() * error(), "_ab": F.abs(error())}
    sums = {name: ("sum", value.cast(SUM_TYPE)) for name, value in exact.items()} | {"n": ("sum", F.lit(1).cast("long"))}
    means = running_values(scored, sums, ["offset"], ["partition"]).select("partition", "offset", "n", *error_columns(), F.abs(error()).alias("_error"))
    excess = (F.col("_error") - TOLERANCE * F.col("mae")).cast(SUM_TYPE)
    summed = running_values(means, {"_sum": ("sum", excess)}, ["offset"], ["partition"])
    lowest = running_values(summed, {"_least": ("min", F.col("_sum"))}, ["offset"], ["partition"])
    risen = (F.col("_sum") - F.least("_least", F.lit(0))).cast("double")
    return lowest.select("partition", "offset", "n", "mse", "mae", risen.alias("drift"), (risen > ALARM * F.col("mae")).alias("alarm"))


def latest_of_each(rows: DataFrame, key: str) -> DataFrame:
    """Of the rows with one ``key`` the latest message: by timestamp, then
    partition, then offset. Rows without a key are left out."""
    order = F.struct("timestamp", "partition", "offset")
    latest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*rows.columns), order).alias("_row"))
    return latest.select("_row.*")


def error_drilldown(scored: DataFrame, lines: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Errors by the attributes of the order line that each message is about.
    Each line counts once, by its latest message. Lines that ``lines`` lacks
    count under null in every dimension."""
    attributes = lines.select("row_id", *dimensions).groupBy("row_id").agg(F.first(F.struct(*dimensions)).alias("_line"))
    known = latest_of_each(scored, "row_id").join(attributes, "row_id", "left")
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"_line.{d}").alias("value")) for d in dimensions])
    each = known.select("sales", "prediction", F.inline(values)).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), *error_sums(), F.sum(error().cast(SUM_TYPE)).alias("_bias")
    )
    return each.select("dimension", "value", "n", *error_columns(), (F.col("_bias").cast("double") / F.col("n")).alias("bias"))


def least_squares(n: int, sums: Sequence[Fraction], products: Sequence[Sequence[Fraction]]) -> list[float]:
    """Intercept and slopes of the linear function with the least squared error,
    from exact sums of the columns (the target last) and of their products. Its
    slopes are 0 when several functions are equally good."""
    size = len(sums) - 1
    rows = [[products[i][j] - sums[i] * sums[j] / n for j in range(size + 1)] for i in range(size)]
    for i in range(size):
        pivot = next((k for k in range(i, size) if rows[k][i]), None)
        if pivot is None:
            return [float(sums[-1] / n)] + [0.0] * size
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(size):
            if k != i:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    slopes = [row[-1] for row in rows]
    return [float(x) for x in (sums[-1] / n - sum(s * m / n for s, m in zip(slopes, sums)), *slopes)]


def day_sums(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """What each day adds to the model: its number of records, and exact sums of
    ``columns`` and of their products. Days can be added up in any order."""
    exact = [F.coalesce(F.col(c), F.lit(0)).cast(NUMBER_TYPE) for c in columns]
    products = [F.sum(exact[i] * exact[j]).alias(f"p{i}_{j}") for i in range(len(exact)) for j in range(i, len(exact))]
    day = F.to_date("timestamp").alias("day")
    return records.groupBy(day).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(exact)], *products)


def daily_models(sums: DataFrame, features: Sequence[str]) -> DataFrame:
    """For each day of ``day_sums`` the linear function learned from all earlier
    days, with ``n_learned`` records. There is one row per day, which is all
    that reaches the driver."""
    size, models, known = len(features) + 1, [], {}
    for row in sorted(sums.collect(), key=lambda r: r["day"]):
        n, s = known.get("n", 0), [Fraction(known.get(f"s{i}", 0)) for i in range(size)]
        products = [[Fraction(known.get(f"p{min(i, j)}_{max(i, j)}", 0)) for j in range(size)] for i in range(size)]
        models.append((row["day"], n, *(least_squares(n, s, products) if n else [None] * size)))
        known = {k: known.get(k, 0) + Fraction(v) for k, v in row.asDict().items() if k != "day"}
        known["n"] = int(known["n"])
    return sums.sparkSession.createDataFrame(models, f"day date, n_learned long, intercept double, {', '.join(f'w_{f} double' for f in features)}")


def learning_errors(records: DataFrame, models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Errors of each day's records under the model of ``daily_models`` for that
    day."""
    terms = [F.col(f"w_{f}") * F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    joined = records.withColumn("day", F.to_date("timestamp")).join(F.broadcast(models), "day")  # one row per day
    predicted = joined.withColumn("prediction", sum(terms, F.col("intercept")))
    days = predicted.groupBy("day", "n_learned").agg(F.count(F.lit(1)).alias("n"), *error_sums())
    return days.select("day", "n_learned", "n", *error_columns(F.when(F.col("n_learned") > 0, F.col("n"))))
