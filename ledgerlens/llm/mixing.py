"""Mixing sources to target weights by capped water-filling.

Every source wants a share of the mix in proportion to its weight, but no
source is repeated more often than a fixed number of epochs. Sources that hit
that cap are clamped there, and what they leave is shared out again among the
others by weight until no source is above its cap. Each source then takes all
its documents as many whole times as fit, and one more seeded selection of
documents for the fraction that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.llm.common import SPACE, if_small, null_safe

#: Steps into which the seeded order of a source is cut when its fraction is
#: selected; the selection is exact to half of the smallest step left out.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACE.replace("[", "[^"))), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: int, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``:
    the units each source gives to a mix of ``total`` units. No target is above
    ``max_epochs`` times the source's size; the excess goes to the other
    sources by weight. When all sources are capped the mix stays smaller."""
    cap = F.col("source_size") * F.lit(max_epochs)
    clamped, level = -1, 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        now = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")).cast("double"))
        ).first()
        if now[0] == clamped or not now[2]:
            break
        clamped, level = now[0], (total - (now[1] or 0.0)) / now[2]
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if now[2] else cap)


def fill_up(steps: Column, room: Column) -> Column:
    """Choose from ``steps``, an array of structs of ``step`` and ``size`` in
    order, what fits into ``room``. A step too large for what is left is passed
    over and later ones fill the gap; the smallest one passed over is taken in
    the end if that comes closer.

    Returns a struct of ``turns``, the steps at which taking starts and stops
    in turn, and ``last``, the step taken in the end or null."""
    start = F.struct(
        room.cast("double").alias("room"), F.lit(False).alias("taking"), F.array().cast("array<int>").alias("turns"),
        F.lit(None).cast("struct<size:bigint,step:int>").alias("passed"),
    )

    def add(state: Column, step: Column) -> Column:
        # Steps without words go with the one before them.
        takes = F.when(step["size"] > 0, step["size"] <= state["room"]).otherwise(state["taking"])
        passed = F.when(~takes & (step["size"] > 0), F.struct(step["size"].alias("size"), step["step"].alias("step")))
        return F.struct(
            (state["room"] - F.when(takes, step["size"]).otherwise(0)).alias("room"), takes.alias("taking"),
            F.when(takes == state["taking"], state["turns"]).otherwise(F.array_append(state["turns"], step["step"])).alias("turns"),
            F.least(state["passed"], passed).alias("passed"),
        )

    closer = lambda s: F.when(s["passed"]["size"] < 2 * s["room"], s["passed"]["step"])
    return F.aggregate(steps, start, add, lambda s: F.struct(s["turns"].alias("turns"), closer(s).alias("last")))


def mix_sources(
    docs: DataFrame, weights, doc_id: str = "doc_id", source: str = "source", text: str = "text", max_epochs: float = 3.0, seed: int = 11, into: str = "mix"
) -> DataFrame:
    """Add to every document how often the mix takes it.

    ``weights`` maps a table of ``source`` and ``source_size`` (words, one row
    per source, null being a source) to the same table with a positive
    ``weight``. The mix is as large as all documents together. Returns the rows
    and columns of ``docs`` plus one struct column ``into`` with ``size`` (words
    of the text), ``source_size``, ``target`` (words wanted from the source)
    and ``times`` (0 to ``max_epochs``). A document is taken whole or not at
    all in each repetition. The choice depends on ``seed`` and the ids and
    texts alone, so reruns agree; rows that repeat both are chosen together. A
    column of ``docs`` that is itself called ``into`` is replaced.
    """
    columns = docs.columns
    docs = docs.withColumnsRenamed({c: f"_given_{c}" for c in columns})
    doc_id, source, text = (f"_given_{c}" for c in (doc_id, source, text))
    work_root(docs.sparkSession)
    step = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(STEPS)).cast("int")
    sized = docs.select("*", F.struct(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), step.alias("step")).alias("_mix"))
    steps = sized.groupBy("_mix.source", "_mix.step").agg(F.sum("_mix.size").alias("size")).checkpoint()
    per_source = steps.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights(per_source).checkpoint()
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = fill_targets(weighted, total, max_epochs).withColumn("whole", F.floor(epochs).cast("int"))
    # A source has at most STEPS steps, however many documents it holds.
    in_order = steps.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("step", "size"))).alias("steps"))
    left = F.col("target") - F.col("whole") * F.col("source_size")
    plan = null_safe(in_order, targets, ["source"]).select("source", "source_size", "target", "whole", fill_up(F.col("steps"), left).alias("chosen")).checkpoint()
    plan = if_small(plan.select(F.col("source").alias("_source"), F.struct("source_size", "target", "whole", "chosen").alias("_plan")))
    joined = sized.join(plan, sized["_mix.source"].eqNullSafe(plan["_source"]))
    turns = F.size(F.filter("_plan.chosen.turns", lambda t: t <= F.col("_mix.step")))
    once_more = (turns % 2 == 1) | F.col("_mix.step").eqNullSafe(F.col("_plan.chosen.last"))
    times = F.col("_plan.whole") + once_more.cast("int")
    mix = F.struct(F.col("_mix.size").alias("size"), "_plan.source_size", "_plan.target", times.alias("times"))
    made = joined.withColumn("_made", mix)
    return made.select(*[F.col(f"`_given_{c}`").alias(c) for c in columns if c.lower() != into.lower()], F.col("_made").alias(into))
