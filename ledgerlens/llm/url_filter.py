"""URL filtering by rules, and by character models where no rule speaks.

URLs that a rule allows and URLs that a rule blocks each train a Markov model
over characters. The order of the context varies: a probability mixes the
estimates behind two, one and no characters, leaning on the longer context the
more often it was seen (Witten-Bell smoothing). A URL's score is the
difference of its two log-likelihoods per character, and the cut between
accepted and rejected is calibrated on the URLs that rules decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.llm.common import ascii_lower

#: Symbols 1 to 31; all digits are 0 and every other character is symbol 0.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0/.-?"
SIZE = len(SYMBOLS) + 1


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (behind the first ``://`` up to ``/``, ``?`` or ``#``, A-Z
    lower-cased) and path (from there up to ``?`` or ``#``). Both are empty for
    null and for text without ``://``."""
    part = lambda i: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return ascii_lower(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The struct ``rule``, ``verdict`` of the longest rule that fits, or null.

    A rule is a host and the beginning of a path, such as ``example.org/docs``,
    with its verdict. It fits the host, its subdomains and all paths that begin
    so. ``rules`` is a list that people keep, of at most some hundred entries.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"))):
        name, _, begin = rule.partition("/")
        fits = ((host == name.lower()) | host.endswith("." + name.lower())) & path.startswith("/" + begin)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def symbols(url: Column) -> Column:
    """The characters of a URL, its scheme left out, as numbers below SIZE."""
    text = F.translate(ascii_lower(F.regexp_replace(url, r"(?s)^.*?://", "")), "123456789", "0" * 9)
    return F.transform(F.array_remove(F.split(text, ""), ""), lambda c: F.instr(F.lit(SYMBOLS), c))


def contexts(codes: Column) -> Column:
    """Each symbol with the two before it as one number below SIZE ** 3."""
    before = lambda i, k: F.when(i >= k, F.get(codes, i - k)).otherwise(0)
    return F.transform(codes, lambda c, i: (before(i, 2) * SIZE + before(i, 1)) * SIZE + c)


def log_ratios(judged: DataFrame) -> DataFrame:
    """One row with one array: for every context and symbol (SIZE ** 3 of
    them) the log-probability under the model of ``accepted`` rows of
    ``judged`` less that under the model of the others."""
    grams = judged.select("accepted", F.explode("grams").alias("gram"))
    seen = grams.groupBy("gram").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    place = F.col("id")
    grid = judged.sparkSession.range(SIZE**3).join(seen, F.col("id") == F.col("gram"), "left").select(
        "id", F.floor(place / SIZE**2).alias("x"), (F.floor(place / SIZE) % SIZE).alias("y"), (place % SIZE).alias("z"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("yes", "no")],
    )
    everything = lambda *by: Window.partitionBy(*by)
    for side in ("yes", "no"):
        n = F.col(side)
        grid = grid.withColumns({
            "xy": F.sum(n).over(everything("x", "y")), "kinds_xy": F.count_if(n > 0).over(everything("x", "y")),
            "yz": F.sum(n).over(everything("y", "z")), "uses_z": F.sum(n).over(everything("z")),
        }).withColumns({
            "uses_y": F.sum(n).over(everything("y")), "kinds_y": F.count_if(F.col("yz") > 0).over(everything("y", "x")),
            "uses": F.sum(n).over(everything()),
        })
        none = (F.col("uses_z") + 1) / (F.col("uses") + SIZE)
        one = F.when(F.col("uses_y") > 0, (F.col("yz") + F.col("kinds_y") * none) / (F.col("uses_y") + F.col("kinds_y"))).otherwise(none)
        two = F.when(F.col("xy") > 0, (n + F.col("kinds_xy") * one) / (F.col("xy") + F.col("kinds_xy"))).otherwise(one)
        grid = grid.withColumn(f"log_{side}", F.log(two))
    cells = F.array_sort(F.collect_list(F.struct("id", (F.col("log_yes") - F.col("log_no")).alias("ratio"))))
    return grid.agg(cells["ratio"])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block every URL.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``,
    ``rule`` (the longest that fits, else null), ``verdict`` (``allow`` or
    ``block``: the rule's, else the models') and ``score`` (difference of the
    log-likelihoods per character; 0 for null and empty URLs). When rules
    accept none or reject none there is nothing to tell apart, and URLs
    without a rule are allowed from a score of 0 on.
    """
    work_root(pages.sparkSession)
    host, path = host_and_path(F.col(url))
    urls = pages.select(
        F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), symbols(F.coalesce(F.col(url), F.lit(""))).alias("codes")
    ).select("page_id", "host", "path", contexts(F.col("codes")).alias("grams"), longest_rule(F.col("host"), F.col("path"), rules).alias("found"))
    judged = urls.where("found is not null").select("grams", (F.col("found.verdict") == "allow").alias("accepted"))
    # A table of SIZE ** 3 numbers, whatever the input.
    ratios = log_ratios(judged).checkpoint().scalar()
    sum_up = F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.get("ratios", g))
    score = lambda df: df.withColumn("ratios", ratios).withColumn("score", sum_up / F.greatest(F.size("grams"), F.lit(1)))
    steps = score(judged).groupBy(F.floor(F.col("score") * 100).alias("step")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    # Scores are logarithms of bounded ratios, so there are some thousand steps at most.
    below, total = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    right = F.coalesce(F.sum("no").over(below), F.lit(0)) / F.sum("no").over(total) - F.coalesce(F.sum("yes").over(below), F.lit(0)) / F.sum("yes").over(total)
    cut = steps.select("step", right.alias("right")).where("right is not null").agg(F.max_by("step", F.struct("right", "step")) / 100)
    verdict = F.when(F.col("score") >= F.coalesce(cut.checkpoint().scalar(), F.lit(0.0)), "allow").otherwise("block")
    return score(urls).select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", verdict).alias("verdict"), "score")
