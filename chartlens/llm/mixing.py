"""Mix sources to target weights by entropy balancing.

Each source has a number of words to supply. Among all rates between 0 and 2 copies, entropy balancing picks
those closest to one copy each that meet this number: a document's odds are tilted exponentially by its size.
Newton iterations find the tilt of every source at once, from the table of (source, size, documents), which is
far smaller than the corpus. All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.llm.ranks import with_rank
from chartlens.operators.lookup import bounded_broadcast
from chartlens.llm.storage import stored

#: No document is taken more often.
MOST = 2


def word_count(text: str):
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """(number, source, source_size, target) of every source of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn. Together they supply ``share`` of all
    words. No target exceeds ``MOST`` times its source's size; what is cut off goes to the other sources by
    weight. One task holds one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
               .withColumn("most", F.col("source_size").cast("double") * MOST))
    # Sources that are cut come first if ordered by what they can supply for their weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    earlier = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    level = ((F.sum("source_size").over(whole) * share - earlier("most")) / (F.sum("weight").over(whole) - earlier("weight")))
    levels = sources.withColumn("place", F.row_number().over(order)).withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct("place", "level"))
    return (levels.withColumn("level", F.min(free).over(whole)["level"])
            .select("number", "source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def balance(groups: DataFrame, sources: DataFrame, tolerance: float = 1e-7, rounds: int = 40) -> DataFrame:
    """Add the rate, 0 to ``MOST``, of each (number, size, n) of ``groups``, so that sources meet their targets.

    The dual has one multiplier for each source; Newton steps are taken on the log-odds of the words it
    supplies, which are almost linear in it. One aggregation a round serves all sources.
    """
    share = F.col("target") / (MOST * F.col("source_size"))
    duals = stored(sources.where("source_size > 0").select("number", "source_size", share.alias("share"), F.lit(0.0).alias("dual")), "duals")
    tilt = F.col("size") / F.col("mean") * F.col("dual")
    part = 1 / (1 + F.exp(-tilt))
    means = groups.groupBy("number").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    duals = stored(duals.join(means, "number"), "duals")
    odds = lambda x: F.log(F.try_divide(x, 1 - x))  # null at 0 and 1, where a source stays as it is
    full = F.col("share") > 1 - 1e-9
    for _ in range(rounds):
        words = F.col("n") * F.col("size")
        sums = (groups.join(bounded_broadcast(duals.where(~full)), "number").groupBy("number")
                .agg(F.sum(words * part).alias("got"), F.sum(words * part * (1 - part) * F.col("size") / F.col("mean")).alias("slope")))
        now = F.col("got") / F.col("source_size")
        miss = odds(F.col("share")) - odds(now)
        step = F.try_divide(miss * now * (1 - now) * F.col("source_size"), F.col("slope"))
        stepped = stored(duals.join(sums, "number", "left").select(
            "number", "source_size", "share", "mean", (F.col("dual") + F.coalesce(step, F.lit(0.0))).alias("dual"), F.abs(miss).alias("miss")), "duals")
        duals = stepped.drop("miss")
        if (stepped.agg(F.max("miss")).first()[0] or 0) < tolerance:
            break
    rate = F.when(full, F.lit(float(MOST))).otherwise(MOST * part)
    return groups.join(bounded_broadcast(duals), "number", "left").select(*groups.columns, F.coalesce(rate, F.lit(0.0)).alias("rate"))


def round_copies(rated: DataFrame, sources: DataFrame) -> DataFrame:
    """(number, size, n, copies): whole copies for all n documents of a source and size together.

    Copies are rounded along the running total of rates, largest documents first, so errors cancel. Then
    one copy of the size closest to what a source still lacks or has too much is added or taken away.
    """
    down = Window.partitionBy("number").orderBy(F.desc("size"))
    running = F.sum(F.col("n") * F.col("rate")).over(down.rowsBetween(Window.unboundedPreceding, 0))
    whole = Window.partitionBy("number")
    copies = F.col("upto") - F.coalesce(F.lag("upto").over(down), F.lit(0))
    rounded = (rated.withColumn("upto", F.floor(running + 0.5)).withColumn("copies", F.greatest(F.lit(0), F.least(copies, F.col("n") * MOST)))
               .join(bounded_broadcast(sources.select("number", "target")), "number")
               .withColumn("lack", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole)))
    possible = F.when(F.col("lack") > 0, F.col("copies") < F.col("n") * MOST).otherwise(F.col("copies") > 0)
    left = F.abs(F.abs("lack") - F.col("size"))
    best = F.min(F.when(possible & (left < F.abs("lack")), F.struct(left.alias("left"), F.col("size").alias("size")))).over(whole)
    change = F.when(F.col("best.size") == F.col("size"), F.signum("lack").cast("long")).otherwise(0)
    return rounded.withColumn("best", best).select("number", "size", "n", (F.col("copies") + change).alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """(doc_id, size, source_size, target, copies) of every row of ``docs`` (doc_id, text, source).

    ``size`` is the number of words and ``copies`` how often the mix takes the document, 0 to ``MOST``.
    The same rows get the same copies on every run; repeated rows count apart. Documents without a word
    supply nothing and get no copy. An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    sources = stored(source_targets(sized, weights, share), "sources")
    numbered = stored(sized.join(bounded_broadcast(sources), sized["source"].eqNullSafe(sources["source"]))
                           .select("doc_id", "size", "number", "source_size", "target"), "numbered")
    groups = stored(numbered.where("size > 0").groupBy("number", "size").agg(F.count(F.lit(1)).alias("n")), "groups")
    copies = round_copies(balance(groups, sources), sources)
    ranked = with_rank(numbered, ["number", "size"], ["doc_id"], "rank")
    own = F.floor(F.col("copies") / F.col("n")) + (F.col("rank") < F.col("copies") % F.col("n")).cast("long")
    return ranked.join(copies, ["number", "size"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce(own, F.lit(0)).cast("long").alias("copies"))
