"""Document copies that bring each source to a target share of the words (entropy balancing).

Among all rates of up to ``cap`` copies that give every source its target, entropy balancing takes those with the least
relative entropy to one copy of each document. They are exponentials ``exp(x * length)`` of a document's length, stopped at
``cap``, with one multiplier ``x`` for each source: a source above its target gives up long documents first, and one
below it repeats them first. The multipliers minimise the convex dual. Each Newton step sums the words and the slopes of all
sources over a table of length classes, to which the documents were reduced once; documents of a class differ by
less than a fifth in length and share a rate.

Rates become whole copies class by class, from the longest documents to the shortest: each class gets
as many extra copies as bring the running word count nearest to the rate, and passes what is left on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwheel.llm.storage import broadcast_if_small, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Balancing stops when every source is this near its target, in shares of it; halving alone takes 60 steps.
TOLERANCE, MOST_STEPS = 1e-6, 60
CLASSES_PER_DOUBLING = 4
PART_ROWS = 50_000
CLASSES = "array<struct<class:int,n:bigint,whole:bigint,extra:bigint>>"


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with ``no``: its place by code point from 0, null last, counted range by range."""
    order = F.col("source").asc_nulls_last()
    ranged = saved(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "mixing")
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(parts), F.lit(0)).alias("start")))
    return (ranged.join(starts, "part")
            .withColumn("no", F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1)
            .drop("part", "start"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from ``sizes (source, size)``.

    Sources in code-point order, null last, take the ``weights`` in turn and share all words by them. A
    target stops at ``cap`` times its source's size; the others share the excess until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("no") % len(weights) + 1).cast("int"))
    weighed = saved(_numbered(sources).select("source", "source_size", weight.alias("weight")), "mixing")
    most = cap * F.col("source_size")
    total = float(weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        above = (most <= F.lit(level) * F.col("weight")) if full is not None else F.lit(False)
        n, held, open_weight = weighed.agg(F.count(F.when(above, 1)), F.sum(F.when(above, most)),
                                           F.sum(F.when(~above, F.col("weight")))).first()
        if n == full or not open_weight:
            break
        level, full = (total - (held or 0.0)) / open_weight, n
    return weighed.select("source", "source_size", F.least(most, F.lit(level) * F.col("weight")).alias("target"))


def balanced_rates(classes: DataFrame, cap: float = 3.0) -> DataFrame:
    """``classes (source, class, n, words, source_size, target)`` with ``rate``: the copies of each document of the class.

    Newton steps on the logarithm of each source's words stay between two multipliers known to enclose the solution, and
    halve that range where a step would leave it. Sources whose target is 0 or ``cap`` times their size need no steps.
    """
    source = Window.partitionBy("source")
    length = F.col("words") / F.col("n") / (F.sum("words").over(source) / F.sum("n").over(source))
    wanted = F.col("target") / F.col("source_size")
    edge = F.when(wanted < 1, F.log(wanted)).otherwise(F.log(F.lit(float(cap)))) / F.min("length").over(source)
    full = F.col("target") >= F.col("source_size") * cap * (1 - TOLERANCE)
    state = (classes.withColumn("length", length).withColumn("edge", edge)
             .withColumn("settled", full | (F.col("target") <= 0)).withColumn("x", F.lit(0.0))
             .withColumn("low", F.least("edge", F.lit(0.0))).withColumn("high", F.greatest("edge", F.lit(0.0))).drop("edge"))
    rate = F.least(F.lit(float(cap)), F.exp(F.col("x") * F.col("length")))
    for _ in range(MOST_STEPS):
        state = saved(state.withColumn("rate", rate)
                      .withColumn("given", F.sum(F.col("words") * F.col("rate")).over(source))
                      .withColumn("slope", F.sum(F.when(F.col("rate") < cap, F.col("words") * F.col("rate") * F.col("length")).otherwise(0.0)).over(source))
                      .withColumn("settled", F.col("settled") | (F.abs(F.col("given") - F.col("target")) <= TOLERANCE * F.col("target"))), "mixing")
        if state.where("NOT settled").isEmpty():
            break
        above = F.col("given") > F.col("target")
        step = F.col("x") - F.try_divide(F.col("given") * F.log(F.try_divide("given", "target")), F.col("slope"))
        state = (state.withColumn("high", F.when(above, F.col("x")).otherwise(F.col("high")))
                 .withColumn("low", F.when(above, F.col("low")).otherwise(F.col("x"))).withColumn("step", step)
                 .withColumn("x", F.when(F.col("settled"), F.col("x")).when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                             .otherwise((F.col("low") + F.col("high")) / 2)).drop("rate", "given", "slope", "step"))
    return state.select(*classes.columns, F.when(full, F.lit(float(cap))).when(F.col("target") <= 0, 0.0).otherwise(rate).alias("rate"))


def _extra_copies(classes: Column, cap: float) -> Column:
    """Copies for the documents of each class, which go from long to short: ``whole`` for all, one more for ``extra`` of them."""
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast(CLASSES).alias("taken"))

    def add(state: Column, c: Column) -> Column:
        whole, mean = F.floor(c["rate"]), c["words"] / c["n"]
        owed = state["owed"] + (c["rate"] - whole) * c["words"]
        room = F.when(whole + 1 <= cap, c["n"]).otherwise(0)
        extra = F.greatest(F.lit(0), F.least(room, F.round(owed / mean).cast("long")))
        taken = F.struct((-c["order"]).alias("class"), c["n"].alias("n"), whole.alias("whole"), extra.alias("extra"))
        return F.struct((owed - extra * mean).alias("owed"), F.concat(state["taken"], F.array(taken)).alias("taken"))

    return F.aggregate(classes, start, add, lambda s: s["taken"])


def _numbered_in_class(documents: DataFrame) -> DataFrame:
    """``documents`` with ``i``: the place of each in its source and class, from 1.

    Documents are numbered by size, so that evenly spaced ones have the mean size of their class. Classes of more than
    PART_ROWS documents are numbered in parts side by side, each from where the one before it ends.
    """
    part = F.when(F.col("n") > PART_ROWS, F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n") / PART_ROWS))).otherwise(0)
    dealt, keys = documents.withColumn("part", part), ["source", "class", "part"]
    before = Window.partitionBy("source", "class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(dealt.where(F.col("n") > PART_ROWS).groupBy(*keys).agg(F.count(F.lit(1)).alias("held"))
                   .select(*keys, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start")), "mixing")
    same = [dealt[k].eqNullSafe(starts[k]) for k in keys]
    i = F.row_number().over(Window.partitionBy(*keys).orderBy("size", F.xxhash64("doc_id"), "doc_id"))
    return (dealt.join(broadcast_if_small(starts), same[0] & same[1] & same[2], "left").drop(*[starts[k] for k in keys])
            .withColumn("i", i + F.coalesce("start", F.lit(0))))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """Copies of each document in the mix: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts the words of ``text`` (null: 0) and ``taken`` is ``copies * size``. A document's copies are
    the rate of its source and length rounded down or up, and never more than ``cap``. What rounding leaves of one class goes to
    the next, so a source of many documents comes within a few short ones of its target; a source of one document takes it whole or not. Documents without
    words get no copy. Reruns agree; rows that repeat an id are documents of their own. Other columns are ignored.
    """
    size_class = F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES_PER_DOUBLING).cast("int"))
    sized = saved(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                   .cast("long").alias("size")).withColumn("class", size_class), "mixing")
    targets = saved(source_targets(sized, weights, cap), "mixing")
    classes = sized.where("size > 0").groupBy("source", "class").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    classes = classes.join(targets, classes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    copies = (balanced_rates(classes, cap).groupBy("source")
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("class")).alias("order"), "n", "words", "rate"))).alias("classes"))
              .select("source", F.inline(_extra_copies(F.col("classes"), cap))))
    # Joined by source and class, so that one large source does not meet in one task.
    copies = saved(copies, "mixing")
    joined = (sized.join(broadcast_if_small(copies), sized["source"].eqNullSafe(copies["source"]) & sized["class"].eqNullSafe(copies["class"]), "left")
              .drop(copies["source"], copies["class"]))
    joined = joined.join(broadcast_if_small(targets), joined["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    wordless = joined.where("size = 0").withColumn("copies", F.lit(0).cast("long"))
    more = F.expr("(i * extra + n div 2) div n - ((i - 1) * extra + n div 2) div n")
    mixed = _numbered_in_class(joined.where("size > 0")).withColumn("copies", (F.col("whole") + more).cast("long"))
    columns = ["doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")]
    return mixed.select(*columns).unionByName(wordless.select(*columns))
