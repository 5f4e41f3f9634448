"""Mix the sources of a corpus to target sizes by entropy balancing.

Among all ways to repeat or drop documents that give a source its target number of words, the
balanced one changes the document rates least (in relative entropy).  Its rates have the form
``min(cap, exp(multiplier * size))`` with one multiplier per source, the solution of a convex
equation that Newton steps find for all sources in parallel.  The rates are then rounded to
whole copies so that every source stays close to its target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitledger.llm.ranking import rank_in_groups
from limitledger.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]++"
NEWTON_STEPS = 40


def word_count(text: str) -> Column:
    """Words of a text; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], cap: float) -> DataFrame:
    """Share the total size among sources by weight, none above ``cap`` times its own size.

    ``sources`` has one row per source: ``source`` and ``total``.  Sources take the weights in
    turn by name, null last.  What a capped source leaves is shared again by weight, which
    ends at one common level: target = min(cap * total, weight * level).
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sources.withColumn("_turn", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_turn") % len(weights) + 1).cast("int"))
    )
    filled = Window.orderBy(F.col("total") / F.col("weight"), "_turn")
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    done = filled.rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("total").over(Window.partitionBy())
    level = (size - F.coalesce(F.sum(cap * F.col("total")).over(done), F.lit(0.0))) / F.sum("weight").over(rest)
    fits = F.col("_level") * F.col("weight") <= cap * F.col("total")
    leveled = weighed.withColumn("_level", level)
    common = F.min(F.when(fits, F.struct(F.col("total") / F.col("weight"), "_turn", "_level"))).over(Window.partitionBy())
    target = F.least(cap * F.col("total"), F.coalesce(common["_level"] * F.col("weight"), cap * F.col("total")))
    return leveled.withColumn("target", target.cast("double")).select("source", "total", "target")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _multiplier(classes: Column, total: Column, target: Column, cap: float) -> Column:
    """Solve sum(tokens * min(cap, exp(m * z))) = target for m by Newton steps kept in a bracket."""

    def words_at(m: Column) -> Column:
        return F.aggregate(classes, F.lit(0.0), lambda a, c: a + c["tokens"] * F.least(F.lit(cap), F.exp(m * c["z"])))

    def slope_at(m: Column) -> Column:
        free = lambda c: F.exp(m * c["z"])
        return F.aggregate(
            classes, F.lit(0.0), lambda a, c: a + F.when(free(c) < cap, c["tokens"] * c["z"] * free(c)).otherwise(0.0)
        )

    def step(state: Column, _: Column) -> Column:
        measured = F.struct((words_at(state["m"]) - target).alias("gap"), slope_at(state["m"]).alias("slope"))
        return _let(measured, lambda now: move(state, now["gap"], now["slope"]))

    def move(state: Column, gap: Column, slope: Column) -> Column:
        low = F.when(gap < 0, state["m"]).otherwise(state["low"])
        high = F.when(gap < 0, state["high"]).otherwise(state["m"])
        newton = F.when(slope > 0, state["m"] - gap / slope)
        inside = (newton > low) & (newton < high)
        return F.struct(low.alias("low"), high.alias("high"), F.when(inside, newton).otherwise((low + high) / 2).alias("m"))

    least = F.array_min(F.transform(classes, lambda c: c["z"]))
    low = F.least(F.lit(0.0), F.log(target / total) / least)
    start = F.struct(low.alias("low"), (F.lit(cap) / least).alias("high"), F.lit(0.0).alias("m"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step, lambda s: s["m"])


def _whole_copies(classes: Column, cap: int) -> Column:
    """Copies per size class, largest sizes first; what rounding leaves goes on to the next class."""

    def place(state: Column, c: Column) -> Column:
        due = state["due"] + c["wanted"]
        mean = c["tokens"] / c["n"]
        copies = F.greatest(F.lit(0.0), F.least(cap * c["n"].cast("double"), F.round(due / mean)))
        placed = F.struct(c["size_class"].alias("size_class"), c["n"].alias("n"), copies.cast("long").alias("copies"))
        return F.struct((due - copies * mean).alias("due"), F.concat(state["out"], F.array(placed)).alias("out"))

    empty = F.from_json(F.lit("[]"), "array<struct<size_class:int,n:bigint,copies:bigint>>")
    return F.aggregate(classes, F.struct(F.lit(0.0).alias("due"), empty.alias("out")), place, lambda s: s["out"])


def balance_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0), cap: int = 3,
) -> DataFrame:
    """Copies of every document that bring each source near its target number of words.

    Returns ``doc_id, source, size, source_size, target, copies``, one row per row of ``docs``,
    in which ``doc_id`` is unique.  Targets share the size of the corpus by weight, see
    ``source_targets``; no document is taken more than ``cap`` times.  Documents of nearly
    equal size share one rate, and the choice among them follows a hash, so reruns agree.  A
    null source is a source of its own, null and empty texts have size 0 and are taken once.
    Other columns are left out.
    """
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size")))
    # Classes of about 4 % of width keep the table of a source small, however large the source.
    size_class = F.when(F.col("size") < 24, F.col("size")).otherwise(F.floor(F.log("size") * 24)).cast("int")
    keyed = sized.withColumn("size_class", size_class).withColumn(
        "_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    counted = keyed.groupBy("_key", "source", "size_class").agg(F.count("*").alias("n"), F.sum("size").cast("double").alias("tokens"))
    filled = F.struct((-F.col("size_class")).alias("_order"), "size_class", "n", "tokens")
    sources = counted.groupBy("_key", "source").agg(
        F.sum("tokens").cast("long").alias("total"),
        F.sort_array(F.collect_list(F.when(F.col("size_class") > 0, filled))).alias("_classes"),
        F.sum(F.when(F.col("size_class") > 0, F.col("n"))).alias("_n"),
    )
    targets = source_targets(sources.select("source", "total"), weights, float(cap))
    z = lambda c: c["tokens"] / c["n"] * F.col("_n") / F.col("total")
    full = F.col("target") >= F.col("total") * cap * (1 - 1e-9)
    solved = lambda classes: F.when(
        (F.col("total") > 0) & ~full, _multiplier(classes, F.col("total"), F.col("target"), float(cap))
    )
    rate = lambda m, c: F.when(m.isNull(), F.lit(float(cap))).otherwise(F.least(F.lit(float(cap)), F.exp(m * c["z"])))
    wanted = lambda classes: _let(
        solved(classes), lambda m: F.transform(classes, lambda c: c.withField("wanted", c["tokens"] * rate(m, c)))
    )
    planned = (
        sources.join(targets.drop("total").withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn(
            "_placed",
            _let(
                F.transform("_classes", lambda c: c.withField("z", z(c))),
                lambda classes: _let(wanted(classes), lambda due: _whole_copies(due, cap)),
            ),
        )
        .select("_key", F.col("total").alias("source_size"), "target", F.explode_outer("_placed").alias("_c"))
        .select("_key", "source_size", "target", F.coalesce("_c.size_class", F.lit(0)).alias("size_class"), "_c.n", F.col("_c.copies").alias("_copies"))
    )
    empties = planned.groupBy("_key").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target")
    ).select("_key", "source_size", "target", F.lit(0).alias("size_class"), F.lit(1).cast("long").alias("n"), F.lit(1).cast("long").alias("_copies"))
    planned = stored(planned.where("size_class > 0").unionByName(empties))
    ranked = rank_in_groups(keyed, ["_key", "size_class"], "doc_id")
    share = F.floor(F.col("_copies") / F.col("n"))
    extra = (F.col("rank") < F.col("_copies") % F.col("n")).cast("long")
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(share + extra).cast("long")
    return ranked.join(planned, ["_key", "size_class"]).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )
