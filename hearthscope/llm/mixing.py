"""Mixing sources to target weights by weighted sampling without replacement.

A source's target is its share, by weight, of all words. No source may be repeated more than a
given number of times; what a capped source leaves is shared among the others by weight. A
source is first taken whole as often as it fits into its target. The rest is drawn from it in
the order of exponential keys, -ln(u) divided by the document's quality weight (Efraimidis and
Spirakis), until the words run out; one more document, the one whose size fits the gap best,
closes what is left.

Only sums are gathered to find where a source is cut. Keys fall into ranges, the sums of the
ranges show in which one the cut lies, and only that range is sorted, so a source that holds a
third of all documents is not sorted in one task. Whether a document is taken then follows from
its own key and its source's cut.

Defined results: null is a source of its own and comes last; null and empty texts have size 0
and are taken as often as their source is taken whole; repeated rows and ties are ordered by id
and then by place in the input. Reruns draw the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.llm.rows import ROW, numbered, settled, whole_rows

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
KEY_RANGES = 1024
SEED = 20240229
# Mean letters per word of ordinary prose; documents far outside are drawn later.
USUAL_WORD_CHARS = (2.0, 12.0)


def quality_weight(text: str, size: str) -> F.Column:
    """1 for text whose words have a usual mean length, else a quarter."""
    low, high = USUAL_WORD_CHARS
    return F.expr(f"IF(length({text}) / {size} - 1 BETWEEN {low} AND {high}, 1D, 0.25D)")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """``_row, doc_id, source, size, key, range``: ``key`` orders the draw within a source."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = numbered(docs, "doc_id", "source", "text").withColumn("size", words)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", ROW), 11) + 0.5) / float(1 << 53)
    weight = F.when(F.col("size") > 0, quality_weight("text", "size")).otherwise(1.0)
    keyed = rows.select(ROW, "doc_id", "source", "size", (-F.ln(uniform) / weight).alias("draw"))
    return keyed.select(ROW, "source", "size", F.struct("draw", "doc_id", ROW).alias("key"),
                        F.floor((1 - F.exp(-F.col("draw"))) * KEY_RANGES).alias("range"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from a table of ``source, source_size``.

    Weights repeat over the sources in code-point order. In order of cap per weight the capped
    sources come first, so running sums give the level at which the rest share what remains.
    """
    cycle = f"array({', '.join(f'{w}D' for w in weights)})"
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("place", F.row_number().over(order) - 1) \
        .withColumn("weight", F.expr(f"{cycle}[place % {len(weights)}]")) \
        .withColumn("cap", F.col("source_size") * float(max_repeats))
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    shared = ranked.withColumn("level", level)
    final = F.max(F.expr("IF(level * weight <= cap, level, NULL)")).over(all_rows)
    return shared.withColumn("final", final).select(
        "source", "source_size", F.expr("coalesce(least(final * weight, cap), cap)").alias("target"))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often it is taken whole, the key up to which it is drawn once more, and
    the row that closes the gap.
    """
    plan = targets.withColumn("epochs", F.expr("IF(source_size = 0, 0, floor(target / source_size))")) \
        .withColumn("rest", F.expr("target - epochs * source_size"))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(running), F.lit(0)))
    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    crossed = before.alias("s").join(plan.alias("p"), same).where("before <= rest AND before + range_size > rest") \
        .select("s.source", "range", "before", "rest")
    in_range = sized.alias("s").join(crossed.alias("c"), F.expr("s.source <=> c.source AND s.range = c.range")) \
        .select("s.source", "s.range", "key", "size", "before", "rest")
    up_to = Window.partitionBy("source", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    drawn = in_range.withColumn("drawn", F.col("before") + F.sum("size").over(up_to)).groupBy("source").agg(
        F.max(F.expr("IF(drawn <= rest, key, NULL)")).alias("last"),
        F.first("range").alias("cut_range"),
        F.first(F.col("rest") - F.col("before")).alias("open"),
        F.max(F.expr("IF(drawn <= rest, drawn - before, 0)")).alias("filled"))
    cut = settled(plan.alias("p").join(drawn.alias("d"), F.expr("p.source <=> d.source"), "left").select(
        "p.source", "source_size", "target", "epochs", "last", "cut_range",
        F.expr("coalesce(open - filled, 0D)").alias("gap")))
    left_out = sized.alias("s").join(cut.alias("c"), F.expr("s.source <=> c.source")).where(
        f"NOT ({_DRAWN}) AND size > 0 AND abs(size - gap) < gap")
    closing = left_out.groupBy("s.source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "key")).alias("best"))
    return settled(cut.alias("c").join(closing.alias("b"), F.expr("c.source <=> b.source"), "left").select(
        "c.*", F.col(f"best.key.{ROW}").alias("closing")))


# A document is drawn if its range lies before the cut, or its key up to it.
_DRAWN = "cut_range IS NOT NULL AND (s.range < cut_range OR (s.range = cut_range AND coalesce(s.key <= last, false)))"


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
             seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: its size, its source's size and target in words, and
    ``times``, how often the mix takes it.
    """
    sized = settled(_sized(docs, seed))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    cuts = _cuts(sized, settled(targets))
    return sized.alias("s").join(cuts.alias("c"), F.expr("s.source <=> c.source")).select(
        F.col(f"s.{ROW}"), F.col("key.doc_id").alias("doc_id"), "size", "source_size", "target",
        F.expr(f"CAST(epochs + IF(({_DRAWN}) OR coalesce(s.{ROW} = closing, false), 1, 0) AS INT)").alias("times"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: a document taken several times is repeated."""
    times = mix_plan(docs).where("times > 0").select(ROW, "times")
    return whole_rows(docs).join(times, ROW).select("doc", F.expr("explode(sequence(1, times))")).select("doc.*")
