"""Mix sources to target weights along a training run whose weights change over time.

Every source gets a share of the words to train on. Its weight drifts over the run; the integral of
that schedule says how much of the source is due at any time. Documents are put in a fixed random
order per source, and the words before a document, as demand, are turned back into the time at
which it is due. Sorting all documents by that time gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.tables import read_table, written
from landfall.llm.text import count_words

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# How far a source's weight starts above its average; it ends as far below. In the same order.
DRIFTS = (-0.5, 0.0, 0.5)
# Words to train on, in percent of all words, and how often a document may be repeated at most.
SHARE_PERCENT = 150
MOST_PASSES = 2
# A document longer than this part of its source is placed first, so that a source's share ends
# between short documents.
LONG_PERCENT = 1
_SLICE_BITS = 16


def source_targets(sizes: DataFrame, share_percent: int = SHARE_PERCENT) -> DataFrame:
    """``(source_key, source_size, target, drift)`` from per-document ``(source_key, size)``.

    Sources share the words by weight; no target exceeds ``MOST_PASSES`` times its source, and what
    is cut off goes to the others by weight. The share of one unit of weight is the highest level
    reached when the sources are filled up one after the other, those with the least room first.
    The windows run over one row per source.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    # Keys begin with "=", so the null source's key, "~", sorts last.
    rank = F.row_number().over(Window.orderBy("source_key")) - 1

    def cycle(values: tuple) -> Column:
        return F.get(F.array(*map(F.lit, values)), rank % len(values))

    totals = totals.select("source_key", "source_size", cycle(WEIGHTS).alias("weight"), cycle(DRIFTS).alias("drift"),
                           (F.col("source_size") * MOST_PASSES).alias("room"))
    filling = Window.orderBy(F.col("room") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share_percent / 100
    used = F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    waiting = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", (budget - F.coalesce(used, F.lit(0))) / waiting)
    target = F.least(F.col("room").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return totals.select("source_key", "source_size", target.alias("target"), "drift")


def _due(demand: Column, drift: Column) -> Column:
    """When a part ``demand`` of a source's share is reached, if its weight falls from 1 + drift to
    1 - drift: the inverse of (1 + drift) t - drift t^2."""
    return 2 * demand / (1 + drift + F.sqrt(F.greatest((1 + drift) * (1 + drift) - 4 * drift * demand, F.lit(0.0))))


def plan_mixture(documents: DataFrame, share_percent: int = SHARE_PERCENT) -> DataFrame:
    """When each document is trained on: one row per row of ``documents``.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words its source gets),
    ``positions`` (times between 0 and 1, one per use, empty if left out) and ``taken`` (words used,
    repeats counted). Whole documents are used, so a source comes as near its target as its
    documents allow. The order depends on ids alone, so reruns agree. A null source is a source of
    its own; null and empty texts have size 0. Repeated rows count separately. Other columns are ignored.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))
    sizes = written(documents.select("doc_id", key.alias("source_key"), count_words(F.col("text")).alias("size")), "document-sizes")
    targets = written(source_targets(sizes, share_percent), "source-targets")
    placed = sizes.join(targets, "source_key").withColumn("mark", F.xxhash64("doc_id"))
    long = F.col("size") * 100 > F.col("source_size") * LONG_PERCENT
    placed = placed.withColumns({
        "slice": F.when(long, F.lit(-1)).otherwise(F.shiftrightunsigned("mark", 64 - _SLICE_BITS)),
        "first": F.when(long, -F.col("size")).otherwise(F.lit(0))})
    # Words before a document: those of earlier slices of its source, and those before it in its own.
    slices = placed.groupBy("source_key", "slice").agg(F.sum("size").alias("words"))
    earlier = slices.select("source_key", "slice", F.coalesce(F.sum("words").over(
        Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    own = F.sum("size").over(Window.partitionBy("source_key", "slice").orderBy("first", "mark", "doc_id", "size")
                             .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = placed.withColumn("own", own).join(earlier, ["source_key", "slice"])
    middles = F.array(*[F.lit(done) * F.col("source_size") + F.col("earlier") + F.col("own") + F.col("size") / 2 for done in range(MOST_PASSES)])
    used = F.filter(middles, lambda middle: middle <= F.col("target"))
    positions = F.transform(used, lambda middle: F.when(
        F.col("target") > 0, _due(middle / F.col("target"), F.col("drift"))).otherwise(F.lit(0.0)))
    return placed.select("doc_id", "size", "source_size", "target", positions.alias("positions"),
                         (F.size(used) * F.col("size")).cast("long").alias("taken"))


def mix_documents(documents: DataFrame, share_percent: int = SHARE_PERCENT) -> DataFrame:
    """The documents in training order, repeated as often as they are used, with all their columns."""
    plan = (plan_mixture(documents, share_percent).where(F.size("positions") > 0)
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.max("positions").alias("_positions")))
    due = documents.join(plan, F.col("doc_id") == F.col("_doc")).withColumn("_due", F.explode("_positions"))
    return due.orderBy("_due", "doc_id").select(*documents.columns)


def mixture_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the snapshot, in training order: how many of its words the mixture takes."""
    plan = plan_mixture(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position")).orderBy("position", "doc_id")
