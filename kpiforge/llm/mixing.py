"""Mixing sources to target weights by repeating documents.

Each source's repetition rate is its target over its size. A document appears
floor(rate) times, and once more with a probability equal to the rate's
fraction, drawn from a seeded hash of its id: reruns, retried tasks and other
partitionings choose the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.text import read_table

# So many sources go to every worker; more join by a shuffle.
_FEW_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most: float) -> DataFrame:
    """Targets that share ``total_share`` of all sizes by weight, each at most ``most`` times its source.

    ``sizes`` has one row per source (source, source_size). Sources take the
    weights in turn, in code-point order with null last. What a source can't
    take is shared again among the others by weight; the end of that is one
    level L with target = min(most * size, L * weight), which sorting the
    sources by the level at which they fill up finds directly. The windows run
    over one row per source, never over documents.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1).cast("int")).cast("double"))
    ranked = ranked.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    # The first source that doesn't fill up at its own level sets the level of all that follow.
    levels = ranked.withColumn("level", level).withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
    target = F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size")))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def copies(rate: Column, key: Column, seed: int = 17) -> Column:
    """How often a document with this repetition rate and key appears."""
    draw = F.xxhash64(F.lit(seed), key).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_plan(docs: DataFrame, weights: list[float] = (3, 1, 2), total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with a struct column ``__mix``: size, source_size, target and copies.

    Sizes are whole-text word counts, summed per source before any shuffle.
    The per-source table joins back by null-safe equality, so documents
    without a source are a source too. Null and empty texts have size 0, and
    so have targets of sources that hold nothing else.
    """
    sized = docs.withColumn("__size", word_count("text"))
    sizes = sized.groupBy("source").agg(F.sum("__size").alias("source_size"))
    plan = source_targets(sizes, list(weights), total_share, most).select(F.struct("source", "source_size", "target").alias("__goal"))
    if sizes.count() <= _FEW_SOURCES:
        plan = F.broadcast(plan)
    rate = F.when(F.col("__goal.source_size") > 0, F.col("__goal.target") / F.col("__goal.source_size")).otherwise(F.lit(0.0))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("__goal.source"))).select(
        *docs.columns,
        F.struct(F.col("__size").alias("size"), F.col("__goal.source_size").alias("source_size"), F.col("__goal.target").alias("target"), copies(rate, F.col("doc_id")).alias("copies")).alias("__mix"),
    )


def mix_sources(docs: DataFrame, **parameters) -> DataFrame:
    """The mixed corpus: the rows and columns of ``docs``, each row as often as its source's rate asks."""
    plan = mixing_plan(docs, **parameters)
    return plan.withColumn("__mix", F.explode(F.array_repeat(F.lit(0), F.col("__mix.copies").cast("int")))).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document.

    Returns (doc_id, size, source_size, target, taken): the document's words,
    its source's words and target, and the words taken with repeats.
    """
    plan = mixing_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "__mix.size", "__mix.source_size", "__mix.target", (F.col("__mix.size") * F.col("__mix.copies")).alias("taken"))
