"""Mixing sources to target weights, with DataFrame functions only.

Each source gets a number of words to give.  Documents are chosen by a hash
under a threshold: words are summed by source and hash bucket, the running sum
shows the bucket in which the budget ends, and only that bucket is divided
further, until it holds a single document.  Nothing is sorted but one row per
source and bucket, and equal inputs give equal choices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.texts import WORD, documents
from logwarden.session import materialize, run_folder

HASH_BITS, STEP_BITS = 60, 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``target`` words for each row of ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  No source gives more than ``most`` times its
    words; what it can't give goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1)
    # A source is full when the common rate of words per unit of weight reaches its own limit;
    # in the order of these limits, all sources before the first one that isn't full are full.
    order = Window.orderBy("limit", F.col("source").asc_nulls_last())
    before, onward, every = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    most_words = most * F.col("source_size")
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum(most_words).over(before), F.lit(0.0))
    full_words = F.sum(F.when(F.col("full"), most_words).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    rate = (F.lit(share) * F.sum("source_size").over(every) - full_words) / F.nullif(open_weight, F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", most_words / F.col("weight"))
        .withColumn("full", F.col("limit") <= left / F.sum("weight").over(onward))
        .withColumn("target", F.when(F.col("full"), most_words).otherwise(F.least(F.col("weight") * rate, most_words)))
        .select("source", "source_size", "target")
    )


def _position(seed: int) -> Column:
    """A document's place in the order of choice, from 0 to 2^60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - HASH_BITS)


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """One row per source: its target, and where in the order of choice its last pass ends.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  A source first gives
    each document as often as its target holds all its words (``passes``), then
    once more those placed before ``cell``, and from ``cell`` (the documents
    whose position begins with these bits) the share ``part`` of their words.
    """
    spark = docs.sparkSession
    rows = docs.select("source", "size", _position(seed).alias("position"))
    folder = run_folder(spark, "mixing")

    def stored(plan: DataFrame, step: int) -> DataFrame:
        """One row per source, written so that joins know its size."""
        plan.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(
        targets.withColumn("passes", passes).select(
            "*",
            (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"),
            F.lit(0).cast("long").alias("cell"),
            F.lit(2).cast("long").alias("cell_rows"),
            F.col("source_size").alias("cell_size"),
        ),
        0,
    )
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        old = plan.select(F.col("source").alias("of"), "budget", F.col("cell").alias("within"))
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("position", HASH_BITS - bits + STEP_BITS) == F.col("within"))
        cells = (
            rows.join(old, inside)
            .groupBy("of", "budget", F.shiftright("position", HASH_BITS - bits).alias("next"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        )
        reached = F.sum("size").over(Window.partitionBy("of").orderBy("next"))
        last = (
            cells.withColumn("reached", reached)
            .filter(F.col("reached") > F.col("budget"))
            .groupBy("of")
            .agg(F.min_by(F.struct("next", (F.col("budget") - F.col("reached") + F.col("size")).alias("left"), "rows", "size"), "next").alias("c"))
        )
        # A budget of all words of a cell ends behind its last document, so no cell is found.
        plan = stored(
            plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source", "source_size", "target", "passes",
                F.coalesce("c.left", F.lit(0.0)).alias("budget"),
                F.coalesce("c.next", F.shiftleft(F.col("cell") + 1, STEP_BITS)).alias("cell"),
                F.coalesce("c.rows", F.lit(0)).alias("cell_rows"),
                F.coalesce("c.size", F.lit(0)).alias("cell_size"),
            ),
            bits,
        )
        if plan.filter("cell_rows > 1").isEmpty():
            break
    part = F.when(F.col("cell_size") > 0, F.col("budget") / F.col("cell_size")).otherwise(0.0)
    return plan.select("source", "source_size", "target", "passes", "cell", part.alias("part"), F.lit(bits).alias("bits"), F.lit(seed).alias("seed"))


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``, the words that the mix takes of each."""
    plan = plan.withColumnRenamed("source", "of")
    bits, seed = plan.select("bits", "seed").first() or (STEP_BITS, 0)
    cell = F.shiftright(_position(seed), HASH_BITS - bits)
    last = F.when(cell < F.col("cell"), F.col("size")).when(cell == F.col("cell"), F.floor(F.col("size") * F.col("part"))).otherwise(0)
    taken = (F.col("passes") * F.col("size") + last).cast("long").alias("taken")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(*[docs[c] for c in docs.columns], "source_size", "target", taken)


def _size() -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all documents takes of each; the words of a null text are none.

    A source's sum comes within one word per repeated document of its target:
    the document in which a budget ends gives only the words that are left.
    """
    docs = materialize(documents(spark, base).select("doc_id", "source", _size()))
    return take(docs, mixing_plan(docs)).select("doc_id", "size", "source_size", "target", "taken")


def mixed(docs: DataFrame) -> DataFrame:
    """Whole documents as often as the mix takes them, all columns unchanged.

    The document in which a source's budget ends is taken if more than half of it fits.
    """
    sizes = materialize(docs.select("doc_id", "source", _size()))
    rows = docs.select("doc_id", "source", _size(), F.struct(*docs.columns).alias("row"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = take(rows, mixing_plan(sizes)).filter("size > 0").select("row", times.alias("times")).filter("times > 0")
    return taken.select(F.explode(F.array_repeat("row", F.col("times"))).alias("row")).select("row.*")
