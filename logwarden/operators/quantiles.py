"""Exact and approximate percentiles per group.

``discrete_percentiles`` computes, for each group and each fraction p, the
smallest value v such that at least p of the group's non-null values are <= v.

It does not gather a group's values into one buffer.  It first counts rows per
(group, value) -- a hash aggregate with map-side combining, so repeated values
collapse before the shuffle -- and then takes a running sum of those counts in
value order.  The comparison ``cum * den >= num * n`` is done in integers from
the exact fraction of p, so no floating-point rounding can move the rank.
The running sum is a window over the group; the window operator streams and
spills, so a group far larger than memory still completes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import checkpoint_root


def discrete_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    fractions: dict[str, float | str | Fraction],
    count_as: str | None = None,
    split: int | None = None,
) -> DataFrame:
    """One row per group: the keys, one column per named fraction, optionally the count.

    Groups whose values are all null get null percentiles (and are kept when
    ``count_as`` is given, with a count of 0).  With ``split`` (for values with
    many distinct values, such as scores), the distinct values are counted
    first and, when there are more than ``SMALL_COUNTS`` of them, each group is
    cut into ``split`` value ranges; see ``_split_percentiles``.
    """
    if split:
        return _split_percentiles(df, keys, value, fractions, count_as, split)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    return _from_counts(counted, keys, value, fractions, count_as)


def percentiles_from_counts(
    counted: DataFrame,
    keys: list[str],
    value: str,
    count: str,
    fractions: dict,
    count_as: str | None = None,
) -> DataFrame:
    """Discrete percentiles from rows already counted per (group, value) in column ``count``."""
    merged = counted.groupBy(*keys, value).agg(F.sum(count).alias("_rows"))
    return _from_counts(merged, keys, value, fractions, count_as)


def _from_counts(counted: DataFrame, keys: list[str], value: str, fractions: dict, count_as: str | None) -> DataFrame:
    """Percentiles from rows counted per (group, value), with one running sum per group."""
    hist = counted.withColumn("_rows", F.when(F.col(value).isNull(), F.lit(0)).otherwise(F.col("_rows")))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.select(
        *keys,
        value,
        F.sum("_rows").over(running).alias("_cum"),
        F.sum("_rows").over(by_group).alias("_n"),
    )
    aggs = []
    for name, frac in _fractions(fractions).items():
        reached = (F.col("_cum") * F.lit(frac.denominator)) >= (F.col("_n") * F.lit(frac.numerator))
        aggs.append(F.min(F.when(F.col(value).isNotNull() & reached, F.col(value))).alias(name))
    if count_as:
        aggs.append(F.max("_n").alias(count_as))
    return hist.groupBy(*keys).agg(*aggs)


# Below this many distinct (group, value) rows one running sum per group is
# cheaper than splitting: a few million rows fit one task comfortably.
SMALL_COUNTS = 5_000_000


def _fractions(fractions: dict) -> dict[str, Fraction]:
    return {k: (v if isinstance(v, Fraction) else Fraction(str(v))) for k, v in fractions.items()}


def _split_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    fractions: dict,
    count_as: str | None,
    pieces: int,
    max_levels: int = 6,
) -> DataFrame:
    """Exact discrete percentiles without a large group's values in one task.

    1. Rows are counted per (group, value) -- a partial aggregate, written once
       with a reliable checkpoint so every later step reads it.
    2. Each (group, fraction) gets the rank it needs, r = ceil(p * n), and a
       search interval of values, at first unbounded.
    3. While some interval still holds more than ``SMALL_COUNTS`` distinct
       values: a quantile sketch of the interval's values gives ``pieces - 1``
       split points; counts per piece and their prefix sums pick the piece
       where the running count reaches r, which becomes the new interval
       (with the count of values below it).  Only the small interval table
       and one size number reach the driver per level.
    4. A running sum over each final interval, partitioned by (group,
       fraction), gives the answer.
    The split points only steer the search; the answer is exact.
    """
    from logwarden.operators.joins import join_groups

    fr = _fractions(fractions)
    keys = list(keys)
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    # Every later step reads this one aggregate.  Its lineage is cut with a
    # reliable checkpoint, so the input (often a decode) is computed once and
    # a lost executor recomputes nothing upstream of it.
    checkpoint_root(df.sparkSession)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows")).checkpoint(eager=True)
    if counted.count() <= SMALL_COUNTS:
        out = _from_counts(counted, keys, value, fractions, count_as)
        return out.drop("_all") if "_all" in out.columns else out
    hist = counted.filter(F.col(value).isNotNull())
    totals = hist.groupBy(*keys).agg(F.sum("_rows").alias("_n"))
    wanted = F.array(
        *[F.struct(F.lit(name).alias("_f"), F.lit(f.numerator).alias("_num"), F.lit(f.denominator).alias("_den")) for name, f in fr.items()]
    )
    search = totals.select(*keys, "_n", F.explode(wanted).alias("_w")).select(
        *keys,
        "_n",
        F.col("_w._f").alias("_f"),
        F.greatest(F.lit(1), F.expr("(_w._num * _n + _w._den - 1) div _w._den")).alias("_r"),
        F.lit(None).cast(hist.schema[value].dataType).alias("_lo"),
        F.lit(None).cast(hist.schema[value].dataType).alias("_hi"),
        F.lit(0).cast("bigint").alias("_before"),
    )
    fkeys = keys + ["_f"]

    def candidates(search_df: DataFrame) -> DataFrame:
        both = join_groups(hist, search_df, keys)
        inside = (F.col("_lo").isNull() | (F.col(value) > F.col("_lo"))) & (
            F.col("_hi").isNull() | (F.col(value) <= F.col("_hi"))
        )
        return both.filter(inside)

    qs = [i / pieces for i in range(1, pieces)]
    for _ in range(max_levels):
        cand = candidates(search)
        largest = cand.groupBy(*fkeys).count().agg(F.max("count")).first()[0] or 0
        if largest <= max(SMALL_COUNTS, 1):
            break
        bounds = cand.groupBy(*fkeys).agg(F.percentile_approx(value, qs, 4 * pieces).alias("_bounds"))
        piece = join_groups(cand, bounds, fkeys).withColumn(
            "_b", F.size(F.filter("_bounds", lambda b: b < F.col(value)))
        )
        per = piece.groupBy(*fkeys, "_b").agg(
            F.sum("_rows").alias("_bn"),
            F.max(value).alias("_bmax"),
            F.first("_r").alias("_r"),
            F.first("_lo").alias("_lo"),
            F.first("_before").alias("_before"),
            F.first("_n").alias("_n"),
        )
        earlier = Window.partitionBy(*fkeys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        per = per.withColumn("_prev", F.coalesce(F.sum("_bn").over(earlier), F.lit(0))).withColumn(
            "_prevmax", F.max("_bmax").over(earlier)
        )
        reach = per.filter(F.col("_before") + F.col("_prev") + F.col("_bn") >= F.col("_r"))
        first = Window.partitionBy(*fkeys).orderBy("_b")
        nxt = reach.withColumn("_k", F.row_number().over(first)).filter(F.col("_k") == 1).select(
            *keys,
            "_n",
            "_f",
            "_r",
            F.coalesce(F.col("_prevmax"), F.col("_lo")).alias("_lo"),
            F.col("_bmax").alias("_hi"),
            (F.col("_before") + F.col("_prev")).alias("_before"),
        )
        search = nxt.checkpoint(eager=True)
    cand = candidates(search)
    running = Window.partitionBy(*fkeys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        cand.withColumn("_cum", F.col("_before") + F.sum("_rows").over(running))
        .filter(F.col("_cum") >= F.col("_r"))
        .groupBy(*fkeys)
        .agg(F.min(value).alias("_v"))
    )
    picks = found.groupBy(*keys).agg(*[F.max(F.when(F.col("_f") == name, F.col("_v"))).alias(name) for name in fr])
    groups = counted.select(*keys).distinct()
    out = join_groups(groups, picks, keys, how="left")
    if count_as:
        out = join_groups(out, totals.select(*keys, F.col("_n").alias(count_as)), keys, how="left").withColumn(
            count_as, F.coalesce(F.col(count_as), F.lit(0)).cast("bigint")
        )
    return out.drop("_all") if "_all" in out.columns else out


def sketched_then_exact(df: DataFrame, keys: list[str], value: str, fraction: float, name: str, count_as: str, rank_error: float = 1e-4) -> DataFrame:
    """One discrete percentile per group, exact, for values of which nearly all are distinct.

    A sketch with a known rank error gives a value just below and one just above
    the percentile.  Rows below the first are only counted, and only the few in
    between are put in order.  Reads ``df`` twice; keys and values are not null.
    The groups' bounds are broadcast, so that a large group is never shuffled to one task.
    """
    around = F.percentile_approx(value, [max(fraction - 2 * rank_error, 0.0), min(fraction + 2 * rank_error, 1.0)], round(1 / rank_error))
    near = df.groupBy(*keys).agg(F.count(value).alias(count_as), around.alias("_around"))
    between = F.when(F.col(value) >= F.col("_around")[0], F.col(value))
    counted = df.join(F.broadcast(near), keys).filter(F.col(value) <= F.col("_around")[1]).groupBy(*keys, count_as, between.alias(name)).agg(F.count("*").alias("_rows"))
    exact = Fraction(str(fraction))
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(name))  # nulls, the rows below, come first
    reached = counted.withColumn("_upto", upto).filter(F.col("_upto") * exact.denominator >= F.col(count_as) * exact.numerator)
    return reached.groupBy(*keys, count_as).agg(F.min(name).alias(name))


def approx_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    fractions: dict[str, float],
    relative_error: float,
    count_as: str | None = None,
) -> DataFrame:
    """Percentiles per group from a mergeable quantile sketch (bounded memory).

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose size
    depends on the accuracy, not on the number of rows; partial summaries merge
    across tasks.  The rank error is at most ``relative_error * n``.
    """
    accuracy = int(round(1.0 / relative_error))
    ps = list(fractions.values())
    q = F.percentile_approx(value, ps, accuracy)
    aggs = [q.alias("_q")]
    extra = []
    if count_as:
        aggs.append(F.count(F.col(value)).alias(count_as))
        extra.append(count_as)
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *extra, *[F.col("_q")[i].alias(name) for i, name in enumerate(fractions)])
