"""Passages that repeat across documents, by compact windows.

A hash gives each five-word shingle of a text a random rank.  The shingle with
the smallest rank in a stretch of text represents the stretch; all stretches
that it represents form one compact window, bounded by the nearest shingles
with smaller ranks on both sides (its subtree in the Cartesian tree of the
ranks).  Texts that share a passage hold windows with the same representative.
Windows are joined on it, for several hashes; pairs of documents whose windows
meet under enough of them have their texts compared there.  A representative of
many windows, such as one in a common line, is joined together with that of the
next hash.  What even then has many members is also joined on whole stretches,
so that equal stretches always meet.

Stretches under common representatives that then still lack a partner with a
smaller id are joined on their rarest shingles.  A stretch that is similar to
another one can miss only few of its shingles, so of a few more than that, one
is always shared: no repeat among them is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.texts import ShingleHasher, documents, mix
from logwarden.session import materialize, run_folder, shuffles_removed

WIDTH, HASHES = 5, 4
#: Groups of up to so many windows have all their members compared with each other.
FEW = 8
_SEEDS = np.random.default_rng(11).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def compact_windows(shingles: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows that hold a stretch of ``shortest`` shingles: hash number, representative's index, first and last index.

    Only shingles that are smallest in such a stretch can stand for one, and
    their nearest smaller neighbours are of the same kind, so the tree is built
    over these few alone.
    """
    n = len(shingles)
    parts: list[list[int]] = [[], [], [], []]
    if n >= shortest:
        bits = np.uint64(n.bit_length())
        ranks = mix(shingles * _SEEDS[:, None]) >> bits << bits | np.arange(n, dtype=np.uint64)
        padded = np.full((HASHES, -(-n // shortest) * shortest), np.iinfo(np.uint64).max)
        padded[:, :n] = ranks
        blocks = padded.reshape(HASHES, -1, shortest)
        ahead = np.minimum.accumulate(blocks, axis=2).reshape(HASHES, -1)
        behind = np.minimum.accumulate(blocks[:, :, ::-1], axis=2)[:, :, ::-1].reshape(HASHES, -1)
        smallest = np.minimum(behind[:, : n - shortest + 1], ahead[:, shortest - 1 : n])
        for number, row in enumerate(smallest):
            row = row[np.concatenate([[True], row[1:] != row[:-1]])].tolist()
            places = [r & (1 << int(bits)) - 1 for r in row]
            first, last, path = [0] * len(row), [n - 1] * len(row), []
            for i, rank in enumerate(row):
                while path and row[path[-1]] > rank:
                    last[path.pop()] = places[i] - 1
                if path:
                    first[i] = places[path[-1]] + 1
                path.append(i)
            for part, new in zip(parts, ([number] * len(row), places, first, last), strict=True):
                part += new
    return tuple(np.array(p, np.int64) for p in parts)


def least_shared(shortest: int, at_least: float) -> int:
    """Shingles that two stretches of ``shortest`` share when their similarity is ``at_least``: 2s / (1 + s) of them."""
    return math.ceil(shortest * 2 * at_least / (1 + at_least) - 1e-9)


def _held(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of ``a`` are in ``b``; for short arrays this takes a fraction of the time of ``np.isin``."""
    if not len(b):
        return np.zeros(len(a), bool)
    b = np.sort(b)
    return b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a


def repeated_stretches(a: np.ndarray, b: np.ndarray, shortest: int, at_least: float) -> list[tuple[int, int]]:
    """Parts of ``a`` (first and last shingle) where each stretch of ``shortest`` is as similar to ``b`` as asked."""
    if len(a) < shortest:
        return []
    held = np.concatenate([[0], np.cumsum(_held(a, b))])
    good = held[shortest:] - held[:-shortest] >= least_shared(shortest, at_least)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], good.view(np.int8), [0]])))
    spans: list[tuple[int, int]] = []
    for first, after in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        last = after + shortest - 2
        if spans and first <= spans[-1][1] + 1:
            first = spans.pop()[0]
        spans.append((first, last))
    return spans


def without_repeats(shingles: np.ndarray, shortest: int, value: np.ndarray, number: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray):
    """Windows of a text without those that only repeat others of it: value, first and last index, and where their stretches start.

    The windows of each hash divide the starts among them, so all hashes
    together cut the text into parts; of parts with the same shingles, the
    first keeps its windows.  A window that stays reaches over all windows of
    its value, so what lies in the others is still compared.
    """
    low, high = np.maximum(first, place - shortest + 1), np.minimum(place, last - shortest + 1)
    known, same = np.unique(value, return_inverse=True)
    if len(known) == len(value):
        return value, first, last, low, high
    starts = np.unique(low)
    ends = np.append(starts[1:], len(shingles) - shortest + 1) + shortest - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    new = np.unique(sums[ends] - sums[starts], return_index=True)[1]
    edge = np.searchsorted(number, np.arange(HASHES + 1))
    stay = np.unique([a + np.searchsorted(low[a:b], starts[new], "right") - 1 for a, b in zip(edge[:-1], edge[1:], strict=True)])
    lowest, highest = np.full(len(known), len(shingles)), np.zeros(len(known), np.int64)
    np.minimum.at(lowest, same, first)
    np.maximum.at(highest, same, last)
    return value[stay], lowest[same[stay]], highest[same[stay]], low[stay], high[stay]


def _windows(shortest: int):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The windows of each text; ``first`` and ``last`` are the bytes at which they begin and end."""
        hasher = ShingleHasher(WIDTH)
        for batch in batches:
            held: list[tuple] = []
            for row, text in zip(batch["row"], batch["text"], strict=True):
                shingles, starts, ends = hasher.spans(text.encode("utf-8", "surrogatepass"))
                number, place, first, last = compact_windows(shingles, shortest)
                if len(place):
                    # The last two bits tell the hashes apart.
                    value = mix(shingles[place] ^ _SEEDS[number]) & np.uint64(2**64 - HASHES) | number.astype(np.uint64)
                    value, first, last, low, high = without_repeats(shingles, shortest, value, number, place, first, last)
                    held.append((value.view(np.int64), np.full(len(value), row), starts[first], ends[last + WIDTH - 1], low, high))
            if held:
                yield pd.DataFrame(dict(zip(("value", "row", "first", "last", "low", "high"), map(np.concatenate, zip(*held, strict=True)), strict=True)))

    return windows


def _stretches(shortest: int):
    weights = np.random.default_rng(13).integers(1, 2**63, shortest, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A hash of each stretch that starts in one of the ``parts`` of its text."""
        hasher = ShingleHasher(WIDTH)
        for batch in batches:
            for row, doc_id, text, parts in batch[["row", "doc_id", "text", "parts"]].itertuples(index=False):
                shingles, begin, end = hasher.spans(text.encode("utf-8", "surrogatepass"))
                wanted = np.zeros(len(shingles) + 1, np.int64)
                for part in parts:
                    wanted[part["low"]] += 1
                    wanted[part["high"] + 1] -= 1
                starts = np.flatnonzero(np.cumsum(wanted))
                held = np.zeros(len(starts), np.uint64)
                for i, weight in enumerate(weights):
                    held += shingles[starts + i] * weight
                bounds = {"first": begin[starts], "last": end[starts + shortest + WIDTH - 2]}
                yield pd.DataFrame({"stretch": mix(held).view(np.int64), "doc_id": doc_id, "row": row, **bounds})

    return stretches


def _marked(low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges from ``low`` to ``high``, both included."""
    edges = np.bincount(low, minlength=n + 1) - np.bincount(high + 1, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def _frames(parts: Iterator[tuple[np.ndarray, ...]], columns: tuple[str, ...], limit: int = 200_000) -> Iterator[pd.DataFrame]:
    """The rows of many small parts in frames of about ``limit`` rows."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= limit:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held, strict=True)), strict=True)))
            held, size = [], 0
    if held:
        yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held, strict=True)), strict=True)))


def _common_shingles(shortest: int, at_least: float):
    def of_text(hasher: ShingleHasher, text) -> tuple[np.ndarray, ...]:
        shingles, begin, end = hasher.spans(text.text.encode("utf-8", "surrogatepass"))
        n = len(shingles)
        value, same = np.unique(shingles, return_inverse=True)
        # A text's windows leave out its own repeats.
        common = np.zeros(len(value), bool)
        common[same[_marked(text.low, text.high + shortest - 1, n)]] = True
        common = common[same]
        held = np.concatenate([[0], np.cumsum(common)])
        # A stretch may reach out of the common parts by as much as it can miss.
        starts = held[shortest:] - held[:-shortest] >= least_shared(shortest, at_least)
        state, opens = np.zeros(n, np.int8), np.zeros(n + 1, np.int8)
        if text.begins is None:
            known = np.zeros((2, 0), np.int64), np.zeros(0, bool)
        else:
            last = np.searchsorted(end, text.ends) - shortest - WIDTH + 2
            known = np.stack([np.searchsorted(begin, text.begins), last]), text.smaller.astype(bool)
        for number, spans in ((1, known[0][:, known[1]]), (2, known[0])):
            lacking = np.flatnonzero(starts & ~_marked(*spans, len(starts)))
            state[_marked(lacking, lacking + shortest - 1, n)] = number
            opens[lacking] = 1
        at = np.flatnonzero(common | (state > 0))
        of = same[at]
        # The last of several assignments to a place stays.
        new, final = np.zeros(len(value), np.int64), np.zeros(len(value), np.int64)
        new[of[::-1]], final[of] = at[::-1], at
        first = begin[np.maximum(new // shortest - 1, 0) * shortest]
        last = end[np.minimum((final // shortest + 2) * shortest + WIDTH - 2, len(end) - 1)]
        is_new = new[of] == at
        stay = is_new | (state[at] > 0)
        at, of, is_new = at[stay], of[stay], is_new[stay]
        edge = np.flatnonzero(np.diff(opens, prepend=np.int8(0)))
        low, high = edge[::2], edge[1::2] - 1
        none = np.zeros(len(low), np.int64)
        own = mix(mix(np.full(len(low), text.row, np.uint64)) ^ low.astype(np.uint64))
        return (
            np.concatenate([value[of], own]).view(np.int64),
            np.full(len(at) + len(low), text.doc_id),
            np.full(len(at) + len(low), text.row),
            np.concatenate([at, low]),
            np.concatenate([np.full(len(at), -1), high]),
            np.concatenate([first[of], none]),
            np.concatenate([last[of], none]),
            np.concatenate([state[at], none + 1]),
            np.concatenate([is_new, none > 0]),
        )

    def common_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The shingles of all stretches that start between ``low`` and ``high``, and the bytes that hold all stretches with them.

        ``open`` is 1 in stretches for which no passage with a smaller id is known yet, and 2 in those without any.
        Where a text repeats a shingle, only the first one is ``new``; others are left out unless they are open.
        Rows with ``until`` from 0 are no shingles: they tell that an open stretch starts at each place from ``at`` to there.
        Their ``value`` is their own, so that they spread like the others.
        """
        hasher = ShingleHasher(WIDTH)
        texts = (of_text(hasher, text) for batch in batches for text in batch.itertuples(index=False))
        yield from _frames(texts, ("value", "doc_id", "row", "at", "until", "first", "last", "open", "new"))

    return common_shingles


def rarest(at: np.ndarray, ranks: np.ndarray, starts: np.ndarray, shortest: int, shared: int) -> np.ndarray:
    """Indexes of shingles of which each stretch that can share ``shared`` with another one shares at least one.

    ``at`` are the places of the shingles that other texts hold too, ``ranks`` their order from the
    rarest (from 1), and ``starts`` the places where a stretch starts.
    A stretch can only miss ``shortest - shared``, so one more than that are taken.
    """
    if not len(at) or not len(starts):
        return np.zeros(0, np.int64)
    spare, low = shortest - shared, min(at.min(), starts.min())
    order = np.zeros(max(at.max() + 1, starts.max() + shortest) - low, np.int64)
    order[at - low] = ranks
    held = np.concatenate([[0], np.cumsum(order > 0)])
    first = starts - low
    first = first[held[first + shortest] - held[first] >= shared]
    taken = np.zeros(len(ranks) + 1, bool)
    for some in np.array_split(first, len(first) // 10_000 + 1):
        taken[np.partition(np.lib.stride_tricks.sliding_window_view(order, shortest)[some], spare, axis=1)[:, : spare + 1]] = True
    return np.flatnonzero(taken[ranks])


def _rarest_shingles(shortest: int, at_least: float):
    def of_text(text) -> tuple[np.ndarray, ...]:
        is_range = text.until >= 0
        starts = _marked(text.at[is_range], text.until[is_range], text.until.max() + 1)
        at, value, n, is_open, first, last = (x[~is_range] for x in (text.at, text.value, text.n, text.open, text.first, text.last))
        ranks = np.empty(len(at), np.int64)
        ranks[np.lexsort((at, value, n))] = np.arange(1, len(at) + 1)
        taken = rarest(at, ranks, np.flatnonzero(starts), shortest, least_shared(shortest, at_least))
        # Of a shingle that the text repeats, the most open place counts.
        taken = taken[np.lexsort((-is_open[taken], value[taken]))]
        taken = taken[np.unique(value[taken], return_index=True)[1]]
        return value[taken], np.full(len(taken), text.doc_id), np.full(len(taken), text.row), first[taken], last[taken], is_open[taken]

    def rarest_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The shingles on which the open stretches of each text are joined."""
        texts = (of_text(text) for batch in batches for text in batch.itertuples(index=False))
        yield from _frames(texts, ("value", "doc_id", "row", "first", "last", "open"))

    return rarest_shingles


def _compare(shortest: int, at_least: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Repeated passages of both stretches of each pair, in code points of their texts; ``begins`` and ``ends`` in bytes."""
        hasher = ShingleHasher(WIDTH)
        for batch in batches:
            out = []
            for p in batch.itertuples():
                x, y = (hasher.spans(data) for data in (p.a_part, p.b_part))
                sides = (x, p.a_part, p.a_before, p.a_first, y, p.a, p.a_id, p.b_id), (y, p.b_part, p.b_before, p.b_first, x, p.b, p.b_id, p.a_id)
                for one, data, before, offset, other, row, doc_id, partner in sides:
                    shingles, starts, ends = one
                    for first, last in repeated_stretches(shingles, other[0], shortest, at_least):
                        last += WIDTH - 1
                        start = before + len(data[: starts[first]].decode("utf-8", "surrogatepass"))
                        end = start + len(data[starts[first] : ends[last]].decode("utf-8", "surrogatepass"))
                        out.append((doc_id, partner, start, end, last - first + 1, row, offset + starts[first], offset + ends[last]))
            yield pd.DataFrame(out, columns=["doc_id", "partner", "start", "end", "n_words", "row", "begins", "ends"])

    return compare


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` written to ``folder`` and read back; columns take far less room there than in a checkpoint."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _numbered(windows: DataFrame, folder: str) -> DataFrame:
    """Windows whose ``value`` others have too, with the number ``n`` of them."""
    return _stored(windows.withColumn("n", F.count("*").over(Window.partitionBy("value"))).filter("n > 1"), folder)


def _joint(shared: DataFrame, shortest: int) -> DataFrame:
    """Windows of stretches that have the same representatives under two successive hashes, one of them in many windows.

    ``low`` and ``high`` bound where such stretches start.  Each hash's windows
    divide these starts among them; blocks of starts keep the join to windows
    that lie near each other.
    """
    many = shared.filter(F.col("n") > FEW).select("row").distinct()
    parts = shared.join(many, "row", "left_semi").select("*", F.pmod("value", F.lit(HASHES)).alias("number"))
    parts = parts.withColumn("block", F.explode(F.sequence(F.floor(F.col("low") / shortest), F.floor(F.col("high") / shortest))))
    one, other = parts.alias("one"), parts.withColumn("number", F.pmod(F.col("number") - 1, F.lit(HASHES))).alias("other")
    low, high = F.greatest("one.low", "other.low"), F.least("one.high", "other.high")
    met = one.join(other, ["row", "block", "number"]).filter((low <= high) & (F.floor(low / shortest) == F.col("block")))
    return met.filter(F.greatest("one.n", "other.n") > FEW).select(
        F.xxhash64("number", "one.value", "other.value").alias("value"),
        "row",
        F.greatest("one.first", "other.first").alias("first"),
        F.least("one.last", "other.last").alias("last"),
        low.alias("low"),
        high.alias("high"),
        "number",
    )


def _place() -> Column:
    return F.struct("row", "first", "last")


def _all_pairs(groups: DataFrame, hashes: Column) -> DataFrame:
    """Each two windows of the groups that have few; ``hashes`` has a bit for each hash under which they meet."""
    members = groups.filter(F.col("n") <= FEW).groupBy("value", hashes.alias("hashes")).agg(F.collect_list(_place()).alias("all"))
    later = F.transform("all", lambda x, i: F.transform(F.slice("all", i + 2, F.lit(FEW)), lambda y: F.struct(x.alias("one"), y.alias("other"))))
    return members.select("hashes", F.explode(F.flatten(later)).alias("pair")).select("hashes", "pair.one", "pair.other")


def _with_first_and_next(groups: DataFrame, hashes: Column) -> DataFrame:
    """Windows of the groups that have many, each with that of the group's smallest ``doc_id`` and the one before it."""
    group, place = Window.partitionBy("value"), F.struct("doc_id", "row", "first", "last")
    partners = F.array(F.min(place).over(group), F.lag(place).over(group.orderBy("doc_id", "row", "first")))
    met = groups.filter(F.col("n") > FEW).select(hashes.alias("hashes"), _place().alias("one"), partners.alias("partners"))
    return met.select("hashes", "one", F.explode("partners").alias("other")).withColumn("other", F.col("other").dropFields("doc_id"))


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` whose number is in ``wanted``.

    A bitmap of hashed numbers, 4 MB at most, keeps most of the other texts
    from being shuffled for the join.
    """
    slot = F.pmod(F.xxhash64("row"), F.lit(1 << 25))
    held = wanted.select(F.floor(slot / 32768).alias("part"), (slot % 32768).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    rows = rows.withColumns({"part": F.floor(slot / 32768), "bit": (slot % 32768).cast("int")})
    is_set = F.expr("shiftright(cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), bit % 8) & 1 = 1")
    likely = rows.join(F.broadcast(held), "part").filter(is_set).drop("part", "bit", "bits")
    return likely.join(wanted, "row", "left_semi")


def _equal_stretches(rows: DataFrame, parts: DataFrame, shortest: int, folder: str) -> DataFrame:
    """Stretches that start in ``parts``, each with an equal one of another document: that of the smallest id, or else the largest."""
    parts = materialize(parts.groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("parts")))
    found = _only(rows, parts.select("row")).join(parts, "row").mapInPandas(_stretches(shortest), "stretch long, doc_id long, row long, first int, last int")
    found = _stored(found, folder)
    held = F.struct("doc_id", "row", "first", "last")
    ends = found.groupBy("stretch").agg(F.min(held).alias("low"), F.max(held).alias("high")).filter("low.doc_id <> high.doc_id")
    other = F.when(F.col("low.doc_id") == F.col("doc_id"), F.col("high")).otherwise(F.col("low"))
    met = found.join(ends, "stretch").select(_place().alias("one"), other.alias("other"))
    return met.select(F.lit(2**HASHES - 1).alias("hashes"), "one", F.struct("other.row", "other.first", "other.last").alias("other"))


def _with_remaining(rows: DataFrame, shared: DataFrame, found: DataFrame, shortest: int, at_least: float, folder: str) -> DataFrame:
    """``found`` and the passages that it lacks in stretches under common representatives.

    A stretch without any passage is compared with all others that hold one of
    its rarest shingles; one that only lacks a partner with a smaller id, with those of smaller ids.
    The smallest ids of each shingle come first, as most stretches need no others then.
    """
    parts = shared.filter(F.col("n") > FEW).groupBy("row").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    held = None
    for step in ("smallest", "all"):
        smaller = F.collect_list(F.col("partner") < F.col("doc_id")).alias("smaller")
        known = found.groupBy("row").agg(F.collect_list("begins").alias("begins"), F.collect_list("ends").alias("ends"), smaller)
        parts = materialize(parts.select("row", "low", "high").join(known, "row", "left"))
        columns = "value long, doc_id long, row long, at int, until int, first int, last int, open byte, new boolean"
        shingles = _only(rows, parts.select("row")).join(parts, "row").mapInPandas(_common_shingles(shortest, at_least), columns)
        if held is None:
            # Most shingles are in one text only and are left out before anything is written.
            shingles = shingles.withColumn("n", F.count_if("new").over(Window.partitionBy("value"))).filter("n > 1 OR until >= 0")
            shingles = _stored(shingles, f"{folder}/shingles")
            held = shingles.filter("new").select("value", "doc_id", "row", "first", "last", "n")
        else:
            shingles = shingles.filter("open > 0").join(held.select("value", "n").distinct(), "value", "left").filter("n > 1 OR until >= 0")
        lists = [F.collect_list(c).alias(c) for c in ("at", "until", "value", "first", "last", "open")]
        lacking = shingles.filter("open > 0").groupBy("row", "doc_id").agg(*lists, F.collect_list(F.coalesce("n", F.lit(0))).alias("n"))
        lacking = lacking.filter(F.array_max("until") >= 0)
        keys = lacking.mapInPandas(_rarest_shingles(shortest, at_least), "value long, doc_id long, row long, first int, last int, open byte")
        keys = _stored(keys, f"{folder}/{step}_rarest")

        others = held
        if step == "smallest":
            place = F.row_number().over(Window.partitionBy("value").orderBy("doc_id", "row"))
            others = held.join(keys.select("value").distinct(), "value", "left_semi").withColumn("place", place).filter(F.col("place") <= FEW)
        one, other = keys.alias("one"), others.alias("other")
        wanted = (F.col("other.doc_id") < F.col("one.doc_id")) | ((F.col("one.open") == 2) & (F.col("other.doc_id") > F.col("one.doc_id")))
        met = one.join(other, (F.col("one.value") == F.col("other.value")) & wanted)
        # One pair for each place of a text, so that only what lies around it is compared.
        bounds = F.max("one.last").alias("a_last"), F.min("other.first").alias("b_first"), F.max("other.last").alias("b_last")
        pairs = met.groupBy(F.col("one.row").alias("a"), F.col("other.row").alias("b"), F.col("one.first").alias("a_first")).agg(*bounds)
        pairs = _stored(pairs, f"{folder}/{step}_pairs")
        found = found.union(_compared(rows, pairs, shortest, at_least))
        parts = parts.join(keys.select("row").distinct(), "row", "left_semi")
    return found


def _compared(rows: DataFrame, pairs: DataFrame, shortest: int, at_least: float) -> DataFrame:
    """The passages that the places of each pair share, once for each of its texts."""
    held = _only(rows, pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct())
    for side in "ab":
        # Only the stretch to compare goes on to the next join.
        text = held.select(F.col("row").alias(side), F.col("doc_id").alias(f"{side}_id"), F.col("text").cast("binary").alias("raw"))
        part = F.substring("raw", F.col(f"{side}_first") + 1, F.col(f"{side}_last") - F.col(f"{side}_first")).alias(f"{side}_part")
        before = F.length(F.substring("raw", F.lit(1), F.col(f"{side}_first")).cast("string")).alias(f"{side}_before")
        joined = pairs.join(text, side)
        pairs = joined.select(*[c for c in joined.columns if c not in ("raw", f"{side}_last")], part, before)
    columns = "doc_id long, partner long, start int, end int, n_words int, row long, begins int, ends int"
    return materialize(pairs.filter("a_id <> b_id").mapInPandas(_compare(shortest, at_least), columns))


def repeated_passages(docs: DataFrame, words: int = 50, at_least: float = 0.8, enough: int = 2) -> DataFrame:
    """Passages of at least ``words`` words that also stand, nearly alike, in another document.

    One row per document, passage and ``first_doc_id``, the smallest id found with
    it: ``start`` and ``end`` in code points (end exclusive), ``n_words``, and
    ``drop``.  Where ``drop`` is true, the passage can go from this document: the
    one with ``first_doc_id`` has it too and loses no part of it.  Passages with
    different ``first_doc_id`` may overlap.

    Windows that share a representative with few others are compared with all of
    them.  Where many share it, those are compared that share the next hash's
    representative too; where still many do, each is compared with the first
    one, the one before it, and one that holds an equal stretch.  So most
    comparisons grow with the windows and not with the square of a common
    passage's documents.  Only stretches that found no partner there, or none with
    a smaller id, are compared with all that can be similar.  Rows of one ``doc_id`` are one document; null texts and ids take
    no part.
    """
    with shuffles_removed(docs.sparkSession):
        found = _found(docs, words - WIDTH + 1, at_least, enough)
    return _with_keepers(found)


def _found(docs: DataFrame, shortest: int, at_least: float, enough: int) -> DataFrame:
    """The passages that each document shares with each partner it was compared with."""
    folder = run_folder(docs.sparkSession, "passages")
    kept = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").filter("doc_id is not null and text is not null")
    rows = _stored(kept, f"{folder}/texts")

    windows = rows.select("row", "text").mapInPandas(_windows(shortest), "value long, row long, first int, last int, low int, high int")
    shared = _numbered(windows, f"{folder}/windows")
    joint = _numbered(_joint(shared, shortest), f"{folder}/joint_windows")
    single = F.expr(f"shiftleft(1, cast(pmod(value, {HASHES}) as int))")
    double = F.expr(f"shiftleft(1, cast(number as int)) | shiftleft(1, cast((number + 1) % {HASHES} as int))")
    # A stretch whose representatives are all common is among those of the first two hashes.
    common = joint.filter((F.col("n") > FEW) & (F.col("number") == 0))
    met = _all_pairs(shared, single).union(_all_pairs(joint, double)).union(_with_first_and_next(joint.join(rows.select("row", "doc_id"), "row"), double))
    met = met.union(_equal_stretches(rows, common, shortest, f"{folder}/stretches")).filter("one.row <> other.row")
    a, b = F.greatest("one", "other"), F.least("one", "other")
    pairs = (
        met.select("hashes", a.alias("a"), b.alias("b"))
        .groupBy(F.col("a.row").alias("a"), F.col("b.row").alias("b"))
        .agg(
            F.bit_count(F.bit_or("hashes")).alias("hashes"),
            *[f(f"{side}.{end}").alias(f"{side}_{end}") for side in "ab" for end, f in (("first", F.min), ("last", F.max))],
        )
        .filter(F.col("hashes") >= enough)
        .drop("hashes")
    )
    pairs = _stored(pairs, f"{folder}/pairs")
    found = _compared(rows, pairs, shortest, at_least)
    return _with_remaining(rows, shared, found, shortest, at_least, folder)


def _with_keepers(found: DataFrame) -> DataFrame:
    """One keeper for each passage: of the smaller ids that share it, the smallest that loses no part of it itself.

    ``found`` has a row for each document, passage and ``partner``.  A document may
    lose what it shares with a smaller id.  So a partner can't keep a passage
    that touches anything it may lose.
    """
    mine = Window.partitionBy("doc_id").orderBy("start", "end")
    may_go = found.filter("partner < doc_id").select("doc_id", "start", "end").distinct()
    reached = F.max("end").over(mine.rowsBetween(Window.unboundedPreceding, -1))
    may_go = may_go.withColumn("opens", F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1)))
    may_go = may_go.withColumn("number", F.sum("opens").over(mine)).groupBy("doc_id", "number").agg(F.min("start").alias("from"), F.max("end").alias("to"))
    kept = found.filter("partner > doc_id").join(may_go, "doc_id").filter("start < to AND end > from")
    broken = kept.select(F.col("partner").alias("doc_id"), F.col("doc_id").alias("partner")).distinct().withColumn("broken", F.lit(True))

    each = found.join(broken, ["doc_id", "partner"], "left")
    keeper = F.min(F.when(F.col("broken").isNull() & (F.col("partner") < F.col("doc_id")), F.col("partner")))
    passages = each.groupBy("doc_id", "start", "end", "n_words").agg(keeper.alias("keeper"), F.min("partner").alias("partner"))
    first = F.coalesce("keeper", F.least("doc_id", "partner")).alias("first_doc_id")
    return passages.select("doc_id", "start", "end", "n_words", first, F.col("keeper").isNotNull().alias("drop"))


def repeated_document_passages(spark: SparkSession, base: str) -> DataFrame:
    """``repeated_passages`` of the documents table."""
    return repeated_passages(documents(spark, base))
