"""Statistics over the chart rows that each dashboard request matches, for many requests at once.

Chart rows are reduced to cells of one market key, popularity and release date. A request with a market list reads the
cells of its markets, any other those of all markets together. Each group of cells goes to one task with the ranges
asked of it, which reads every different range once, as a slice of arrays. So neither cells nor rows are joined with
requests, and what is shuffled per request is a few rows of totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.columns import finite, release_date
from chartlens.operators.filters import EVERY_KEY, NULL_PLACE, _fan_out, asked_ranges, request_ranges
from chartlens.operators.lookup import bounded_broadcast
from chartlens.session import written

#: Release days whose cells make a group: fewer for all markets together, which most requests read.
EVERY_DAYS, MARKET_DAYS = 366, 3660
#: Most (track, release date) rows of one market that a task holds.
TRACKS_TOGETHER = 1_000_000
#: Popularity values beyond 0 to 100 match the same requests on either side, so 104 bits tell all apart; a word holds 62.
WORD = 62


def _group_days() -> Column:
    return F.when(F.col("_mkey") == EVERY_KEY, EVERY_DAYS).otherwise(MARKET_DAYS)


def _place(value: Column) -> Column:
    return F.coalesce(value.cast("long"), F.lit(NULL_PLACE))


def keyed_rows(chart: DataFrame, asked: DataFrame) -> DataFrame:
    """Chart rows under each market key that is asked for, with ``pop`` and ``day``, their places on both axes."""
    rows = chart.withColumn("pop", _place(F.col("popularity"))).withColumn("day", _place(F.unix_date(release_date())))
    listed = bounded_broadcast(asked.where(F.col("_mkey") != EVERY_KEY).select("_mkey").distinct())
    return (rows.withColumn("_mkey", F.col("country")).join(listed, "_mkey", "left_semi").select("_mkey", *rows.columns)
                .unionByName(rows.select(F.lit(EVERY_KEY).alias("_mkey"), *rows.columns)))


def _choices(pop: np.ndarray, day: np.ndarray, ranges: pd.DataFrame) -> Iterator[tuple[np.ndarray, slice | np.ndarray]]:
    """(request ids, places of their cells) for each different choice of cells, which are in order of ``pop``."""
    first, last = day.min(), day.max()
    places = pd.DataFrame({"start": np.searchsorted(pop, ranges.pop_from), "stop": np.searchsorted(pop, ranges.pop_to, "right"),
                           "since": np.maximum(ranges.rel_from.to_numpy(), first), "until": np.minimum(ranges.rel_to.to_numpy(), last),
                           "request_id": ranges.request_id.to_numpy()})
    places = places[(places.start < places.stop) & (places.since <= places.until)]
    for (start, stop, since, until), asking in places.groupby(["start", "stop", "since", "until"]).request_id:
        chosen = slice(start, stop)
        if since > first or until < last:
            chosen = start + np.flatnonzero((day[start:stop] >= since) & (day[start:stop] <= until))
            if not len(chosen):
                continue
        yield asking.to_numpy(), chosen


def matched_moments(chart: DataFrame, asked: DataFrame, feats: Sequence[str]) -> tuple[DataFrame, dict[str, float]]:
    """(totals, shifts): sums and extremes of the features over each request's matching rows.

    ``totals`` has one row per request and ``present``, whose bit i tells that the rows have a finite ``feats[i]``: the
    count ``n``, per feature sum, sum of squares, least and greatest value (``_s1``, ``_s2``, ``_min``, ``_max``), and
    the sum of products of each two features. Sums are of values minus the feature's overall mean, its shift.
    """
    chart = chart.select("country", "popularity", "album_release_date", *[finite(F.col(c).cast("double")).alias(c) for c in feats])
    means = chart.agg(*[F.avg(c).alias(c) for c in feats]).first()
    shifts = {c: float(means[c]) if means[c] is not None else 0.0 for c in feats}
    off = {c: F.col(c) - F.lit(shifts[c]) for c in feats}
    sums = {"n": F.count(F.lit(1)).cast("double")}
    for i, c in enumerate(feats):
        sums |= {f"{c}_s1": F.sum(off[c]), f"{c}_s2": F.sum(off[c] * off[c])}
        sums |= {f"{c}_x_{other}": F.sum(off[c] * off[other]) for other in feats[i + 1:]}
    lows, highs = {f"{c}_min": F.min(c) for c in feats}, {f"{c}_max": F.max(c) for c in feats}
    present = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(feats)), F.lit(0))
    measures = [F.coalesce(total, F.lit(0.0)).alias(name) for name, total in (sums | lows | highs).items()]
    cells = written(keyed_rows(chart, asked).withColumns({"present": present, "_days": F.floor(F.col("day") / _group_days())})
                    .groupBy("_mkey", "_days", "pop", "day", "present").agg(*measures), "request-cells")
    names = [list(sums), list(lows), list(highs)]
    columns, merges = ["request_id", "present", *sum(names, [])], [np.add, np.minimum, np.maximum]

    def totals(group: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
        found = []
        for kind, part in group.groupby("present") if len(ranges) else ():
            part = part.sort_values("pop")
            pop, day = part["pop"].to_numpy(), part["day"].to_numpy()
            cells = [part[kept].to_numpy() for kept in names]
            # ranges that hold all days of the group read one line for each popularity
            pops, starts = np.unique(pop, return_index=True)
            lines = [merge.reduceat(values, starts) for merge, values in zip(merges, cells)]
            whole = (ranges.rel_from <= day.min()) & (ranges.rel_to >= day.max())
            for at, days, tables, asking in ((pops, day[starts], lines, ranges[whole]), (pop, day, cells, ranges[~whole])):
                for requests, chosen in _choices(at, days, asking) if len(asking) else ():
                    row = [value for merge, values in zip(merges, tables) for value in merge.reduce(values[chosen])]
                    found += [(request, kind, *row) for request in requests]
        return pd.DataFrame(found, columns=columns)

    start = F.col("days") * _group_days()
    spread = (asked.join(cells.select("_mkey", F.col("_days").alias("days")).distinct(), "_mkey")
                   .where((F.col("rel_from") < start + _group_days()) & (F.col("rel_to") >= start)))
    schema = "request_id long, present int, " + ", ".join(f"{name} double" for name in columns[2:])
    read = cells.groupBy("_mkey", "_days").cogroup(spread.groupBy("_mkey", "days")).applyInPandas(totals, schema)
    merged = [*[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs]]
    return written(read.groupBy("request_id", "present").agg(*merged), "request-moments"), shifts


def matched_counts(chart: DataFrame, asked: DataFrame) -> DataFrame:
    """Counts ``n`` of each request's matching rows: by ``month`` of release, and again by ``is_explicit`` and ``popularity``.

    Rows of one kind have NULL in the columns of the other; values that are NULL themselves are not counted.
    """
    cells = (keyed_rows(chart.select("country", "popularity", "album_release_date", "is_explicit"), asked)
             .groupBy("_mkey", "pop", "day", "is_explicit").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("month", F.when(F.col("day") != NULL_PLACE, F.date_format(F.date_from_unix_date(F.col("day").cast("int")), "yyyy-MM")))
             .withColumn("flag", F.coalesce(F.col("is_explicit").cast("int"), F.lit(-1))).drop("is_explicit"))
    columns = ["request_id", "month", "flag", "pop", "n"]

    def counts(group: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=columns, dtype=object)]
        if len(group) and len(ranges):
            group = group.sort_values("pop")
            n = group.n.to_numpy()
            month, months = pd.factorize(group.month)
            pair, pairs = pd.factorize(group["pop"] * 4 + group.flag + 1)
            dated, flagged = month >= 0, (group.flag >= 0).to_numpy() & (group["pop"] != NULL_PLACE).to_numpy()
            for asking, chosen in _choices(group["pop"].to_numpy(), group["day"].to_numpy(), ranges):
                by_month = np.bincount(month[chosen][dated[chosen]], n[chosen][dated[chosen]], len(months)).astype(np.int64)
                by_pair = np.bincount(pair[chosen][flagged[chosen]], n[chosen][flagged[chosen]], len(pairs)).astype(np.int64)
                at, of = np.flatnonzero(by_month), np.flatnonzero(by_pair)
                rows = pd.DataFrame({"month": [*months[at], *[None] * len(of)], "flag": [*[-1] * len(at), *(pairs[of] % 4 - 1)],
                                     "pop": [*[0] * len(at), *(pairs[of] // 4)], "n": [*by_month[at], *by_pair[of]]})
                found += [rows.assign(request_id=request) for request in asking]
        return pd.concat(found)[columns]

    read = cells.groupBy("_mkey").cogroup(asked.groupBy("_mkey")).applyInPandas(
        counts, "request_id long, month string, flag int, pop long, n long")
    known = F.col("flag") >= 0
    return written(read.select("request_id", "month", F.when(known, F.col("flag") == 1).alias("is_explicit"),
                               F.when(known, F.col("pop")).alias("popularity"), "n"), "request-counts")


def matched_tracks(chart: DataFrame, parsed: DataFrame) -> DataFrame:
    """(request_id, country, tracks): distinct tracks of each market among the request's matching rows.

    The popularity values that a track had with one release date are the bits of two numbers, so one comparison
    tells whether any of them is in a range.
    """
    known = F.greatest(F.lit(-1), F.least(F.lit(101), F.col("popularity"))) + 1
    pop = F.when(F.col("popularity").isNull(), 103).otherwise(known).cast("int")
    words = [F.bit_or(F.expr(f"if({test}, shiftleft(1L, {bit}), 0L)")).alias(name)
             for name, test, bit in (("low", f"_bit < {WORD}", "_bit"), ("high", f"_bit >= {WORD}", f"_bit - {WORD}"))]
    tracks = written(chart.where("country is not null and track_id is not null")
                     .select(F.col("country").alias("_mkey"), "track_id", _place(F.unix_date(release_date())).alias("day"), pop.alias("_bit"))
                     .groupBy("_mkey", "track_id", "day").agg(*words), "request-tracks")
    largest = tracks.groupBy("_mkey").count().agg(F.max("count")).first()[0] or 0
    parts = largest // TRACKS_TOGETHER + 1
    ranges = (_fan_out(request_ranges(parsed), tracks.select("_mkey")).select("_mkey", "request_id", "pop_from", "pop_to", "rel_from", "rel_to")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))

    def wanted(low: int, high: int) -> tuple[int, int]:
        start = min(max(low, -1), 101) + 1
        stop = 103 if high == NULL_PLACE else min(max(high, -2), 101) + 1
        bits = max(0, (1 << stop + 1) - (1 << start))
        return bits & ((1 << WORD) - 1), bits >> WORD

    def count(group: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
        found, known = [], {}
        if len(group) and len(ranges):
            group = group.sort_values("day")
            day, low, high = (group[c].to_numpy() for c in ("day", "low", "high"))
            track, market = pd.factorize(group.track_id)[0], group["_mkey"].iloc[0]
            ranges = ranges.assign(start=np.searchsorted(day, ranges.rel_from), stop=np.searchsorted(day, ranges.rel_to, "right"))
            rectangles: dict = {}
            for r in ranges.itertuples(index=False):
                rectangles.setdefault(r.request_id, []).append((r.start, r.stop, *wanted(int(r.pop_from), int(r.pop_to))))
            for request, asked in rectangles.items():
                if (key := tuple(sorted(asked))) not in known:
                    hit = np.zeros(len(day), bool)
                    for start, stop, in_low, in_high in key:
                        hit[start:stop] |= ((low[start:stop] & in_low) | (high[start:stop] & in_high)) != 0
                    known[key] = np.count_nonzero(np.bincount(track[hit]))
                if known[key]:
                    found.append((request, market, known[key]))
        return pd.DataFrame(found, columns=["request_id", "country", "tracks"])

    dealt = tracks.withColumn("part", F.pmod(F.xxhash64("track_id"), F.lit(parts)).cast("int"))
    return (dealt.groupBy("_mkey", "part").cogroup(ranges.groupBy("_mkey", "part"))
                 .applyInPandas(count, "request_id long, country string, tracks long")
                 .groupBy("request_id", "country").agg(F.sum("tracks").alias("tracks")))
