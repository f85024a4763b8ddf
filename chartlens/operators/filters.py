"""Dashboard filters: parse request query strings, match chart rows, answer many requests at once.

A request's filters are an AND of: market in a list, popularity bounds, release-date bounds and
one trend. Requests are answered in bulk:

* KPIs never touch rows per request. Chart rows are first reduced to a cube keyed by the only
  columns a filter can test (country, popularity, release date) holding additive partial
  aggregates. Each market's cells become a table of running sums, from which a request
  reads the corners of its ranges, so its work doesn't grow with the cube.
* Previews need real rows. Rows are cut into row_id ranges, and running sums tell which ranges hold a
  request's first n rows. A task holds the rows of one range with an index, in which each request
  finds its rows without a look at the others, so rows are never paired with requests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import (finite, is_declining, is_growing, is_steady, release_date,
                                         round_half_even, strict_date)
from chartlens.operators.lookup import bounded_broadcast
from chartlens.operators.ordered import with_range_bucket
from chartlens.session import written

TRENDS = ("growing", "steady", "declining")
#: Join key standing for the global chart (NULL market) in the market fan-out.
GLOBAL_KEY = "\u0000global"
#: Market key of the rows of all markets together.
EVERY_KEY = "\u0000every"
#: Rows of one row_id range of a preview, and most requests that one task answers from them.
PREVIEW_ROWS, PREVIEW_REQUESTS = 250_000, 500


def parse_requests(requests: DataFrame, query_col: str = "query", id_col: str = "request_id") -> DataFrame:
    """Validate each request's filters with the dashboard's rules.

    Pairs split on '&', key and value at the first '=', both URL-decoded; keys are case-sensitive.
    countries: every 'country' value that is exactly two letters, upper-cased, in order,
    duplicates kept, NULL when none is kept. pop_min / pop_max: the first value if it is a plain
    integer, clamped to 0..100. release_start / release_end: the first value if it is a valid
    YYYY-MM-DD date. trend: the first value if it is exactly one of the known trends.
    """
    pairs = (requests.select(id_col, F.posexplode(F.split(F.col(query_col), "&")).alias("i", "pair"))
             .where(F.col("pair") != "")
             .withColumn("_eq", F.instr("pair", "="))
             .withColumn("k", F.try_url_decode(F.when(F.col("_eq") > 0, F.expr("substring(pair, 1, _eq - 1)"))
                                               .otherwise(F.col("pair"))))
             .withColumn("v", F.try_url_decode(F.when(F.col("_eq") > 0, F.expr("substring(pair, _eq + 1)"))
                                               .otherwise(F.lit("")))))

    def first(key: str) -> Column:
        return F.min_by(F.when(F.col("k") == key, F.col("v")), F.when(F.col("k") == key, F.col("i")))

    country_ok = (F.col("k") == "country") & F.col("v").rlike(r"^\p{L}{2}\z")
    parsed = pairs.groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.when(country_ok, F.struct("i", F.upper("v").alias("c"))))).alias("_c"),
        first("popMin").alias("_pmin"), first("popMax").alias("_pmax"),
        first("releaseStart").alias("_rs"), first("releaseEnd").alias("_re"), first("trend").alias("_tr"))

    def bound(c: str) -> Column:
        v = F.col(c)
        plain = v.rlike(r"^[+-]?[0-9]+\z")
        digits = F.regexp_replace(v, r"^[+-]", "")
        negative = v.startswith("-")
        big = F.length(F.regexp_replace(digits, "^0+", "")) > 9
        small = F.greatest(F.lit(0), F.least(F.lit(100), F.when(~big, v.cast("long"))))
        clamped = F.when(big, F.when(negative, F.lit(0)).otherwise(F.lit(100))).otherwise(small)
        return F.when(plain, clamped).cast("int")

    out = parsed.select(
        id_col,
        F.when(F.size("_c") > 0, F.transform("_c", lambda s: s["c"])).alias("countries"),
        bound("_pmin").alias("pop_min"), bound("_pmax").alias("pop_max"),
        strict_date(F.col("_rs")).alias("release_start"), strict_date(F.col("_re")).alias("release_end"),
        F.when(F.col("_tr").isin(*TRENDS), F.col("_tr")).alias("trend"))
    # requests with an empty query string have no pairs; keep them with no filters
    return (requests.select(id_col).join(out, id_col, "left")
                    .select(id_col, "countries", "pop_min", "pop_max", "release_start", "release_end", "trend"))


def request_matches(pop: Column, rel: Column, country: Column, countries_known: bool = False) -> Column:
    """Row-vs-request predicate over the parsed request columns; a comparison with NULL fails.

    ``countries_known`` means the market list was already applied by the join key.
    """
    def opt(bound: str, test: Column) -> Column:
        return F.col(bound).isNull() | F.coalesce(test, F.lit(False))

    trend = F.col("trend")
    trend_ok = (trend.isNull()
                | ((trend == "growing") & F.coalesce(is_growing(pop, rel), F.lit(False)))
                | ((trend == "steady") & F.coalesce(is_steady(pop), F.lit(False)))
                | ((trend == "declining") & F.coalesce(is_declining(pop, rel), F.lit(False))))
    cond = (opt("pop_min", pop >= F.col("pop_min")) & opt("pop_max", pop <= F.col("pop_max"))
            & opt("release_start", rel >= F.col("release_start"))
            & opt("release_end", rel <= F.col("release_end")) & trend_ok)
    if not countries_known:
        cond = cond & opt("countries", F.array_contains(F.col("countries"), country))
    return cond


def _market_key(country: Column) -> Column:
    return F.coalesce(country, F.lit(GLOBAL_KEY))


def _fan_out(parsed: DataFrame, market_keys: DataFrame) -> DataFrame:
    """One row per (request, market key) the request can match.

    A request with a market list gets its (distinct) listed codes; one without gets every
    market key present in the data, the global chart included. The set of market keys is
    bounded by the number of markets, not by rows.
    """
    keys = market_keys.agg(F.collect_set("_mkey").alias("_all")).select("_all").scalar()
    return (parsed.withColumn("_keys", F.coalesce(F.array_distinct("countries"), keys))
                  .withColumn("_mkey", F.explode("_keys")).drop("_keys"))


#: Where NULL lies on the popularity and release-date axes: behind every value.
NULL_PLACE = 2 ** 40
#: The value ranges of each trend, as disjoint rectangles (least and largest popularity, first and last release date).
TREND_RANGES = {
    "growing": [(71, NULL_PLACE - 1, "2023-01-01", None)],
    "steady": [(30, 70, None, None)],
    "declining": [(None, 29, None, None), (30, NULL_PLACE, None, "2021-12-31")],
}


def request_ranges(parsed: DataFrame) -> DataFrame:
    """``parsed`` with its filters as ranges: one row per request and rectangle of popularity and release date.

    ``pop_from`` to ``pop_to`` and ``rel_from`` to ``rel_to`` are inclusive; release dates are days. A range that
    a filter has narrowed leaves NULL out, as a comparison with NULL fails.
    """
    day = lambda text: F.unix_date(F.lit(text).cast("date")).cast("long") if text else F.lit(None).cast("long")
    rectangle = lambda low, high, first, last: F.struct(
        F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"), day(first).alias("first"), day(last).alias("last"))
    whole = F.array(rectangle(None, None, None, None))
    trend = F.coalesce(*[F.when(F.col("trend") == name, F.array(*[rectangle(*r) for r in ranges])) for name, ranges in TREND_RANGES.items()], whole)

    def bounds(low: Column, high: Column, trend_low: Column, trend_high: Column, name: str) -> list[Column]:
        known = F.when(low.isNotNull() | high.isNotNull(), F.lit(NULL_PLACE - 1))
        by_trend = F.when(trend_high.isNotNull(), trend_high)
        return [F.coalesce(F.greatest(low, trend_low), F.lit(-NULL_PLACE)).alias(f"{name}_from"),
                F.least(F.coalesce(high, F.lit(NULL_PLACE)), F.coalesce(known, F.lit(NULL_PLACE)), F.coalesce(by_trend, F.lit(NULL_PLACE))).alias(f"{name}_to")]

    days = lambda c: F.unix_date(c).cast("long")
    # A trend that names only a first release date rules out unknown dates as well.
    last = F.coalesce(F.col("t.last"), F.when(F.col("t.first").isNotNull(), F.lit(NULL_PLACE - 1)))
    return parsed.withColumn("t", F.explode(trend)).select(
        "request_id", "countries",
        *bounds(F.col("pop_min").cast("long"), F.col("pop_max").cast("long"), F.col("t.low"), F.col("t.high"), "pop"),
        *bounds(days("release_start"), days("release_end"), F.col("t.first"), last, "rel"))


def asked_ranges(parsed: DataFrame) -> DataFrame:
    """One row per request, rectangle of popularity and release date, and market key to read."""
    keys = F.coalesce(F.array_distinct("countries"), F.array(F.lit(EVERY_KEY)))
    return request_ranges(parsed).select("request_id", F.explode(keys).alias("_mkey"), "pop_from", "pop_to", "rel_from", "rel_to")


def range_sums(cells: DataFrame, ranges: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """(request_id, keys, measures): the sums of whole-number ``measures`` over the cells in each request's ranges.

    The cells of one group (``keys``) become a table of running sums over popularity and release date. A request
    reads the four corners of each of its rectangles there, however many cells lie between them. A group's
    table is bounded by the number of popularity values and release dates, not by rows.
    """
    bounds = ["pop_from", "pop_to", "rel_from", "rel_to"]

    def corners(group: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(asked):
            return pd.DataFrame(columns=["request_id", *keys, *measures], dtype=object)
        pops, i = np.unique(group.popularity.to_numpy(), return_inverse=True)
        days, j = np.unique(group.rel.to_numpy(), return_inverse=True)
        low, high = np.searchsorted(pops, asked.pop_from), np.searchsorted(pops, asked.pop_to, "right")
        first, last = np.searchsorted(days, asked.rel_from), np.searchsorted(days, asked.rel_to, "right")
        high, last = np.maximum(low, high), np.maximum(first, last)
        out = {"request_id": asked.request_id.to_numpy(), **{key: group[key].iloc[0] for key in keys}}
        for name in measures:
            sums = np.zeros((len(pops) + 1, len(days) + 1), np.int64)
            np.add.at(sums, (i + 1, j + 1), group[name].to_numpy())
            sums = sums.cumsum(axis=0).cumsum(axis=1)
            out[name] = sums[high, last] - sums[low, last] - sums[high, first] + sums[low, first]
        return pd.DataFrame(out)

    place = lambda c: F.coalesce(c.cast("long"), F.lit(NULL_PLACE))
    located = cells.select(*keys, place(F.col("popularity")).alias("popularity"), place(F.unix_date("rel")).alias("rel"), *measures)
    types = dict(cells.dtypes)
    schema = ", ".join(["request_id long", *[f"{key} {types[key]}" for key in keys], *[f"{m} long" for m in measures]])
    found = (located.groupBy(*keys).cogroup(ranges.select(*keys, "request_id", *bounds).groupBy(*keys)).applyInPandas(corners, schema))
    return found.groupBy("request_id", *keys).agg(*[F.sum(m).alias(m) for m in measures])


def kpi_cube(chart: DataFrame) -> DataFrame:
    """Chart rows reduced to additive partial aggregates per (country, popularity, release date).

    Sums of features are kept in whole thousandths and, for what these leave, in billionths, so that differences
    of running sums are exact.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in ("energy", "danceability"):
        scaled = finite(F.col(name)) * 1000
        whole = F.floor(F.round(scaled, 6))
        aggs += [F.count(scaled).alias(f"{name}_n"), F.coalesce(F.sum(whole), F.lit(0)).alias(f"{name}_milli"),
                 F.coalesce(F.sum(F.round((scaled - whole) * 1_000_000).cast("long")), F.lit(0)).alias(f"{name}_nano")]
    return (chart.select("country", "popularity", release_date().alias("rel"), "energy", "danceability")
                 .groupBy("country", "popularity", "rel").agg(*aggs).withColumn("_mkey", _market_key(F.col("country"))))


def filtered_kpis(chart: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per request: matched rows, distinct markets, mean energy and danceability (3 decimals)."""
    cube = written(kpi_cube(chart), "kpi-cube")  # small beside the chart table, and read more than once
    measures = [c for c in cube.columns if c not in ("country", "popularity", "rel", "_mkey")]
    sums = range_sums(cube, _fan_out(request_ranges(parsed), cube.select("_mkey")), ["_mkey"], measures)

    def mean(name: str) -> Column:
        total = F.sum(f"{name}_milli") + F.sum(f"{name}_nano") / 1_000_000
        return F.coalesce(round_half_even(F.try_divide(total, F.sum(f"{name}_n")) / 1000, 3), F.lit(0.0))

    agg = sums.where("n > 0").groupBy("request_id").agg(
        F.sum("n").alias("matched_rows"), F.count(F.when(F.col("_mkey") != GLOBAL_KEY, 1)).alias("countries"),
        mean("energy").alias("avg_energy"), mean("danceability").alias("avg_danceability"))
    return (parsed.select("request_id").join(agg, "request_id", "left")
                  .select("request_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("matched_rows", "countries")],
                          *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("avg_energy", "avg_danceability")]))


def matching_rows(chart: DataFrame, parsed: DataFrame, cols: list[str]) -> DataFrame:
    """(request_id, chart columns) for every chart row matching every request's filters."""
    tested = list(dict.fromkeys([*cols, "country", "popularity", "album_release_date"]))
    rows = chart.select(*tested, release_date().alias("rel")).withColumn("_mkey", _market_key(F.col("country")))
    keys = rows.select("_mkey").distinct()
    fan = _fan_out(parsed, keys)
    # the fanned-out requests are small next to the chart rows; broadcast them when bounded
    return (rows.join(bounded_broadcast(fan), "_mkey")
                .where(request_matches(F.col("popularity"), F.col("rel"), F.col("country"), True))
                .select("request_id", *cols))


class RangeIndex:
    """Places of rows by popularity and release date; rows are in the order in which they are wanted."""

    def __init__(self, pop: np.ndarray, day: np.ndarray):
        self.pop, self.day = pop, day
        self.order = np.lexsort((day, pop))
        self.days = day[self.order]
        self.pops, starts = np.unique(pop[self.order], return_index=True)
        self.edges = np.append(starts, len(pop))

    def first(self, n: int, pop_from: int, pop_to: int, rel_from: int, rel_to: int) -> np.ndarray:
        """Places of the first ``n`` rows in these inclusive ranges."""
        spans = []
        for i in range(np.searchsorted(self.pops, pop_from), np.searchsorted(self.pops, pop_to, "right")):
            low, high = self.edges[i], self.edges[i + 1]
            start, stop = low + np.searchsorted(self.days[low:high], (rel_from, rel_to + 1))
            if start < stop:
                spans.append((start, stop))
        count = sum(stop - start for start, stop in spans)
        if count * count > n * len(self.pop):  # many rows match, so the first ones come soon
            size = 2 * n * len(self.pop) // count
            while True:
                pop, day = self.pop[:size], self.day[:size]
                found = np.flatnonzero((pop >= pop_from) & (pop <= pop_to) & (day >= rel_from) & (day <= rel_to))
                if len(found) >= n or size >= len(self.pop):
                    return found[:n]
                size *= 4
        return np.sort(np.concatenate([self.order[start:stop] for start, stop in spans]))[:n] if spans else np.zeros(0, int)


def filtered_preview(chart: DataFrame, parsed: DataFrame, n: int = 1000,
                     cols: tuple[str, ...] = ("row_id", "track_id", "country", "popularity"),
                     buckets: int | None = None) -> DataFrame:
    """Per request, its first n matching rows by row_id plus the request's full match count.

    Rows are cut into row_id ranges. Running sums over counts by market, popularity and release date tell how many
    rows of each range match a request, and so which ranges hold its first n rows. Each range goes to a task with the
    requests that need it, and as often as these are too many for one task.
    """
    place = lambda c: F.coalesce(c.cast("long"), F.lit(NULL_PLACE))
    types, asked = dict(chart.dtypes), written(asked_ranges(parsed), "preview-ranges")
    rows = with_range_bucket(chart.select(
        F.col("row_id").alias("_order"), F.col("country").alias("_market"), "popularity", release_date().alias("rel"),
        *[F.col(c).cast("string").alias(f"_{c}") for c in cols]), "_order", buckets, rows_per_bucket=PREVIEW_ROWS)
    rows = written(rows, "preview-rows")
    counts = rows.groupBy("_bucket", "_market", "popularity", "rel").agg(F.count(F.lit(1)).alias("_n"))
    listed = bounded_broadcast(asked.where(F.col("_mkey") != EVERY_KEY).select("_mkey").distinct())
    every = counts.groupBy("_bucket", "popularity", "rel").agg(F.sum("_n").alias("_n")).withColumn("_mkey", F.lit(EVERY_KEY))
    cube = written(counts.withColumnRenamed("_market", "_mkey").join(listed, "_mkey", "left_semi").unionByName(every.select("_mkey", *every.columns[:-1])), "preview-cube")
    ranges = asked.join(bounded_broadcast(cube.select(F.col("_bucket").alias("_in"), "_mkey").distinct()), "_mkey").withColumnRenamed("_in", "_bucket")
    per_range = written(range_sums(cube, ranges, ["_bucket", "_mkey"], ["_n"]).where("_n > 0")
                        .groupBy("request_id", "_bucket").agg(F.sum("_n").alias("_m")), "preview-counts")
    before = Window.partitionBy("request_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    needed = written(per_range.withColumn("_before", F.coalesce(F.sum("_m").over(before), F.lit(0)))
                     .where(F.col("_before") < n).select("request_id", "_bucket", (n - F.col("_before")).alias("_want")), "preview-needed")
    parts = written(needed.groupBy("_bucket").agg(F.ceil(F.count(F.lit(1)) / PREVIEW_REQUESTS).cast("int").alias("_parts")), "preview-parts")
    texts = [f"_{c}" for c in cols]

    def pick(group: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_order", kind="stable", ignore_index=True)
        pop, day = group["_pop"].to_numpy(), group["_day"].to_numpy()
        requests, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for key, asking in wanted.groupby("_mkey") if len(group) else ():
            own = np.arange(len(group)) if key == EVERY_KEY else np.flatnonzero(group["_market"] == key)
            index = RangeIndex(pop[own], day[own])
            for r in asking.itertuples(index=False):
                found = own[index.first(r.want, r.pop_from, r.pop_to, r.rel_from, r.rel_to)]
                requests.append(np.full(len(found), r.request_id))
                places.append(found)
        return group[texts].iloc[np.concatenate(places)].assign(request_id=np.concatenate(requests))[["request_id", *texts]]

    dealt = (rows.join(F.broadcast(parts), "_bucket").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .select("_bucket", "_part", "_order", "_market", place(F.col("popularity")).alias("_pop"), place(F.unix_date("rel")).alias("_day"), *texts))
    asking = (needed.join(F.broadcast(parts), "_bucket").withColumn("_part", F.pmod(F.xxhash64("request_id"), F.col("_parts")).cast("int"))
              .join(asked, "request_id").select("_bucket", "_part", "request_id", "_mkey", F.col("_want").alias("want"), "pop_from", "pop_to", "rel_from", "rel_to"))
    found = (dealt.groupBy("_bucket", "_part").cogroup(asking.groupBy("_bucket", "_part"))
             .applyInPandas(pick, "request_id long, " + ", ".join(f"{c} string" for c in texts))
             .select("request_id", *[F.col(f"_{c}").cast(types[c]).alias(c) for c in cols]))
    w = Window.partitionBy("request_id").orderBy("row_id")
    first_n = found.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    totals = per_range.groupBy("request_id").agg(F.sum("_m").cast("bigint").alias("matched_rows"))
    return first_n.join(totals, "request_id").select("request_id", "row_id", "matched_rows", *[c for c in cols if c != "row_id"])


def apply_filters(chart: DataFrame, countries=None, pop_min=None, pop_max=None, release_start=None,
                  release_end=None, trend=None) -> DataFrame:
    """Filter one chart frame with already-validated filter values (single-request form).

    The predicate is one ``Column``, so Catalyst pushes what it can into the Parquet scan.
    """
    rel = release_date()
    cond = F.lit(True)
    if countries:
        cond = cond & F.col("country").isin(list(countries))
    if pop_min is not None:
        cond = cond & (F.col("popularity") >= int(pop_min))
    if pop_max is not None:
        cond = cond & (F.col("popularity") <= int(pop_max))
    if release_start is not None:
        cond = cond & (rel >= F.lit(str(release_start)).cast("date"))
    if release_end is not None:
        cond = cond & (rel <= F.lit(str(release_end)).cast("date"))
    if trend == "growing":
        cond = cond & is_growing(F.col("popularity"), rel)
    elif trend == "steady":
        cond = cond & is_steady(F.col("popularity"))
    elif trend == "declining":
        cond = cond & is_declining(F.col("popularity"), rel)
    return chart.where(cond)
