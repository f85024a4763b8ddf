"""Reference SQL for equal-width histograms: the same edge rules as ``binned_counts``."""


def equal_width_bins_sql(values: str, bins: int, count_col: str, key: str | None = None) -> str:
    """SQL binning ``values`` (a subquery with columns ``v`` and optionally ``key``) into equal bins.

    Bounds are min and max per key (a zero range is widened by 0.5 each way); a value goes to
    floor((v - lo) / w), clamped, then settled against the explicit edges; the last bin also
    holds the maximum and every bin is listed.
    """
    k = f"{key}, " if key else ""
    on = f"b.{key} = x.{key} AND " if key else ""
    join = f"USING ({key})" if key else "ON TRUE"
    return f"""
WITH x AS (SELECT * FROM ({values}) WHERE v IS NOT NULL),
b0 AS (SELECT {k}min(v) AS lo0, max(v) AS hi0 FROM x {'GROUP BY ' + key if key else ''}),
b AS (SELECT {k}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bw AS (SELECT *, (hi - lo) / {float(bins)} AS w FROM b),
g AS (SELECT {'x.' + key + ', ' if key else ''}x.v, bw.lo, bw.w,
             least(greatest(CAST(floor((x.v - bw.lo) / bw.w) AS INTEGER), 0), {bins - 1}) AS g0
      FROM x JOIN bw {join}),
g1 AS (SELECT *, CASE WHEN g0 > 0 AND v < lo + CAST(g0 AS DOUBLE) * w THEN g0 - 1 ELSE g0 END AS g1 FROM g),
g2 AS (SELECT *, CASE WHEN g1 < {bins - 1} AND v >= lo + CAST(g1 + 1 AS DOUBLE) * w THEN g1 + 1 ELSE g1 END AS bin
       FROM g1),
counts AS (SELECT {k}bin, count(*) AS n FROM g2 GROUP BY {k}bin),
spine AS (SELECT {k}lo, hi, w, CAST(r.bin AS INTEGER) AS bin FROM bw, range(0, {bins}) r(bin))
SELECT {'spine.' + key + ', ' if key else ''}spine.bin, spine.lo + spine.bin * spine.w AS lower,
       CASE WHEN spine.bin = {bins - 1} THEN spine.hi ELSE spine.lo + (spine.bin + 1) * spine.w END AS upper,
       coalesce(counts.n, 0)::BIGINT AS {count_col}
FROM spine LEFT JOIN counts ON {('counts.' + key + ' = spine.' + key + ' AND ') if key else ''}counts.bin = spine.bin
"""
