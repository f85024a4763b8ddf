"""Per-track jobs: chart careers, derived features, global-hit groups and the hit classifier.

A track is a global hit when any of its chart rows is on the global chart (NULL market).
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.operators import models as ml
from chartlens.operators.correlation import correlation_matrix
from chartlens.operators.groups import box_stats
from chartlens.operators.profile import binned_counts
from chartlens.operators.quantiles import exact_quantiles
from chartlens.operators.sampling import split_stratified
from chartlens.operators.tracks import track_features as derive_features, track_rollup as rollup
from chartlens.operators.tracks import with_track_features
from chartlens.plans.ingest import fingerprint
from chartlens.plans.sqlparts import rel_sql
from chartlens.session import job_path, materialize, scratch_path, written
from chartlens.sources.saved import save_results, saved_tables
from chartlens.sources.tables import chart_entries

#: Validation share and seed of the stratified track split.
VALIDATION_FRACTION, SPLIT_SEED = 0.15, 96
#: Numeric track columns standard-scaled on training tracks and fed to the classifier.
SCALED_FEATURES = ["popularity", "danceability", "valence", "tempo", "num_countries", "avg_rank", "best_rank",
                   "worst_rank", "avg_movement", "max_movement", "min_movement", "positive_weeks",
                   "negative_weeks", "num_artists", "release_year", "explicit", "month_sin", "month_cos",
                   "day_sin", "day_cos", "release_year_scaled"]
#: Seed of the global-hit forest, and most training tracks times trees of one fit, which bounds what it shuffles at once.
FOREST_SEED, FITTED_ROWS = 42, 100_000_000
COMPONENT = "energy_loudness_pc"
CLASSIFIER_FEATURES = SCALED_FEATURES + [COMPONENT]


def track_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per track with its chart career."""
    return rollup(chart_entries(spark, tables_dir))


#: Track means that are compared with each other.
COMPARED = ["popularity", "danceability", "energy", "loudness", "valence", "tempo"]


def track_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of popularity and audio features over tracks, for every ordered pair.

    Every track counts once, however long it charts.
    """
    tracks = written(rollup(chart_entries(spark, tables_dir)).select(*COMPARED), "track-means")
    pairs = spark.createDataFrame([(a, b) for a in COMPARED for b in COMPARED], "feature1 string, feature2 string")
    return pairs.join(correlation_matrix(tracks, COMPARED), ["feature1", "feature2"], "left")


TRACK_ROLLUP_SQL = """
SELECT track_id,
  arg_min(name, CASE WHEN name IS NOT NULL THEN row_id END) AS name,
  arg_min(artists, CASE WHEN artists IS NOT NULL THEN row_id END) AS artists,
  arg_min(is_explicit, CASE WHEN is_explicit IS NOT NULL THEN row_id END) AS is_explicit,
  arg_min(album_release_date, CASE WHEN album_release_date IS NOT NULL THEN row_id END) AS album_release_date,
""" + ",\n".join(f"  avg(CASE WHEN isfinite({c}) THEN {c} END) AS {c}"
                 for c in ["popularity", "danceability", "energy", "loudness", "valence", "tempo"]) + """,
  count(DISTINCT country)::BIGINT AS num_countries, bool_or(country IS NULL) AS global_hit,
  avg(daily_rank) AS avg_rank, min(daily_rank) AS best_rank, max(daily_rank) AS worst_rank,
  avg(weekly_movement) AS avg_movement, max(weekly_movement) AS max_movement, min(weekly_movement) AS min_movement,
  count(*) FILTER (WHERE weekly_movement > 0)::BIGINT AS positive_weeks,
  count(*) FILTER (WHERE weekly_movement < 0)::BIGINT AS negative_weeks
FROM chart_entries GROUP BY track_id
"""


_R = "regr_sxy({0}, {1}) / nullif(sqrt(regr_sxx({0}, {1}) * regr_syy({0}, {1})), 0)"
TRACK_FEATURE_CORRELATIONS_SQL = f"WITH t AS ({TRACK_ROLLUP_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS feature1, '{b}' AS feature2, {_R.format(a, b)} AS r FROM t" for a in COMPARED for b in COMPARED)


def track_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived per-track model features."""
    return derive_features(rollup(chart_entries(spark, tables_dir)))


TRACK_FEATURES_SQL = f"""
WITH t AS (SELECT track_id, arg_min(artists, CASE WHEN artists IS NOT NULL THEN row_id END) AS artists,
             arg_min(is_explicit, CASE WHEN is_explicit IS NOT NULL THEN row_id END) AS is_explicit,
             {rel_sql("arg_min(album_release_date, CASE WHEN album_release_date IS NOT NULL THEN row_id END)")} AS rd
           FROM chart_entries GROUP BY track_id)
SELECT track_id, CAST(length(artists) - length(replace(artists, ',', '')) + 1 AS INTEGER) AS num_artists,
  CAST(year(rd) AS INTEGER) AS release_year, sin(2 * pi() * month(rd) / 12) AS month_sin,
  cos(2 * pi() * month(rd) / 12) AS month_cos, sin(2 * pi() * day(rd) / 31) AS day_sin,
  cos(2 * pi() * day(rd) / 31) AS day_cos, CASE WHEN is_explicit THEN 1 ELSE 0 END AS explicit
FROM t
"""


def _hit_counts(tracks: DataFrame, by: list[str]) -> DataFrame:
    return tracks.groupBy(*by).agg(F.count(F.lit(1)).alias("tracks"))


def hit_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks that are global hits and tracks that are not, with percentages."""
    counts = _hit_counts(rollup(chart_entries(spark, tables_dir)).select("global_hit"), ["global_hit"])
    total = counts.agg(F.sum("tracks")).scalar()
    return counts.withColumn("percent", 100.0 * F.col("tracks") / total)


HIT_CLASS_BALANCE_SQL = """
WITH t AS (SELECT track_id, bool_or(country IS NULL) AS global_hit FROM chart_entries GROUP BY track_id)
SELECT global_hit, count(*) AS tracks, 100.0 * count(*) / sum(count(*)) OVER () AS percent FROM t GROUP BY global_hit
"""


def hit_explicit_cross_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks by explicit flag and global-hit status, all four cells present."""
    tracks = rollup(chart_entries(spark, tables_dir))
    counts = _hit_counts(tracks, ["is_explicit", "global_hit"])
    cells = spark.createDataFrame([(e, g) for e in (False, True) for g in (False, True)],
                                  "is_explicit boolean, global_hit boolean")
    return (cells.join(counts, ["is_explicit", "global_hit"], "left")
                 .select("is_explicit", "global_hit", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks")))


HIT_EXPLICIT_CROSS_COUNTS_SQL = """
WITH t AS (SELECT track_id, arg_min(is_explicit, CASE WHEN is_explicit IS NOT NULL THEN row_id END) AS is_explicit,
             bool_or(country IS NULL) AS global_hit FROM chart_entries GROUP BY track_id)
SELECT e AS is_explicit, g AS global_hit, count(t.track_id)::BIGINT AS tracks
FROM (VALUES (false), (true)) a(e) CROSS JOIN (VALUES (false), (true)) b(g)
LEFT JOIN t ON t.is_explicit = e AND t.global_hit = g GROUP BY e, g
"""


def hit_group_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per global-hit group, histograms of mean popularity, mean rank and best rank.

    Bin width is the smaller of Sturges' and Freedman-Diaconis' (Sturges when the IQR is 0);
    the bin count follows from it and bins are spread evenly over the group's range.
    """
    tracks = rollup(chart_entries(spark, tables_dir))
    measures = ["popularity", "avg_rank", "best_rank"]
    vals = (tracks.select("global_hit", *[F.col(m).cast("double").alias(m) for m in measures])
                  .unpivot(["global_hit"], measures, "measure", "_v")
                  .where(F.col("_v").isNotNull() & F.col("global_hit").isNotNull()))
    keys = ["measure", "global_hit"]
    quartiles = exact_quantiles(vals, ["_v"], [0.25, 0.75], keys, ["_q1", "_q3"]).drop("column_name", "n")
    st = (vals.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("_n"), F.min("_v").alias("_lo"),
                                  F.max("_v").alias("_hi"))
              .join(quartiles, keys))
    rng = F.col("_hi") - F.col("_lo")
    sturges = rng / (F.ceil(F.log2(F.col("_n"))) + 1.0)
    iqr = F.col("_q3") - F.col("_q1")
    fd = 2.0 * iqr * F.pow(F.col("_n"), -1.0 / 3.0)
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    nb = F.when(width > 0, F.greatest(F.lit(1), F.ceil(rng / width))).otherwise(F.lit(1)).cast("int")
    bounds = st.select(*keys, "_lo", "_hi", nb.alias("_nb"))
    return binned_counts(vals, bounds, keys, "tracks").select("measure", "global_hit", "bin", "lower", "upper", "tracks")


HIT_GROUP_HISTOGRAMS_SQL = """
WITH t AS (SELECT track_id, avg(CASE WHEN isfinite(popularity) THEN popularity END) AS popularity,
             avg(daily_rank) AS avg_rank, min(daily_rank) AS best_rank, bool_or(country IS NULL) AS global_hit
           FROM chart_entries GROUP BY track_id),
x AS (SELECT 'popularity' AS measure, global_hit, CAST(popularity AS DOUBLE) AS v FROM t
      UNION ALL SELECT 'avg_rank', global_hit, CAST(avg_rank AS DOUBLE) FROM t
      UNION ALL SELECT 'best_rank', global_hit, CAST(best_rank AS DOUBLE) FROM t),
y AS (SELECT * FROM x WHERE v IS NOT NULL AND global_hit IS NOT NULL),
s AS (SELECT measure, global_hit, count(*)::DOUBLE AS n, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM y GROUP BY measure, global_hit),
w AS (SELECT *, CASE WHEN q3 - q1 > 0 THEN least((hi - lo) / (ceil(log2(n)) + 1.0), 2.0 * (q3 - q1) * pow(n, -1.0 / 3.0))
                     ELSE (hi - lo) / (ceil(log2(n)) + 1.0) END AS width FROM s),
b AS (SELECT measure, global_hit, lo, hi,
             CAST(CASE WHEN width > 0 THEN greatest(1, ceil((hi - lo) / width)) ELSE 1 END AS INTEGER) AS nb FROM w),
bw AS (SELECT *, (hi - lo) / nb AS bwid FROM b),
g AS (SELECT y.measure, y.global_hit, y.v, bw.lo, bw.bwid, bw.nb,
             CASE WHEN bwid > 0 THEN least(greatest(CAST(floor((y.v - bw.lo) / bw.bwid) AS INTEGER), 0), bw.nb - 1)
                  ELSE 0 END AS g0
      FROM y JOIN bw ON y.measure = bw.measure AND y.global_hit = bw.global_hit),
g1 AS (SELECT *, CASE WHEN g0 > 0 AND v < lo + CAST(g0 AS DOUBLE) * bwid THEN g0 - 1 ELSE g0 END AS g1 FROM g),
g2 AS (SELECT *, CASE WHEN g1 < nb - 1 AND v >= lo + CAST(g1 + 1 AS DOUBLE) * bwid THEN g1 + 1 ELSE g1 END AS bin
       FROM g1),
counts AS (SELECT measure, global_hit, bin, count(*) AS tracks FROM g2 GROUP BY measure, global_hit, bin),
spine AS (SELECT bw.*, CAST(r.bin AS INTEGER) AS bin FROM bw, LATERAL range(0, bw.nb) r(bin))
SELECT spine.measure, spine.global_hit, spine.bin, spine.lo + spine.bin * spine.bwid AS lower,
       CASE WHEN spine.bin = spine.nb - 1 THEN spine.hi ELSE spine.lo + (spine.bin + 1) * spine.bwid END AS upper,
       coalesce(counts.tracks, 0)::BIGINT AS tracks
FROM spine LEFT JOIN counts ON counts.measure = spine.measure AND counts.global_hit = spine.global_hit
     AND counts.bin = spine.bin
"""


def hit_popularity_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of mean track popularity for global hits and other tracks."""
    tracks = rollup(chart_entries(spark, tables_dir))
    return box_stats(tracks, "global_hit", "popularity")


def _split_tracks(tracks: DataFrame) -> DataFrame:
    return split_stratified(tracks, "global_hit", VALIDATION_FRACTION, SPLIT_SEED, "track_id")


def track_split_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An 85/15 track split that keeps the global-hit share in both parts."""
    tracks = rollup(chart_entries(spark, tables_dir)).select("track_id", "global_hit")
    return _split_tracks(tracks).select("track_id", "global_hit", "is_validation")


def _model_table(chart: DataFrame) -> DataFrame:
    """Tracks with roll-up, derived features and split flag.

    The roll-up (one shuffle on track_id) is written to the checkpoint folder once: the
    stratified split reads it for class sizes, per-bucket counts and positions.
    """
    return _split_tracks(materialize(with_track_features(rollup(chart))))


def transform_statement(train: DataFrame) -> str:
    """SQL applying training-track statistics: min-max scaled year, z-scores of every scaled
    feature (missing values at the training mean, i.e. 0) and the energy/loudness component.

    The statistics are a handful of scalars computed on the training tracks; the statement is
    stored inside the saved pipeline, so scoring replays exactly these transforms.
    """
    yr = train.agg(F.min("release_year").alias("lo"), F.max("release_year").alias("hi")).first()
    year_expr = ml.minmax_expr("release_year", yr["lo"], yr["hi"])
    comp = ml.first_component(train, "energy", "loudness")
    stats = ml.zscore_stats(train.withColumn("release_year_scaled", F.expr(year_expr)), SCALED_FEATURES)
    scaled = ", ".join(f"coalesce({ml.zscore_expr(c, *stats[c])}, 0.0D) AS `f_{c}`" for c in SCALED_FEATURES)
    component = f"coalesce({ml.projection_expr('energy', 'loudness', comp)}, 0.0D) AS `f_{COMPONENT}`"
    with_year = f"SELECT *, {year_expr} AS `release_year_scaled` FROM __THIS__"
    return f"SELECT *, {scaled}, {component} FROM ({with_year})"


def hit_feature_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track features scaled with training-track statistics only, plus the energy/loudness component."""
    table = _model_table(chart_entries(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    train = table.where(~F.col("is_validation"))
    yr = train.agg(F.min("release_year").alias("lo"), F.max("release_year").alias("hi")).first()
    stats = ml.zscore_stats(train, ["popularity", "avg_rank", "num_countries"])
    comp = ml.first_component(train, "energy", "loudness")
    return table.selectExpr(
        "track_id", "is_validation",
        ml.zscore_sql("popularity", *stats["popularity"], out="popularity_z"),
        ml.zscore_sql("avg_rank", *stats["avg_rank"], out="avg_rank_z"),
        ml.zscore_sql("num_countries", *stats["num_countries"], out="num_countries_z"),
        ml.minmax_sql("release_year", yr["lo"], yr["hi"], "release_year_scaled"),
        ml.projection_sql("energy", "loudness", comp, COMPONENT))


def complete_rows(chart: DataFrame, keep_null=("country",)) -> DataFrame:
    """Chart rows with no NULL in any column except those listed (NULL market is meaningful)."""
    whole = [F.col(c).isNotNull() for c in chart.columns if c not in keep_null]
    return chart.where(reduce(Column.__and__, whole))


def fit_global_hit(spark: SparkSession, tables_dir: str, trees: int = 100, depth: int = 30,
                   model_path: str | None = None):
    """Fit the global-hit forest on training tracks and save it with its feature transforms.

    Every tree has its own draw of the tracks. So that these need no more than a bounded part of the disk, the trees of a very
    large table are fitted and saved in parts: the first at ``path``, the others beside it, each a pipeline of its own.

    Returns (parts, table, path) where parts lists the saved pipelines and table holds every surviving track with its
    split flag. The table is written beside the model, to ``path`` with ``-tracks`` behind it.
    """
    table = ml.stable_order(_model_table(complete_rows(chart_entries(spark, tables_dir))), "track_id")
    # one row per track: far smaller than the chart rows, reused by every statistic and tree level
    table = materialize(table.withColumn("label", F.col("global_hit").cast("double")))
    train = table.where(~F.col("is_validation"))
    statement = transform_statement(train)
    path = model_path or scratch_path(spark, "global-hit-model")
    together = max(1, min(trees, FITTED_ROWS // max(1, train.count())))
    parts = []
    for start in range(0, trees, together):
        model = ml.fit_transformed_classifier(train, statement, [f"f_{c}" for c in CLASSIFIER_FEATURES], "label",
                                              trees=min(together, trees - start), depth=depth, seed=FOREST_SEED + start)
        parts.append(f"{path}-from-{start}" if start else path)
        model.save(parts[-1])
    spark.createDataFrame(list(enumerate(parts)), "part int, path string").coalesce(1).write.parquet(f"{path}-parts")
    table.write.parquet(f"{path}-tracks")
    return parts, table, path


def saved_parts(spark: SparkSession, path: str) -> list[str]:
    """The saved pipelines of the global-hit forest at ``path``, in order."""
    return [r.path for r in spark.read.parquet(f"{path}-parts").orderBy("part").collect()]


def _voted(parts: list[str], rows: DataFrame) -> DataFrame:
    """``rows`` with the prediction and the probability of a global hit by the votes of all parts.

    One part is loaded at a time. Votes are added in order, so scoring again gives the same digits.
    """
    votes, raw = rows.withColumns({"_no": F.lit(0.0), "_yes": F.lit(0.0)}), vector_to_array("raw")
    for part in parts:
        votes = PipelineModel.load(part).transform(votes).select(
            *rows.columns, (F.col("_no") + raw[0]).alias("_no"), (F.col("_yes") + raw[1]).alias("_yes"))
        if len(parts) > 1:
            votes = written(votes, "hit-votes")
    return votes.withColumns({"prediction": (F.col("_yes") > F.col("_no")).cast("int"),
                              "probability": F.col("_yes") / (F.col("_no") + F.col("_yes"))}).drop("_no", "_yes")


def _scored(parts: list[str], rows: DataFrame) -> DataFrame:
    return _voted(parts, rows).select("track_id", F.col("label").cast("int").alias("label"), "prediction", "probability")


def saved_global_hit(spark: SparkSession, tables_dir: str, trees: int, depth: int) -> tuple[str, DataFrame]:
    """(path of the saved model, its scores of all tracks), fitted once for each state of the chart table."""
    state = fingerprint(chart_entries(spark, tables_dir)).first()["fingerprint"]
    folder = job_path(spark, "global-hit", f"{tables_dir} {state} {trees} {depth}")
    if not (saved := saved_tables(spark, folder)):
        parts, table, path = fit_global_hit(spark, tables_dir, trees, depth)
        scores = _scored(parts, table).join(table.select("track_id", "is_validation"), "track_id")
        save_results(spark, {"model": spark.createDataFrame([(path,)], "path string"), "scores": scores}, folder)
        saved = saved_tables(spark, folder)
    return saved["model"].first()["path"], saved["scores"]


def global_hit_classifier(spark: SparkSession, tables_dir: str, trees: int = 100, depth: int = 30) -> DataFrame:
    """Validation tracks scored by the global-hit forest trained on the training tracks."""
    _, scores = saved_global_hit(spark, tables_dir, trees, depth)
    return scores.where("is_validation").drop("is_validation")


def hit_confusion_matrix(spark: SparkSession, tables_dir: str, trees: int = 100, depth: int = 30) -> DataFrame:
    """Validation tracks by actual and predicted class, all four cells."""
    scored = global_hit_classifier(spark, tables_dir, trees, depth)
    counts = scored.groupBy(F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("tracks"))
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return (cells.join(counts, ["actual", "predicted"], "left")
                 .select("actual", "predicted", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks")))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted means, and accuracy."""
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(y == p).alias("ok"),
                   *[F.count_if((y == k) & (p == k)).alias(f"tp{k}") for k in (0, 1)],
                   *[F.count_if(p == k).alias(f"pp{k}") for k in (0, 1)],
                   *[F.count_if(y == k).alias(f"ap{k}") for k in (0, 1)])

    def safe(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    rows = []
    for k in (0, 1):
        prec = safe(F.col(f"tp{k}").cast("double"), F.col(f"pp{k}"))
        rec = safe(F.col(f"tp{k}").cast("double"), F.col(f"ap{k}"))
        f1 = safe(2.0 * prec * rec, prec + rec)
        rows.append((str(k), prec, rec, f1, F.col(f"ap{k}")))
    macro = tuple((rows[0][i] + rows[1][i]) / 2.0 for i in (1, 2, 3))
    weighted = tuple(safe(rows[0][i] * F.col("ap0") + rows[1][i] * F.col("ap1"), F.col("n")) for i in (1, 2, 3))
    acc = safe(F.col("ok").cast("double"), F.col("n"))
    entries = rows + [("macro avg", *macro, F.col("n")), ("weighted avg", *weighted, F.col("n")),
                      ("accuracy", acc, acc, acc, F.col("n"))]
    structs = [F.struct(F.lit(n).alias("class"), a.alias("precision"), b.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support")) for n, a, b, f, s in entries]
    return c.select(F.inline(F.array(*structs)))


def hit_classification_report(spark: SparkSession, tables_dir: str, trees: int = 100, depth: int = 30) -> DataFrame:
    """Accuracy and per-class quality of the global-hit classifier on validation tracks."""
    return classification_report(global_hit_classifier(spark, tables_dir, trees, depth))


def hit_feature_importances(spark: SparkSession, tables_dir: str, trees: int = 100, depth: int = 30) -> DataFrame:
    """Impurity importances of the global-hit forest, ranked."""
    path, _ = saved_global_hit(spark, tables_dir, trees, depth)
    total = dict.fromkeys(CLASSIFIER_FEATURES, 0.0)
    for part in saved_parts(spark, path):
        model = PipelineModel.load(part)
        for feature, value in ml.importances(model, CLASSIFIER_FEATURES):
            total[feature] += value * model.stages[-1].getNumTrees / trees
    imp = list(total.items())
    df = spark.createDataFrame(imp, "feature string, importance double")
    ranked = sorted(imp, key=lambda t: (-t[1], t[0]))
    order = spark.createDataFrame([(f, i + 1) for i, (f, _) in enumerate(ranked)], "feature string, rank int")
    return df.join(order, "feature").select("rank", "feature", "importance").orderBy("rank")


def saved_model_batch_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                              trees: int = 100, depth: int = 30) -> DataFrame:
    """Score every track with a saved global-hit model, by default the one for the current chart table.

    The tracks are those written beside the model, so scores equal the classifier's to the last digit.
    """
    path = model_path or saved_global_hit(spark, tables_dir, trees, depth)[0]
    return _voted(saved_parts(spark, path), spark.read.parquet(f"{path}-tracks")).select("track_id", "prediction", "probability")


def track_chart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track and market, its runs of consecutive chart days ("days on chart" streaks).

    Rows are first reduced to distinct (track, market, day), so re-deliveries count once. A run
    is found as an island: day minus its position within (track, market) is constant along a
    run. Windows are partitioned by (track, market), so no partition holds more than one row
    per chart day. The global chart (NULL market) is a market of its own.
    """
    days = (chart_entries(spark, tables_dir)
            .select("track_id", "country", F.col("snapshot_date").alias("day")).distinct())
    w = Window.partitionBy("track_id", "country").orderBy("day")
    islands = days.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    runs = (islands.groupBy("track_id", "country", "_island")
                   .agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start")))
    per_market = runs.groupBy("track_id", "country").agg(
        F.sum("_len").alias("chart_days"), F.count(F.lit(1)).alias("runs"),
        F.max("_len").alias("longest_run"), F.min("_start").alias("first_day"),
        F.max(F.date_add(F.col("_start"), (F.col("_len") - 1).cast("int"))).alias("last_day"))
    return per_market.select("track_id", "country", "chart_days", "runs", "longest_run", "first_day", "last_day")


TRACK_CHART_RUNS_SQL = """
WITH d AS (SELECT DISTINCT track_id, country, snapshot_date AS day FROM chart_entries),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY track_id, country ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT track_id, country, island, count(*) AS len, min(day) AS start, max(day) AS stop FROM i
      GROUP BY track_id, country, island)
SELECT track_id, country, sum(len)::BIGINT AS chart_days, count(*)::BIGINT AS runs, max(len)::BIGINT AS longest_run,
       min(start) AS first_day, max(stop) AS last_day
FROM r GROUP BY track_id, country
"""


HIT_POPULARITY_BOX_SQL = """
WITH t AS (SELECT track_id, bool_or(country IS NULL) AS global_hit,
                  avg(CASE WHEN isfinite(popularity) THEN popularity END) AS pop
           FROM chart_entries GROUP BY track_id),
v AS (SELECT global_hit, pop FROM t WHERE pop IS NOT NULL AND global_hit IS NOT NULL),
q AS (SELECT global_hit, quantile_cont(pop, 0.25) AS q1, quantile_cont(pop, 0.5) AS median,
             quantile_cont(pop, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.global_hit, q1, median, q3, min(pop) FILTER (WHERE pop >= lo AND pop <= hi) AS lower_whisker,
       max(pop) FILTER (WHERE pop >= lo AND pop <= hi) AS upper_whisker,
       count(*) FILTER (WHERE pop < lo OR pop > hi)::BIGINT AS outliers
FROM v JOIN f ON v.global_hit = f.global_hit GROUP BY f.global_hit, q1, median, q3
"""
