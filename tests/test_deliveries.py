"""Feed headers, conversion failures, rewritten deliveries and the table stored by market. Odd rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from chartlens.plans import arrivals
from chartlens.streaming.incremental import versions

LINES = {
    "a.csv": ["feed_track_id,name,,", "t1,one,x,y", "t2,two,,"],
    "b.CSV": ["name,popularity,popularity,feed_track_id,energy,unknown", 'n,7,n/a,t3,"1,5",z', "n,,5,t4,nan,", "n, ,x,t5,+.5e1,"],
    "c.csv": ["feed_track_id,is_explicit,snapshot_date", "t6,TRUE,2024-13-05", "t7,yes,2024-01-05", "t8,,", 't9,"open'],
    "d.csv": ["feed_track_id,key"], "e.txt": ["key", "x"],
}


@pytest.fixture
def lines(spark):
    rows = [(i * 100 + n, name, n, line) for i, (name, text) in enumerate(LINES.items()) for n, line in enumerate(text)]
    rows.append((299, "c.csv", 0, "snapshot_date,feed_track_id,is_explicit"))  # a header that was delivered twice
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_incremental_tables_start_anew_when_the_input_is_rewritten(spark, odd, tmp_path):
    chart = spark.read.parquet(f"{odd}/chart_entries.parquet").limit(60).persist()
    path, out = f"{tmp_path}/in/chart_entries.parquet", str(tmp_path / "out")
    chart.write.parquet(path)
    results = lambda: (arrivals.incremental_chart_load(spark, f"{tmp_path}/in", out).count(),
                       arrivals.incremental_period_counts(spark, f"{tmp_path}/in", out).where("grain = 'year'").agg(F.sum("rows")).first()[0],
                       arrivals.incremental_current_charts(spark, f"{tmp_path}/in", out).agg(F.sum("deliveries")).first()[0])
    assert results() == (60, 60, 60)
    chart.limit(50).repartition(3).write.mode("overwrite").parquet(path)
    assert results() == (50, 50, 50)
    chart.limit(7).write.mode("append").parquet(path)
    assert results() == results() == (57, 57, 57)


def test_old_versions_are_merged(spark, odd, tmp_path):
    """Rows of one delivery are corrected by later ones; made-up arrival times order them."""
    chart = spark.read.parquet(f"{odd}/chart_entries.parquet").orderBy("row_id").limit(40).persist()
    path, out = f"{tmp_path}/in/chart_entries.parquet", str(tmp_path / "out")
    for day in range(4):
        newer = chart.withColumns({"loaded_at": F.lit(f"2026-01-0{day + 1}").cast("timestamp_ntz"), "popularity": F.lit(day).cast("long")})
        newer.where(F.pmod("row_id", F.lit(day + 1)) == 0).write.mode("append").parquet(path)
        got = arrivals.incremental_current_charts(spark, f"{tmp_path}/in", out)
        key = F.struct("track_id", "country", "snapshot_date").alias("key")
        want = spark.read.parquet(path).groupBy(key).agg(F.max(F.struct("loaded_at", "row_id", "popularity")).alias("newest"), F.count("*").alias("n"))
        assert sorted(got.select(key, "row_id", "popularity", "deliveries").collect(), key=str) == sorted(
            want.select("key", "newest.row_id", "newest.popularity", "n").collect(), key=str)
    merged, later = versions(spark, str(next(tmp_path.glob("out/**/table"))))
    last = merged.first().batch
    assert last >= 1 and all(r.batch > last for r in later.collect())  # what the merge holds isn't read again
