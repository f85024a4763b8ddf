"""File sources and sinks, checked by round trips through fresh temporary folders."""

import pandas as pd
from pyspark.sql import functions as F

from chartlens.operators.columns import cast_flag, coerce_numeric, project, union_all
from chartlens.sources.files import read_csv, write_result, write_summary
from chartlens.sources.tables import chart_entries


def test_result_sinks_round_trip(spark, odd, tmp_path):
    chart = chart_entries(spark, odd).select("row_id", "name", "artists", "country", "popularity", "energy")
    path = write_result(chart, str(tmp_path / "csv"), "csv")
    back = read_csv(spark, path, chart.schema)
    assert back.count() == chart.count()
    # text with commas, quotes and padding survives; empty text is the only missing marker
    got = back.orderBy("row_id").toPandas()
    want = chart.orderBy("row_id").toPandas()
    pd.testing.assert_series_equal(got.artists.fillna(""), want.artists.fillna(""), check_names=False)
    assert (got.country.fillna("") == want.country.fillna("")).all()
    jpath = write_result(chart, str(tmp_path / "json"), "json")
    assert spark.read.schema(chart.schema).json(jpath).count() == chart.count()
    summary = chart.agg(F.struct(F.count(F.lit(1)).alias("rows"),
                                 F.collect_set("country").alias("markets")).alias("summary"))
    spath = write_summary(summary, str(tmp_path / "summary"))
    assert spark.read.json(spath).first()["summary"]["rows"] == chart.count()


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "2.5", True, "x"), (2, "junk", False, None)], "a bigint, b string, f boolean, s string")
    assert project(df, "numeric").columns == ["a"]
    assert project(df, "string", drop=("s",)).columns == ["b"]
    assert [r.b for r in coerce_numeric(df, ["b"]).collect()] == [2.5, None]
    assert [r.f for r in cast_flag(df, "f").collect()] == [1, 0]
    stacked = union_all([df.select("a"), df.select("a", "s")])
    assert stacked.count() == 4 and stacked.columns == ["a", "s"]
