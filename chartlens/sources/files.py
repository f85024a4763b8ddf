"""File sources and sinks: folders of delivered CSV files, result tables and summaries.

``read_feed_folder`` reads delivered chart CSV files straight from storage: every ``*.csv``
file under a folder is read as text lines (Spark splits large files across tasks), each
file's header line is recognised by its field names, and the same CSV rules as the line-table
ingest type the rows and quarantine malformed lines. Files may order their columns differently
or omit some; other files in the folder are ignored.

Result sinks write a DataFrame as CSV (with a header and doubled-quote escaping), JSON Lines or
Parquet; ``write_summary`` stores one nested row (structs, arrays, maps) as a JSON document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.columns import utrim
from chartlens.sources.feed import FEED_COLUMNS, FEED_RENAMES, csv_fields, parse_feed_lines, unquote

#: Every name a feed header may use.
FEED_HEADER_NAMES = sorted({c for c, _ in FEED_COLUMNS} | set(FEED_RENAMES))


def _is_header(line: Column) -> Column:
    names = F.transform(csv_fields(line), lambda f: utrim(unquote(f)))
    known = F.array(*[F.lit(n) for n in FEED_HEADER_NAMES])
    return (F.size(names) > 1) & (F.size(F.array_except(names, known)) == 0)


def feed_lines_from_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """(line_id, file_name, line_no, line) for every line of every matching file under ``folder``.

    line_no is 0 for a file's header line and 1 for any other line; line_id is unique.
    """
    raw = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
           .text(folder).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))
    return raw.select(F.monotonically_increasing_id().alias("line_id"), "file_name",
                      F.when(_is_header(F.col("line")), 0).otherwise(1).cast("int").alias("line_no"), "line")


def read_feed_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """(typed chart rows, quarantined lines) from a folder of delivered CSV files."""
    return parse_feed_lines(feed_lines_from_folder(spark, folder, glob))


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """One CSV file or folder with a header; doubled quotes inside quoted fields are one quote.

    Outer white space of a value is kept.

    Only an empty field is missing, so a market code such as ``NA`` stays a value.
    """
    # quoted fields may hold line breaks, so a file is parsed whole (multiLine)
    reader = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
              .option("nullValue", "").option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Whole-file JSON documents (one document per file)."""
    return spark.read.option("multiLine", "true").json(path)


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a result table as ``parquet``, ``csv`` (header, doubled-quote escaping) or ``json`` lines."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        # keep padding as written: Spark's CSV writer trims outer white space unless told not to
        (writer.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
               .option("ignoreTrailingWhiteSpace", "false").csv(path))
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def write_summary(summary: DataFrame, path: str) -> str:
    """Store a one-row nested summary as a single JSON document."""
    summary.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_results(spark: SparkSession, results_dir: str) -> dict[str, DataFrame]:
    """Saved result tables of a batch run by name, from the run's manifest."""
    manifest = spark.read.parquet(os.path.join(results_dir, "_manifest"))
    return {r["analysis"]: spark.read.parquet(r["path"]) for r in manifest.select("analysis", "path").collect()}
