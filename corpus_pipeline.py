"""From raw documents to packed training sequences, one written table after another.

Each stage takes the documents that the one before it kept. All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.llm import mixing, packing, secrets, simhash, toxicity
from chartlens.llm.storage import fresh_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row``, which identical rows share; other rows differ in it, even under one doc_id or without any."""
    return docs.select(*COLUMNS, F.struct("doc_id", F.xxhash64(*COLUMNS).alias("content")).alias("row"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One of the rows of each row key."""
    return rows.withColumn("_copy", F.row_number().over(Window.partitionBy("row").orderBy("row"))).where("_copy = 1")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, trained on the labelled ones, finds toxic.

    Null and empty texts have no sign of toxicity and stay; repeated rows are judged alike, so all of them stay or go.
    """
    score = toxicity.scorer(toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.select(*COLUMNS).where(score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, once if it is repeated."""
    rows = with_row_key(docs)
    found = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    return distinct_rows(rows.join(kept, "row", "left_semi")).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of every secret; n_chars follows the new text.

    Every row stays, repeated ones too. A null text stays null, with null n_chars.
    """
    found = secrets.find_secrets(docs, fresh_path(spark, "secret-ledger"))
    spans = found.where(F.size("spans") > 0).select("blob", "spans").distinct()
    marked = docs.select(*COLUMNS, F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob")).join(spans, "blob", "left")
    masked = F.when(F.col("spans").isNull(), F.col("text")).otherwise(secrets.redact(F.col("text"), F.col("spans")))
    return marked.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their share of the words."""
    rows = with_row_key(docs)
    mixed = mixing.mix_sources(rows.select(F.col("row").alias("doc_id"), "text", "source"))
    copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("row")).agg(F.sum("copies").alias("copies"))
    each = F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    return distinct_rows(rows).join(copies, "row").select(*COLUMNS, each).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048.

    Null and empty texts take one token, the end mark; each of several equal rows has a place of its own.
    """
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
