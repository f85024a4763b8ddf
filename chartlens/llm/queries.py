"""The corpus operators over the corpus tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm import chat, exact_search, languages, mixing, near_search, packing, secrets, simhash, toxicity, urls, word_classes
from chartlens.llm.storage import fresh_path

#: Hosts and paths that are allowed or blocked whatever other rules say.
SITES = (
    urls.site_rule("com", "/", "allow"),
    urls.site_rule("example.com", "/en/", "block"),
    urls.site_rule("www.example.com", "/en/", "allow"),
    urls.site_rule("net", "/es/", "block"),
    urls.site_rule("net", "/fr/", "block"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to this one of the folds that its doc_id is dealt to; false for null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id that near-duplicate links lead to."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), words=4, bits=4)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    return packing.packed_documents(table(spark, tables_dir, "documents"), capacity=2048)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of them is held out from training."""
    docs, labels, held_out = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), in_fold(5, 0)
    score = toxicity.scorer(toxicity.fit(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of secrets of each kind in each document, with all their places."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"), fresh_path(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return (found.withColumn("places", joined)
            .select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2("places", 256).alias("base_sha256"), F.col("places").alias("spans")))


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products, in whole 256ths, for every fiftieth vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = table(spark, tables_dir, "embeddings").where(exact_search.usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    return exact_search.largest_products(rows, F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a third of them is held out from training."""
    docs, held_out = table(spark, tables_dir, "documents"), in_fold(3, 1)
    detect = languages.detector(languages.fit(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), detect("text").alias("found")).select("doc_id", "held_out", "found.*")


def near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty near vectors for every twentieth vector, from the permutation index."""
    rows = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return near_search.near_vectors(rows, F.col("vec_id") % 20 == 0, k=20)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of each page's URL; ``rule`` names the site rule that decided, if one did."""
    judged = urls.judge_urls(table(spark, tables_dir, "pages"), SITES + urls.NO_TEXT)
    return judged.withColumn("rule", F.when(F.col("rule").isin([rule.name for rule in SITES]), F.col("rule")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the formatted texts and their loss masks."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, losses: pd.Series) -> pd.DataFrame:
        rows = []
        for text, loss in zip(texts, losses):
            read = chat.read_turns(text)
            learned = "".join(chat.unescape(text[span["start"]:span["end"]]) for span in loss)
            said = "".join(f"{role}\n{part}\n" for role, part in read)
            rows.append((len(read), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chat.format_conversations(turns).select("conv_id", digest("text", "loss").alias("read")).select("conv_id", "read.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2 and 1 takes."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document under a class-based bigram model; a seventh of them is held out from training."""
    docs, held_out = table(spark, tables_dir, "documents"), in_fold(7, 2)
    model, counts = word_classes.fit(docs.where(~held_out))
    return (word_classes.score_texts(docs, model, counts)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
