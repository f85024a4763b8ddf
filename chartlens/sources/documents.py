"""JSON documents of any shape: summaries saved as one document each, and every value of a folder of documents.

A document is a ``VARIANT``, so documents of different shapes lie in one column and keep their nested values,
nulls and types; no schema has to be found or agreed on first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.session import written


def as_document(table: DataFrame, order: str | None = None) -> DataFrame:
    """One row ``value``: the JSON text of the table's only row, or of a list of all rows by ascending ``order``.

    Nulls are written, not left out. The table is a summary: its list is put together in one task.
    """
    row = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
    if order is None:
        return table.select(row.alias("value"))
    rows = table.agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("place"), row.alias("row")))).alias("rows"))
    return rows.select(F.concat(F.lit("["), F.array_join(F.transform("rows", lambda r: r["row"]), ","), F.lit("]")).alias("value"))


def save_documents(documents: dict[str, DataFrame], folder: str) -> None:
    """Write each document (one row, ``value``) to its own place under ``folder``; a document of that name is replaced."""
    for name, document in documents.items():
        document.coalesce(1).write.mode("overwrite").text(f"{folder}/{name}.json")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(document, value) of every JSON document under ``folder``; names are without ``.json``."""
    place = F.regexp_extract("_metadata.file_path", r"([^/]+?)(?:\.json)?(?:/part-[^/]*)?$", 1)
    texts = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return texts.select(F.url_decode(place).alias("document"), F.parse_json("value").alias("value"))


def read_document(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The document of this name as one row ``value``; only its own files are read."""
    return read_documents(spark, f"{folder}/{name}.json").select("value")


def document_values(documents: DataFrame) -> DataFrame:
    """(document, path, kind, number, text) of every value in ``documents`` (document, value) that isn't a filled container.

    ``path`` joins field names and list positions from the top by ``/``; it is empty for the document itself. ``kind`` is
    number, text, boolean or null, or object or list for an empty one. There is one step for each level of nesting.
    """
    value = F.col("value")
    get = lambda kind: F.try_variant_get(value, "$", kind)
    deeper = lambda key, child: F.struct(F.concat_ws("/", "path", key.cast("string")).alias("path"), child.alias("value"))
    level, found = documents.select("document", F.lit(None).cast("string").alias("path"), "value"), []
    while True:
        form = F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
        fields, items = get("map<string,variant>"), get("array<variant>")
        level = written(level.select("*", form.alias("form"), F.when(form.startswith("OBJECT"), F.size(fields)).when(form.startswith("ARRAY"), F.size(items)).otherwise(0).alias("size")), "document-level")
        found.append(level.where("size = 0").select("document", F.coalesce("path", F.lit("")).alias("path"), kind_of(F.col("form")).alias("kind"),
                                                    F.when(kind_of(F.col("form")) == "number", get("double")).alias("number"),
                                                    F.when(kind_of(F.col("form")).isin("text", "boolean"), get("string")).alias("text")))
        filled = level.where("size > 0")
        if not filled.limit(1).count():
            break
        of_objects = filled.where("form LIKE 'OBJECT%'").select("document", "path", F.explode(fields).alias("key", "child"))
        of_lists = filled.where("form LIKE 'ARRAY%'").select("document", "path", F.posexplode(items).alias("key", "child"))
        level = of_objects.select("document", F.inline(F.array(deeper(F.col("key"), F.col("child"))))).union(
            of_lists.select("document", F.inline(F.array(deeper(F.col("key"), F.col("child"))))))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    return rows


def kind_of(form: Column) -> Column:
    """A plain word for the type that a variant has."""
    return (F.when(form.startswith("OBJECT"), "object").when(form.startswith("ARRAY"), "list").when(form == "STRING", "text")
             .when(form == "BOOLEAN", "boolean").when(form == "VOID", "null").otherwise("number"))
