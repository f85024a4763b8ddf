"""Secret scans with a ledger of text versions that were scanned before.

Every text is addressed by its SHA-256. The ledger, a Parquet table in shared storage, keeps the
findings of each (text, rule version), so a scan runs only the pairs that it lacks; findings are then
joined to every document that holds the text. All work is done by DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A match counts if ``group`` of ``pattern`` has ``least`` characters or more.

    Raise ``version`` whenever the rule changes, so that texts scanned by the earlier one are scanned again.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
SPANS = "array<struct<start:int,place:int,end:int,kind:string,version:int>>"
#: Code points of the blocks that a text is cut into for masking.
BLOCK = 4096


def rule_matches(text: Column, place: int, rule: Rule) -> Column:
    """(place, number, gap, size, counts) of every match of a rule: the length of what lies before it and its own."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counts = lambda match: F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least
    pairs = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(found, lambda m: F.struct(F.length(m).alias("size"), counts(m).alias("counts"))).alias("match"))
    return F.transform(F.filter(pairs, lambda x: x["match"].isNotNull()), lambda x, i: F.struct(
        F.lit(place).alias("place"), i.alias("number"), x["gap"].alias("gap"), x["match"]["size"].alias("size"), x["match"]["counts"].alias("counts")))


def read_ledger(spark, path: str) -> DataFrame | None:
    """The ledger at ``path``, or None if there is none yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Add to the ledger the findings of every text of ``docs`` that it lacks for a rule's version."""
    marks = {rule: f"{rule.kind}:{rule.version}" for rule in rules}
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    known = read_ledger(docs.sparkSession, ledger)
    if known is None:
        texts = texts.withColumn("known", F.array().cast("array<string>"))
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_list("marks")).alias("known"))
        texts = texts.join(seen, "blob", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
    texts = texts.withColumn("marks", F.array_except(F.array(*map(F.lit, marks.values())), "known")).where(F.size("marks") > 0)
    due = {rule: F.array_contains("marks", mark) for rule, mark in marks.items()}
    nothing = F.array().cast("array<struct<place:int,number:int,gap:int,size:int,counts:boolean>>")
    matches = F.concat(*[F.when(due[rule], rule_matches(F.col("text"), i, rule)).otherwise(nothing) for i, rule in enumerate(rules)])
    # A text's matches become rows, whose running lengths are their positions, however many there are.
    rows = texts.select("blob", "marks", F.inline_outer(matches))
    so_far = Window.partitionBy("blob", "place").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    known_as = F.array(*[F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version")) for rule in rules])[F.col("place")]
    ends = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "place", "end", known_as["kind"].alias("kind"), known_as["version"].alias("version"))
    spans = ends.groupBy("blob").agg(F.first("marks").alias("marks"), F.collect_list(F.when(F.col("counts"), span)).cast(SPANS).alias("spans"))
    spans.write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, blob, spans) of every row of ``docs`` (doc_id, text), after a scan of what is new to the ledger.

    Spans are structs (start, place, end, kind, version), in code points with the end exclusive, by start and
    then by the place of their rule. A null text counts as empty and has no span. Repeated rows are
    returned as often as they occur; their text is scanned once.
    """
    scan(docs, ledger, rules)
    current = lambda s: reduce(Column.__or__, [(s["kind"] == rule.kind) & (s["version"] == rule.version) for rule in rules])
    # Two scans at once may both have recorded a text; rows are told apart faster than items of a list.
    hits = (read_ledger(docs.sparkSession, ledger).select("blob", F.explode("spans").alias("span")).where(current(F.col("span"))).distinct()
            .groupBy("blob").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    paths = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return paths.join(hits, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with ``mask`` in place of every span; overlapping spans are masked as one.

    The text between masks is put together once, from blocks, so the work grows with the text and its spans alone.
    """
    def pieces(blocks: Column) -> Column:
        starts, ends = (F.array_sort(F.transform(spans, lambda s: s[side])) for side in ("start", "end"))
        # Once as many spans have ended as have begun, the text is in the clear up to the next start.
        clear = F.arrays_zip(F.concat(F.array(F.lit(0)), ends).alias("from"), F.concat(starts, F.array(F.lit(None).cast("int"))).alias("to"))
        return F.array_join(F.transform(F.filter(clear, lambda c: c["to"].isNull() | (c["from"] <= c["to"])), lambda c: F.concat(
            between(blocks, c["from"], c["to"]), F.when(c["to"].isNull(), F.lit("")).otherwise(F.lit(mask)))), "")

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        last = F.coalesce(F.floor(end / BLOCK).cast("int"), F.size(blocks))
        cut = lambda block, i: F.substring(block, F.when(i == 0, start % BLOCK + 1).otherwise(1), F.when(
            (i + first == last), end % BLOCK - F.when(i == 0, start % BLOCK).otherwise(0)).otherwise(BLOCK))
        return F.array_join(F.transform(F.slice(blocks, first + 1, last - first + 1), cut), "")

    # A lambda names the blocks, so that they are cut only once.
    blocks = F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    return F.when(F.size(spans) > 0, F.transform(blocks, pieces)[0]).otherwise(text)
