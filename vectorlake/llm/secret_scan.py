"""Find credentials in text, scanning each distinct text once per rule version.

Every text is addressed by its SHA-256, like a blob in a version store.  A
ledger keeps, for each address, the rule versions already run and what they
found.  A scan runs only the missing (blob, rule version) pairs, appends
them to the ledger and joins the findings back to every row with that
text: copies, renamed files and old versions cost nothing, and a changed
rule rescans with that rule alone.

A null text counts as an empty one.  Repeated rows get the same findings,
null keys are allowed, and all input columns are kept, except that an
input column named ``findings`` or ``blob`` is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .columns import bind, running_totals


@dataclass(frozen=True)
class Rule:
    """Keep the matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key ends with its END line.  Where another marker or the end of the
# text comes first, the key is taken to be the lines of base64 after its BEGIN
# line, of which the last may be short.
_BASE64 = "[A-Za-z0-9+/=]"
_BREAK = r"(?:\\[nr]|[^A-Za-z0-9+/=-]){0,8}+"
_PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    r"(?:[^-]*+(?:(?!-----(?:BEGIN|END) )-[^-]*+)*+-----END \1PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n]*+)*+(?:{_BREAK}{_BASE64}{{16,}}+)*+(?:(?<=[A-Za-z0-9+/]{{16}}){_BREAK}{_BASE64}++)?)"
)

RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", 1, r"[0-9a-f]{32,}", least=32),
    Rule("private_key", 2, _PRIVATE_KEY),
)

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<start:bigint,end:bigint,rule:string>>"


def find(text: Column, rule: Rule) -> Column:
    """Spans of ``rule`` in ``text`` by code point, as the ledger's findings.

    Positions come from the lengths of the matches and of the text between
    them, since Spark's functions return what matched but not where.
    """
    pattern = F.lit(rule.pattern)

    def located(hits: Column) -> Column:
        values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
        gaps = F.transform(F.split(text, rule.pattern, -1), lambda g: F.length(g).cast("long"))

        def spans(gap: Column) -> Column:
            before = running_totals(F.transform(hits, lambda m, i: F.get(gap, i) + F.length(m)))
            return F.transform(before, lambda b, i: F.struct(
                (b + F.get(gap, i)).alias("start"), (b + F.get(gap, i) + F.length(F.get(hits, i))).alias("end"), F.lit(rule.key).alias("rule")))

        found = F.arrays_zip(bind(gaps, spans).alias("span"), values.alias("value"))
        return F.transform(F.filter(found, lambda x: F.length(x["value"]) >= rule.least), lambda x: x["span"])

    return bind(F.regexp_extract_all(text, pattern, F.lit(0)), lambda hits: F.when(F.size(hits) > 0, located(hits)))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger in ``folder``: one row per blob and scan that had work for it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(folder)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``blob`` (the text's address) and ``findings`` to every row of ``docs``.

    ``findings`` is an array of struct<start, order, kind, end> sorted by
    start and then by the order of ``rules``; ends are exclusive.  ``ledger``
    is a folder that outlives the call; without one the scan starts afresh.
    """
    spark = docs.sparkSession
    ledger = ledger or run_folder(spark, "secret-ledger")
    seen = read_ledger(spark, ledger)
    names = F.array(*[F.lit(r.key) for r in rules])
    body = F.coalesce(F.col(text), F.lit(""))
    addressed = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("path"), body.alias("body"), F.unhex(F.sha2(body, 256)).alias("blob"))

    # One row stands for all copies of a blob; only narrow columns meet here.
    done = seen.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    pending = (
        addressed.groupBy("blob").agg(F.min("path").alias("path"))
        .join(done, "blob", "left")
        .withColumn("todo", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))))
        .where(F.size("todo") > 0)
        .select("blob", "path", "todo")
    )
    none = F.array().cast(LEDGER_SCHEMA.split("findings ")[1])
    spans = [F.coalesce(F.when(F.array_contains("todo", r.key), find(F.col("body"), r)), none) for r in rules]
    scanned = addressed.join(pending, ["blob", "path"]).select("blob", F.col("todo").alias("rules"), F.flatten(F.array(*spans)).alias("findings"))
    scanned.write.mode("append").parquet(ledger)

    found = (
        read_ledger(spark, ledger)
        .where(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("found"))
    )
    kept = [c for c in docs.columns if c not in ("blob", "findings")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.unhex(F.sha2(body, 256)).alias("blob"))
    current = F.filter(F.coalesce("found", none), lambda f: F.array_contains(names, f["rule"]))
    named = F.transform(current, lambda f: F.struct(
        f["start"].alias("start"), F.array_position(names, f["rule"]).alias("order"), F.substring_index(f["rule"], "@", 1).alias("kind"), f["end"].alias("end")))
    return rows.join(found, "blob", "left").select(*[F.col(f"`{c}`") for c in kept], "blob", F.sort_array(named).alias("findings"))


def redact(scanned: DataFrame, text: str = "text", mask: str = "[REDACTED]") -> DataFrame:
    """Replace every finding in ``text`` by ``mask``; overlapping findings become one."""
    body = F.col(text)
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("parts"))

    def cut(seen: Column, f: Column) -> Column:
        before = F.array(F.substring(body, (seen["end"] + 1).cast("int"), (f["start"] - seen["end"]).cast("int")))
        parts = F.when(f["start"] >= seen["end"], F.concat(seen["parts"], before)).otherwise(seen["parts"])
        return F.struct(F.greatest(seen["end"], f["end"]).alias("end"), parts.alias("parts"))

    def rest(seen: Column) -> Column:
        return F.array_join(F.concat(seen["parts"], F.array(F.substring(body, (seen["end"] + 1).cast("int"), F.length(body)))), mask)

    return scanned.withColumn(text, F.when(F.size("findings") > 0, F.aggregate("findings", start, cut, rest)).otherwise(body))
