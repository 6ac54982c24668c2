"""Secret scans over an incremental ledger of text blobs, in Spark SQL functions only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.tables import read_table


class Rule(NamedTuple):
    """A secret pattern; a match counts if ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
)


STEPS = "array<struct<rule:string,gap:int,found:int,counts:boolean>>"


def _steps(text: Column, rule: Rule) -> Column:
    """Lengths of a text's pieces between matches of one rule and of the matches after them."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("found"), tested.alias("tested"))
    steps = F.transform(pieces, lambda piece: F.struct(
        F.lit(rule.key).alias("rule"), F.length(piece["gap"]).alias("gap"), F.length(piece["found"]).alias("found"),
        (F.length(piece["tested"]) >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), steps).otherwise(F.array().cast(STEPS))


def scan_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for every text that some rule version has not scanned yet.

    ``versions`` has ``blob`` (digest of the text) and ``text``, one row per stored
    version of any path. ``ledger`` holds earlier results: ``blob``, the ``scanned``
    rule keys and the ``spans`` found. Each unseen pair of blob and rule version is
    scanned once, however many paths or versions hold the text.
    """
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    if ledger is None:
        todo = versions.select("blob", "text", keys.alias("todo"))
    else:
        done = ledger.select("blob", F.explode("scanned").alias("key")).groupBy("blob").agg(F.collect_set("key").alias("done"))
        left = F.array_except(keys, F.coalesce("done", F.array().cast("array<string>")))
        todo = versions.join(done, "blob", "left").select("blob", "text", left.alias("todo")).filter(F.size("todo") > 0)
    blobs = todo.groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("scanned"))
    steps = [F.when(F.array_contains("scanned", rule.key), _steps(F.col("text"), rule))
             .otherwise(F.array().cast(STEPS)) for rule in rules]
    walked = blobs.select("blob", "scanned", F.posexplode_outer(F.concat(*steps)).alias("at", "step")).select(
        "blob", "scanned", "at", "step.*")
    # Pieces and matches alternate, so their running length is where each match ends.
    end = F.sum(F.col("gap") + F.coalesce("found", F.lit(0))).over(
        Window.partitionBy("blob", "rule").orderBy("at")).cast("int")
    span = F.struct((F.col("end") - F.col("found")).alias("start"), "end", "rule")
    return walked.withColumn("end", end).groupBy("blob").agg(
        F.first("scanned").alias("scanned"), F.collect_list(F.when(F.col("counts"), span)).alias("spans"))


def find_secrets(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every document; texts new to the ledger at ``ledger_path`` are scanned and added.

    Returns ``doc_id`` and ``spans`` (sorted by start, then rule order). Null and empty
    texts have none. Repeated rows and documents with equal texts share one scan, and
    each gets its findings. An empty table gives an empty result. The ledger is
    append-only; a first run starts it.
    """
    spark = docs.sparkSession
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    versions = docs.select("doc_id", blob.alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger_path)
    started = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    known = spark.read.parquet(ledger_path) if started else None
    scan_blobs(versions, known, rules).write.mode("append").parquet(ledger_path)
    keys, kinds = (F.array(*map(F.lit, names)) for names in zip(*((rule.key, rule.kind) for rule in rules), strict=True))
    place = F.array_position(keys, F.col("span.rule")).cast("int")
    found = (
        spark.read.parquet(ledger_path).select("blob", F.explode("spans").alias("span")).filter(place > 0)
        .select("blob", F.struct("span.start", place.alias("place"), "span.end", kinds[place - 1].alias("kind")).alias("span"))
        .groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    return (versions.select("doc_id", "blob").join(found, "blob", "left")
            .select("doc_id", "blob", F.coalesce("spans", none).alias("spans")))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Counts and offsets of the secrets in every document below ``root``, from a new ledger."""
    found = find_secrets(read_table(spark, root, "documents"), new_run_dir(spark, "secret-ledger"))
    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(rule.kind) for rule in RULES], F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))
