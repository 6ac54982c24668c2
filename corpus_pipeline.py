"""Prepare a corpus for language-model training: clean, deduplicate, mix and encode documents.

Each stage takes the documents that the one before it kept, and its result is written
as Parquet before the next one reads it, so a lost executor never repeats earlier
stages. Stages that drop documents do so by ``doc_id``: rows that share one stay or go
together, and rows without one are never dropped as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import BITMAP_BITS, has_bit, keep_rows
from ledgerflow.llm.exact_dedup import exact_duplicates
from ledgerflow.llm.mixing import MAX_COPIES, mix_sources
from ledgerflow.llm.near_dedup import near_duplicates
from ledgerflow.llm.pieces import encode_pieces, model_file
from ledgerflow.llm.repetition import measure
from ledgerflow.sources.storage import new_run_dir
from ledgerflow.sources.tables import read_table

#: Bits per document in the bitmaps of copies, as long as these stay below BITMAP_BITS.
PLACES_PER_DOC = 64


def leave_out(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not in ``dropped``.

    The dropped ids are stored first, so Spark knows their size when it plans the join:
    where they are few, it sends them to the documents instead of shuffling whole texts.
    """
    folder = new_run_dir(spark, "dropped")
    dropped.select("doc_id").write.parquet(folder)
    stored = spark.read.schema(dropped.select("doc_id").schema).parquet(folder)
    return docs.join(stored, "doc_id", "left_anti").select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return keep_rows(docs, lambda block: measure(block)["kept"])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside: the longest, then the smallest doc_id."""
    return leave_out(spark, docs, exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the smallest doc_id."""
    return leave_out(spark, docs, near_duplicates(docs).filter("not kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, 0 to 3 times.

    Texts stay where they are. Each document reads its copies off bitmaps of hashed ids,
    which show the most copies of any document with the same hash. The few documents that
    are taken less often than that are stored and looked up by id.
    """
    chosen = mix_sources(docs).select(F.col("doc_id").alias("of_doc"), F.col("source").alias("of_source"), "copies")
    places = min(BITMAP_BITS, PLACES_PER_DOC * max(1, chosen.count()))

    def place(*names: str) -> Column:
        return F.pmod(F.xxhash64(*names), F.lit(places)) + 1

    at = place("of_doc", "of_source")
    marks = F.broadcast(chosen.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(*[
        F.bitmap_construct_agg(F.when(F.col("copies") >= n, F.bitmap_bit_position(at))).alias(f"marks_{n}")
        for n in range(1, MAX_COPIES + 1)]))

    def most(at: Column) -> Column:
        return sum(has_bit(f"marks_{n}", F.bitmap_bit_position(at)).cast("int") for n in range(1, MAX_COPIES + 1))

    folder = new_run_dir(spark, "fewer-copies")
    fewer = chosen.join(marks, F.bitmap_bucket_number(at) == marks["bucket"]).filter(F.col("copies") < most(at))
    fewer.select(chosen.columns).write.parquet(folder)
    fewer = spark.read.schema(chosen.schema).parquet(folder)

    own = place("doc_id", "source")
    marked = docs.join(marks, F.bitmap_bucket_number(own) == marks["bucket"]).select(
        *docs.columns, most(own).alias("most"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & F.col("source").eqNullSafe(F.col("of_source"))
    taken = marked.join(fewer, same, "left").withColumn("taken", F.coalesce("copies", "most")).filter("taken > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "taken"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document of the mix, cut with seeded merge dropout."""
    return encode_pieces(docs, model_file())


STAGES = [
    ("quality rules", keep_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table below ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
