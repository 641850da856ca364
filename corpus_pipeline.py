"""From raw documents to packed training sequences.

Each stage takes a session, the documents its predecessor kept, and the folder of input
tables. All but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import contamination
from tarmac.llm.jobs import QUALITY_POLICY
from tarmac.llm.packing import pack_documents
from tarmac.llm.quality import passes, quality_ledger
from tarmac.llm.similarity import similar_documents
from tarmac.llm.substrings import remove_repeated_passages
from tarmac.operators.sizing import materialize


def _aside(docs: DataFrame) -> DataFrame:
    """The documents with neutral names for all columns but id and text, so that none clashes with a stage's own."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"carried_{i}" for i, c in enumerate(docs.columns)))


def _named(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return result.select(*(F.col(neutral).alias(c) for neutral, c in zip(_aside(docs).columns, docs.columns)))


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that break a quality rule. One without text is too short; each repeated row is judged for itself."""
    return _named(quality_ledger(_aside(docs), keep_text=True).filter(passes(QUALITY_POLICY)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one row of those that share most of their five-word shingles: the one of the least id.

    Rows count one by one, whether or not they repeat an id or have none; a row without an id is
    kept only if no row of its group has one. Rows without words stay.
    """
    rows = materialize(_aside(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "text"), n=5, percent=80)
    placed = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    placed = materialize(placed, "grouped-documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    firsts = placed.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).filter("n > 1")
    others = placed.join(firsts, "component_id").filter("row <> first.row").select("row")
    return _named(rows.join(others, "row", "left_anti"), docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes passages out that an earlier document holds too. Rows without an id come last; null texts stay null or become empty."""
    left = _named(remove_repeated_passages(_aside(docs)), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents of which a good part is benchmark text. Equal texts share their verdict; null texts stay."""
    keyed = _aside(docs).withColumn("text_key", F.xxhash64("text"))
    texts = keyed.select(F.col("text_key").alias("doc_id"), "text")
    found = contamination(texts, spark.read.parquet(f"{tables}/benchmark.parquet")).filter("contaminated")
    return _named(keyed.join(found.select(F.col("doc_id").alias("text_key")).distinct(), "text_key", "left_anti"), docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeats),
    ("benchmark text", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Runs all stages over the documents, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
