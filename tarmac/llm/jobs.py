"""Corpus jobs over a folder of input tables: ``documents``, ``pages`` and ``benchmark``.

Each job applies one operator to its whole table and returns one row per document, page or
piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import contamination
from tarmac.llm.html import extract_text
from tarmac.llm.language_model import score_documents
from tarmac.llm.licenses import scan_licenses
from tarmac.llm.neighbours import similar_vectors
from tarmac.llm.packing import pack_documents
from tarmac.llm.quality import passes, quality_ledger, rule_ablation, sole_rule
from tarmac.llm.similarity import similar_documents
from tarmac.llm.substrings import remove_repeated_passages
from tarmac.llm.urls import judge_urls, thin_addresses
from tarmac.operators.sizing import materialize

# Sites and paths that are decided by hand; they come before all others.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
BLOCKED_SITES = ("casino-win.example.org", "cheap-pills.example.com", "spam-farm.example.org")
# An address whose pages all held fewer words isn't worth another visit.
THIN_PAGE_WORDS = 100

QUALITY_POLICY = "v2"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address.

    Blocked are, besides fixed sites and paths, all addresses that only ever gave thin pages.
    """
    pages = _table(spark, tables, "pages")
    entries = [(e, v, 0) for e, v in URL_RULES] + [(site, "block", 1) for site in BLOCKED_SITES]
    fixed = spark.createDataFrame(entries, "entry string, verdict string, rank int")
    thin = thin_addresses(pages, THIN_PAGE_WORDS).selectExpr("entry", "'block' AS verdict", "2 AS rank")
    judged = judge_urls(pages.select("page_id", "url"), materialize(fixed.unionByName(thin), "listed-addresses"))
    by_hand = F.col("rule").isin([e for e, _ in URL_RULES])
    return judged.select("page_id", "host", "path", F.when(by_hand, F.col("rule")).alias("rule"), "verdict", F.col("rule").alias("entry"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, and how many of them are its own near-equals."""
    groups = similar_documents(_table(spark, tables, "documents"))
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id", "n_links")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document, from a stored ledger.

    ``sole_rule`` is the rule without which the policy would keep the document, and
    ``sole_rule_rejects`` the number of documents that this rule alone rejects.
    """
    ledger = materialize(quality_ledger(_table(spark, tables, "documents")), "quality-ledger")
    ablation = rule_ablation(ledger, QUALITY_POLICY).select(F.col("rule").alias("sole_rule"), F.col("only_rejected").alias("sole_rule_rejects"))
    judged = ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes(QUALITY_POLICY).alias("kept"), "failed_rules",
        sole_rule(QUALITY_POLICY).alias("sole_rule"),
    )
    # One row per rule.
    joined = judged.join(F.broadcast(ablation), "sole_rule", "left")
    return joined.select(*judged.columns, "sole_rule_rejects")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under models trained on most of them."""
    return score_documents(_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(_table(spark, tables, "pages"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the others."""
    left = remove_repeated_passages(_table(spark, tables, "documents").select("doc_id", "text"))
    spaced = r"trim(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' '))"
    return left.select("doc_id", "n_words", "n_removed", F.expr(f"sha2({spaced}, 256)").alias("kept_sha256"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(_table(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return pack_documents(_table(spark, tables, "documents"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is text of the benchmark."""
    return contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-equal embeddings that each embedding belongs to."""
    return similar_vectors(_table(spark, tables, "embeddings"))
