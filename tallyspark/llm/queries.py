"""Corpus jobs over a folder of tables: each reads ``<folder>/<table>.parquet`` whole and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import decontamination, html_text, language, license_notices, line_quality, near_duplicates, packing, preference_quality, repeated_passages, source_divergence, url_filter, web_archive


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and how sure the model is."""
    return language.language_of_documents(_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document, linking texts that share 85 % of their three-word runs."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=3, similar=85)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of 50 words that an earlier document has are removed."""
    return repeated_passages.removal_report(_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it survives line-first cleaning."""
    return line_quality.clean_lines(_table(spark, folder, "documents")).drop("clean_text")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL; the trees learn from page URLs labelled by known host names."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.label_by_name(pages))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How every page is stored in the web archives written from ``pages``, as read back from them."""
    return web_archive.archive_pages(_table(spark, folder, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.visible_text(_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices.license_notices(_table(spark, folder, "documents"))


def document_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from pairs of labelled ones."""
    return preference_quality.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))
