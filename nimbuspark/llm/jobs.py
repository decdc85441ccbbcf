"""Corpus jobs: each takes a session and the folder of the tables and returns
a DataFrame.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source``; ``pages`` has
``page_id``, ``url``, ``html``; ``labels`` has ``doc_id``, ``toxic``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuspark.llm import (
    byte_bpe, exact_dedup, jaccard_join, line_quality, main_text, personal_data, simhash, source_mixing, toxicity, url_filter, web_archive,
)
from nimbuspark.sources.feed import scan_source


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts, digest and places."""
    return personal_data.span_digest(personal_data.personal_data(scan_source(spark, data_dir, "documents")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from newly written archives."""
    return web_archive.archived(scan_source(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = simhash.near_duplicates(scan_source(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture of all sources."""
    return source_mixing.mixing_schedule(scan_source(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the decoded bytes."""
    path = byte_bpe.default_ranks()
    docs = scan_source(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.token_report(byte_bpe.encode_documents(docs, path), path)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return line_quality.quality_verdicts(scan_source(spark, data_dir, "documents")).drop("clean_text")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document; of equal texts, the latest id."""
    return exact_dedup.exact_duplicates(scan_source(spark, data_dir, "documents"), prefer="largest")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_pages(scan_source(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that saw the labels of three
    quarters of the ids; ``held_out`` marks the rest."""
    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))

    docs, labels = scan_source(spark, data_dir, "documents"), scan_source(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(labels["doc_id"])))
    scores = toxicity.score_documents(docs, model)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", F.size("passages").alias("n_passages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is allowed, and by which rule."""
    return url_filter.judge_urls(scan_source(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 90% of their word triples."""
    return jaccard_join.similar_documents(scan_source(spark, data_dir, "documents"), words=3, percent=90)
