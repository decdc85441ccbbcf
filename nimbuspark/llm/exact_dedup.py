"""Exact deduplication of texts.

Texts are equal when they are identical after lower-casing A-Z; NULL counts as
empty.  They are grouped by a 128-bit hash together with the text itself:
Spark's aggregation looks a group up by hash and then compares the bytes, so a
hash collision never merges two texts.  Copies are combined before the
shuffle, so each task sends a text once, however many copies it holds.

Odd input: a document recorded in several identical rows is one document and
gets one row (``group_size`` counts all its rows); a NULL id loses against any
other; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuspark.llm.common import ascii_lower, identity, keep_identified


def text_groups(docs: DataFrame, prefer: str = "smallest", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: ``content_hash`` (MD5), ``text_sha256``,
    ``keep_id`` (the smallest or largest id, by ``prefer``), ``group_size``
    and the ``identity`` of the document that stays."""
    keep = {"smallest": F.min, "largest": F.max}[prefer]
    texts = docs.select(docs[doc_id].alias("id"), ascii_lower(docs[text]).alias("body"))
    return (
        texts.groupBy(F.md5("body").alias("content_hash"), "body")
        .agg(keep("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size",
                identity(F.col("keep_id"), F.col("body")).alias("identity"))
    )


def exact_duplicates(docs: DataFrame, prefer: str = "smallest", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Only ids and hashes are joined, and each id meets one group row, so a
    group holding a large share of the table is split by adaptive execution.
    """
    body = ascii_lower(docs[text])
    members = docs.select(
        docs[doc_id].alias("doc_id"), F.md5(body).alias("content_hash"), F.sha2(body, 256).alias("text_sha256"),
    ).distinct()
    groups = text_groups(docs, prefer, doc_id, text)
    return members.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, prefer: str = "smallest", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text and all its columns."""
    body = ascii_lower(docs[text])
    keep = text_groups(docs, prefer, doc_id, text)
    return keep_identified(docs, identity(docs[doc_id], body), keep.select("identity"))
