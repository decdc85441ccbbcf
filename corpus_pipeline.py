"""Prepare a corpus for training: clean texts line by line and reject poor ones,
drop exact and near copies, mix the sources to target weights, and encode the
texts as tokens.

Every stage takes ``(spark, docs, data_dir)``, works on all that the stage
before it kept, and returns documents with their columns; the last one returns
the token ids in place of the text.  ``n_chars`` stays that of the text as it
came.

Odd input: documents without text have no words and go with the first stage;
rows that repeat are copies, of which one stays; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbuspark.llm.byte_bpe import encode_documents
from nimbuspark.llm.common import stored
from nimbuspark.llm.exact_dedup import drop_exact_copies
from nimbuspark.llm.line_quality import cleaned_documents
from nimbuspark.llm.simhash import drop_near_copies
from nimbuspark.llm.source_mixing import mixed
from nimbuspark.sources.feed import scan_source

STAGES = [
    ("quality rules", lambda spark, docs, data_dir: cleaned_documents(docs)),
    ("exact deduplication", lambda spark, docs, data_dir: drop_exact_copies(docs, prefer="largest")),
    ("near deduplication", lambda spark, docs, data_dir: drop_near_copies(docs, shingle_words=4, max_bits=4)),
    ("source mixing", lambda spark, docs, data_dir: mixed(docs)),
    ("tokenisation", lambda spark, docs, data_dir: encode_documents(docs)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored for the next."""
    docs = scan_source(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
