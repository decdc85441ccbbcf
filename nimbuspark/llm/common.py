"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbuspark.session import checkpoint_root, join_path


#: Texts handed to Python at a time; Spark's own default of 10,000 is meant for short rows.
TEXTS_AT_A_TIME = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_text_batches(spark: SparkSession) -> None:
    """Hand fewer rows to Python at a time in this session, so that the memory
    of its workers stays small with long texts.  A lower setting stays."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXTS_AT_A_TIME:
        spark.conf.set(BATCH_SETTING, TEXTS_AT_A_TIME)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: later steps do not recompute ``df``, and a lost
    executor costs no more than rereading files.  The files stay, because the
    returned table is read lazily; a retention job may delete the folder.
    """
    path = join_path(checkpoint_root(df.sparkSession), f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wish: str) -> str:
    """A column name like ``wish`` that ``df`` does not have yet."""
    taken = {name.lower() for name in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; NULL counts as empty.

    ``lower`` would also change other alphabets, so it serves only texts
    without any character beyond ASCII, where it is the faster way.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def identity(doc_id: Column, content: Column) -> Column:
    """A text that tells documents apart by id (which may be NULL) and content."""
    return F.concat_ws("/", F.coalesce(doc_id.cast("string"), F.lit("null")), F.md5(F.coalesce(content, F.lit(""))))


def keep_identified(docs: DataFrame, own: Column, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose identity ``own`` is in the one column of
    ``wanted``, each identity once."""
    key, copy = unused_name(docs, "_identity"), unused_name(docs, "_copy")
    once = Window.partitionBy(key).orderBy(key)
    return (
        docs.withColumn(key, own)
        .withColumn(copy, F.row_number().over(once)).where(F.col(copy) == 1)
        .join(wanted.toDF(key), key, "left_semi").drop(key, copy)
    )
