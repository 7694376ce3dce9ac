"""Exact deduplication against a persistent digest index.

The index is a table with one row per distinct text: its digest and the document
that stays. It is bucketed and sorted by digest, so new data meets it in a
sort-merge anti-join that reads the index in place, without shuffling it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.llm.common import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text with A-Z lowered; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER).cast("binary"), 256)


def append_new_texts(digests: DataFrame, index: str, buckets: int = 64) -> None:
    """Add the texts of a batch that the table ``index`` lacks, creating it if need be.

    ``digests`` has digest and doc_id. Within a batch the largest doc_id stays; a
    text already in the index keeps the document of its own batch.
    """
    spark = digests.sparkSession
    batch = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    if spark.catalog.tableExists(index):
        batch = batch.join(spark.table(index).hint("merge"), "digest", "left_anti")
    # Dealt by bucket, so that each bucket gets one file a batch whatever the number of tasks.
    bucket = F.pmod(F.hash("digest"), F.lit(buckets))
    (batch.repartition(buckets, bucket).write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))


def digests_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``digest`` of each row's text, written once."""
    return staged(docs.select(F.col(key).alias("doc_id"), text_digest(F.col(text)).alias("digest")), "text-digests")


def kept_documents(digests: DataFrame, index: str) -> DataFrame:
    """For each row of ``digests``, whose texts are all in ``index``, which document stays.

    Returns doc_id, keep_id, group_size (rows of ``digests`` with the text), kept and
    text_sha256. Rows that repeat the kept doc_id are all marked kept; a null doc_id
    stays only where no other row of the batch that brought the text has it, and then
    as null.
    """
    # These texts' entries as a plain table, so that Spark can split the rows of a text with very many copies.
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    known = staged(digests.sparkSession.table(index).join(sizes, "digest"), "digest-entries")
    return digests.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def deduplicate(docs: DataFrame, index: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``docs`` to ``index`` and say for each row which document stays (see ``kept_documents``).
    An empty table leaves the index as it is."""
    digests = digests_of(docs, key, text)
    append_new_texts(digests, index)
    return kept_documents(digests, index)
