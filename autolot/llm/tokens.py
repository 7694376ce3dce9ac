"""Token ids of texts, and document lengths in flat token files.

A flat token file is nothing but token ids, each document followed by an
end-of-document id; no index says where documents begin. ``scan_documents``
finds them: each block of a file is searched for the separator with one
vectorised comparison, and a running total over the blocks' summaries joins the
documents that cross block boundaries.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autolot.llm.common import staged
from autolot.session import ship_package

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_ranks(folder: str) -> bytes:
    """The byte-level BPE vocabulary ``byte_bpe_50k`` in ``folder``, to be broadcast."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def byte_bpe(ranks: bytes):
    """The encoder of a vocabulary. tiktoken gives the ids that tokenizers gives
    with the JSON file of the same vocabulary, several times faster."""
    import tiktoken

    table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                             special_tokens={})


def token_ids(bpe, text: str, mark: str = "<|endoftext|>") -> list[int]:
    """Ids of a text. A ``mark`` within it is one id, the vocabulary's last."""
    first, *rest = text.split(mark)
    ids = bpe.encode_ordinary(first)
    for part in rest:
        ids.append(bpe.n_vocab)
        ids += bpe.encode_ordinary(part)
    return ids


def scan_documents(spark: SparkSession, path: str, separator: int, id_bytes: int = 2,
                   block_ids: int = 1 << 20) -> DataFrame:
    """Every document of the flat token files under ``path``.

    Ids are unsigned little-endian numbers of ``id_bytes`` bytes. Returns file,
    document (from 0 within the file), start (ids before it), tokens (its ids,
    separator not counted) and closed (false for a last document without a
    separator). Adjacent separators give empty documents, an empty file gives
    none, and an incomplete last id is ignored. Spark hands over a file as one
    value, so writers should keep files to some tens of megabytes.
    """
    ship_package(spark)
    kind = {1: "<u1", 2: "<u2", 4: "<u4"}[id_bytes]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                data = content.as_buffer()
                ids = np.frombuffer(data, kind, len(data) // id_bytes) if len(data) >= id_bytes else []
                for block, first in enumerate(range(0, len(ids), block_ids)):
                    ends = np.flatnonzero(ids[first:first + block_ids] == separator) + first
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()]), pa.array([block], pa.int32()),
                         pa.array([min(len(ids), first + block_ids)], pa.int64()),
                         pa.array([ends.tolist()], pa.list_(pa.int64()))],
                        names=["file", "block", "stop", "ends"])

    found = staged(
        spark.read.format("binaryFile").load(path).select("path", "content")
        .mapInArrow(search, "file string, block int, stop long, ends array<long>"), "token-blocks")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.select("file", "block", "stop", F.size("ends").alias("n"),
                          F.array_max("ends").alias("last"))
    carried = blocks.select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"))
    closed = (found.join(carried, ["file", "block"])
              .select("file", "documents", "open", "ends", F.posexplode("ends").alias("i", "end"))
              .withColumn("start", F.when(F.col("i") == 0, F.col("open"))
                          .otherwise(F.get("ends", F.col("i") - 1) + 1))
              .select("file", (F.col("documents") + F.col("i")).alias("document"), "start",
                      (F.col("end") - F.col("start")).alias("tokens"), F.lit(True).alias("closed")))
    tails = (blocks.groupBy("file").agg(
        F.sum("n").alias("document"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"),
        F.max("stop").alias("stop")).filter("stop > start")
        .select("file", "document", "start", (F.col("stop") - F.col("start")).alias("tokens"),
                F.lit(False).alias("closed")))
    return closed.unionByName(tails)
