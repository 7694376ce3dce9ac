"""The corpus operators over a folder of tables, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.llm import (
    exact_dedup, fill_middle, language_id, line_dedup, main_text, mixing, near_dedup, packing, permutation_index,
    personal_data, toxicity, whitening,
)
from autolot.llm.common import staged
from autolot.sources.tables import read_table


def key_remainder(parts: int) -> Column:
    """A document's place among ``parts`` equal shares of all documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(key_remainder(4) == 2, F.lit(False))
    model = language_id.train_language_model(docs.filter(~held_out))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"])


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from each document."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the copy of its text that stays: the one of the largest doc_id.

    The upper half of the documents goes into a new digest index first; of the lower half
    only texts that the index lacks are added. The index is dropped at the end.
    """
    index = f"text_digests_{uuid.uuid4().hex[:12]}"
    digests = exact_dedup.digests_of(read_table(spark, base_dir, "documents"))
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    upper = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    for half in (digests.filter(upper), digests.filter(~upper)):
        exact_dedup.append_new_texts(half, index)
    kept = exact_dedup.kept_documents(digests, index)
    spark.sql(f"DROP TABLE {index}")
    return kept


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, base_dir, "pages"))


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.ToxicityModel:
    """Learn from the labelled documents of two thirds of all keys."""
    return toxicity.train_toxicity(docs, read_table(spark, base_dir, "labels").filter(key_remainder(3) != 1))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, base_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, base_dir))
    return scored.select("doc_id", F.coalesce(key_remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's class of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def line_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without multi-line passages that occur earlier in the corpus."""
    return line_dedup.dedup_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return permutation_index.nearest_neighbours(read_table(spark, base_dir, "embeddings"),
                                                F.col("vec_id") % 20 == 0)


def fill_middle_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as text for filling in its middle, with digests of output and restored text."""
    filled = fill_middle.restore_texts(fill_middle.fill_in_middle(read_table(spark, base_dir, "documents")))
    digest = lambda text: F.sha2(F.col(text).cast("binary"), 256).alias(f"{text}_sha256")
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data. Counts and digest are of the spans found by rule."""
    docs = read_table(spark, base_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_span_tagger(docs))
    order = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"),
        F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")).alias("span")))), lambda s: s["span"]), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("known", "added")).alias("spans"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the eight components of largest variance, whitened.

    Components are learned from whole numbers, 1024 steps to the unit, so that sums
    and ``deviation`` (a vector's squared distance from the mean, times n squared)
    are exact; ``deviation`` is null where a long cannot hold it.
    """
    rows = whitening.same_length(read_table(spark, base_dir, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    rows = rows.select("vec_id", steps.alias("steps"))
    model = whitening.fit_whitening(rows, 8, "steps")
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    squares = F.transform(F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s)),
                          lambda d: F.try_multiply(d, d))
    found = staged(whitening.whiten(rows, model, "steps").select(
        "vec_id", F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"), "whitened"), "whitened")
    _, _, covariance = whitening.moments(found.select("whitened"))
    error = float(abs(covariance - np.eye(len(covariance))).max(initial=0))
    explained = F.array(*[F.lit(float(v / model.trace) if model.trace else 0.0) for v in model.variances])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained.cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"))
