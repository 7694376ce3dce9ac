"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the hashed 1- to 3-grams of labelled texts per language with
Spark; the log-probability matrix (buckets x languages) is small and broadcast.
Prediction gathers the matrix rows of a batch's n-grams and sums them per text,
a sparse product in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.common import SLICE_BYTES
from autolot.session import ship_package

BUCKET_BITS = 15
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages and, per n-gram bucket, the log probability under each."""

    languages: list[str]
    log_prob: np.ndarray


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at each character of ``texts`` (one row
    per n), with each text's first position and length."""
    lowered = [t.lower() for t in texts]
    lengths = np.array([len(t) for t in lowered])
    starts = np.concatenate([[0], np.cumsum(lengths + 2)[:-1]])
    joined = "  ".join(lowered) + "    "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "u4").astype("u8")
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    shift = np.uint64(64 - BUCKET_BITS)
    one = a * np.uint64(0x9E3779B97F4A7C15)
    two = (one ^ b) * np.uint64(0xC2B2AE3D27D4EB4F)
    three = (two ^ c) * np.uint64(0x165667B19E3779F9)
    return np.stack([one >> shift, two >> shift, three >> shift]).astype("i4"), starts, lengths


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def train_language_model(labelled: DataFrame, text: str = "text", label: str = "lang",
                         key: str = "doc_id", max_texts: int = 3000) -> LanguageModel:
    """Learn from rows that have a label; null texts teach nothing.

    About ``max_texts`` texts of each language are used, chosen by a hash of
    ``key``: enough for stable n-gram frequencies, whatever the corpus size.
    An empty table gives a model without languages.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                           F.col(label).alias("label")).filter("label is not null")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), "f4"))
    languages = sorted(counts)
    part = F.pmod(F.xxhash64("key"), F.lit(1_000_000))
    wanted = F.lit(False)
    for name, n in counts.items():
        wanted |= (F.col("label") == name) & (part < min(1_000_000, 1_000_000 * max_texts // n + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), 1 << BUCKET_BITS), "i8")
        place = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            labels = np.array([place[x] for x in batch.column(2).to_pylist()], "i8")
            for lo, hi in _groups(texts):
                grams, starts, lengths = _ngrams(texts[lo:hi])
                inside = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                whose = np.repeat(labels[lo:hi], lengths) << BUCKET_BITS
                for row in grams:
                    seen += np.bincount(whose + row[inside], minlength=seen.size).reshape(seen.shape)
        lang, bucket = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype("i4")), pa.array(bucket.astype("i4")), pa.array(seen[lang, bucket])],
            names=["lang", "bucket", "n"])

    total = (rows.filter(wanted).mapInArrow(count, "lang int, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    table = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    np.add.at(table, (total["bucket"].to_numpy(), total["lang"].to_numpy()), total["n"].to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(0)).astype("f4"))


def score_languages(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each whole text and its posterior probability.
    Null texts and texts without a letter are ``und`` with score 0."""
    names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return names, best
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    chosen = [texts[i] for i in known]
    for lo, hi in _groups(chosen):
        grams, starts, lengths = _ngrams(chosen[lo:hi])
        bounds = np.stack([starts, starts + lengths], 1).ravel()
        total = np.zeros((hi - lo, len(model.languages)))
        for j in range(len(model.languages)):
            weight = np.ascontiguousarray(model.log_prob[:, j])
            for row in grams:
                total[:, j] += np.add.reduceat(weight[row], bounds, dtype="f8")[::2]
        top = total.argmax(1)
        odds = np.exp(total - total.max(1, keepdims=True)).sum(1)
        for i, j, p in zip(known[lo:hi], top, 1 / odds, strict=True):
            names[i], best[i] = model.languages[j], p
    return names, best


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every row; repeated and null keys
    keep their rows. Other columns are not read."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = score_languages(batch.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score)],
                names=["key", "lang_pred", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double")
            .withColumnRenamed("key", key))
