"""Remove multi-line passages that occur again elsewhere in the corpus.

A rolling hash over the hashes of a text's lines cuts it into chunks of a few
lines. It sees only the lines nearby, so a passage is cut alike wherever it
stands. Chunks that occur again are found by hash; what they leave over, the
ends of passages and passages shorter than a chunk, is found line by line: each
line is hashed together with the next one. All repeats are compared byte by byte
with their first occurrence before they go. Spark's own functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.llm.common import staged


def _identity(key: str, text: str) -> Column:
    return F.struct(F.col(key).alias("doc_id"), F.xxhash64(F.col(text)).alias("text"))


def _with_lines(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``_lines`` and the places ``_full`` of those that are not blank."""
    return rows.withColumn("_lines", F.split(text, "\n", -1)).withColumn("_full", F.filter(
        F.sequence(F.lit(0), F.size("_lines") - 1),
        lambda i: F.btrim(F.get("_lines", i), F.lit(" \t\r")) != ""))


def hashed_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``row``, the hash ``own`` of each line that is not blank, and in ``next`` that of the
    following one together with the blank lines before it."""
    lined = _with_lines(docs.select(_identity(key, text).alias("row"), F.col(text).alias("text")), F.col("text"))
    following = F.transform("_full", lambda at, i: F.xxhash64(
        F.slice("_lines", at + 2, F.coalesce(F.get("_full", i + 1) - at, F.lit(0)))))
    return lined.filter("text is not null").select(
        "row", F.transform("_full", lambda i: F.xxhash64(F.get("_lines", i))).alias("own"), following.alias("next"))


def _passage(start: Column, lines: Column) -> Column:
    """A passage by its first line that is not blank and its number of such lines, with its hash."""
    return F.struct(start.alias("no"), lines.alias("lines"), F.xxhash64(
        F.get("own", start), F.slice("next", start + 1, lines - 1)).alias("hash"))


def chunk_ends(own: str) -> Column:
    """Lines after which a text is cut: about every other one, by the rolling hash of two lines."""
    turned = lambda x: F.shiftleft(x, 1).bitwiseOR(F.shiftrightunsigned(x, 63))
    rolling = lambda i: turned(F.coalesce(F.get(own, i - 1), F.lit(0))).bitwiseXOR(F.get(own, i))
    return F.filter(F.sequence(F.lit(0), F.size(own) - 1),
                    lambda i: (i == F.size(own) - 1) | (rolling(i).bitwiseAND(F.lit(1)) == 0))


def _repeated(places: DataFrame, name: str) -> DataFrame:
    """Per ``row`` those of its passages whose hash occurs more than once. ``first`` tells that
    one is, or overlaps, the first of them all."""
    places = staged(places, f"line-{name}")
    place = F.struct("row", "no")
    several = staged(places.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .filter("first != last").select("hash", "first"), f"line-repeated-{name}")
    original = (F.col("row") == F.col("first.row")) & (F.col("no") - F.col("first.no") < F.col("lines"))
    return places.join(several, "hash").groupBy("row").agg(
        F.collect_set(F.struct("no", "lines", "hash", original.alias("first"))).alias("repeats"))


def repeated_passages(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``row``, its number of ``lines`` that are not blank, and ``repeats``: its passages
    whose hash occurs more than once, chunks and pairs of lines."""
    # Filtered as written: before, the filter would split and hash every text again.
    hashed = staged(hashed_lines(docs, key, text), "line-hashes").filter(F.size("own") > 1)
    cut = hashed.withColumn("ends", chunk_ends("own"))
    chunks = F.filter(F.transform("ends", lambda end, i: F.struct(
        F.coalesce(F.get("ends", i - 1) + 1, F.lit(0)).alias("start"), end.alias("end"))), lambda c: c.end > c.start)
    # Outer: for an inner explode Spark would work out the chunks once more in a filter below it.
    exploded = cut.withColumn("chunk", F.explode_outer(chunks)).filter("chunk is not null")
    chunks = staged(_repeated(exploded.select("row", F.inline(F.array(_passage(
        F.col("chunk.start"), F.col("chunk.end") - F.col("chunk.start") + 1)))), "chunks"), "line-chunk-repeats")

    # Pairs within a chunk that goes would only be found again. Those of the chunks that stay are needed.
    within = F.flatten(F.transform(F.filter("repeats", lambda r: ~r.first), lambda r: F.sequence(r.no, r.no + r.lines - 2)))
    rest = hashed.join(chunks, "row", "left").withColumn("start", F.explode_outer(F.array_except(
        F.sequence(F.lit(0), F.size("own") - 2), F.coalesce(within, F.array().cast("array<int>")))))
    pairs = _repeated(rest.filter("start is not null").select("row", F.inline(F.array(_passage(
        F.col("start"), F.lit(2))))), "pairs")
    both = chunks.unionByName(pairs).groupBy("row").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))
    return hashed.select("row", F.size("own").alias("lines")).join(both, "row")


def _unlike_first(marked: DataFrame) -> DataFrame:
    """``_row`` and in ``_stay`` those of its repeats that share a hash with an earlier passage but not its bytes.

    ``_texts`` holds the text of each of ``_repeats``. If the least and the greatest
    text of a hash are equal, all are, so that copies combine before the shuffle; only
    other hashes need a look at every text.
    """
    passages = marked.select("_row", F.inline(F.arrays_zip("_repeats", "_texts"))).select(
        "_row", "_repeats.*", F.col("_texts").alias("passage"))
    mixed = staged(passages.groupBy("hash").agg(
        F.min("passage").alias("least"), F.max("passage").alias("greatest"),
        F.min(F.when(F.col("first"), F.col("passage"))).alias("original"))
        .filter("least != greatest").select("hash", "original"), "line-mixed")
    return staged(passages.join(mixed, "hash").filter("passage != original")
                  .groupBy("_row").agg(F.collect_set(F.struct("no", "lines")).alias("_stay")), "line-unlike")


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                keep_emptied: bool = True) -> DataFrame:
    """``docs`` with repeated multi-line passages taken out of ``text``, plus
    ``removed_lines``.

    A line goes if it stands together with the line before or after it earlier in
    the corpus, by document key and place; so each line stays where it first
    occurs. Occurrences that overlap are one: of a line that is written three times
    in a row nothing goes, of one written four times the last two. Blank lines
    between two lines count as part of the passage. Repeated single lines and null
    texts are left alone. A text that only repeats others becomes empty, or its row
    goes if ``keep_emptied`` is false. Rows equal in key and text are one document
    and keep the same parts. Other columns pass through.
    """
    repeats = staged(repeated_passages(docs, key, text).select(
        F.col("row").alias("_row"), F.col("lines").alias("_count"), F.col("repeats").alias("_repeats")), "line-suspects")
    # Lists of repeats take far more memory than their packed files suggest: never broadcast them.
    # Whole texts are shuffled in this join alone.
    marked = staged(docs.withColumn("_row", _identity(key, text)).join(repeats.hint("merge"), "_row", "left"),
                    "line-marked")
    suspects = _with_lines(marked.filter("_repeats is not null"), F.col(text))
    unlike = _unlike_first(suspects.withColumn("_texts", F.transform("_repeats", lambda r: F.array_join(F.slice(
        "_lines", F.get("_full", r.no) + 1, F.get("_full", r.no + r.lines - 1) - F.get("_full", r.no) + 1), "\n"))))
    stays = lambda r: F.coalesce(F.array_contains("_stay", F.struct(r.no.alias("no"), r.lines.alias("lines"))), F.lit(False))
    rest = marked.join(unlike, "_row", "left").withColumn("_out", F.filter("_repeats", lambda r: ~r.first & ~stays(r)))
    # Told from the short lists alone: Spark moves this filter down, and there it would split every text again.
    gone = F.array_distinct(F.flatten(F.transform("_out", lambda r: F.sequence(r.no, r.no + r.lines - 1))))
    emptied = F.coalesce(F.size(gone) == F.col("_count"), F.lit(False))
    if not keep_emptied:
        rest = rest.filter(~emptied)
    lined = _with_lines(rest.withColumn("_emptied", emptied), F.when(F.size("_out") > 0, F.col(text)))
    removed = lined.withColumn("_gone", F.flatten(F.transform("_out", lambda r: F.sequence(
        F.get("_full", r.no), F.get("_full", r.no + r.lines - 1)))))
    # Where only blank lines would be left, they go too.
    left = removed.withColumn("_left", F.when(F.col("_emptied"), F.array().cast("array<int>")).otherwise(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")))
    kept = F.array_join(F.transform("_left", lambda i: F.get("_lines", i)), "\n")
    return left.select(*[F.coalesce(kept, F.col(c)).alias(c) if c == text else F.col(c) for c in docs.columns],
                       F.coalesce(F.size("_lines") - F.size("_left"), F.lit(0)).alias("removed_lines"))
