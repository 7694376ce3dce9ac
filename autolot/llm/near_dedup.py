"""Near-duplicate documents: DartMinHash signatures, banded joining, exact check.

A document is the weighted set of its five-word shingles. Every unit of weight
throws darts at the signature's coordinates; a dart's place follows from the
shingle alone, and each coordinate keeps the earliest. Long documents throw one
round of darts and short ones as many as it takes to hit every coordinate, so a
signature costs about the same for any length. Two documents agree in a
coordinate with the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.llm.common import mix, slices, staged, utf8
from autolot.session import ship_package

SHINGLE_WORDS, BANDS, BAND_SIZE = 5, 25, 5
COORDINATES = BANDS * BAND_SIZE
RARITY_SLOTS = 1 << 20
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
GOLDEN, BASE = 0x9E3779B97F4A7C15, 0x5851F42D4C957F2D
LOWER = np.arange(256, dtype="u8")
LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, "u8")
    powers[0] = 1
    return np.cumprod(powers, dtype="u8")


def shingle_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every unit of weight: the n-th occurrence of a shingle.

    Words stand between white space, A-Z read as a-z. A text of fewer than five
    words is one shingle; one without words has none.
    """
    none = np.empty(0, "u8"), np.empty(0, "i8")
    if not len(data):
        return none
    word = data > 32
    begins, ends = word.copy(), word.copy()
    first, last = offsets[:-1][offsets[:-1] < len(data)], offsets[1:] - 1
    inner = ~word[:-1]
    begins[1:] &= inner
    begins[first] = word[first]
    ends[:-1] &= ~word[1:]
    ends[last] = word[last]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(starts):
        return none
    # Prefix sums of a polynomial give every word's hash at once; odd bases have an inverse.
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((LOWER[data] + np.uint64(1)) * _powers(BASE, len(data)),
                                                         dtype="u8")])
    words = mix((sums[stops] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), len(data))[starts])
    text = np.searchsorted(offsets, starts, "right") - 1
    n = len(words)
    shingle = np.zeros(n, "u8")
    for k, factor in enumerate(_powers(GOLDEN, SHINGLE_WORDS + 1)[1:]):
        reach = n - k
        if reach > 0:
            shingle[:reach] += np.where(text[k:] == text[:reach], words[k:] * factor, np.uint64(0))
    whole = np.zeros(n, bool)
    whole[:max(0, n - SHINGLE_WORDS + 1)] = text[SHINGLE_WORDS - 1:] == text[:max(0, n - SHINGLE_WORDS + 1)]
    opening = np.concatenate([[True], text[1:] != text[:-1]])
    keep = whole | opening
    shingle, text = mix(shingle[keep]), text[keep]
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    place = np.arange(len(shingle))
    fresh = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])])
    repeat = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mix(shingle + repeat.astype("u8") * np.uint64(GOLDEN)), text


def throw_darts(units: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The signature of each text: the earliest dart at each coordinate.

    Round r throws 2^r darts a unit, all of them later than those of round r - 1;
    texts with every coordinate hit stop.
    """
    earliest = np.full(texts * COORDINATES, EMPTY)
    serial, rounds = 0, 0
    while len(units):
        hit = np.full(texts * COORDINATES, EMPTY)
        for _ in range(1 << rounds):
            serial += 1
            dart = mix(units ^ mix(np.array([serial], "u8")))
            np.minimum.at(hit, text * COORDINATES + (dart % np.uint64(COORDINATES)).astype("i8"), dart)
        earliest = np.where(earliest == EMPTY, hit, earliest)
        missing = (earliest.reshape(texts, COORDINATES) == EMPTY).any(1)[text]
        units, text, rounds = units[missing], text[missing], rounds + 1
    return earliest.reshape(texts, COORDINATES)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: the digest of its units (null without words), their number and its band keys."""
    factors = _powers(GOLDEN, BAND_SIZE + 1)[1:]
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for lo, hi in slices(offsets):
            n = hi - lo
            units, text = shingle_units(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
            found = np.unique(text)
            content, bands = [None] * n, [None] * n
            if len(found):
                number = np.searchsorted(found, text)
                at = np.searchsorted(text, found)
                sums = np.stack([np.add.reduceat(mix(units + np.uint64(k)), at) for k in (1, 2)], 1)
                darts = throw_darts(units, number, len(found)).reshape(len(found), BANDS, BAND_SIZE)
                keys = mix((darts * factors).sum(2, dtype="u8") + np.arange(BANDS, dtype="u8")).view("i8")
                for i, row in enumerate(found.tolist()):
                    content[row], bands[row] = sums[i].tobytes(), keys[i]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, n), pa.array(content, pa.binary()),
                 pa.array(np.bincount(text, minlength=n), pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "content", "size", "bands"])


def _unit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for lo, hi in slices(offsets):
            units, text = shingle_units(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
            cuts = np.searchsorted(text, np.arange(hi - lo + 1))
            units = (units >> np.uint64(32)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo),
                 pa.array([np.sort(units[a:b]).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())],
                names=["id", "units"])


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``top`` for every id of ``links`` (low, high; low < high): the
    smallest id that it is linked with, directly or through others.

    Each round hangs every id below the smallest neighbour of its neighbours; the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = staged(links.select("low", "high").distinct(), "links")
    while True:
        tops = staged(links.groupBy("high").agg(F.min("low").alias("top"), F.max("low").alias("other"))
                      .withColumnRenamed("high", "id"), "link-tops")
        raised = staged(links.join(tops.select(F.col("id").alias("low"), F.col("top").alias("above")), "low", "left"),
                        "raised-links")
        if raised.filter("above is not null").isEmpty() and tops.filter("top != other").isEmpty():
            return tops.select("id", "top").unionByName(
                tops.select(F.col("top").alias("id"), "top").distinct())
        raised = staged(raised.select(F.coalesce("above", "low").alias("low"), "high").distinct(), "links")
        tops = staged(raised.groupBy("high").agg(F.min("low").alias("top")), "link-tops")
        both = raised.join(tops, "high")
        links = staged(both.select(F.col("top").alias("low"), "high").unionByName(
            both.filter("low != top").select(F.col("top").alias("low"), F.col("low").alias("high")))
            .distinct(), "links")


def _rare_units(sets: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``top``, ``unit``, ``size`` and ``rest``: each text's rarest units, as many as it
    takes for any two similar texts to have one in common. ``rest`` counts the text's units from
    this one on.

    A set of n units shares at least threshold * n with every similar one, so that both
    hold a common unit among their first n - threshold * n + 1 in any fixed order. Rare units
    come first: then texts that merely go back to one original seldom meet. Rarity is counted
    in a table of fixed size; units that fall together there only make more pairs meet.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(RARITY_SLOTS, "i8")
        for batch in batches:
            for units in batch.column(0):
                np.add.at(seen, np.frombuffer(units.as_buffer(), "<u4") % RARITY_SLOTS, 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["slot", "n"])

    counted = (sets.select("units").mapInArrow(count, "slot long, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    rarity = np.zeros(RARITY_SLOTS, "i8")
    rarity[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for units in batch.column(2):
                units = np.frombuffer(units.as_buffer(), "<u4")
                order = np.lexsort((units, rarity[units % RARITY_SLOTS]))
                needed = len(units) - int(np.ceil(threshold * len(units) - 1e-9)) + 1
                chosen.append(units[order[:needed]].view("i4"))
            ends = np.cumsum([0, *map(len, chosen)]).astype("i4")
            sizes = pa.array([len(units.as_buffer()) // 4 for units in batch.column(2)], pa.int64())
            values = np.concatenate(chosen) if chosen else np.empty(0, "i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), sizes, pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                names=["id", "top", "size", "rare"])

    kind = sets.schema["id"].dataType.simpleString()
    return (sets.select("id", "top", "units").mapInArrow(first, f"id {kind}, top {kind}, size long, rare array<int>")
            .select("id", "top", "size", F.posexplode("rare").alias("place", "unit"))
            .select("id", "top", "unit", "size", (F.col("size") - F.col("place")).alias("rest")))


def _unconnected_pairs(rare: DataFrame, threshold: float) -> DataFrame:
    """``low`` and ``high``: every pair of texts that share a rare unit and no class, once.

    All texts with a unit, but for those of its largest class, meet all of other classes.
    The first unit that two texts share must leave both enough units for the overlap that
    ``threshold`` asks of sets of their sizes; later ones leave less.
    """
    largest = (rare.groupBy("unit", "top").count().groupBy("unit")
               .agg(F.max(F.struct("count", "top")).alias("largest"), F.count("*").alias("classes"))
               .filter("classes > 1").select("unit", F.col("largest.top").alias("main")))
    full = staged(rare.join(largest, "unit"), "unconnected")
    heads = full.filter("top != main").select("unit", *[F.col(c).alias(f"head_{c}") for c in ("id", "top", "size", "rest")])
    overlap = threshold / (1 + threshold) * (F.col("size") + F.col("head_size")) - 1e-6
    return full.join(heads, "unit").filter(
        (F.col("top") != F.col("head_top")) & ((F.col("top") == F.col("main")) | (F.col("id") < F.col("head_id")))
        & (F.least("rest", "head_rest") >= overlap)).select(
        F.least("id", "head_id").alias("low"), F.greatest("id", "head_id").alias("high")).distinct()


def _sizes_allow(threshold: float) -> Column:
    """Sets whose sizes differ more than the threshold allows cannot be similar."""
    return F.least("size", "head_size") >= threshold * F.greatest("size", "head_size")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text",
                    rounds: int = 2) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id among its near
    duplicates) and kept (whether it is that document).

    Texts with equal shingles are one text from the start. Different texts that
    share a band are candidates, and a pair counts if its exact weighted Jaccard
    similarity reaches ``threshold``. In each of the first ``rounds`` a band's texts
    are compared with one head, which connects most of them. Texts of bands that
    still hold several classes are then compared with every text of another class
    that shares one of their rarest units, as any similar text does, so that no link
    between classes is lost. Null texts and
    texts without words are alone in their class. ``doc_id`` is a whole number;
    rows that repeat one share its class.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = staged(rows.mapInArrow(_sign, f"doc_id {kind}, content binary, size long, bands array<long>"), "signatures")
    texts = staged(signed.filter("content is not null and doc_id is not null").groupBy("content")
                   .agg(F.min(F.struct("doc_id", "size", "bands")).alias("one"))
                   .select("content", F.col("one.doc_id").alias("id"), "one.size", "one.bands"), "distinct-texts")
    members = texts.select("id", "size", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = staged(members.join(staged(shared.select("band"), "shared-bands"), "band"), "band-members")
    candidates = members.select(F.col("id").alias("doc_id")).distinct()
    units = staged(rows.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                   .select("doc_id", "text").mapInArrow(_unit_sets, f"id {kind}, units binary"), "shingle-units")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                near.append(common >= threshold * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    def compared(pairs: DataFrame) -> DataFrame:
        left, right = (units.toDF(side, f"{side}_units") for side in ("low", "high"))
        return (pairs.join(left, "low").join(right, "high").select("low", "high", "low_units", "high_units")
                .mapInArrow(similar, f"low {kind}, high {kind}"))

    links = top = None
    open_members = members.withColumn("top", F.col("id"))
    for serial in range(rounds):
        heads = staged(open_members.groupBy("band").agg(F.min(F.struct(
            F.xxhash64("id", "band", F.lit(serial)).alias("draw"), "id", "top", "size")).alias("head")).select(
            "band", F.col("head.id").alias("head"), F.col("head.top").alias("head_top"),
            F.col("head.size").alias("head_size")), "band-heads")
        pairs = staged(open_members.join(heads, "band").filter((F.col("top") != F.col("head_top"))
                                                               & _sizes_allow(threshold))
                       .select(F.least("id", "head").alias("low"), F.greatest("id", "head").alias("high"))
                       .distinct(), "pairs")
        found = staged(compared(pairs), "near-pairs")
        links = found if links is None else links.unionByName(found)
        top = staged(components(links), "classes")
        placed = members.join(top, "id", "left").withColumn("top", F.coalesce("top", "id"))
        split = placed.groupBy("band").agg(F.min("top").alias("a"), F.max("top").alias("b")).filter("a < b")
        open_members = staged(placed.join(staged(split.select("band"), "open-bands"), "band"), "open-members")
        if open_members.isEmpty():
            break
    else:
        sets = staged(units.join(open_members.select("id", "top").distinct(), "id"), "open-texts")
        pairs = staged(_unconnected_pairs(staged(_rare_units(sets, threshold), "rare-units"), threshold), "pairs")
        found = staged(compared(pairs), "near-pairs")
        top = staged(components(links.unionByName(found)), "classes")
    classes = staged(texts.join(top, "id", "left").select(
        "content", F.coalesce("top", "id").alias("class_id")), "text-classes")
    return (signed.select("doc_id", "content").join(classes, "content", "left")
            .withColumn("class_id", F.coalesce("class_id", "doc_id"))
            .select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` without the rows whose document has a near duplicate with a smaller key."""
    extra = near_duplicates(docs, threshold, key, text).filter("not kept").select(F.col("doc_id").alias("_key"))
    return docs.join(extra, F.col(key) == F.col("_key"), "left_anti")
