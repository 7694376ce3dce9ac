"""Pack tokenised documents into fixed-length training sequences.

Pieces of full length fill a sequence each. The rest is bin packing, solved by a
grouping genetic algorithm. Pieces are dealt into blocks of bounded size; each
block is evolved by several islands, which are separate Spark tasks. Within an
island, crossover injects well-filled sequences of one parent whole into the
other, removes the sequences that hold the same pieces, and puts displaced
pieces back by best fit. Between epochs every island's best solutions move to
the next island through a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.common import staged
from autolot.llm.tokens import byte_bpe, read_ranks, token_ids
from autolot.session import ship_package

PIECES = "doc_id {}, piece int, start long, length long, ids_crc32 long"


def tokenise_pieces(docs: DataFrame, vocabulary_dir: str, capacity: int = 1024, end_id: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids plus ``end_id``, cut only if longer than ``capacity``.

    Cut documents give pieces of ``capacity`` ids; the first may be shorter. Null
    text counts as empty, so every row gives at least one piece.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks.value)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.array(token_ids(bpe, value.as_py() or "") + [end_id], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                cuts = cuts if len(ids) > capacity else [0, len(ids)]
                for k, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    row.append(i)
                    piece.append(k)
                    start.append(lo)
                    length.append(hi - lo)
                    crc.append(zlib.crc32(ids[lo:hi].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, PIECES.format(rows.schema["doc_id"].dataType.simpleString()))


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, free: list[int],
             capacity: int) -> None:
    """Put the pieces ``order`` one by one where they leave the least room.

    ``bins`` gets each piece's bin; ``free`` is the room per bin and grows as bins open.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for number, room in enumerate(free):
        if room:
            by_room[room].append(number)
            rooms |= 1 << room
    for item, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(free)
            free.append(capacity)
        bins[item] = number
        free[number] = left = room - size
        if left:
            by_room[left].append(number)
            rooms |= 1 << left


def _fresh(lengths: np.ndarray, capacity: int, rng: np.random.Generator, noise: float) -> np.ndarray:
    """Best fit over the pieces from long to short, the order shaken by ``noise``."""
    bins = np.empty(len(lengths), "i4")
    order = np.argsort(-lengths * (1 + noise * rng.random(len(lengths))), kind="stable")
    best_fit(lengths, order, bins, [], capacity)
    return bins


def _cross(into: np.ndarray, donor: np.ndarray, lengths: np.ndarray, capacity: int,
           rng: np.random.Generator) -> np.ndarray:
    """Inject some of the donor's best-filled bins whole and repair the rest."""
    fill = np.bincount(donor, lengths)
    full = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    injected = np.zeros(len(fill), bool)
    injected[rng.choice(full, max(1, len(full) // 8), replace=False)] = True
    moved = injected[donor]
    hit = np.zeros(into.max() + 1, bool)
    hit[into[moved]] = True
    displaced = hit[into] & ~moved
    # The emptiest bins are given up as well, so that their pieces can fill gaps.
    load = np.bincount(into, lengths)
    displaced |= (load <= np.quantile(load, 0.02))[into] & ~moved
    kept = ~moved & ~displaced
    child = np.empty_like(into)
    _, child[kept] = np.unique(into[kept], return_inverse=True)
    base = int(child[kept].max()) + 1 if kept.any() else 0
    _, new = np.unique(donor[moved], return_inverse=True)
    child[moved] = new + base
    placed = kept | moved
    free = (capacity - np.bincount(child[placed], lengths[placed])).astype(int).tolist()
    waiting = np.flatnonzero(displaced)
    best_fit(lengths, waiting[np.argsort(-lengths[waiting], kind="stable")], child, free, capacity)
    return child


def _fitness(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, room gathered in few bins."""
    fill = np.bincount(bins, lengths) / capacity
    return len(fill), -float(np.square(fill).sum())


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int,
           rng: np.random.Generator, size: int = 4, children: int = 12) -> list[np.ndarray]:
    """One epoch of an island; returns its population, best first."""
    population = population + [_fresh(lengths, capacity, rng, 0.0 if not k else 0.1)
                               for k in range(size - len(population))]
    ranked = sorted(((_fitness(p, lengths, capacity), i, p) for i, p in enumerate(population)),
                    key=lambda x: x[:2])[:size]
    bound = -(-int(lengths.sum()) // capacity)
    for serial in range(children):
        if ranked[0][0][0] == bound or len(ranked) < 2:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = _cross(ranked[a][2], ranked[b][2], lengths, capacity, rng)
        ranked = sorted([*ranked, (_fitness(child, lengths, capacity), size + serial, child)],
                        key=lambda x: x[:2])[:size]
    return [p for _, _, p in ranked]


def pack_pieces(pieces: DataFrame, capacity: int = 1024, block_pieces: int = 16384,
                islands: int = 3, epochs: int = 2, elite: int = 2) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    Sequences hold at most ``capacity`` ids and are gapless from 0. Each block of
    about ``block_pieces`` pieces is packed on its own, so work and memory per
    task stay the same at any corpus size; the room lost to blocks is below one
    sequence each. No pieces, no rows.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    full = (pieces.filter(F.col("length") == capacity)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
    rest = pieces.filter(F.col("length") < capacity)
    blocks = rest.count() // block_pieces + 1
    rest = rest.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(blocks)).cast("int"))

    # A block's lengths as one value; its pieces are known by their place in descending order.
    lengths = staged(rest.groupBy("block").agg(
        F.sort_array(F.collect_list(F.col("length").cast("short")), asc=False).alias("lengths")),
        "pack-lengths")
    state = (lengths.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
             .withColumn("elites", F.array().cast("array<binary>")))
    for epoch in range(epochs):

        def live(batches: Iterator[pa.RecordBatch], epoch: int = epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, island, sizes, elites in zip(*batch.columns, strict=True):
                    sizes = np.array(sizes.values, "i8")
                    rng = np.random.default_rng([block.as_py(), island.as_py(), epoch])
                    best = evolve(sizes, [np.frombuffer(e, "<i4") for e in elites.as_py()], capacity, rng)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block.as_py()], pa.int32()), pa.array([island.as_py()], pa.int32()),
                         pa.array([int(best[0].max()) + 1], pa.int32()),
                         pa.array([[b.astype("<i4").tobytes() for b in best[:elite]]], pa.list_(pa.binary()))],
                        names=["block", "island", "bins", "elites"])

        evolved = staged(state.select("block", "island", "lengths", "elites")
                         .repartition(blocks * islands, "block", "island")
                         .mapInArrow(live, "block int, island int, bins int, elites array<binary>"),
                         "pack-islands")
        moved = evolved.withColumn("island", F.pmod(F.col("island") + 1, F.lit(islands)))
        state = (evolved.unionByName(moved).groupBy("block", "island")
                 .agg(F.flatten(F.collect_list("elites")).alias("elites")).join(lengths, "block"))
    winners = evolved.groupBy("block").agg(
        F.min_by(F.element_at("elites", 1), F.struct("bins", "island")).alias("solution"))

    def place(group: pa.Table, winner: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(group, [("length", "descending"), ("start", "ascending")]))
        bins = np.frombuffer(winner["solution"][0].as_py(), "<i4").astype("i8")
        group = group.take(pa.array(order := np.argsort(bins, kind="stable")))
        bins, length = bins[order], group["length"].to_numpy()
        start = np.cumsum(length) - length
        offset = start - start[np.searchsorted(bins, bins)]
        numbers = -1 - (group["block"].to_numpy().astype("i8") * (1 << 20) + bins)
        return (group.drop_columns(["block"]).append_column("sequence_id", pa.array(numbers))
                .append_column("offset", pa.array(offset)))

    packed = rest.groupBy("block").cogroup(winners.groupBy("block")).applyInArrow(place, full.schema)
    return full.unionByName(packed)


def pack_documents(docs: DataFrame, vocabulary_dir: str, capacity: int = 1024) -> DataFrame:
    """Tokenise and pack all documents; one row per piece, as ``pack_pieces`` gives them.
    Rows that repeat a doc_id are packed like any other; other columns are not read."""
    return pack_pieces(staged(tokenise_pieces(docs, vocabulary_dir, capacity), "pack-pieces"), capacity)
