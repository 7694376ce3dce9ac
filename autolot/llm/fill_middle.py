"""Fill-in-the-middle training texts and their way back.

A text is cut at two unit boundaries into prefix, middle and suffix, and written
with the middle last, each part behind its mark. All texts of a batch are one
byte array: a difference array over the cuts says by how much each byte moves, its
running sum gives every byte its place, and one scatter builds all outputs. The
marks in an output give the same array back, and one gather restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from autolot.llm.common import slices, utf8
from autolot.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"PSM"
FORMS = np.array(["plain", "psm", "spm"])
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _marks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where ``<P>``, ``<S>`` or ``<M>`` begins, text borders respected."""
    at = np.flatnonzero(data == ord("<"))
    at = at[at + 2 < offsets[np.searchsorted(offsets, at, "right")]]
    return at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], [PREFIX, SUFFIX, MIDDLE])]


def _places(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The new place of each of ``size`` bytes. Segments lie end to end from ``starts``,
    and all bytes of a segment move by its entry in ``shifts``."""
    steps = np.zeros(size + 1, "i8")
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:-1]) + np.arange(size)


def _cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units of each text and the byte places of its two cuts. A unit is a word with
    the white space before it, or white space at the end."""
    ends = ~SPACE[data]
    ends[:-1] &= SPACE[data[1:]]
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = np.flatnonzero(ends) + 1
    before = np.searchsorted(ends, offsets, "right")
    units = np.diff(before)
    chosen = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
    bounds = np.append(ends, 0)[before[:-1, None] + chosen - 1]
    first, second = np.where(chosen > 0, bounds, offsets[:-1, None]).T
    return units, first, second


def rearrange(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, rate: int,
              suffix_first: int) -> dict[str, np.ndarray]:
    """All texts of a batch with their middles moved to the end; ``draws`` holds four numbers a text."""
    start, stop = offsets[:-1], offsets[1:]
    units, first, second = _cuts(data, offsets, draws)
    form = np.where(draws[:, 3] % 100 < suffix_first, 2, 1)
    form[(start == stop) | (draws[:, 2] % 100 >= rate)] = 0
    form[np.searchsorted(offsets, _marks(data, offsets), "right") - 1] = 0
    cut = form > 0
    first, second = np.where(cut, first, stop), np.where(cut, second, stop)
    out = np.concatenate([[0], np.cumsum(stop - start + 9 * cut)])
    prefix_to = out[:-1] + np.select([form == 1, form == 2], [3, 6 + stop - second], 0)
    suffix_to = out[:-1] + np.where(form == 1, 6 + first - start, 3)
    middle_to = out[1:] - (second - first)
    starts = np.stack([start, first, second], 1).ravel()
    targets = np.stack([prefix_to, middle_to, suffix_to], 1).ravel()
    moved = np.empty(out[-1], "u1")
    moved[_places(starts, targets - starts, len(data))] = data
    for name, to in ((PREFIX, prefix_to), (SUFFIX, suffix_to), (MIDDLE, middle_to)):
        for back, byte in ((3, ord("<")), (2, name), (1, ord(">"))):
            moved[to[cut] - back] = byte
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return {"data": moved, "offsets": out, "units": units, "form": form,
            "prefix": letters[first] - letters[start], "middle": letters[second] - letters[first]}


def restore(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts behind outputs of ``rearrange``, from their bytes and forms alone."""
    start, stop = offsets[:-1], offsets[1:]
    cut = form > 0
    marks = _marks(data, offsets)
    marks = marks[cut[np.searchsorted(offsets, marks, "right") - 1]].reshape(-1, 3)
    one, two, three = (marks + 3).T
    ends = marks[:, 1], marks[:, 2], stop[cut]
    suffix_first = form[cut] == 2
    size = stop - start - 9 * cut
    out = np.concatenate([[0], np.cumsum(size)])
    # Per text: where prefix, middle and suffix stand in the output, and where they begin in the text.
    source = np.stack([start, stop, stop], 1)
    source[cut] = np.stack([np.where(suffix_first, two, one), three, np.where(suffix_first, one, two)], 1)
    lengths = np.stack([size, 0 * size, 0 * size], 1)
    first, second = ends[0] - one, ends[1] - two
    lengths[cut] = np.stack([np.where(suffix_first, second, first), ends[2] - three,
                             np.where(suffix_first, first, second)], 1)
    starts = out[:-1, None] + np.cumsum(lengths, 1) - lengths
    return data[_places(starts.ravel(), (source - starts).ravel(), out[-1])], out


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype("i4")), pa.py_buffer(data)])


def _draw(key: Column, seed: int, number: int) -> Column:
    """The ``number``-th group of eight hex digits of a hash of seed and key."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(name.cast("binary"), 256), 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text as training text for filling in its middle.

    ``rate`` percent of the texts are cut, ``suffix_first`` percent of those begin
    with the suffix (form ``spm``), the others with the prefix (``psm``). Cuts and
    forms depend on seed and key alone, so rows that share a key are drawn alike;
    a null key counts as empty text. Null and empty texts, and texts that hold a
    mark themselves, stay as they are (``plain``). Returns doc_id, n (units), form,
    prefix_chars and middle_chars (null if plain) and output. Other columns are
    left out.
    """
    ship_package(docs.sparkSession)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            draws = np.stack([batch.column(i).to_numpy() for i in range(2, 6)], 1)
            for lo, hi in slices(offsets):
                part = rearrange(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo],
                                 draws[lo:hi], rate, suffix_first)
                plain = part["form"] == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(part["units"]), pa.array(FORMS[part["form"]]),
                     pa.array(part["prefix"], mask=plain), pa.array(part["middle"], mask=plain),
                     _texts(part["data"], part["offsets"])],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text),
                       *[_draw(F.col(key), seed, i).alias(f"draw_{i}") for i in range(4)])
    return rows.mapInArrow(transform, f"doc_id {kind}, n long, form string, prefix_chars long, "
                                      "middle_chars long, output string")


def restore_texts(filled: DataFrame) -> DataFrame:
    """``filled`` with ``restored``, the text rebuilt from ``output`` and ``form``."""
    ship_package(filled.sparkSession)

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["output"])
            form = np.searchsorted(FORMS, batch["form"].to_numpy(zero_copy_only=False).astype(FORMS.dtype))
            for lo, hi in slices(offsets):
                texts = restore(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], form[lo:hi])
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, _texts(*texts)],
                                                 names=[*batch.schema.names, "restored"])

    return filled.mapInArrow(back, StructType([*filled.schema, StructField("restored", StringType())]))
