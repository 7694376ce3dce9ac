"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Exact rules find the common spellings. A character tagger (see ``char_tagger``)
learns from their spans, and from spellings that the rules do not know, and adds
what it finds elsewhere. Texts are tagged in blocks, each read with the characters
around it; the tags of all blocks are joined before spans are read from them, so a
span may cross any number of blocks.

All four kinds hold a digit or an @. Only blocks at or next to such a character are
read by the tagger; no other block can hold a part of a span that begins or ends there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.char_tagger import Tagger, char_classes, decode, new_tagger, train
from autolot.llm.common import staged
from autolot.session import ship_package

KINDS = ("email", "ip", "card", "phone")
BLOCK, AROUND = 64, 32
WINDOW = BLOCK + 2 * AROUND
SPAN = "struct<kind: string, start: long, end: long>"

# Possessive repeats and a start at the first digit keep long runs linear.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CLUE = re.compile(r"[\d@]")

Spans = list[tuple[str, int, int]]


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, each found from its @: the characters before it, back to the last @ or address."""
    after, at = 0, text.find("@")
    while at >= 0:
        local = LOCAL.search(text, _local_start(text, after, at), at)
        domain = local and DOMAIN.match(text, at + 1)
        if domain:
            yield local.start(), domain.end()
        after = domain.end() if domain else at + 1
        at = text.find("@", after)


def _local_start(text: str, after: int, at: int) -> int:
    """Where the run of address characters before ``at`` begins."""
    start = at
    while start > after and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
        start -= 1
    return start


def rule_spans(text: str) -> Spans:
    """The spans that the exact rules find, by start, then kind. Offsets are code points."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256
                                                                  for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=_place)


def _place(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _plausible(kind: str, text: str) -> bool:
    """What a tagged span must hold at least to be of its kind."""
    digits = _digits(text)
    if kind == "email":
        return re.fullmatch(r"[^\s@]+\s?@\s?[^\s@]+\.[^\s@.]+", text) is not None
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 7 <= len(digits) <= 15


# Tags: 0 outside; 2k + 1 begins a span of kind k, 2k + 2 goes on with it.
TAGS = 2 * len(KINDS) + 1
_FROM, _TO = np.meshgrid(np.arange(TAGS), np.arange(TAGS), indexing="ij")
MAY_FOLLOW = (_TO % 2 == 1) | (_TO == 0) | (_FROM == _TO) | (_FROM == _TO - 1)


def span_tags(length: int, spans: Spans) -> np.ndarray:
    """The tag of each of ``length`` characters; spans may reach over either end."""
    tags = np.zeros(length, "u1")
    for kind, start, end in spans:
        tags[max(start, 0):max(end, 0)] = 2 * KINDS.index(kind) + 2
        if 0 <= start < length:
            tags[start] -= 1
    return tags


def tagged_spans(tags: np.ndarray) -> Spans:
    """The spans that a tag sequence stands for."""
    kind = (tags.astype("i8") + 1) // 2
    starts = np.flatnonzero((kind > 0) & ((tags % 2 == 1) | (kind != np.append(0, kind[:-1]))))
    breaks = np.append(np.flatnonzero((kind != np.append(0, kind[:-1])) | (tags % 2 == 1)), len(tags))
    ends = breaks[np.searchsorted(breaks, starts, "right")]
    return [(KINDS[kind[s] - 1], int(s), int(e)) for s, e in zip(starts, ends, strict=True)]


def clue_blocks(text: str) -> np.ndarray:
    """Numbers of the blocks at or next to a digit or @."""
    near = np.fromiter({m.start() // BLOCK for m in CLUE.finditer(text)}, "i8")
    near = np.unique(np.concatenate([near - 1, near, near + 1]))
    return near[(near >= 0) & (near * BLOCK < len(text))]


def tag_text(model: Tagger, text: str, windows_at_once: int = 4096) -> Spans:
    """The spans that the tagger sees in a text."""
    blocks = clue_blocks(text)
    if not len(blocks):
        return []
    padded = np.pad(char_classes(text), (AROUND, WINDOW))
    tags = np.zeros(len(text) + BLOCK, "u1")
    for i in range(0, len(blocks), windows_at_once):
        places = blocks[i:i + windows_at_once, None] * BLOCK
        found = decode(model, padded[places + np.arange(WINDOW)])
        tags[places + np.arange(BLOCK)] = found[:, AROUND:AROUND + BLOCK]
    return tagged_spans(tags[:len(text)])


def added_spans(model: Tagger, text: str, known: Spans) -> Spans:
    """What the tagger finds apart from the ``known`` spans, borders trimmed."""
    taken = np.zeros(len(text) + 1, "?")
    for _, start, end in known:
        taken[start:end] = True
    found = []
    for kind, start, end in tag_text(model, text):
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        if start < end and not taken[start:end].any() and _plausible(kind, text[start:end]):
            found.append((kind, start, end))
    return found


# Spellings that the rules do not know, made from spans that they do.
OTHER_SPELLINGS = {
    "email": [lambda s: s.replace("@", " @ "), lambda s: s.replace("@", "@ ")],
    "card": [lambda s: ".".join(re.findall(".{1,4}", _digits(s))), lambda s: "/".join(re.findall(".{1,4}", _digits(s)))],
    "phone": [lambda s: s.lstrip("+"), lambda s: re.sub(r"^\+[0-9]+[ .-]*", "", s), lambda s: "00" + s[1:]],
    "ip": [lambda s: s.replace(".", " . ")],
}


def _other_number(rng: np.random.Generator) -> str:
    """A number that is no personal data: a date, time, amount, version, range or code."""
    a, b, c, d = rng.integers(1, 28, 4).tolist()
    return [f"20{a:02}-{b % 12 + 1:02}-{c:02}", f"{c:02}/{b % 12 + 1:02}/20{a:02}", f"{c}.{b % 12 + 1}.19{a + 60}",
            f"{a % 24:02}:{2 * b:02}:{2 * c:02}", f"{a},{b:03},{c:03}.{d:02}", f"{a} {b:03} {c:03}", f"{a}.{b}.{c}",
            f"19{a + 60}-20{b:02}", rng.bytes(12).hex(), str(rng.integers(10 ** 3, 10 ** 12)), f"{a}%",
            f"({a})", f"#{a}{b}{c}{d}"][rng.integers(13)]


def labelled_windows(examples: list[tuple[str, int, int, str | None]], seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of classes and tags from texts with one labelled span (start, end, kind) or none.

    Every example gives one window as it stands and one changed: a span in another
    spelling, or another kind of number put into a text without spans.
    """
    rng = np.random.default_rng(seed)
    windows, tags = [], []

    def add(text: str, start: int, end: int, kind: str | None) -> None:
        shift = int(rng.integers(0, max(WINDOW - (end - start), 1))) - start
        room = np.zeros(WINDOW, "u1")
        piece = text[max(-shift, 0):max(WINDOW - shift, 0)]
        at = max(shift, 0)
        room[at:at + len(piece)] = char_classes(piece)[:WINDOW - at]
        windows.append(room)
        tags.append(span_tags(WINDOW, [(kind, start + shift, end + shift)] if kind else []))

    for text, start, end, kind in examples:
        add(text, start, end, kind)
        options = OTHER_SPELLINGS.get(kind)
        new = options[rng.integers(len(options))](text[start:end]) if options else f" {_other_number(rng)} "
        if not options:
            start = end = int(rng.integers(0, len(text) + 1))
        add(text[:start] + new + text[end:], start, start + len(new), kind)
    return np.array(windows), np.array(tags)


EXAMPLE = "text string, start long, end long, kind string"


def _examples(text: str) -> Iterator[tuple[str, int, int, str | None]]:
    """What a text has to teach: each rule span that stands alone, or one place without any, with the text around it."""
    clue = CLUE.search(text)
    spans = rule_spans(text) if clue else []
    for kind, start, end in spans:
        around = text[max(start - WINDOW, 0):end + WINDOW]
        if end - start < WINDOW and len(rule_spans(around)) == 1:
            at = min(start, WINDOW)
            yield around, at, at + end - start, kind
    if clue and not spans:
        at = clue.start()
        yield text[max(at - WINDOW, 0):at + WINDOW], min(at, WINDOW), min(at, WINDOW), None


def train_span_tagger(docs: DataFrame, text: str = "text", most_examples: int = 4000) -> Tagger | None:
    """Fit the tagger to the rule spans of all documents.

    Every document is searched. Equal examples count once; up to ``most_examples``
    of each kind, picked by hash, are learned from on the driver. Without any span
    there is nothing to learn, and no tagger.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                if rows := list(_examples(value.as_py() or "")):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                            pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                        names=["text", "start", "end", "kind"])

    found = staged(docs.select(text).mapInArrow(search, EXAMPLE).distinct(), "span-examples")
    taught: list[tuple[str, int, int, str | None]] = []
    for kind in (*KINDS, None):
        picked = found.filter(F.col("kind").eqNullSafe(F.lit(kind))).orderBy(F.xxhash64("text", "start"), "text", "start")
        taught += [tuple(r) for r in picked.limit(most_examples).collect()]
    if all(example[3] is None for example in taught):
        return None
    return train(new_tagger(MAY_FOLLOW), *labelled_windows(taught))


def find_personal_data(docs: DataFrame, model: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row ``key``, its ``known`` spans found by rule, and those the tagger ``added``.

    A span is (kind, start, end) in code points, end exclusive; spans are sorted by
    start, then in the order email, ip, card, phone. Spans of different rules may
    overlap; added ones overlap no other. Null text has no spans. Rows are not
    compared, so repeated ones give equal results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def as_column(rows: list[Spans]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in rows], kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, added = [], []
            for value in batch.column(1):
                content = value.as_py() or ""
                known.append(rule_spans(content) if CLUE.search(content) else [])
                added.append(added_spans(shared.value, content, known[-1]) if shared.value else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), as_column(known), as_column(added)],
                                             names=["key", "known", "added"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    name = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(search, f"key {name}, known array<{SPAN}>, added array<{SPAN}>").withColumnRenamed("key", key)
