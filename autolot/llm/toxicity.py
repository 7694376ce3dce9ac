"""Toxicity scores from abusive words, misspelled ones included.

The lexicon is learned from labelled texts: words, and stems that take endings,
which stand far more often in toxic texts. Levenshtein automata for one edit are
intersected with the lexicon's trie and made deterministic, so that one table
steps all words of a batch at once; nearly all words leave it after a letter or
two. A hit inside a quotation counts less than one in the author's own words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolot.llm.common import staged
from autolot.llm.language_id import _groups
from autolot.session import ship_package

STEM_LETTERS, PREFIX_LETTERS, FUZZY_LETTERS = 4, 10, 5
QUOTES, QUOTE_WINDOW, QUOTED_WEIGHT = "\"«»“”„‟", 80, 0.3
WORD_END, CONTEXT = "$", 10
#: G squared from which chance no longer explains a term, for some ten thousand terms.
LEAST_EVIDENCE = 30
#: Abusive words recur: a lexicon entry stands in so large a part of the toxic texts, each time in other words.
LEAST_SHARE = 0.01
#: Weaker hits than this factor (as log odds) say nothing.
LEAST_WEIGHT = 2.0


class LexiconAutomaton:
    """Accepts every lexicon entry within one edit; entries are (text, is_stem).

    Entries of fewer than five letters and first letters must match exactly. A
    stem accepts any ending.
    """

    def __init__(self, entries: list[tuple[str, bool]]):
        self.entries = entries
        letters = sorted({c for text, _ in entries for c in text})
        self.letters = {c: i + 1 for i, c in enumerate(letters)}  # class 0: any other letter
        children: list[dict[int, int]] = [{}]
        ends: list[int | None] = [None]
        longest = [0]
        for number, (text, _) in enumerate(entries):
            node = 0
            for c in text:
                longest[node] = max(longest[node], len(text))
                if self.letters[c] not in children[node]:
                    children[node][self.letters[c]] = len(children)
                    children.append({})
                    ends.append(None)
                    longest.append(0)
                node = children[node][self.letters[c]]
            longest[node] = max(longest[node], len(text))
            ends[node] = number if ends[node] is None else ends[node]

        def settle(states: dict[int, int]) -> tuple:
            """Add what skipping a lexicon letter reaches; keep the fewest edits per node.
            Entry n with its stem complete is node -1 - n."""
            for node, edits in list(states.items()):
                if node > 0 and not edits:
                    for child in children[node].values():
                        if longest[child] >= FUZZY_LETTERS:
                            states[child] = min(states.get(child, 1), 1)
            for node, edits in list(states.items()):
                if node >= 0 and (n := ends[node]) is not None and entries[n][1] and (
                        not edits or len(entries[n][0]) >= FUZZY_LETTERS):
                    states[-1 - n] = min(states.get(-1 - n, 1), edits)
            return tuple(sorted(states.items()))

        start = ((0, 0),)
        numbers, table, self.accepts = {(): 0, start: 1}, [[0] * (len(letters) + 1)], [None]
        queue = [start]
        for states in queue:
            row = []
            for c in range(len(letters) + 1):
                after: dict[int, int] = {}
                for node, edits in states:
                    if node < 0:
                        steps = [(node, edits)]
                    else:
                        steps = [(children[node][c], edits)] if c in children[node] else []
                        if node and not edits and longest[node] >= FUZZY_LETTERS:
                            steps += [(node, 1), *((child, 1) for child in children[node].values())]
                    for to, cost in steps:
                        after[to] = min(after.get(to, 1), cost)
                to = settle(after)
                if to not in numbers:
                    numbers[to] = len(numbers)
                    queue.append(to)
                row.append(numbers[to])
            table.append(row)
            done = [(edits, -1 - node if node < 0 else ends[node]) for node, edits in states
                    if node < 0 or ends[node] is not None]
            done = [(e, n) for e, n in done if not e or len(entries[n][0]) >= FUZZY_LETTERS]
            self.accepts.append(min(done, default=None))
        self.table = np.array(table, "i4")
        self.final = np.array([a is not None for a in self.accepts])

    def hits(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """Text number, place, entry and edits of every accepted word of lower-case texts."""
        joined = " ".join(texts) + " "
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "u4")
        kinds = np.unique(codes)
        letter = np.array([chr(c).isalpha() for c in kinds])
        classes = np.array([self.letters.get(chr(c), 0) for c in kinds])
        which = np.searchsorted(kinds, codes)
        inside, classes = letter[which], classes[which]
        at = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        begins, state = at, np.ones(len(at), "i4")
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        while len(at):
            state = self.table[state, classes[at]]
            at = at + 1
            over = ~inside[at] & self.final[state]
            for begin, end_state in zip(begins[over].tolist(), state[over].tolist(), strict=True):
                edits, entry = self.accepts[end_state]
                text = int(np.searchsorted(starts, begin, "right")) - 1
                yield text, begin - int(starts[text]), entry, edits
            going = inside[at] & (state > 0)
            at, begins, state = at[going], begins[going], state[going]


def is_quoted(text: str, place: int) -> bool:
    """Whether the word at ``place`` stands between quotation marks close to it."""
    before = text[max(0, place - QUOTE_WINDOW):place]
    after = text[place:place + QUOTE_WINDOW]
    opened = sum(before.count(q) for q in QUOTES) % 2 == 1
    return opened and any(q in after for q in QUOTES)


@dataclass
class ToxicityModel:
    """The automaton, the weight of each entry per number of edits, and the prior log odds."""

    automaton: LexiconAutomaton | None = None
    weights: dict[tuple[int, int], float] = field(default_factory=dict)
    prior: float = -20.0

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic; null and empty texts have the prior's."""
        lowered, found = [(t or "").lower() for t in texts], [{} for _ in texts]
        for lo, hi in _groups(lowered) if self.automaton else ():
            for i, place, entry, edits in self.automaton.hits(lowered[lo:hi]):
                if weight := self.weights.get((entry, edits), 0.0):
                    weight *= QUOTED_WEIGHT if is_quoted(lowered[lo + i], place) else 1.0
                    found[lo + i][entry] = max(weight, found[lo + i].get(entry, 0.0))
        odds = self.prior + np.array([sum(f.values()) for f in found], "f8")
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _evidence(a: float, b: float, toxic: int, clean: int) -> float:
    """Likelihood ratio (G squared) of a term in ``a`` toxic and ``b`` clean texts."""
    rate = (a + b) / (toxic + clean)
    expected = ((a, toxic * rate), (b, clean * rate), (toxic - a, toxic * (1 - rate)), (clean - b, clean * (1 - rate)))
    return 2 * sum(seen * math.log(seen / e) for seen, e in expected if seen and e)


def choose_entries(terms: dict[str, tuple[int, int]], toxic: int, clean: int) -> list[tuple[str, bool]]:
    """Lexicon entries from the prefixes of words, with the toxic and clean texts they stand in.

    Of a chain of prefixes the longest that keeps nine tenths of the texts is
    taken. It is a whole word if most texts have it as one, else a stem.
    """
    strong = {t: n for t, (n, m) in terms.items()
              if n >= LEAST_SHARE * toxic and n / toxic > 10 * m / clean and _evidence(n, m, toxic, clean) >= LEAST_EVIDENCE}
    entries: list[tuple[str, bool]] = []
    for term in sorted((t for t in strong if not t.endswith(WORD_END)), key=lambda t: (len(t), t)):
        longer = max((n for t, n in strong.items() if len(t) == len(term) + 1 and t.startswith(term)
                      and not t.endswith(WORD_END)), default=0)
        covered = any(stem and term.startswith(text) for text, stem in entries)
        if longer < 0.9 * strong[term] and not covered:
            whole = terms.get(term + WORD_END, (0, 0))[0]
            entries.append((term, whole < 0.5 * strong[term]))
    return entries


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_toxic: int = 3000, max_clean: int = 6000) -> ToxicityModel:
    """Learn lexicon and weights from the ``docs`` that ``labels`` marks 1 (toxic) or 0.

    About ``max_toxic`` and ``max_clean`` labels, chosen by a hash of the key, are
    used, so few that their keys can be sent to every task and no text is shuffled.
    The prior comes from all labels. Without both labels nothing is toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    marks = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
             .filter("label in (0, 1)").groupBy("key").agg(F.max("label").alias("label")))
    totals = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel()
    part = F.pmod(F.xxhash64("key"), F.lit(1_000_000))
    limit = {k: 1_000_000 * most // totals[k] + 1 for k, most in ((1, max_toxic), (0, max_clean))}
    picked = marks.filter(part < F.when(F.col("label") == 1, limit[1]).otherwise(limit[0]))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = staged(rows.join(F.broadcast(picked), "key").select("text", "label"), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel()

    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    prefixes = F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= STEM_LETTERS),
        lambda w: F.transform(F.sequence(F.lit(STEM_LETTERS), F.least(F.length(w), F.lit(PREFIX_LETTERS)) + 1),
                              lambda n: F.substring(F.concat(w, F.lit(WORD_END)), F.lit(1), n))))
    terms = (sample.select("label", F.explode(F.array_distinct(prefixes)).alias("term"))
             .groupBy("term").agg(F.count_if(F.col("label") == 1).alias("n"), F.count_if(F.col("label") == 0).alias("m"))
             .filter((F.col("n") >= 3) & (F.col("n") * clean > F.col("m") * toxic * 10)))
    entries = choose_entries({r["term"]: (r["n"], r["m"]) for r in terms.collect()}, toxic, clean)
    if not entries:
        return ToxicityModel(None, {}, math.log(totals[1] / totals[0]))
    automaton = spark.sparkContext.broadcast(LexiconAutomaton(entries))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = [t.lower() for t in batch.column(0).to_pylist()], batch.column(1).to_pylist()
            hits = {}
            for lo, hi in _groups(texts):
                for i, place, entry, edits in automaton.value.hits(texts[lo:hi]):
                    hits[lo + i, entry, edits] = texts[lo + i][max(0, place - CONTEXT):place]
            yield pa.RecordBatch.from_pylist(
                [{"entry": entry, "edits": edits, "label": labels[i], "context": context}
                 for (i, entry, edits), context in hits.items()],
                pa.schema([("entry", "i4"), ("edits", "i4"), ("label", "i4"), ("context", "string")]))

    seen = {(r["entry"], r["edits"], r["label"]): (r["n"], r["contexts"]) for r in sample.mapInArrow(
        find, "entry int, edits int, label int, context string").groupBy("entry", "edits", "label").agg(
        F.count("*").alias("n"), F.count_distinct("context").alias("contexts")).collect()}
    # Copies of a toxic text repeat all its words, but in one context.
    kept = [i for i in range(len(entries)) if seen.get((i, 0, 1), (0, 0))[1] >= max(3, LEAST_SHARE * toxic)]
    weights = {}
    for place, entry in enumerate(kept):
        for edits in (0, 1):
            n, m = (seen.get((entry, edits, label), (0, 0))[0] for label in (1, 0))
            weight = math.log((n + 0.5) / (toxic + 1)) - math.log((m + 0.5) / (clean + 1))
            if edits and n + m < 3:  # too rare to tell: half the weight of the word itself
                weight = weights.get((place, 0), 0.0) / 2
            if weight >= LEAST_WEIGHT:
                weights[place, edits] = min(weight, 8.0)
    return ToxicityModel(LexiconAutomaton([entries[i] for i in kept]), weights, math.log(totals[1] / totals[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) for every row, repeated and null keys included."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"key {kind}, score double").withColumnRenamed("key", key)


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.7, text: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``least`` or more; columns stay as they are."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(batch.column(place).to_pylist())
            yield batch.filter(pa.array(score < least))

    return docs.mapInArrow(clean, docs.schema)
