"""Personal data: the rules against plain regular expressions, the tagger on held-out spellings."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from autolot.llm import personal_data, queries
from autolot.llm.personal_data import BLOCK, KINDS, rule_spans, span_tags, tag_text, tagged_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(d) for d in text if d in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return kind == "email" or 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def plain_spans(text):
    found = [(m.start(), KINDS.index(kind), m.end(), kind) for kind, pattern in PLAIN.items()
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


# Made-up contact details and pieces of them.
PIECES = ["a", "B.c", "@", "@d-e.org", ".f", "_", "%", "é", "1", "25", "256", "1.2.3.4", ".5", " ", "-", "+", "(0)",
          "4111 1111 1111 1111", "4111-1111", "+216 71 100 200", "\n", "٣", "00", "x@y", "@z.w"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12))
def test_rules_equal_plain_expressions(pieces):
    text = "".join(pieces)
    assert rule_spans(text) == plain_spans(text)


def test_rules_are_fast_on_long_runs():
    for run in ("a" * 10 ** 6, "1" * 10 ** 5, "1." * 10 ** 5, "a@" * 10 ** 5, "1 " * 10 ** 5, "+1" * 10 ** 5):
        rule_spans(run)


def test_tags_and_spans_round_trip():
    spans = [("email", 0, 5), ("email", 5, 9), ("phone", 12, 13), ("card", 13, 20)]
    assert tagged_spans(span_tags(20, spans)) == spans
    assert tagged_spans(np.zeros(0, "u1")) == []


def made_up(rng, kind):
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    if kind == "email":
        return f"{rng.choice(['ana', 'b.kahn', 'li_wei', 'omar'])}{digits(2)}@{rng.choice(['mail', 'post-box', 'web'])}.example.org"
    if kind == "ip":
        return ".".join(map(str, rng.integers(0, 256, 4)))
    if kind == "phone":
        return f"+{rng.integers(1, 99)} {digits(3)} {digits(3)} {digits(4)}"
    return next(n for n in iter(lambda: "4" + digits(15), None) if valid("card", n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents, each with one contact detail or a harmless number."""
    rng = np.random.default_rng(5)
    filler = ["the", "office", "said", "that", "our", "report", "was", "sent", "and", "filed", "later"]
    words = lambda n: " ".join(rng.choice(filler, n))
    rows = [(i, f"{words(12)} {made_up(rng, KINDS[i % 5]) if i % 5 < 4 else rng.integers(1, 3000)} {words(12)}")
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs, personal_data.train_span_tagger(docs)


def test_tagger_finds_spans_across_blocks_and_new_spellings(corpus):
    _, model = corpus
    rng = np.random.default_rng(6)
    found = total = 0
    for i in range(200):
        kind = KINDS[i % 4]
        before = "so the report was sent " * 3
        before = before[:BLOCK - 1 - i % 12]  # the span begins in one block and ends in the next
        span = made_up(rng, kind)
        text = f"{before} {span} and filed later that week"
        found += (kind, len(before) + 1, len(before) + 1 + len(span)) in tag_text(model, text)
        total += 1
    assert found >= 0.9 * total
    text = "our office said 4111.1111.1111.1111 was filed"
    assert personal_data.added_spans(model, text, rule_spans(text)) == [("card", 16, 35)]


def test_every_row_has_its_spans(spark, corpus):
    _, model = corpus
    text = "ask ana@example.org or +216 71 100 200"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (None, None, None), (2, "", ""),
                                  (3, "word " * 60000 + text, "")], "id long, body string, known string")
    found = {(r["id"], len(r["known"])) for r in personal_data.find_personal_data(docs, model, "id", "body").collect()}
    assert found == {(1, 2), (None, 0), (2, 0), (3, 2)}
    empty = docs.limit(0)
    assert personal_data.train_span_tagger(empty, "body") is None
    assert personal_data.find_personal_data(empty, None, "id", "body").count() == 0


def test_query_lists_spans_and_digests_of_rule_spans(spark, scratch):
    text = "card 4111 1111 1111 1111, then 10.0.0.1 and +216 71 100 200 or ana@example.org"
    spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.personal_data_spans(spark, scratch).collect()}
    base = ",".join(f"{k}:{s}:{e}" for k, s, e in plain_spans(text))
    assert tuple(rows[7])[1:5] == (1, 1, 1, 1)
    assert rows[7]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert set(base.split(",")) <= set(rows[7]["spans"].split(","))
    assert tuple(rows[8])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
