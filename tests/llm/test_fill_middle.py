"""Fill-in-the-middle texts against a plain version written with a regular expression."""

import hashlib
import re

from autolot.llm.fill_middle import fill_in_middle, restore_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(key, text, rate=50, suffix_first=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, first), (first, second), (second, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= rate:
        return len(units), "plain", None, None, text
    if d % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts: marks and parts of marks, odd white space, several scripts, empty and long ones.
TEXTS = ["", None, " ", "a", " a", "a ", "\t\n", "one two  three\n\nfour ", "é ü ß 中文 字 \U0001f600 x",
         "a <P> b", "<S>", "x<M>", "<", "< P>", "<P", "S> <S", "a<S", ">b<P c", "ends<", "word " * 5000,
         " wide space", "a\x0bb\x0cc\rd"]


def test_equals_plain_version_and_restores(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 40)] + [(None, "no key here"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "body")
    for rate, suffix_first in ((50, 80), (100, 0), (100, 100), (0, 50)):
        found = restore_texts(fill_in_middle(docs, rate=rate, suffix_first=suffix_first, text="body")).collect()
        expected = [(k, *plain_version(k, t, rate, suffix_first), t or "") for k, t in rows]
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert restore_texts(fill_in_middle(docs)).count() == 0
