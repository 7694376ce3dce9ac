"""Corpus operators on small made-up texts, against brute force and exact round trips."""

import os
import random
import tracemalloc
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from autolot.llm import exact_dedup, language_id, line_dedup, main_text, mixing, near_dedup, packing, tokens, toxicity

DOCS = "doc_id long, text string, lang string, source string"
WORDS = "amber birch cedar delta ember flint grove heron inlet jetty knoll larch maple north ocean pearl quail river".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["str", "eng", "ßo", "ück"]}
    rows = [(i, "".join(rng.choice(parts[lang] + [" "]) for _ in range(60)), lang, None)
            for i in range(80) for lang in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.train_language_model(docs.filter("doc_id < 60"))
    odd = spark.createDataFrame([(100, None, None, None), (101, "", None, None), (102, "12 !", None, None),
                                 (None, "kalomi", None, None)], DOCS)
    found = {r.doc_id: r for r in language_id.identify_language(docs.unionByName(odd), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows if i >= 60)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (100, 101, 102))
    assert found[None].lang_pred == "xx"
    empty = docs.filter("false")
    assert language_id.identify_language(empty, language_id.train_language_model(empty)).count() == 0


def test_flat_files_give_back_their_documents(spark, scratch):
    lengths = [3, 0, 5000, 1, 0, 700]
    ids = np.concatenate([np.r_[np.full(n, 7), 9] for n in lengths] + [np.full(4, 7)]).astype("<u2")
    for name, data in (("a", ids.tobytes() + b"\x07"), ("b", b""), ("c", b"\x09\x00")):
        Path(scratch, name).write_bytes(data)
    found = tokens.scan_documents(spark, scratch, separator=9, block_ids=64).collect()
    whole = sorted((r.document, r.start, r.tokens, r.closed) for r in found if r.file.endswith("/a"))
    starts = np.cumsum([0, *(n + 1 for n in lengths)]).tolist()
    assert whole == [(i, s, n, i < 6) for i, (s, n) in enumerate(zip(starts, [*lengths, 4], strict=True))]
    assert [(r.document, r.tokens) for r in found if r.file.endswith("/c")] == [(0, 0)]


def test_packing_keeps_every_token(spark):
    rng = random.Random(2)
    texts = [None, "", "a", *(prose(rng, rng.choice([3, 40, 90, 700])) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    docs = docs.withColumn("block", F.lit("clash")).withColumn("length", F.lit(None).cast("int"))
    rows = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"]).collect()
    bpe = tokens.byte_bpe(tokens.read_ranks(os.environ["TOKENIZER_DIR"]))
    sizes = {i: len(bpe.encode_ordinary(t or "")) + 1 for i, t in enumerate(texts)}
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in sizes} == sizes
    assert all(r.length == min(1024, sizes[r.doc_id]) for r in rows if r.piece)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert len(filled) <= -(-sum(sizes.values()) // 1024) + 2
    assert packing.pack_documents(docs.filter("false"), os.environ["TOKENIZER_DIR"]).count() == 0


def test_budget_fit_matches_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        sizes = np.array(sorted(rng.sample(range(1, 60), rng.randrange(1, 9))))
        counts = np.array([rng.randrange(1, 4) for _ in sizes])
        budget = rng.randrange(1, int((sizes * counts).sum()))
        taken = mixing.fit_budget(sizes, counts, budget)
        sums = {0}
        for size, count in zip(sizes.tolist(), counts.tolist(), strict=True):
            sums = {s + k * size for s in sums for k in range(count + 1)}
        assert (taken <= counts).all() and (sizes * taken).sum() == max(s for s in sums if s <= budget)


def test_budget_of_very_long_documents_fits_in_little_memory():
    rng = np.random.default_rng(3)
    sizes = np.unique(np.r_[rng.integers(1, 100_000, 1500), 400_000])
    tracemalloc.start()
    taken = mixing.fit_budget(sizes * 2, np.ones(len(sizes), "i8"), int(sizes.sum()) + 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 2 * (sizes * taken).sum() == int(sizes.sum()) // 2 * 2 and peak < 150e6


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 5 if i < 200 else rng.randrange(1, 60)), None, ("a", "b", None, "c")[i % 4]) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None, "a"), (901, "", None, None)], DOCS)
    mix = mixing.mix_sources(docs)
    first = sorted(mix.collect(), key=str)
    assert first == sorted(mixing.mix_sources(docs).collect(), key=str) and len(first) == 602
    taken, target = Counter(), {}
    for r in first:
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    words = sum(len(t.split()) for t, in mixing.take_mix(docs, mix).select("text").collect())
    assert words == sum(taken.values())
    assert mixing.source_targets([("a", 10), ("b", 1000), (None, 10)]) == {"a": 20, None: 20, "b": 1490}
    assert mixing.mix_sources(docs.filter("false")).count() == 0


def test_mix_takes_rows_with_null_or_repeated_keys(spark):
    rows = [(None, "one two three", None, "a"), (None, "four five", None, "a"), *[(7, "six seven", None, "a")] * 2]
    docs = spark.createDataFrame(rows, DOCS)
    # One source gives 1.5 times its nine words, rounded to 14: each row once, and five words again.
    found = Counter(tuple(r) for r in mixing.mixed_documents(docs).collect())
    assert set(found) == set(rows) and all(Counter(rows)[r] <= n <= 2 * Counter(rows)[r] for r, n in found.items())
    assert sum(n * len(r[1].split()) for r, n in found.items()) in (13, 14)


def test_exact_copies_match_sql_and_later_batches(spark):
    rows = [(1, "Same"), (2, "sAME"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "same")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    index = f"digests_{uuid.uuid4().hex}"
    found = exact_dedup.deduplicate(docs, index).toPandas()
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    sql = Path(exact_dedup.__file__).with_name("exact_copies.sql").read_text(encoding="utf-8")
    assert sorted(map(tuple, found.to_numpy().tolist())) == sorted(con.execute(sql).fetchall())
    later = spark.createDataFrame([(9, "SAME", None, None), (10, "new", None, None)], DOCS)
    assert {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()} == {
        9: (7, False), 10: (10, True)}


def test_main_text_of_odd_pages(spark):
    article = "<article><h1>Title {0}</h1><p>A &amp;  b<br>c{0}<p><b>open {0}<p>Share this</p></article>"
    shell = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>menu {0}</a></nav>"
             "<div class='top'>Always here</div>" + article + "<div class=comments>x{0}</div><footer>f{0}</footer>")
    pages = [(i, f"http://h.example/{i}", shell.format(i)) for i in range(40)]
    pages += [(100, None, None), (101, "http://one.example", "plain < text"), (102, "bad", "<div><p>cut &am")]
    found = {r.page_id: r for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == 43
    # "Always here" stands around the content on every page: it belongs to the template.
    assert all(found[i].text == f"Title {i}\nA & b c{i}\nopen {i}\nShare this" for i in range(40))
    assert (found[100].text, found[101].text, found[102].text) == ("", "plain < text", "cut &am")
    assert all(r.n_chars == len(r.text) for r in found.values())


def texts_of(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_words_that_all_articles_share_stay(spark):
    recipe = ("<div class=x1><a>Home</a><a>About</a></div><div class=x2><h1>Soup {0}</h1><h2>Ingredients</h2><ul>{1}</ul>"
              "<p>Cook it for {0} minutes, then {2}.<p>Serve cold.</div><div class=x3>All rights reserved</div>")
    rng = random.Random(3)
    parts = [(i, [f"{prose(rng, 2)}" for _ in range(rng.choice([3, 5, 150]))], prose(rng, 9)) for i in range(40)]
    pages = [recipe.format(i, "".join(f"<li>{x}" for x in items), end) for i, items, end in parts]
    # Menu and footer go although nothing names them.
    assert texts_of(spark, pages) == ["\n".join([f"Soup {i}", "Ingredients", *items, f"Cook it for {i} minutes, then {end}.",
                                                 "Serve cold."]) for i, items, end in parts]


def test_copies_of_one_article_with_other_adverts_keep_it(spark):
    page = "<div class=ad>Buy {0}</div><div class=story><h1>News</h1><p>It rained.</div><aside>{0}</aside>"
    assert set(texts_of(spark, [page.format(i) for i in range(40)])) == {"News\nIt rained."}


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><article>{}</article></body>', '<div class="with-sidebar"><article>{}</article></div>',
    '<body><article class="social-policy">{}</article></body>', '<div class="social"><main>{}</main></div>',
    '<article>{}</article><div class="related"><article>other</article></div>', '<div class="ad">x</div><p>{}</p>',
    '<article>{}<div class="cookie-banner">x</div></article>'])
def test_side_words_never_drop_the_article(page):
    assert main_text.main_text(main_text.parse(page.format("kept text")), None) == "kept text"


def test_lexicon_automaton_accepts_one_edit():
    automaton = toxicity.LexiconAutomaton([("vexing", False), ("grump", True), ("oaf", False)])
    text = "vexing vexng vexxing vemxing vexed xexing grumpily grmpish oaf oaff gxump"
    hits = {text[place:].split()[0]: (entry, edits) for _, place, entry, edits in automaton.hits([text])}
    assert hits == {"vexing": (0, 0), "vexng": (0, 1), "vexxing": (0, 1), "vemxing": (0, 1), "grumpily": (1, 0),
                    "grmpish": (1, 1), "oaf": (2, 0), "gxump": (1, 1)}


def test_toxicity_learns_words_and_spares_quotations(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 30) + (f" {rng.choice(WORDS)} vexing {prose(rng, 5)}" if i % 4 == 0 else ""), i % 4 == 0)
            for i in range(400)]
    labelled = spark.createDataFrame([(i, t, int(x)) for i, t, x in rows], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(labelled.drop("toxic"), labelled)
    scores = model.score(["you vexing man", "you vexxing man", 'they wrote "vexing" once', "calm words", None, ""])
    assert (scores[:2] >= 0.7).all() and (scores[2:] < 0.7).all()
    docs = spark.createDataFrame([(1, "so vexing", "en", None), (2, None, None, "s")], DOCS)
    assert toxicity.drop_toxic(docs, model).collect() == docs.filter("doc_id = 2").collect()
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labelled.filter("false"))).count() == 2


def brute_classes(texts, least=0.8):
    def shingles(text):
        words = (text or "").lower().split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and (a & sets[j]).total() >= least * (a | sets[j]).total():
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    return parent


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "one", "One", "two words"]
    for _ in range(25):
        base = prose(rng, rng.randrange(40, 300)).split()
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    texts += [texts[10]] * 50
    # One base text with so many edits that only some of its copies are near each other.
    base = prose(rng, 146).split()
    for _ in range(90):
        copy = list(base)
        for _ in range(rng.randrange(2, 6)):
            copy[rng.randrange(len(copy))] = prose(rng, 1)
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS).withColumn("band", F.lit(1))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    want = brute_classes(texts)
    assert [found[i] for i in range(len(texts))] == want
    assert near_dedup.drop_near_duplicates(docs).count() == len(set(want))
    assert near_dedup.near_duplicates(docs.filter("false")).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "low long, high long")
    assert {r.id: r.top for r in near_dedup.components(links).collect()} == {
        **dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_lines_go_wherever_they_stand(spark):
    rng = random.Random(7)
    shared = [prose(rng, 8) for _ in range(30)]
    before = [[prose(rng, 6) for _ in range(n)] for n in (0, 1, 7)]
    texts = ["\n".join(b + shared + [prose(rng, 6)] * 2) for b in before]
    texts += ["single line", "single line", None, None, "", "\n\n\n", "\n\n\n", texts[0]]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS).withColumn("no", F.lit(5))
    found = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert found[0].text == texts[0] and all(found[i].text == texts[i] for i in range(3, 10))
    for i in (1, 2):
        left = found[i].text.split("\n")
        assert len(left) + found[i].removed_lines == len(texts[i].split("\n"))
        assert [x for x in texts[i].split("\n") if x not in shared] == [x for x in left if x not in shared]
        assert sum(x in shared for x in left) < 15
    assert found[10].text == "" and found[10].no == 5
    assert line_dedup.dedup_lines(docs, keep_emptied=False).count() == len(texts) - 1
    assert line_dedup.dedup_lines(docs.filter("false")).count() == 0


def test_short_passages_go_from_between_other_lines(spark):
    rng = random.Random(8)
    passages = [[prose(rng, 8) for _ in range(n)] for n in range(2, 7) for _ in range(4)]
    passages.append([prose(rng, 8), "", prose(rng, 8)])
    texts, left = [], []
    for copy in range(3):
        for passage in passages:
            above, below = ([prose(rng, 6) for _ in range(rng.randrange(1, 5))] for _ in range(2))
            texts.append("\n".join(above + passage + below))
            left.append("\n".join(above + below) if copy else texts[-1])
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert [found[i].text for i in range(len(texts))] == left
    assert [found[i].removed_lines for i in range(len(texts))] == [0] * len(passages) + [len(p) for p in passages] * 2


def test_passages_of_equal_hash_but_other_bytes_stay(spark):
    def part(no, first, hash_of=7):
        return {"no": no, "lines": 2, "hash": hash_of, "first": first}

    rows = [(1, [part(0, True)], ["a\nb"]), (2, [part(0, False), part(1, False)], ["a\nb", "x\ny"]),
            (3, [part(0, True, 8)], ["c\nd"]), (4, [part(0, False, 8)], ["c\nd"])]
    marked = spark.createDataFrame(rows, "_row int, _repeats array<struct<no: int, lines: int, hash: long, "
                                         "first: boolean>>, _texts array<string>")
    assert [tuple(r) for r in line_dedup._unlike_first(marked).collect()] == [(2, [(1, 2)])]


def plainly_deduplicated(texts):
    """Text by text, without lines of a pair that stands earlier and doesn't overlap its first occurrence."""
    first, left = {}, []
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        gone = set()
        for no, (a, b) in enumerate(zip(full, full[1:], strict=False)):
            seen = first.setdefault("\n".join(lines[a:b + 1]), (doc, no))
            if seen[0] != doc or no - seen[1] > 1:
                gone.update(range(a, b + 1))
        rest = [] if full and gone.issuperset(full) else [x for i, x in enumerate(lines) if i not in gone]
        left.append("\n".join(rest))
    return left


def test_equals_plain_removal_of_repeated_pairs(spark):
    rng = random.Random(9)
    passages = [[rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(rng.randrange(1, 12))] for _ in range(40)]
    texts = ["\n".join(x for _ in range(rng.randrange(1, 6)) for x in rng.choice(passages)) for _ in range(150)]
    texts += ["q1\nq1\nq1", "q2\nq2\nq2\nq2", "q3\nq3", "one line", "", *texts[:5]]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    expected = plainly_deduplicated(texts)
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    kept = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs, keep_emptied=False).collect()}
    assert kept == {i: t for i, t in enumerate(expected) if t or not texts[i].strip()}


@pytest.mark.parametrize("rows", [0, 1])
def test_tiny_tables(spark, rows):
    docs = spark.createDataFrame([(1, "a\nb c d e f", None, None)][:rows], DOCS)
    for result in (near_dedup.near_duplicates(docs), line_dedup.dedup_lines(docs), mixing.mix_sources(docs)):
        assert result.count() == rows
