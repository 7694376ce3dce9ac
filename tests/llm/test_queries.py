"""The corpus queries and the pipeline over small made-up tables, against plain versions."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from autolot.llm import queries

WORDS = "amber birch cedar delta ember flint grove heron inlet jetty knoll larch maple north ocean pearl quail river".split()
STOP = "<|endoftext|>"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: plain ones, copies, near copies, shared passages, toxic ones and odd rows."""
    rng = random.Random(12)
    texts = [prose(rng, rng.randrange(20, 60)) for _ in range(120)]
    texts += [t.upper() for t in texts[:10]] + texts[:5] + [texts[20] + " end", texts[21] + " more"]
    passage = "\n".join(prose(rng, 12) for _ in range(5))
    texts += [f"{prose(rng, 30)}\n{passage}\n{prose(rng, 30)}" for _ in range(3)]
    toxic = range(len(texts), len(texts) + 60)
    texts += [f"{prose(rng, 12)} you vexing grumpf {prose(rng, 12)}" for _ in toxic]
    texts += [None, "", " \n ", STOP, f"a {STOP} b{STOP}{STOP}", "é 中文 \U0001f600 " * 900, prose(rng, 4000)]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, ["en", "de", None][i % 3], ["web", "books", None][i % 7 % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(len(texts) - 7)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, texts, set(toxic)


def test_exact_copies_through_two_batches(spark, folder):
    path, texts, _ = folder
    same = {}
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    for i, text in enumerate(texts):
        same.setdefault(lower(text), []).append(i)
    expected = {(i, max(group), len(group), i == max(group), hashlib.sha256(text.encode()).hexdigest())
                for text, group in same.items() for i in group}
    before = {t.name for t in spark.catalog.listTables()}
    assert {tuple(r) for r in queries.exact_copies(spark, path).collect()} == expected
    assert {t.name for t in spark.catalog.listTables()} == before


def test_packed_ids_are_those_of_the_tokenizers_library(spark, folder):
    path, texts, _ = folder
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for row in queries.packed_documents(spark, path).collect():
        pieces.setdefault(row["doc_id"], []).append(row)
    assert set(pieces) == set(range(len(texts)))
    for doc, text in enumerate(texts):
        ids = np.array([*vocabulary.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start = 0
        for no, row in enumerate(sorted(pieces[doc], key=lambda r: r["piece"])):
            assert (row["piece"], row["start"]) == (no, start) and (no == 0 or row["length"] == 1024)
            assert row["ids_crc32"] == zlib.crc32(ids[start:start + row["length"]].tobytes())
            start += row["length"]
        assert start == len(ids) and (len(ids) > 1024 or len(pieces[doc]) == 1)


def test_languages_and_toxicity_hold_out_their_share(spark, folder):
    path, texts, toxic = folder
    part = lambda i, parts: zlib.crc32(str(i).encode()) % parts
    languages = {r["doc_id"]: r for r in queries.languages(spark, path).collect()}
    assert {i for i, r in languages.items() if r["held_out"]} == {i for i in range(len(texts)) if part(i, 4) == 2}
    letters = lambda t: any(c.isalpha() for c in t or "")
    assert all((r["lang_pred"] == "und") != letters(texts[i]) and 0 <= r["score"] <= 1 for i, r in languages.items())
    scores = {r["doc_id"]: r for r in queries.toxicity_scores(spark, path).collect()}
    assert {i for i, r in scores.items() if r["held_out"]} == {i for i in range(len(texts)) if part(i, 3) == 1}
    assert {i for i, r in scores.items() if r["predicted"]} == toxic
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in scores.values())


def test_pipeline_hands_over_from_stage_to_stage(spark, folder):
    path, texts, toxic = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path).checkpoint()
        seen[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    assert {r["doc_id"] for r in seen["toxicity"]} == set(range(len(texts))) - toxic
    lines = {r["doc_id"]: r for r in seen["line_dedup"]}
    assert [lines[i]["text"].count("\n") for i in (137, 138, 139)] == [6, 1, 1]
    assert all(r["n_chars"] == len(r["text"] or "") for r in lines.values())
    near = {r["doc_id"] for r in seen["near_dedup"]}
    assert all(len(near & {i, i + 120, i + 130}) == 1 for i in range(5)) and len(near & {20, 135}) == 1
    assert {r["doc_id"] for r in seen["source_mix"]} <= near
    assert {r["doc_id"] for r in seen["packing"]} == {r["doc_id"] for r in seen["source_mix"]}
