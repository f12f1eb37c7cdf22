"""Fill-in-the-middle, importance resampling and vector search against plain
versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import sentence
from tidemark.llm import fill_in_middle, importance, top_k


def example(i, text, words):
    """One training example, straight from the rules."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]" if words else "(?s).", text, re.S)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    a, b, c, d = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(units), "plain", None, None, text
    if d % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("words", [True, False])
def test_examples_follow_the_rules_and_turn_back(spark, texts, words):
    rng = random.Random(3)
    odd = ["".join(rng.choices("abé漢𝄞 \n<PSM>", k=rng.randint(1, 60))) for _ in range(300)]
    odd += ["<P>", "a<S>b", "x<M>", "<", "P>", "𝄞", "é" * 5000, "<P" * 50]
    rows = texts + list(enumerate(odd, 2000)) + [(None, "without an id"), (3, "id again")]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(3)
    made = fill_in_middle.fill_in_middle(docs, words=words)
    found = made.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r.id, r.text) for r in found) == Counter((i, t or "") for i, t in rows)
    assert all((r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == example(r.id, r.text, words) for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_crc_of_any_part_follows_from_two_registers():
    data = np.random.default_rng(1).integers(0, 256, 5000, dtype=np.uint8)
    crc = importance.RunningCrc(data)
    starts = np.random.default_rng(2).integers(0, 5001, 400)
    ends = np.minimum(starts + np.random.default_rng(3).integers(0, 3000, 400), 5000)
    assert crc.between(starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def plain_ngrams(text, longest):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_against_a_plain_version(spark, docs, texts, longest):
    target = [t for _, t in texts[:5]] + ["naïve ÇÀ 漢字", None, ""]
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest, buckets=500)
    grams = {i: plain_ngrams(t, longest) for i, t in texts}
    bucket = lambda gram: zlib.crc32(gram.encode()) % 500
    corpus = Counter(bucket(g) for _, all_grams in grams.values() for g in all_grams)
    wanted = Counter(bucket(g) for t in target for g in plain_ngrams(t, longest)[1])
    S, T = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + 500) / ((corpus[b] + 1) * (T + 500))))
    expected = {}
    for i, (words, all_grams) in grams.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(g)) for g in all_grams)
        expected[i] = [len(all_grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = sorted((-row[2], i) for i, row in expected.items() if grams[i][0] >= 20)
    for rank, (_, i) in enumerate(long_enough[: 30 * len(long_enough) // 100], 1):
        expected[i][3] = rank
    assert {r.id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == expected


def test_resampling_of_odd_tables(spark):
    rows = [(None, "a b " * 20), (None, "a b " * 20), (4, "a b " * 20), (4, "a b " * 20), (5, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    nothing = spark.createDataFrame([], "text string")
    found = importance.resample(docs, nothing, 50).collect()
    assert len(found) == 5 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert importance.resample(docs.limit(0), nothing, 50).collect() == []


def nearest(rows, queries, k):
    """Every query's best rows by the plain product."""
    out = {}
    for q in queries:
        vector = dict(rows)[q]
        scores = sorted((-sum(a * b for a, b in zip(v, vector)), i) for i, v in rows if i != q)
        out[q] = [(rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("spread", [1, 3, 900, 10**6])
def test_search_against_every_product(spark, monkeypatch, spread):
    monkeypatch.setattr(top_k, "QUERY_BYTES", 2000)
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (500, 12))
    vectors[100:180] = vectors[7]  # copies tie
    vectors[200] = 0
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)] + [(600, [spread] * 3), (610, [])]
    table = spark.createDataFrame(rows + [(601, None), (None, [1])], "id long, vector array<long>").repartition(3)
    found = top_k.top_k(table, F.col("id") % 10 == 0, 10).collect()
    expected = nearest([(i, v + [0] * (12 - len(v))) for i, v in rows], range(0, 500, 10), 10)
    expected |= nearest([(i, v + [0] * (12 - len(v))) for i, v in rows], [600, 610], 10)
    by_query = {q: sorted((r["rank"], r.id, r.score) for r in found if r.query_id == q) for q in {r.query_id for r in found}}
    assert by_query == expected


def test_blocks_keep_the_best(spark):
    vectors = np.random.default_rng(8).normal(0, 100, (3000, 32)).astype(np.int64)
    block = top_k.BitSlicedBlock(np.arange(3000), np.arange(3000), vectors)
    for query in vectors[:40]:
        scores = vectors @ query
        kept = block.best(query, 10, -np.inf)
        assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(kept) and len(kept) < 1000
        assert set(np.flatnonzero(scores >= 200_000)) <= set(block.best(query, 3000, 200_000))


def test_odd_vectors(spark):
    values = [(0, [0.5, -0.3]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, [float("inf"), 0.0]), (100, [0.1, 0.1])]
    table = spark.createDataFrame(values, "id long, v array<float>").select("id", top_k.whole_numbers(F.col("v"), 1024).alias("vector"))
    assert [(r.id, r.vector) for r in table.collect() if r.vector] == [(0, [512, -308]), (100, [102, 102])]
    found = top_k.top_k(table, F.col("id") % 100 == 0, 10).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 100, 512 * 102 - 308 * 102), (100, 1, 0, 512 * 102 - 308 * 102)]
    assert top_k.top_k(table.limit(0), F.lit(True), 10).collect() == []
