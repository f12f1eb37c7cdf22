"""Tokens against the library, archives by round trip, models by held-out
accuracy, and test items by planted copies."""

from __future__ import annotations

import hashlib
import random
import unicodedata
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import sentence
from tidemark.llm import bpe, decontaminate, language, quality, token_files, warc
from tidemark.session import run_folder


@pytest.fixture(scope="module")
def expected(texts, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts}
    return {i: (x, tokenizer.decode(x, skip_special_tokens=False)) for i, x in ids.items()}


def octets(ids):
    return np.array(ids, "<u4").tobytes()


def test_encoding_and_decoding(docs, vocabulary, expected):
    rows = bpe.encode_and_decode(docs, vocabulary, keep_ids=True).collect()
    assert {r.id: (list(r.ids), r.decoded_sha256) for r in rows} == {i: (x, hashlib.sha256(t.encode()).hexdigest()) for i, (x, t) in expected.items()}
    assert all(r.ids_sha256 == hashlib.sha256(octets(r.ids)).hexdigest() and r.n_tokens == len(r.ids) for r in rows)


def test_odd_strings_encode_as_the_library_does(vocabulary):
    rng, letters = random.Random(2), "abcAB'sté ÉßΣσςİñ 12½²,.!-_<|> ́\x1c\x85\t\n字ابΩﬁ"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += ["aaaaaaa aaa", "it's <|endoftext|>x", "X<|startoftext|>'ll", "<|ENDOFTEXT|>", "don't, x.'s"]
    ids = [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
    for encode in (bpe.pair_encoder(vocabulary)[1], token_files.library_encoder(vocabulary)):
        found, ends = encode([t.encode() for t in texts])
        assert [x.tolist() for x in np.split(found, ends[:-1])] == ids


def test_token_files(spark, docs, vocabulary, expected):
    folder = run_folder(spark, "tokens-test")
    token_files.write_tokens(docs.withColumnRenamed("id", "doc_id"), vocabulary, folder)
    rows, start = {r.doc_id: r for r in token_files.token_index(spark, folder).collect()}, 0
    for i in sorted(expected):
        ids = expected[i][0] + [1]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(octets(ids)))
        start += len(ids)


def test_archives_round_trip(spark):
    pages = [(-5, "http://a/x y", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (6, None, ""), (1 << 62, "https://b", "z" * 3000), (9, "https://b/c", "z" * 3000)]
    rows = [(i, u, h, hashlib.sha1(h.encode()).digest(), 1 << 62 if i == 9 else None) for i, u, h in pages]
    folder = run_folder(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest binary, refers_to long"), folder)
    records = warc.read_archives(spark, folder)
    assert records.count() == 12
    found = {int(r.metadata["page-id"]): r.response for r in warc.assemble(records).collect()}
    assert {i: (f.payload_bytes, f.payload_digest) for i, f in found.items()} == {i: (len(h.encode()), d.hex()) for i, _, h, d, _ in rows}
    assert found[9].type == "revisit" and warc.page_of(found[9].refers_to) == 1 << 62
    assert [found[i].type for i in (-5, 6, 1 << 62)] == ["response"] * 3


def test_pages_without_an_id_are_captures_of_their_own(spark):
    rows = [(None, None, "a", b"1" * 20, None), (None, "http://b", "bb", b"2" * 20, None), (0, "http://c", None, b"3" * 20, None)]
    folder = run_folder(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest binary, refers_to long").coalesce(1), folder)
    found = warc.assemble(warc.read_archives(spark, folder)).collect()
    assert sorted((r.metadata.get("page-id", ""), r.response.payload_bytes) for r in found) == [("", 1), ("", 2), ("0", 0)]


def test_languages(spark, texts, rng):
    # two made-up languages with letters of their own habits
    vowels = [(1000 + i, sentence(rng, 12).translate(str.maketrans("tnshrdl", "ouaieyo")), "vv") for i in range(120)]
    others = [(i, sentence(rng, 12), "cc") for i in range(120)]
    rows = vowels + others + [(5000, None, "cc"), (5001, "123 !", None), (5002, "", "vv")]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language.fit_language_model(docs.where("id % 4 <> 2"), per_language=50, landmarks=20)
    found = {r.id: r for r in language.predict_languages(docs, model).collect()}
    assert all(found[i].lang == lang for i, _, lang in vowels + others if i % 4 == 2)
    assert [(found[i].lang, found[i].score) for i in (5000, 5001, 5002)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.fit_language_model(docs.limit(0))
    assert {r.lang for r in language.predict_languages(docs, nothing).collect()} == {"und"}


def test_quality(spark, data_root):
    """No label is used for learning; nearly all are met."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    kept = quality.keep_good_text(docs).select("doc_id").withColumn("kept", docs["doc_id"].isNotNull())
    rows = labels.join(kept, "doc_id", "left").collect()
    assert sum((r.kept or False) == bool(r.quality) for r in rows) >= 0.98 * len(rows)


def test_quality_of_odd_rows(docs, spark):
    kept = quality.keep_good_text(docs.withColumnRenamed("id", "doc_id"))
    ids = {r.doc_id for r in kept.collect()}
    assert ids >= set(range(60)) and not ids & {900, 901, 902}
    assert quality.keep_good_text(docs.withColumnRenamed("id", "doc_id").limit(0)).count() == 0


def test_quality_of_kinds_that_the_corpus_lacks(spark, data_root, rng):
    """All texts are made up for the test."""
    row = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(80))
    bad = [
        "Play online casino games now and win the jackpot! Free spins and a huge bonus for every new player. Claim your prize, best offers guaranteed.",
        row("bcdfghjklmnpqrstvwxz"),
        "Home | About | Contact | News | Sport | Weather | Shop | Login | Help",
    ]
    good = [
        "| Name | Size | Colour |\n| --- | --- | --- |\n| apple | small | red |\r\n| melon | large | green |\n",
        "def area(shape):\n    if shape.kind == 'circle':\n        return 3.14 * shape.r ** 2\n    return shape[\"a\"] * shape[\"b\"]\n",
        "今天天气很好,我们一起去公园散步。公园里有很多花,孩子们在草地上玩耍。下午我们回家做饭。",
        "The committee met on Tuesday to discuss the new library. It asked for a free offer.",
    ]
    score = quality.quality_score(quality.fit_quality(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumnRenamed("doc_id", "id")))
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(bad + good)], "id long, text string")
    found = {r.id: r.quality >= 0.5 for r in texts.select("id", score("text").alias("quality")).collect()}
    assert [found[i] for i in range(len(found))] == [False] * len(bad) + [True] * len(good)


def test_quality_learns_from_a_bounded_sample(spark, rng, monkeypatch):
    """Of rows without ids too, and each distinct row once."""
    sizes, fit = [], quality.fit_scorer
    monkeypatch.setattr(quality, "fit_scorer", lambda features, good: sizes.append(len(features)) or fit(features, good))
    rows = [(None, sentence(rng, 12)) for _ in range(1000)] + [(None, "the same text again")] * 1000
    docs = spark.createDataFrame(rows, "id long, text string")
    quality.fit_quality(docs, sample=100)
    quality.fit_quality(docs, sample=5000)
    assert 50 < sizes[0] <= 200 and sizes[1] == 1001


def test_copied_items(spark, rng, texts):
    items = [(i, sentence(rng, 30)) for i in range(8)] + [(50, "too short"), (51, None), (52, "")]
    edited = items[1][1].split()
    edited[9], edited[20] = "changed", "also"
    planted = [(200, f"start {items[0][1].upper()}! end"), (201, " ".join(["x y z", *edited, "z"])), (202, " ".join(items[2][1].split()[:9]))]
    planted += [(300 + i, f"{i} {items[3][1]} {i}") for i in range(50)]
    docs = spark.createDataFrame(texts + planted, "id long, text string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.copied_items(docs, benchmark).collect()}
    assert found == {(200, 0), (201, 1)} | {(300 + i, 3) for i in range(50)}
    assert decontaminate.copied_items(docs, benchmark.limit(0)).count() == 0


def test_frequent_edited_copies_are_found(spark, rng):
    item = sentence(rng, 30)
    edited = item.split()
    edited[16], edited[21], edited[26] = "changed", "also", "here"
    docs = [(0, item)] + [(i, " ".join(edited)) for i in range(1, 41)]
    found = decontaminate.copied_items(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.similarity for r in found.collect()} == {0: 1.0} | {i: 0.875 for i in range(1, 41)}


def test_copies_in_capitals_or_decomposed_letters_are_found(spark):
    item = "La canción número ocho también sonó después según José, así terminó él; die Straße führt über größere Brücken"
    docs = [(1, item.upper()), (2, unicodedata.normalize("NFD", item)), (3, item)]
    found = decontaminate.copied_items(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.similarity for r in found.collect()} == {1: 1.0, 2: 1.0, 3: 1.0}


def test_copies_without_long_unchanged_runs_are_found(spark, rng):
    item = sentence(rng, 19)
    changed = " ".join("new" if i % 4 == 3 else w for i, w in enumerate(item.split()))
    docs = [(1, f"{sentence(rng, 200)} {changed} {sentence(rng, 90)}"), (2, item.replace(" ", " more ")), (3, " ".join(item.split()[:11]))]
    found = decontaminate.copied_items(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.similarity for r in found.collect()} == {1: (15 - 4 / 4) / 19, 2: (19 - 18 / 4) / 19}


def test_signs_are_no_letters():
    assert [language.has_letter(t) for t in ("½ ² ①", "_1 2", "½ a", "字", "")] == [False, False, True, True, False]


def test_copies_in_scripts_without_blanks_are_found(spark, rng):
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 400)]
    item = "".join(rng.choices(letters, k=40))  # made up
    edited = item[:12] + "的" + item[14:30] + "了了" + item[30:]
    docs = [(1, f"前文{item}。后文"), (2, "".join(rng.choices(letters, k=300)) + edited), (3, "".join(rng.choices(letters, k=3000)))]
    found = decontaminate.copied_items(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.similarity > 0.8 for r in found.collect()} == {1: True, 2: True}


def test_remembered_words_are_bounded_by_their_size(vocabulary):
    encoder = token_files.WordEncoder(bpe.PairEncoder(vocabulary).encode, remembered=1 << 20)
    rng = random.Random(9)
    for _ in range(12):  # made up: every paragraph of an unspaced script is one word
        texts = ["".join(rng.choices("漢字仮名交文", k=20_000)).encode() for _ in range(5)]
        encoder(texts)
        assert sum(map(len, encoder.numbers)) < (1 << 20) + sum(map(len, texts))


def test_punctuation_apart_from_words_encodes_alike(vocabulary):
    rng, library = random.Random(4), Tokenizer.from_file(vocabulary)
    texts = ["".join(rng.choices(["a", "B", "é", "×", "÷", "—", "½", "H̱", ".", ",", ")", "'s", "|", "<|endoftext|>", " ", "9"], k=30)) for _ in range(3000)]
    ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for encode in (bpe.pair_encoder(vocabulary)[1], token_files.library_encoder(vocabulary)):
        found, ends = encode([t.encode() for t in texts])
        assert [x.tolist() for x in np.split(found, ends[:-1])] == ids


def test_equal_payloads_are_held_once(spark, tmp_path):
    """Against a plain version, with payloads around the limit in bytes."""
    htmls = [None, "", "a" * 999, "a" * 1000, "é" * 500, "é" * 499 + "e", "b" * 5000]
    rows = [(7 * i % 101, f"http://site/{i}", htmls[i * i % len(htmls)]) for i in range(60)] + [(500, None, "only one " * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    holders = {}
    for i, _, html in rows:
        holders[html] = max(i, holders.get(html, i))
    expected = set()
    for i, _, html in rows:
        payload = (html or "").encode()
        refers_to = holders[html] if len(payload) >= 1000 and holders[html] != i else None
        expected.add((i, len(payload), hashlib.sha1(payload).hexdigest(), "response" if refers_to is None else "revisit", refers_to))
    found = [tuple(r)[:5] for r in warc.archive_pages(spark, str(tmp_path)).collect()]
    assert len(found) == len(rows) and set(found) == expected
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc.archive_pages(spark, f"{tmp_path}/none").count() == 0
