"""Removal of test items from training text.

A Smith-Waterman alignment of words scores passages against test items, which
also finds edited copies. A passage is aligned if it holds enough of an item's
rarest words. Every copy does, wherever it was edited: it may lack only so many
of the item's words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, numbered, ragged, utf8, without, written
from tidemark.sources.tables import read_table

# Fewer words in common can't be told from chance.
LEAST_WORDS = 5
# A passage must hold a third as many rare words as a copy has words. Any other
# part finds the same copies; this one aligns few other passages.
RARE_PART = 3
MATCH, MISMATCH, GAP = 1.0, -0.25, -0.25
ITEM_BYTES = 16 << 20

# ASCII punctuation counts as white space, capitals as small letters.
PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


# Scripts written without blanks: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text, the same however its letters are composed and
    whether they are capitals or not. In scripts without blanks each
    character is one."""
    if not text.isascii():
        letters = normalize("NFC", text.decode(errors="replace").casefold())
        text = UNSPACED.sub(r" \g<0> ", letters).encode()
    return text.translate(PLAIN).split()


class Items:
    """A block of test items: their words as numbers, and which items each
    word is rare for. Copies score ``least`` of an item's words or more."""

    def __init__(self, items: list[tuple[int, str]], least: float):
        texts = [(i, plain_words((t or "").encode())) for i, t in items]
        texts = [(i, words) for i, words in texts if len(words) >= LEAST_WORDS]
        self.ids = np.array([i for i, _ in texts], np.int64)
        held = Counter(w for _, words in texts for w in set(words))
        self.numbers = {w: n for n, w in enumerate(held)}
        self.words = [np.array([self.numbers[w] for w in words], np.int64) for _, words in texts]
        length = np.array([len(words) for _, words in texts], np.int64)
        self.least = np.maximum(least * length, LEAST_WORDS)
        # A copy lacks at most ``length - matched`` words, so it has ``rare``
        # of any ``length - matched + rare``; the other words cost it points,
        # which bounds how far it reaches.
        matched = np.ceil(self.least - 1e-9).astype(np.int64)
        self.rare = np.maximum(1, matched // RARE_PART)
        self.reach = length + ((length - self.least) / -max(GAP, MISMATCH)).astype(np.int64) + 1
        rarest = [{*sorted(words, key=lambda w: (held[w], -len(w), w))[:n]} for (_, words), n in zip(texts, length - matched + self.rare)]
        pairs = np.array([(self.numbers[w], i) for i, words in enumerate(rarest) for w in words], np.int64).reshape(-1, 2)
        self.item = pairs[np.argsort(pairs[:, 0], kind="stable"), 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(pairs[:, 0], minlength=len(held)))))

    def passages(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Item and words of each passage that may copy an item. Words that
        no item has are -1. A passage is twice as long as a copy can be and
        they overlap by half, so each copy lies within one."""
        get = self.numbers.get
        words = np.array([get(w, -1) for w in plain_words(text)], np.int64)
        places = np.flatnonzero(words >= 0)
        if len(places) < LEAST_WORDS:
            return
        low = self.first[words[places]]
        items = self.first[words[places] + 1] - low
        item = self.item[ragged(low, items)]
        half = np.repeat(places, items) // self.reach[item] + 1
        halves = len(words) // LEAST_WORDS + 2
        key = item * halves + half
        passages, rare = np.unique(np.concatenate((key, key - 1)), return_counts=True)
        for key in passages[rare >= self.rare[passages // halves]].tolist():
            i, half = divmod(key, halves)
            begin = max(0, half - 1) * self.reach[i]
            yield i, words[begin : (half + 1) * self.reach[i]]

    def scores(self, item: np.ndarray, passages: list[np.ndarray]) -> np.ndarray:
        """How much of its item each passage copies: 1 for all of it, 0 for
        less than a copy has."""
        similarity = np.zeros(len(item))
        for i in np.unique(item):
            rows = np.flatnonzero(item == i)
            for start in range(0, len(rows), 500):
                part = rows[start : start + 500]
                text = np.full((len(part), 2 * self.reach[i]), -1, np.int64)
                for row, r in zip(text, part):
                    row[: len(passages[r])] = passages[r]
                enough = shared_words(self.words[i], text) >= self.least[i]
                best = align(self.words[i], text[enough])
                similarity[part[enough]] = np.where(best >= self.least[i] - 1e-9, best / len(self.words[i]), 0)
        return similarity


def shared_words(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many words of an item each row of ``text`` has, in any order: the
    most that an alignment can score."""
    words, held = np.unique(item, return_counts=True)
    place = np.minimum(np.searchsorted(words, text), len(words) - 1)
    cell = (np.arange(len(text))[:, None] * len(words) + place)[words[place] == text]
    return np.minimum(np.bincount(cell, minlength=len(text) * len(words)).reshape(-1, len(words)), held).sum(axis=1)


def align(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The score of the best local alignment of an item with each row of
    ``text``: its number of words for a copy, little for a chance phrase."""
    slope = -GAP * np.arange(text.shape[1] + 1)
    above, best = np.zeros((len(text), text.shape[1] + 1)), np.zeros(len(text))
    for word in item:
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(text == word, MATCH, MISMATCH), above[:, 1:] + GAP)
        np.maximum(row, 0, out=row)
        above = np.maximum.accumulate(row + slope, axis=1) - slope  # gaps in the item
        best = np.maximum(best, above.max(axis=1))
    return best


def _matches(docs: DataFrame, items: Items) -> DataFrame:
    """doc_id, item_id and similarity of the passages that copy an item."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = ((d, *p) for d, t in zip(batch.column("id").to_pylist(), utf8(batch.column("text"))) for p in items.passages(t))
            while part := list(islice(passages, 20_000)):
                ids, item, words = zip(*part)
                item = np.array(item)
                similarity = items.scores(item, words)
                found = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(items.ids[item]), pa.array(similarity)], ["doc_id", "item_id", "similarity"])
                yield found.filter(pa.array(similarity > 0))

    return docs.mapInArrow(find, "doc_id long, item_id long, similarity double")


def copied_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """doc_id, item_id and similarity (``least`` to 1) for every test item of
    ``benchmark`` (item_id, text) that a row of ``docs`` (id, text) copies.

    The items are taken in blocks of about ``ITEM_BYTES``, each of which
    fits every task. Fewer than five words in common can't be told from
    chance and never match; nor do null texts.
    """
    docs = docs.select(F.col("id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(F.col("item_id").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _matches(docs, Items(sorted((r.item_id, r.text or "") for r in rows), least))
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that copy a test item, all columns. Rows may
    lack or repeat ids."""
    rows = numbered(docs)
    found = copied_items(rows.select(F.col("row").alias("id"), "doc.text"), benchmark)
    return without(rows, found.select(F.col("doc_id").alias("row")).distinct(), "contaminated")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the test items it copies, and whether it stays."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    copies = copied_items(docs, read_table(spark, data_dir, "benchmark"))
    by_document = copies.groupBy("doc_id").agg(F.max("similarity").alias("similarity"), F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    return docs.select(F.col("id").alias("doc_id")).join(written(by_document, "contaminated"), "doc_id", "left").select(
        "doc_id", F.col("item_ids").isNull().alias("kept"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"), F.coalesce("similarity", F.lit(0.0)).alias("similarity")
    )
