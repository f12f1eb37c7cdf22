"""Text quality learned from heuristics instead of labels.

Several heuristics vote on every document: good, bad, or no opinion.
Expectation-maximisation over the counts of their vote patterns estimates
how far each can be trusted and so how likely each pattern is to mean good
text. These likelihoods train a linear scorer over hashed features (words,
pairs of words and the shape of the text), which then judges every document by
its whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.common import documents, slices, small_batches, utf8, written

BAD, GOOD, NO_OPINION = 0, 1, 2
FEATURES = 1 << 13
# How many documents the scorer is fitted on, about; the votes are counted
# over all of them.
SAMPLE = 1500
# Bytes added to every length, so that a few odd characters in a short text
# say less than the same share of a long one.
SHORT = 30

# Kinds of characters; bytes of non-ASCII letters count as small letters.
KINDS = {"A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0": "0123456789", " ": " \t", "\n": "\n\r\v\f", ".": ".", ",": ",;:", "!": "!", "?": "?", "'": "'\"`", "|": "|", "-": "-()/", "#": "*#$%&@~^=+<>{}[]\\_"}
_KIND = bytearray(256)
for _number, _letters in enumerate(KINDS.values(), 1):
    for _letter in _letters:
        _KIND[ord(_letter)] = _number
KIND_OF_BYTE = bytes(_KIND)
KIND = {name: i for i, name in enumerate(["a", *KINDS])}
ASCII_LETTERS = (KINDS["A"] + KINDS["A"].lower()).encode()
# Words are runs of ASCII letters, digits and non-ASCII characters, in small letters.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# In scripts without blanks this many bytes count as a word.
LONG_WORD = 12
# Rows of a Markdown table: their bars are layout, not a row of links.
TABLE_ROW = re.compile(rb"^[ \t]*\|.*\|[ \t\r]*$", re.M)
# Words that sell; a text full of them is advertising.
SALES = frozenset(
    b"bet bets betting bonus bonuses buy casino casinos cheap cialis clearance click coupon coupons deal deals discount discounts escorts free "
    b"gratis guaranteed instant jackpot jackpots loan loans lottery mortgage offer offers order payday pills poker prize prizes promo refinance "
    b"roulette sale shipping slots spins subscribe viagra voucher win winner winners".split()
)
# The scorer's weight of a heuristic's bad vote before it has seen any example.
PRIOR = -0.8


def buckets(codes: np.ndarray) -> np.ndarray:
    """The feature of each code."""
    return (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(51)).astype(np.int64)


SHAPES = buckets(np.arange((1 << 12) + 2))  # of triples of kinds, and of two counts of repeats


@dataclass
class Traits:
    """Counts of one text that the heuristics look at."""

    letters: int
    capitals: int
    vowels: int  # of the ASCII letters
    ascii_letters: int
    symbols: int  # places where three stand in a row
    exclamations: int
    bars: int  # outside tables
    words: int
    distinct: int
    repeats: int  # words equal to the one before
    sales: int  # words that sell


def _limits(value: Callable[[Traits], float], good: float | None, bad: float, least_words: int = 1) -> Callable[[Traits], int]:
    """A heuristic: bad from one limit on, good up to the other (if it can
    tell good text at all)."""

    def vote(t: Traits) -> int:
        if t.words < least_words:
            return NO_OPINION
        x = value(t)
        return BAD if x >= bad else GOOD if good is not None and x <= good else NO_OPINION

    return vote


# Most know one kind of junk; "noise" and "monotony" overlap with others.
HEURISTICS = {
    "shouting": _limits(lambda t: t.capitals / max(1, t.letters), None, 0.3, 5),
    "symbols": _limits(lambda t: t.symbols / t.words, None, 0.3),
    "exclamations": _limits(lambda t: t.exclamations / t.words, None, 0.2, 5),
    "bars": _limits(lambda t: t.bars / t.words, None, 0.15),
    "noise": _limits(lambda t: (t.symbols + t.exclamations + t.bars) / t.words, 0.1, 0.3),
    "stutter": _limits(lambda t: t.repeats / t.words, 0.05, 0.2, 5),
    "monotony": _limits(lambda t: 1 - t.distinct / t.words, 0.6, 0.75, 20),
    "advertising": _limits(lambda t: t.sales / t.words, None, 0.15, 5),
    # keys hit at random: languages have a third of vowels or more. Says
    # nothing where most letters are not ASCII
    "gibberish": _limits(lambda t: (t.ascii_letters > t.letters / 2) * (1 - t.vowels / max(1, t.ascii_letters)), None, 0.75, 10),
}


def read_text(text: bytes) -> tuple[Traits, np.ndarray]:
    """A whole text's traits and its features: hashed counts of words, word
    pairs, triples of kinds of characters and repeats, then one for each
    heuristic: its share of the bad votes."""
    if b"|" in text:
        text = TABLE_ROW.sub(lambda row: row[0].replace(b"|", b" "), text)
    kinds = np.frombuffer(text.translate(KIND_OF_BYTE), np.uint8)
    count = np.bincount(kinds, minlength=16)
    codes = kinds.astype(np.int64)
    triples = np.bincount((codes[:-2] << 8) + (codes[1:-1] << 4) + codes[2:] if len(codes) > 2 else codes[:0], minlength=1 << 12)
    del codes
    words = text.translate(WORD_BYTES).split()
    known = set(words)
    distinct, sales = len(known), sum(map(SALES.__contains__, words)) if known & SALES else 0
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    size = len(words)
    del words, known
    repeats = int(np.count_nonzero(hashes[1:] == hashes[:-1]))
    letters, capitals = int(count[KIND["a"]] + count[KIND["A"]]), int(count[KIND["A"]])
    traits = Traits(
        letters, capitals, len(text) - len(text.translate(None, b"aeiouyAEIOUY")), len(text) - len(text.translate(None, ASCII_LETTERS)),
        int(triples[KIND["#"] * 0x111]), int(count[KIND["!"]]), int(count[KIND["|"]]), max(1, size, letters // LONG_WORD), distinct, repeats, sales,
    )
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    features = np.bincount(SHAPES, np.append(triples, (repeats, size - distinct)), FEATURES)
    features += np.bincount(buckets(np.concatenate([hashes, pairs])), minlength=FEATURES)
    bad = np.array([vote(traits) == BAD for vote in HEURISTICS.values()])
    return traits, np.append(np.sqrt(features / (len(kinds) + SHORT)), bad / max(1, bad.sum()))


def pattern(traits: Traits) -> int:
    """All votes on a text as one number, in base 3."""
    return sum(vote(traits) * 3**i for i, vote in enumerate(HEURISTICS.values()))


def trust(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """The likelihood that each vote pattern means good text.

    Expectation-maximisation for voters that err independently given the
    truth. It starts from the belief that one bad vote outweighs the good
    ones, and each voter stays more likely to say good of good text.
    """
    if not patterns:
        return {}
    votes = np.array([[p // 3**i % 3 for i in range(len(HEURISTICS))] for p in patterns])
    counts = np.array(list(patterns.values()), float)
    is_vote = (votes[:, :, None] == np.arange(3)).astype(float)  # pattern, voter, vote
    good = np.where((votes == BAD).any(axis=1), 0.1, np.where((votes == GOOD).any(axis=1), 0.95, 0.5))
    for _ in range(rounds):
        log_odds = np.zeros(len(good))
        for share, sign in ((good, 1), (1 - good, -1)):
            weight = counts * share
            chance = (np.einsum("p,pvk->vk", weight, is_vote) + 1) / (weight.sum() + 3)
            log_odds += sign * (np.log(weight.sum() + 1) + np.einsum("pvk,vk->p", is_vote, np.log(chance)))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return dict(zip(patterns, good.tolist()))


def fit_scorer(features: np.ndarray, good: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Weights (the last one constant) of a ridge regression from features
    to the likelihood of good text; both classes weigh the same.

    Weights shrink towards nothing, those of bad votes towards ``PRIOR``: so
    a kind of junk that the corpus lacks is still known by its heuristic."""
    prior = np.append(np.zeros(FEATURES, np.float32), np.full(len(HEURISTICS), PRIOR, np.float32))
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3) if len(good) else 0.5
    weight = good / share + (1 - good) / (1 - share)
    kernel = features @ features.T + 1.0 + np.diag(ridge / weight)
    dual = np.linalg.solve(kernel, good - 0.5 - features @ prior)
    return np.append(prior + dual.astype(np.float32) @ features, dual.sum())


def fit_quality(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """The scorer's weights, learned from ``docs`` (id, text) alone: votes
    on all rows, features of about ``sample`` distinct ones, chosen by a hash
    of id and text. Null and blank texts teach nothing."""
    small_batches(docs.sparkSession)
    words = docs.where(F.col("text").rlike("[^ \\t-\\r]")).select(F.xxhash64("id", "text").alias("key"), "text")
    distinct = words.agg(F.approx_count_distinct("key")).first()[0]
    last = min((1 << 63) - 1, int(sample / max(1, distinct) * (1 << 64)) - (1 << 63))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for part in slices(batch, "text"):
                patterns, features = [], []
                for key, text in zip(part.column("key").to_pylist(), utf8(part.column("text"))):
                    traits, x = read_text(text)
                    chosen = key <= last and key not in seen
                    if chosen:
                        seen.add(key)
                    patterns.append(pattern(traits))
                    features.append(x.astype(np.float16).tobytes() if chosen else None)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(patterns, pa.int64()), pa.array(features, pa.binary())], ["key", "votes", "features"])

    voted = written(words.mapInArrow(votes, "key long, votes long, features binary"), "votes")
    good = trust({r.votes: r["count"] for r in voted.groupBy("votes").count().orderBy("votes").collect()})
    # the limit only guards the driver: about half as many are chosen
    rows = voted.where(F.col("features").isNotNull()).dropDuplicates(["key"]).orderBy("key").limit(2 * sample).collect()
    features = np.empty((len(rows), FEATURES + len(HEURISTICS)), np.float32)
    for i, row in enumerate(rows):
        features[i] = np.frombuffer(row.features, np.float16)
    return fit_scorer(features, np.array([good[r.votes] for r in rows]))


def quality_score(weights: np.ndarray):
    """A column function: text to its quality, from 0 (bad) to 1 (good).
    Null, empty and blank texts score 0."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        value = lambda t: float(np.clip(read_text(t)[1] @ weights[:-1] + weights[-1] + 0.5, 0, 1)) if t.strip() else 0.0
        return pa.array([value(t) for t in utf8(texts)], pa.float64())

    return score


def keep_good_text(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those that the scorer learned from them rejects."""
    score = quality_score(fit_quality(docs.select(F.col("doc_id").alias("id"), "text")))
    return docs.where(score("text") >= least)


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    """Every document's quality and whether it stays."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    score = quality_score(fit_quality(docs.withColumnRenamed("doc_id", "id")))
    return docs.select("doc_id", score("text").alias("quality")).withColumn("kept", F.col("quality") >= least)
