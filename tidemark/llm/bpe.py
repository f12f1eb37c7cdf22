"""Byte-pair encoding and decoding of whole texts, with numpy.

The symbols of many words lie in one flat array. In each round every word
finds its pair of neighbours with the lowest merge rank, by binary search
over the sorted keys of all known pairs, and merges it; words without a
known pair are done. Decoding copies each id's text from a flat table.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, ragged, slices, small_batches, utf8
from tidemark.llm.words import LATIN, WordEncoder

WORD_END = "</w>"
# How the tokenizer's text is split into words: contractions, runs of
# letters, single digits, runs of anything else but white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, the others for U+0100 onwards."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairEncoder:
    """Encoder and decoder for a vocabulary file in the ``tokenizers``
    format: byte-level BPE with word ends, small letters, white space
    dropped, no decoder (ids decode to their entries, joined by blanks)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.inner = np.array([vocab[c] for c in byte_letters()], np.int64)
        self.final = np.array([vocab[c + WORD_END] for c in byte_letters()], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        texts = [b""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            texts[i] = token.encode() + b" "
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_lengths = np.fromiter(map(len, texts), np.int64, self.size)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths

    def words(self, text: str) -> list[str | int]:
        """The words of a text without white space at its ends; the special
        tokens in it as ids."""
        out = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                small = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
                out += WORDS.findall(small)
        return out

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words in one array, and the number for each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        symbols[np.cumsum(lengths) - 1] = self.final[data[np.cumsum(lengths) - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        while len(symbols):
            ranks = np.full(len(symbols), NO_RANK)  # of each symbol with the next one
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (word[:-1] == word[1:])
            ranks[:-1][known] = self.ranks[at[known]]
            begins = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.concatenate((begins, [len(word)])))
            lowest = np.repeat(np.minimum.reduceat(ranks, begins), sizes)
            done = lowest == NO_RANK
            done_symbols.append(symbols[done])
            done_words.append(word[done])
            hit = (ranks == lowest) & ~done
            # in a run of overlapping hits (aaa) every other one merges, from the left
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit & ~np.concatenate(([False], hit[:-1])), place, 0))
            hit &= (place - run_start) % 2 == 0
            symbols = np.where(hit, self.merged[np.where(hit, ranks, 0)], symbols)
            stays = ~done & ~np.concatenate(([False], hit[:-1]))
            symbols, word = symbols[stays], word[stays]
        if not done_words:
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.uint32), np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in one array, and the number for each."""
        split = [[t.lower()] if LATIN.fullmatch(t) else self.words(t) for t in texts]
        flat = list(chain.from_iterable(split))
        special = np.fromiter((isinstance(w, int) for w in flat), bool, len(flat))
        ids, lengths = self.merge([w.encode() for w in flat if not isinstance(w, int)])
        if special.any():
            all_lengths = np.ones(len(flat), np.int64)
            all_lengths[~special] = lengths
            merged, ids = ids, np.zeros(int(all_lengths.sum()), np.uint32)
            is_special = np.repeat(special, all_lengths)
            ids[~is_special], ids[is_special] = merged, [w for w in flat if isinstance(w, int)]
            lengths = all_lengths
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([0, *map(len, split)])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids: their entries, parted by blanks."""
        return self.text[ragged(self.text_starts[ids], self.text_lengths[ids])].tobytes()[:-1]


@lru_cache(maxsize=2)
def pair_encoder(path: str) -> tuple[PairEncoder, WordEncoder]:
    """One encoder a Python worker, with the words it has seen."""
    encoder = PairEncoder(path)
    return encoder, WordEncoder(encoder.encode, remembered=12 << 20)


def encode_and_decode(docs: DataFrame, vocabulary: str, keep_ids: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (id, text) and decode its ids again.

    Returns id, n_tokens, the SHA-256 of the ids (little-endian, 32 bits
    each) and of the decoded UTF-8 text, and the ids themselves when
    ``keep_ids``. Null, empty and blank texts have no tokens and decode to
    the empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, encode = pair_encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, ends = encode(utf8(part.column("text")))
                texts = np.split(ids, ends[:-1])
                columns = {
                    "id": part.column("id"),
                    "n_tokens": pa.array([len(t) for t in texts], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(t.astype("<u4").tobytes()).hexdigest() for t in texts]),
                    "decoded_sha256": pa.array([hashlib.sha256(coder.decode(t)).hexdigest() for t in texts]),
                }
                if keep_ids:
                    columns["ids"] = pa.array([t.astype(np.int32) for t in texts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    small_batches(docs.sparkSession)
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(F.col("id").cast("long"), "text").mapInArrow(run, schema)


def word_vocabulary(folder: str | None = None) -> str:
    """The vocabulary with word ends in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return encode_and_decode(docs, word_vocabulary()).withColumnRenamed("id", "doc_id")
