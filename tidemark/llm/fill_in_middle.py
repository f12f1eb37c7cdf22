"""Fill-in-the-middle examples: texts cut in three and reordered, so that a
model learns to write the middle from what stands before and after it.

Cuts fall between characters, but texts are cut as UTF-8 bytes. The two counts
part ways only at characters of several bytes, so just those are kept, in a
sorted index; everything between them is plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, slices, utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))


class Offsets:
    """Turns positions in characters into positions in bytes and back.

    ``places`` and ``characters`` are where each character of several bytes
    begins, ``excess`` how many bytes more than characters lie before it."""

    def __init__(self, data: np.ndarray):
        self.places = np.flatnonzero(data >= 0xC0)
        first = data[self.places]
        extra = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(extra)))
        self.characters = self.places - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        return places - self.excess[np.searchsorted(self.places, places)]

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        return characters + self.excess[np.searchsorted(self.characters, characters)]


class Units:
    """The places where texts may be cut. ``data`` holds all texts, one after
    another; ``begins`` and ``ends`` are where each lies in it."""

    def __init__(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, words: bool):
        self.offsets = Offsets(data)
        self.begins, self.ends, self.starts = begins, ends, None
        if words:
            letter = LETTER[data]
            start = ~letter & ((data & 0xC0) != 0x80)
            start[1:] |= letter[1:] & ~letter[:-1]
            start[begins[begins < ends]] = True
            self.starts = np.append(np.flatnonzero(start), len(data))
            self.first = np.searchsorted(self.starts, begins)
            self.count = np.searchsorted(self.starts, ends) - self.first
        else:
            self.first = self.offsets.to_characters(begins)
            self.count = self.offsets.to_characters(ends) - self.first

    def place(self, units: np.ndarray) -> np.ndarray:
        """The byte that follows the first ``units`` units of each text."""
        at = self.first + units
        return self.offsets.to_bytes(at) if self.starts is None else self.starts[at]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, words: bool = True) -> DataFrame:
    """The training example of every row of ``docs`` (id, text).

    Texts are cut at two random places: between words and other characters,
    or with ``words=False`` between any two characters. The places follow from
    ``seed`` and the id alone. Returns id, n (units of the text), form,
    prefix_chars, middle_chars and output, which ``restored`` turns back:

    - psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, ``spm_percent`` of the rest
    - plain: the text as it is, ``plain_percent`` of all; also empty and null
      texts, and texts that hold one of the three marks

    Rows without an id are cut by the seed alone. No rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = utf8(part.column("text"))
                ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
                begins = np.concatenate(([0], ends[:-1]))
                units = Units(np.frombuffer(b"".join(texts), np.uint8), begins, ends, words)
                ids = part.column("id").to_pylist()
                hashes = [sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in ids]
                draws = np.frombuffer(b"".join(hashes), ">u4").reshape(-1, 8)[:, :4].astype(np.int64)
                cuts = np.sort(draws[:, :2] % (units.count + 1)[:, None], axis=1)
                places = [units.place(cuts[:, 0]), units.place(cuts[:, 1])]
                chars = [units.offsets.to_characters(p) for p in (begins, *places)]
                plain = draws[:, 2] % 100 >= 100 - plain_percent
                plain |= np.fromiter((not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts), bool, len(texts))
                form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < spm_percent, "spm", "psm"))
                output = []
                for text, kind, a, b in zip(texts, form, (places[0] - begins).tolist(), (places[1] - begins).tolist()):
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    if kind == "psm":
                        text = b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
                    elif kind == "spm":
                        text = b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
                    output.append(text)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "n": pa.array(units.count),
                        "form": pa.array(form.tolist(), pa.string()),
                        "prefix_chars": pa.array(chars[1] - chars[0], mask=plain),
                        "middle_chars": pa.array(chars[2] - chars[1], mask=plain),
                        "output": pa.array(output, pa.binary()).view(pa.string()),
                    }
                )

    schema = "id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("id").cast("long"), "text").mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that an example of this form was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    a, b, c = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(a, c, b)).when(form == "spm", F.concat(b, c, a)).otherwise(output)


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's example as digests: of the example, and of the text
    rebuilt from it."""
    examples = fill_in_middle(documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text"))
    return examples.select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
