"""Token ids of whole texts, put together from the ids of their words.

White space always parts the tokens of a word-level BPE tokenizer, so a
text's ids are those of its words, one after another. A task encodes each
distinct word once and copies the ids for the rest.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import chain, count, islice

import numpy as np

from tidemark.llm.common import ragged

# Bytes of distinct words that a task remembers, with about 100 for each
# besides its letters; a full memory is begun anew.
REMEMBERED = 48 << 20
WORD_COST = 100

# Latin letters whose small forms are single letters too.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
# Punctuation right after such a letter (as UTF-8). It begins a token of its
# own. No apostrophe, which may begin a contraction, and no bracket or bar of
# a special token. The signs × and ÷ aren't letters, and small İ ends in a dot
# that isn't one.
_MARK = re.compile(rb"[.,;:!?*#$%&)](?:(?<=[A-Za-z].)|(?<=[\xc3-\xc9][\x80-\xbf].)(?<!\xc3[\x97\xb7].|\xc4\xb0.))")


def words_apart(text: bytes) -> list[bytes]:
    """Parts of a text that encode as the text does, one after another: its
    words in small letters, without the punctuation that follows them.

    A special token is only one in the letters it is written in, and capitals
    may join with a combining accent (U+0300 to U+036F) where small letters
    don't, so texts that may hold either keep their capitals."""
    if b"<|" not in text:
        if b"\xcc" not in text and b"\xcd" not in text:
            text = text.lower()
        text = _MARK.sub(rb" \g<0>", text)
    return text.split()


class _Sequences:
    """Numbered sequences of ids in one flat array."""

    def __init__(self) -> None:
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[numbers]
        return self.ids[ragged(self.starts[numbers], lengths)], lengths


class WordEncoder:
    """Encodes texts by word. ``encode`` gets distinct words and returns all
    their ids in one array, and the number of ids of each."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED):
        self.encode = encode
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.words, self.held = defaultdict(count().__next__), _Sequences(), 0

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's end."""
        if self.held > self.remembered:
            self._forget()
        known = len(self.numbers)
        split = [words_apart(t) for t in texts]
        sizes = [len(words) for words in split]
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64, sum(sizes))
        if len(self.numbers) > known:
            new = list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1]
            self.words.add(*self.encode([w.decode() for w in new]))
            self.held += sum(map(len, new)) + WORD_COST * len(new)
        ids, lengths = self.words.take(numbers)
        return ids, np.concatenate(([0], np.cumsum(lengths)))[np.cumsum(sizes)]
