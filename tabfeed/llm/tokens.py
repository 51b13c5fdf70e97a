"""Token ids of texts by a tokenizer file, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np

#: Closing marks, which tokenizers split from the letters before them.
MARKS = string.punctuation


def portions(text: str, size: int) -> Iterator[str]:
    """The text in parts of ``size`` characters or a little more, cut before spaces."""
    start = 0
    while start < len(text):
        stop = text.find(" ", start + size)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop


def lower_ascii(text: str) -> str:
    """The text with A to Z lower-cased and all else as it is."""
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and never joins text across spaces.

    A text's ids are then its words' ids in order. Words, and apart from them words without closing
    marks, are remembered (at most ``most`` each, some 50 MB, after which the memory starts afresh);
    new ones are encoded in large batches. Ids equal those of encoding the whole text; texts that
    spell a special token, in any case, are encoded whole.
    """

    def __init__(self, path: str, most: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(lower_ascii(t.content)) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        self.most = most
        self.ids: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {"": b""}
        words = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(words.values(), default=0) + 1, bool)
        self.ends[[i for w, i in words.items() if w.endswith("</w>")]] = True

    def encode(self, texts: Iterable[str], most: int = 500_000) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers.

        Texts are split into words about ``most`` characters at a time, which bounds the memory.
        """
        some, size = [], 0
        for text in texts:
            lower = lower_ascii(text)
            whole = self.special.search(lower) is not None
            if whole or size + len(text) > most:
                yield from self._encode(some)
                some, size = [], 0
            if whole:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            elif len(text) > most:
                yield np.concatenate([self._encode([part])[0] for part in portions(lower, most)])
            else:
                some.append(lower)
                size += len(text)
        yield from self._encode(some)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set(chain.from_iterable(split)).difference(self.ids)
        if len(self.ids) + len(new) > self.most:
            self.ids = {"": b""}
            new = set(chain.from_iterable(split)) - {""}
        if new:
            self._learn(list(new))
        get = self.ids.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), "<u4") for words in split]

    def _learn(self, words: list[str]) -> None:
        """Encode words, sharing work between those that differ in closing marks only."""
        stems = [w.rstrip(MARKS) for w in words]
        marks = [w[len(s):] if s[-1:].isalpha() else "" for w, s in zip(words, stems)]
        stems = [w[:len(w) - len(m)] for w, m in zip(words, marks)]
        new = {*stems, *marks}.difference(self.stems)
        if len(self.stems) + len(new) > self.most:
            self.stems = {"": b""}
            new = {*stems, *marks} - {""}
        self.stems.update(self._encode_stems([s for s in new if s.isalpha()]))
        rest = [s for s in new if s not in self.stems]
        for s, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.stems[s] = np.array(e.ids, "<u4").tobytes()
        get = self.stems.__getitem__
        self.ids.update(zip(words, map(add, map(get, stems), map(get, marks))))

    def _encode_stems(self, stems: list[str], batch: int = 2000) -> dict[str, bytes]:
        """Encode purely alphabetic words, many to a call; ids that end a word tell them apart."""
        known = {}
        for at in range(0, len(stems), batch):
            some = stems[at:at + batch]
            one = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0]
            ids = np.array(one.ids, "<u4")
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) == len(some):  # else a word has inner marks; the caller encodes it alone
                raw, last = ids.tobytes(), 0
                for s, stop in zip(some, stops.tolist()):
                    known[s], last = raw[4 * last:4 * stop], stop
        return known


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; kept from task to task."""
    return WordEncoder(path)
