"""Token ids of whole texts with a public byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space inside a run of white space belongs to that run's token, so a text
# with one is not cut at its spaces.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
# Words whose ids are remembered per process.
REMEMBERED = 2_000_000


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts word by word and remembers the ids of the words it has met."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        alphabet = _byte_alphabet()
        self.special = special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self.known: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        if self._has_special(text):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def _has_special(self, text: str) -> bool:
        """Whether the text spells out a token such as an end mark, which is that one token then."""
        return any(token in text for token in self.special)

    def _learn(self, words: list[str]) -> None:
        """Ids of words that follow a space, encoded in one call and cut at the words' ends."""
        joined = " " + " ".join(words)
        if INNER_SPACE.search(joined):
            self.known.update((word, self._plain(" " + word)) for word in words)
            return
        ids = np.array(self.encoding.encode_ordinary(joined), "<u4")
        text = np.frombuffer(joined.encode(), np.uint8)
        ends = np.append(np.flatnonzero(text == 32)[1:], len(text))
        cuts = ((np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1) * 4).tolist()
        data = ids.tobytes()
        self.known.update(zip(words, [data[a:b] for a, b in zip([0, *cuts], cuts)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        words = [None if INNER_SPACE.search(text) or self._has_special(text) else text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*filter(None, words)).difference(self.known)
        if new:
            self._learn(list(new))
        get = self.known.__getitem__
        return [self._plain(t) if w is None else self._plain(w[0]) + b"".join(map(get, islice(w, 1, None))) for t, w in zip(texts, words)]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(tokenizer_json)
