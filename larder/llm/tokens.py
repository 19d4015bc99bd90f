"""Token ids of many texts, from a public byte-level BPE vocabulary.

Words repeat, so each distinct word is encoded once and remembered by the worker process. A word with the space before it
is encoded alone exactly as it is within its text, because this vocabulary's split pattern never joins letters over white
space; texts with white space outside ASCII are encoded whole.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

from larder.llm import words

#: The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that is one token, whose id follows the others.
END_MARKER = "<|endoftext|>"
MOST_KNOWN = 2_000_000
LONGEST_KNOWN = 64

_U = np.uint64
_made: dict[int, Encoder] = {}


def spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges that start at ``begin``."""
    return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


class Encoder:
    """Encodes slices of texts; ``ranks`` is the content of a rank file: a base64 token and its id on each line."""

    def __init__(self, ranks: bytes):
        known = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={END_MARKER: max(known.values()) + 1})
        self.size = np.zeros(max(known.values()) + 1, np.int64)
        self.size[list(known.values())] = [len(token) for token in known]
        self.line = known[b"\n"]
        self.forget()

    @classmethod
    def of(cls, ranks: bytes) -> Encoder:
        """This process's encoder for the vocabulary."""
        if hash(ranks) not in _made:
            _made[hash(ranks)] = cls(ranks)
        return _made[hash(ranks)]

    def forget(self) -> None:
        self.key, self.begin, self.count, self.ids = np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray, w: words.Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids begin and end."""
        cut, whole = _pieces(data, bounds, w)
        key, one, piece = np.unique(words.span_keys(data, cut[:-1], cut[1:]), return_index=True, return_inverse=True)
        self._learn(data, key, cut[one], cut[one + 1], whole)
        known = np.searchsorted(self.key, key)
        begin, count = self.begin[known][piece], self.count[known][piece]
        ends = np.append(0, np.cumsum(count))
        return self.ids[spread(begin, count)], ends[np.searchsorted(cut, bounds)]

    def _learn(self, data: np.ndarray, key: np.ndarray, start: np.ndarray, end: np.ndarray, whole: np.ndarray) -> None:
        if len(self.key) > MOST_KNOWN:
            self.forget()
        at = np.minimum(np.searchsorted(self.key, key), max(0, len(self.key) - 1))
        new = self.key[at] != key if len(self.key) else np.ones(len(key), bool)
        key, start, end = key[new], start[new], end[new]
        if not len(key):
            return
        alone = words.SPACE[data[end - 1]] | (end - start > LONGEST_KNOWN) | np.isin(start, whole)
        singles = [np.array(self.bpe.encode(data[a:b].tobytes().decode(), allowed_special="all"), np.uint32) for a, b in zip(start[alone], end[alone])]
        ids, count = self._encode_words(data, start[~alone], end[~alone])
        key = np.concatenate([self.key, key[~alone], key[alone]])
        count = np.concatenate([self.count, count, np.array([len(x) for x in singles], np.int64)])
        begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(count[len(self.key) :]) - count[len(self.key) :]])
        self.ids = np.concatenate([self.ids, ids, *singles])
        order = np.argsort(key)
        self.key, self.begin, self.count = key[order], begin[order], count[order]

    def _encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in one call, each on its own: a line break, a token of its own, comes before those without a space."""
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        bare = (data[start] != 32).astype(np.int64)
        size = end - start + bare
        first = np.cumsum(size) - size
        joined = np.full(size.sum(), 10, np.uint8)
        joined[spread(first + bare, end - start)] = data[spread(start, end - start)]
        ids = np.array(self.bpe.encode_ordinary(joined.tobytes().decode()), np.uint32)
        begins = np.cumsum(self.size[ids]) - self.size[ids]
        word = np.searchsorted(first, begins, "right") - 1
        own = ~((begins == first[word]) & (bare[word] == 1))
        return ids[own], np.bincount(word[own], minlength=len(start))


def _pieces(data: np.ndarray, bounds: np.ndarray, w: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Where texts may be cut without changing their ids, and the starts of those that mustn't be cut.

    The cuts are around words, with the one space before a word as part of it.
    """
    mark = np.zeros(len(data) + 1, bool)
    mark[w.end] = True
    text_start = w.bounds[w.text]
    after = w.start > text_start
    before = w.start[after] - 1
    mark[before] = True
    mark[w.start[after][data[before] != 32]] = True
    apart = [match.start() for match in re.finditer(re.escape(END_MARKER.encode()), data.tobytes())]
    lead = np.flatnonzero((data[:-1] == 0xC2) | (data[:-1] >= 0xE1) & (data[:-1] <= 0xE3)) if len(data) else np.zeros(0, int)
    if len(lead):
        second, third = data[lead + 1], data[np.minimum(lead + 2, len(data) - 1)]
        # White space outside ASCII: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
        odd = np.where(data[lead] == 0xC2, (second == 0x85) | (second == 0xA0), False)
        odd |= (data[lead] == 0xE1) & (second == 0x9A) & (third == 0x80)
        odd |= (data[lead] == 0xE2) & (second == 0x80) & ((third <= 0x8A) | np.isin(third, [0xA8, 0xA9, 0xAF]))
        odd |= (data[lead] == 0xE2) & (second == 0x81) & (third == 0x9F)
        odd |= (data[lead] == 0xE3) & (second == 0x80) & (third == 0x80)
        apart += lead[odd].tolist()
    texts = np.unique(np.searchsorted(bounds, np.array(apart, np.int64), "right") - 1)
    whole = bounds[texts]
    for text in texts:
        mark[bounds[text] : bounds[text + 1]] = False
    mark[bounds] = True
    return np.flatnonzero(mark), whole
