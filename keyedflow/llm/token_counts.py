"""Token counts by greedy longest match, without building the tokens.

The vocabulary becomes a trie with failure links (a linear-time longest-match automaton). Each node also holds how many
tokens are finished when its link is followed, so a word's count is a sum of such numbers along one pass over its bytes.
Every distinct word is walked once per task while it stays in a bounded memo. Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a text is split before matching: contractions, letters, digits or signs with one space before, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_WORDS = 1 << 19
_PIECES = regex.compile(SPLIT)


class LongestMatch(dict):
    """Counts the vocabulary's tokens. As a dictionary it maps what follows a space to its count and fills itself."""

    def __init__(self, tokens: Iterable[bytes]):
        """Bytes that no token starts with count as one token each."""
        super().__init__()
        tokens = {*tokens, *(bytes([b]) for b in range(256))}
        self.children: list[dict[int, int]] = [{}]
        whole = {0: False}
        for token in tokens:
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                node = self.children[node][byte]
            whole[node] = bool(token)
        self.link, self.finished = [-1] * len(self.children), [0] * len(self.children)
        queue = [0]
        for parent in queue:
            for byte, node in self.children[parent].items():
                queue.append(node)
                if whole.get(node):
                    self.link[node], self.finished[node] = 0, 1
                else:
                    self.link[node], self.finished[node] = self._after(self.link[parent], byte, self.finished[parent])

    def _after(self, node: int, byte: int, count: int) -> tuple[int, int]:
        """Follow links from ``node`` until one can read ``byte``; the node reached and the tokens finished."""
        while node >= 0 and byte not in self.children[node]:
            count += self.finished[node]
            node = self.link[node]
        return (self.children[node][byte], count) if node >= 0 else (-1, count)

    def piece(self, text: str) -> int:
        """Tokens of one piece of a split text."""
        children, node, count = self.children, 0, 0
        for byte in text.encode():
            after = children[node].get(byte)
            if after is None:
                node, count = self._after(node, byte, count)
            else:
                node = after
        while node > 0:
            count += self.finished[node]
            node = self.link[node]
        return count

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        spaced = " " + word
        self[word] = count = self.piece(spaced) if word.isalpha() else sum(map(self.piece, _PIECES.findall(spaced)))
        return count

    def text(self, text: str | None) -> int:
        """Tokens of a whole text. Single spaces always start a piece, so what follows each is counted through the memo."""
        if not text:
            return 0
        if "  " in text:
            return sum(map(self.piece, _PIECES.findall(text)))
        first, *rest = text.split(" ")
        return sum(map(self.piece, _PIECES.findall(first))) + sum(map(self.__getitem__, rest))

    def __reduce__(self):
        return _restore, (self.children, self.link, self.finished)


def _restore(children: list[dict[int, int]], link: list[int], finished: list[int]) -> LongestMatch:
    out = LongestMatch.__new__(LongestMatch)
    out.children, out.link, out.finished = children, link, finished
    return out


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file: one base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_count(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text") -> Column:
    """The number of tokens of each whole text, as a column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.text(t) for t in texts], dtype="int64")

    return count(F.col(text))
