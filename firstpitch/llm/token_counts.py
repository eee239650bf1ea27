"""Count the tokens of documents, and keep the counts right as texts are edited.

A text is cut into pre-tokens, within which a byte-pair tokenizer works alone.
Runs of pre-tokens are the leaves of a segment tree that sums characters and
tokens. An edit finds its leaves by the characters, re-encodes from the last
boundary that it can't have moved up to the first old boundary met again, and
updates the sums on the way to the root. Where that leaves more than two short leaves
hold, the region is dealt into short ones and the tree is built anew over all leaves,
which encodes nothing: a text that grows is re-encoded only near its edits.

Defined cases: null and empty texts have no tokens; edits are applied in order,
each to the text that the one before left; positions beyond the text's end count
as its end; null edits are none; repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstpitch.llm.frames import map_rows

#: How byte-pair tokenizers of this family split a text first.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
LEAF = 64
#: Pre-tokens of a leaf where the text was edited.
SHORT = 8


class Counts(dict):
    """Tokens of each pre-token seen so far."""

    def __init__(self, ranks: str, most: int = 500_000):
        import tiktoken

        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary
        self.most = most

    def __missing__(self, piece: str) -> int:
        n = len(self.encode(piece))
        if len(self) >= self.most:
            self.clear()
        if len(piece) <= 64:
            self[piece] = n
        return n


@lru_cache(2)
def counts(ranks: str) -> Counts:
    return Counts(ranks)


class TokenTree:
    """Sums of characters and tokens over the leaves of a text; node 1 is the
    root, and node i has the children 2i and 2i + 1."""

    def __init__(self, text: str, known: Counts):
        self.text, self.known = text, known
        pieces = SPLIT.findall(text)
        blocks = [pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF)]
        self._plant([(len("".join(block)), sum(map(known.__getitem__, block))) for block in blocks])
        self.encoded = len(text)

    def _plant(self, sums: list[tuple[int, int]]) -> None:
        """Build the tree over leaves of the given characters and tokens."""
        self.leaves = 1 << (max(len(sums), 1) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i, (chars, tokens) in enumerate(sums, self.leaves):
            self.chars[i], self.tokens[i] = chars, tokens
        for i in range(self.leaves - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one with any, and where it starts."""
        i, start = 1, 0
        at = min(at, max(self.chars[1] - 1, 0))
        while i < self.leaves:
            i *= 2
            if at - start >= self.chars[i]:
                start += self.chars[i]
                i += 1
        return i, start

    def _set(self, i: int, chars: int, tokens: int) -> None:
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._sum(i)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` by ``new``."""
        old = self.text
        start = min(max(start, 0), len(old))
        end = min(max(end, start), len(old))
        # White space before the edit may split anew, and a contraction looks two characters ahead.
        settled = len(old[:start].rstrip()) - 3 if start and old[start - 1].isspace() else start - 3
        first, begin = self._leaf(max(settled, 0))
        self.text, moved = old[:start] + new + old[end:], len(new) - (end - start)
        last, edge = first, begin + self.chars[first]

        def reach(place: int) -> None:
            """Go on to the first leaf whose old end is at or past ``place``."""
            nonlocal last, edge
            while edge < place and last < 2 * self.leaves - 1:
                last += 1
                edge += self.chars[last]

        reach(end)
        sums, at = [], begin
        while at < len(self.text):
            reach(at - moved)
            if edge >= end and at == edge + moved:
                break
            piece = SPLIT.match(self.text, at)[0]
            sums.append((len(piece), self.known[piece]))
            at += len(piece)
        else:
            reach(len(old))
        self.encoded += at - begin
        if len(sums) > 2 * SHORT:
            leaves = list(zip(self.chars[self.leaves :], self.tokens[self.leaves :], strict=True))
            short = [tuple(map(sum, zip(*sums[i : i + SHORT], strict=True))) for i in range(0, len(sums), SHORT)]
            start, end = first - self.leaves, last - self.leaves + 1
            self._plant([leaf for leaf in leaves[:start] + short + leaves[end:] if leaf[0]])
            return
        for i in range(first + 1, last + 1):
            if self.chars[i]:
                self._set(i, 0, 0)
        self._set(first, at - begin, sum(tokens for _, tokens in sums))


def count_edited(docs: DataFrame, ranks: str | None = None, key: str = "doc_id", text: str = "text", edits: str = "edits") -> DataFrame:
    """(key, n_tokens, n_edited_tokens, n_encoded, leaf_chars, leaf_tokens) per
    row: the tokens before and after its ``edits``, an array of structs (start,
    end, text); the characters encoded for both; and the leaves after them.
    ``ranks`` is a file of byte-pair ranks that every executor can open, by
    default the one in the folder that TOKENIZER_DIR names."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = dict(docs.dtypes)[key]

    def each(doc, body, changes):
        tree = TokenTree(body or "", counts(path))
        before = tree.tokens[1]
        for change in changes or ():
            if change is not None:
                tree.edit(change["start"] or 0, change["end"] or 0, change["text"] or "")
        return doc, before, tree.tokens[1], tree.encoded, tree.chars[tree.leaves :], tree.tokens[tree.leaves :]

    given = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"), F.col(f"`{edits}`").alias("edits"))
    return map_rows(
        given,
        each,
        f"`{key}` {kind}, n_tokens long, n_edited_tokens long, n_encoded long, leaf_chars array<int>, leaf_tokens array<int>",
    )
