"""Digests of text spans found by patterns."""

from __future__ import annotations

import bisect
import hashlib

from collections.abc import Iterable

#: Kind, start and end (exclusive) in code points.
Span = tuple[str, int, int]


def listed(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then kind as listed, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def digest(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(listed(spans, kinds).encode()).hexdigest()


def added(base: list[Span], more: Iterable[Span]) -> list[Span]:
    """Those of ``more`` that touch no base span."""
    starts, ends = [], []
    for _, a, b in sorted(base, key=lambda s: s[1:]):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    free = []
    for kind, a, b in more:
        i = bisect.bisect_left(starts, b)
        if i == 0 or ends[i - 1] <= a:
            free.append((kind, a, b))
    return free


def before(text: str, characters: str, start: int, end: int) -> int:
    """Where the run of ``characters`` that ends at ``end`` begins."""
    part = text[start:end]
    return end - len(part) + len(part.rstrip(characters))


