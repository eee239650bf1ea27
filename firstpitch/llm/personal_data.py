"""Find personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns with exact rules come first. A semi-Markov conditional random
field then reads the runs of words that hold digits or an at sign: it scores
whole candidate segments of up to ``LONGEST`` words by their features, and
dynamic programming picks the boundaries and kinds of all segments of a run
together. It finds forms that the patterns miss, such as numbers written
without a country code. Its weights are fitted on a bounded sample of the whole
corpus, shared out among the kinds, with the patterns' own matches and rewritten forms of them as labels.

Defined cases: null and empty texts have no spans; every text is read whole and
in time proportional to its length; a corpus without any match has no model and
only the patterns apply; repeated rows give repeated results.
"""

from __future__ import annotations

import bisect
import heapq
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstpitch.llm.frames import map_rows
from firstpitch.llm.spans import Span, added, before, digest, listed

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words with a digit or an at sign; what stands around a value but isn't of it.
CHUNK = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
EDGE_LEFT, EDGE_RIGHT = "\"'<[{,;:", "\"'>]},;:.!?"
LONGEST = 5
#: Runs of each kind that one document adds to the training sample at most.
FROM_EACH = 4
NONE = "none"

#: Kind, hash, text and listed spans of a run to learn from.
Example = tuple[str, int, str, str]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost first and without overlap per kind."""
    spans, last = [], 0
    for m in DOMAIN.finditer(text):
        start = before(text, LOCAL, last, m.start())
        if start < m.start():
            spans.append(("email", start, m.end()))
            last = m.end()
        else:
            last = max(last, m.start() + 1)
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words with digits or at signs, a space apart."""
    found: list[list[tuple[int, int]]] = []
    for m in CHUNK.finditer(text):
        if found and found[-1][-1][1] + 1 == m.start() and text[m.start() - 1] == " ":
            found[-1].append(m.span())
        else:
            found.append([m.span()])
    return found


def trimmed(text: str, a: int, b: int) -> tuple[int, int]:
    part = text[a:b]
    return b - len(part.lstrip(EDGE_LEFT)), a + len(part.rstrip(EDGE_RIGHT))


@lru_cache(10_000)
def features(span: str, words: int) -> tuple[str, ...]:
    """What a whole candidate looks like."""
    if len(span) > 80:
        return ("long",)
    digits = re.sub("[^0-9]", "", span)
    letters = bool(re.search(r"[^\W\d_]", span))
    parts = span.split(".")
    octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p) < 256 for p in parts)
    groups = "-".join(str(min(len(g), 9)) for g in re.findall("[0-9]+", span)[:6])
    marks = "".join(sorted(set(re.sub(r"[\w\s]", "", span))))[:6]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", span))[:20]
    return (
        f"shape={shape}",
        f"groups={groups}/{letters}",
        f"digits={min(len(digits), 20)}/{letters}",
        f"marks={marks}/{letters}",
        f"words={words}",
        f"octets={octets}",
        f"luhn={13 <= len(digits) <= 19 and not letters and luhn(digits)}",
        f"address={bool(re.fullmatch(r'[^@]+@[^@]+[.][^@]+', span))}",
    )


class Model:
    """A semi-Markov conditional random field over the words of a run."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def segments(self, text: str, run: list[tuple[int, int]]) -> list[list[tuple[int, str, tuple[str, ...], float]]]:
        """For each end, the segments that may end there: start, kind, features and score."""
        ending = []
        for j in range(1, len(run) + 1):
            options = []
            for i in range(max(0, j - LONGEST), j):
                a, b = trimmed(text, run[i][0], run[j - 1][1])
                seen = features(text[a:b], j - i)
                for kind in (*KINDS, NONE) if j - i == 1 else KINDS:
                    options.append((i, kind, seen, sum(self.weights.get((kind, f), 0.0) for f in seen)))
            ending.append(options)
        return ending

    def best(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The segments of the most probable reading."""
        scores, back = [0.0], [None]
        for options in self.segments(text, run):
            top = max(options, key=lambda o: scores[o[0]] + o[3])
            scores.append(scores[top[0]] + top[3])
            back.append(top)
        spans, j = [], len(run)
        while j:
            i, kind = back[j][:2]
            if kind != NONE:
                a, b = trimmed(text, run[i][0], run[j - 1][1])
                spans.append((kind, a, b))
            j = i
        return spans[::-1]

    def learn(self, text: str, run: list[tuple[int, int]], truth: list[Span], rate: float) -> None:
        """One step up the gradient of the true reading's log-likelihood."""
        ending, n = self.segments(text, run), len(run)
        ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        for j, options in enumerate(ending, 1):
            ahead[j] = _log_sum([ahead[i] + s for i, _, _, s in options])
        for j in range(n, 0, -1):
            for i, _, _, s in ending[j - 1]:
                behind[i] = _log_sum([behind[i], behind[j] + s])
        real = {(a, b): kind for kind, a, b in truth}
        covered = [any(a < e and s < b for a, b in real) for s, e in run]
        for j, options in enumerate(ending, 1):
            for i, kind, seen, s in options:
                kind_here = real.get(trimmed(text, run[i][0], run[j - 1][1]), None if covered[i] else NONE)
                step = rate * ((kind == kind_here) - math.exp(ahead[i] + s + behind[j] - ahead[n]))
                for f in seen:
                    self.weights[kind, f] += step


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in values))


def rewritten(kind: str, value: str, dice: random.Random) -> str:
    """Another way to write a value that the fixed patterns don't cover."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "phone":
        local = digits[-10:]
        forms = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}")
        return dice.choice(forms).format(local[:3], local[3:6], local[6:])
    if kind == "card":
        return dice.choice((".", "/")).join(re.findall("[0-9]{1,4}", digits))
    return value


def examples(text: str) -> list[tuple[str, list[Span]]]:
    """The text of each run with the base spans inside it; long runs in pieces."""
    base, found = sorted(base_spans(text), key=lambda s: s[1:]), []
    starts = [a for _, a, _ in base]
    for run in runs(text):
        for i in range(0, len(run), 12):
            a, b = run[i][0], run[min(i + 12, len(run)) - 1][1]
            first, last = bisect.bisect_left(starts, a), bisect.bisect_left(starts, b)
            cut = first and base[first - 1][2] > a or any(e > b for _, _, e in base[first:last])
            if b - a <= 300 and not cut:
                found.append((text[a:b], [(k, s - a, e - a) for k, s, e in base[first:last]]))
    return found


def lowest(found: Iterable[Example], most: int) -> list[Example]:
    """Of each kind the ``most`` different examples with the lowest hashes."""
    kinds = defaultdict(set)
    for example in found:
        kinds[example[0]].add(tuple(example))
    return [example for kind in sorted(kinds) for example in heapq.nsmallest(most, kinds[kind])]


def _sample(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[Example] = []
        for batch in batches:
            for text in batch.column(0).to_pylist():
                start = zlib.crc32((text or "").encode())  # a run counts once for each text that has it
                each = [(k, zlib.crc32(t.encode(), start), t, listed(spans, KINDS)) for t, spans in examples(text) for k in {k for k, _, _ in spans} or {NONE}]
                best += lowest(each, FROM_EACH) if len(each) > FROM_EACH else each
            best = lowest(best, most)
        columns = zip(*best, strict=True) if best else [()] * 4
        types = pa.string(), pa.int64(), pa.string(), pa.string()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["kind", "h", "text", "spans"])

    return run


def train(labelled: list[tuple[str, list[Span]]], rounds: int = 6, rate: float = 0.3, seed: int = 3) -> Model | None:
    """Fit the field on labelled runs, each once as it is and once rewritten."""
    dice, rows = random.Random(seed), []
    for text, spans in sorted(labelled):
        rows.append((text, spans))
        if len(spans) == 1:
            kind, a, b = spans[0]
            value = rewritten(kind, text[a:b], dice)
            rows.append((text[:a] + value + text[b:], [(kind, a, a + len(value))]))
    if not any(spans for _, spans in rows):
        return None
    model = Model()
    for _ in range(rounds):
        dice.shuffle(rows)
        for text, spans in rows:
            for run in runs(text):
                model.learn(text, run, spans, rate)
    return model


def fit(docs: DataFrame, text: str, most_runs: int = 400) -> Model | None:
    """Train on up to ``most_runs`` runs from all documents, taken in
    turn from those with each kind of match and those without any."""
    body = F.col(f"`{text}`").cast("string")
    found = docs.filter(body.rlike("[@0-9]")).select(body).mapInArrow(_sample(most_runs), "kind string, h long, text string, spans string")

    def merged(one: list[Example], two: list[Example]) -> list[Example]:
        return lowest(one + two, most_runs)

    # Merged in steps, so that no task or driver holds the samples of all tasks.
    sample = found.rdd.mapPartitions(lambda rows: [lowest(rows, most_runs)]).treeAggregate([], merged, merged)
    turns, seen = [], Counter()
    for kind, h, words, spans in sample:
        turns.append((seen[kind], kind == NONE, kind, h, words, spans))
        seen[kind] += 1
    chosen = list(dict.fromkeys(turn[3:] for turn in sorted(turns)))[:most_runs]
    parts = [(words, [span.split(":") for span in spans.split(",") if span]) for _, words, spans in chosen]
    return train([(words, [(k, int(a), int(b)) for k, a, b in spans]) for words, spans in parts])


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every text.
    The segments that the field finds are added to ``spans`` where they overlap no
    match of the fixed patterns."""
    kind, model = dict(docs.dtypes)[key], fit(docs, text)

    def each(doc, body):
        body = body or ""
        base = base_spans(body)
        more = [s for run in runs(body) for s in model.best(body, run)] if model else []
        count = Counter(k for k, _, _ in base)
        return doc, *(count[k] for k in KINDS), digest(base, KINDS), listed(base + added(base, more), KINDS)

    given = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return map_rows(given, each, f"`{key}` {kind}, {counts}, base_sha256 string, spans string")
