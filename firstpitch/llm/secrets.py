"""Find secrets in text that may hold source code or configuration.

Three fixed patterns come first. Then assignments are read: ``name = literal``,
``name: type = literal``, ``name: literal`` and ``"name": "literal"``, as in
code, INI, YAML and JSON. A name on the right stands for the literal last given to it, so that
``k = "..."; api_secret = k`` marks the first literal. Literals may hold escaped
quotes, span lines between triple quotes, and be joined from parts, each of which is
marked. A literal counts by how sensitive the names it reaches are and how random it
looks.

Defined cases: null and empty texts have no spans; every text is read whole and
in time proportional to its length; repeated rows give repeated results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstpitch.llm.frames import map_rows
from firstpitch.llm.spans import Span, added, before, digest, listed

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_.-"
QUOTED = r"""(?:[bBfFrRuU]{1,2}(?=["']))?(?:\"{3}(.*?)\"{3}|'{3}(.*?)'{3}|"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)')"""
VALUE = re.compile(rf"[ \t]*(?:{QUOTED}|([A-Za-z0-9+/_.=~$-]+))", re.S)
#: A further part of a literal: after an operator that joins text, or beside it on the line.
PART = re.compile(rf"(?:[ \t]*(?:\+|\.|&)\s*|[ \t]+){QUOTED}", re.S)
#: Parts read of one literal, bounded so that reading stays linear.
PARTS = 64
OPERATOR = re.compile(r":=|=>|[:=](?![:=/])")
#: What may be a type between a colon and an equals sign, bounded so that reading stays linear.
ANNOTATION = re.compile(r"""([^=\n"]{1,200}+)=(?![=>~])([ \t]*+)(?=\S)""")
BRACKETS = re.compile(r"\[[^][]*\]|<[^<>]*>|\([^()]*\)")
TYPE = re.compile(
    r"(?:[&*]\s*)*(?:'\w+\s+)?(?:(?:mut|dyn|const|readonly|static|unsigned|final)\s+)*(?:[^\W\d][\w.:]*)?[?!*]*"
    r"(?:\s*[|&]\s*[^\W\d][\w.:]*[?!]*)*"
)
#: Types of text, which are no names for the literal after them.
TEXT_TYPES = {"str", "string", "text", "bytes", "any", "object", "none", "null", "undefined", "optional", "final", "char", "charsequence", "u8"}

#: How much each word in a name says that its value is secret.
SENSITIVE = {
    "apikey": 2, "auth": 1, "authorization": 2, "bearer": 2, "credential": 2, "credentials": 2, "passphrase": 3,
    "passwd": 3, "password": 3, "private": 1, "pwd": 3, "salt": 1, "secret": 3, "signing": 1, "token": 2,
}
#: For each of these levels, how random a literal must look and how long it must be.
LEAST = {1: (0.85, 10), 2: (0.8, 8), 3: (0.7, 6)}
#: What weaker names often hold instead of a secret, such as oauth2.
NUMBERED_WORD = re.compile(r"[A-Z]?[a-z._/-]+[0-9]{1,3}")
#: These say it only beside another word, as in access_key.
WITH_KEY = {"access", "api", "auth", "client", "encryption", "master", "private", "secret", "service", "signing"}
PLACEHOLDER = re.compile(r"(?i)^(?:null|none|true|false|undefined|changeme|example|test|your[_-].*|x+|\*+|\$.*|<.*)$")


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost first and without overlap per kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def sensitivity(name: str) -> int:
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
    keyed = 3 if words and words[-1] == "key" and WITH_KEY & set(words) else 0
    return max([keyed, *(SENSITIVE.get(w, 0) for w in words)])


def alphabet(literal: str) -> int:
    """How many characters the literal seems to be drawn from."""
    if re.fullmatch("[0-9]*[a-f][0-9a-f]*|[0-9]*[A-F][0-9A-F]*", literal):
        return 16
    sizes = {"[0-9]": 10, "[a-z]": 26, "[A-Z]": 26, "[^0-9A-Za-z]": 2}
    return sum(size for part, size in sizes.items() if re.search(part, literal))


@lru_cache(10_000)
def expected_bits(n: int, size: int) -> float:
    """Bits per character that the letter counts of ``n`` random characters of
    an alphabet have on average."""
    if n > 256:
        return math.log2(size) - (size - 1) / (2 * n * math.log(2))
    each = (math.comb(n, c) * (1 / size) ** c * (1 - 1 / size) ** (n - c) * c * math.log2(c) for c in range(1, n + 1))
    return math.log2(n) - size / n * sum(each)


def randomness(literal: str) -> float:
    """Bits per character of the literal's own letter counts, as a share of what
    a random literal of its length and alphabet has."""
    n, size = len(literal), alphabet(literal)
    if n < 2 or size < 3:
        return 0.0
    return -sum(c / n * math.log2(c / n) for c in Counter(literal).values()) / expected_bits(n, size)


def is_secret(level: int, value: str) -> bool:
    """Whether a literal that reaches a name of this level counts as a secret."""
    if not level or " " in value or not re.search("[0-9]", value) or PLACEHOLDER.match(value):
        return False
    least, shortest = LEAST[level]
    return len(value) >= shortest and (level == 3 or not NUMBERED_WORD.fullmatch(value)) and randomness(value) >= least


def typed_value(text: str, at: int) -> int:
    """Where the value starts if a type and an equals sign stand at ``at``, else ``at``."""
    found = ANNOTATION.match(text, at)
    if not found or found[2] and not found[1][-1].isspace():  # as in "c2VjcmV0MQ== next"
        return at
    kind, shorter = found[1], BRACKETS.sub("", found[1])
    while kind != shorter:
        kind, shorter = shorter, BRACKETS.sub("", shorter)
    return found.end() if TYPE.fullmatch(kind.strip()) else at


def literal_at(text: str, at: int) -> tuple[str, tuple[tuple[int, int], ...], bool] | None:
    """The value that starts at ``at``, where its parts lie, and whether it is quoted."""
    found = VALUE.match(text, at)
    if not found:
        return None
    group, parts = found.lastindex, []
    if group == 5:
        return found[5], (found.span(5),), False
    while found and len(parts) < PARTS:
        parts.append(found.span(found.lastindex))
        found = PART.match(text, found.end())
    return "".join(re.sub(r"\\(.)", r"\1", text[a:b], flags=re.S) for a, b in parts), tuple(p for p in parts if p[0] < p[1]), True


def assignments(text: str) -> list[tuple[str, str, tuple[tuple[int, int], ...], bool]]:
    """(name, value, places, quoted) of every assignment, in order."""
    pairs, last, colon = [], 0, False
    for m in OPERATOR.finditer(text):
        at = m.start()
        stop = before(text, " \t", last, at)
        stop -= stop > last and text[stop - 1] in "\"'"
        start = before(text, NAME, last, stop)
        typed = m[0] == "=" and colon and text[start:stop].lower() in TEXT_TYPES
        if start < stop and not typed and (value := literal_at(text, typed_value(text, m.end()) if m[0] == ":" else m.end())):
            pairs.append((text[start:stop], *value))
        last, colon = m.end(), m[0] == ":"
    return pairs


def literal_spans(text: str) -> list[Span]:
    """Literals that reach sensitive names, scored by name and randomness."""
    known: dict[str, tuple[str, tuple[tuple[int, int], ...]]] = {}
    spans = []
    for name, value, places, quoted in assignments(text):
        literal = (value, places) if quoted else known.get(value, (value, places))
        known[name] = literal
        value, places = literal
        if is_secret(sensitivity(name), value):
            spans += [("literal", start, end) for start, end in places]
    return list(dict.fromkeys(spans))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_assign, n_access, n_hex, base_sha256, spans) of every text. The
    literals found by assignment are added to ``spans`` where they overlap no
    match of the fixed patterns."""
    kind = dict(docs.dtypes)[key]

    def each(doc, body):
        body = body or ""
        base = base_spans(body)
        count = Counter(k for k, _, _ in base)
        every = base + added(base, literal_spans(body))
        return doc, count["assign"], count["access"], count["hex"], digest(base, KINDS), listed(every, KINDS)

    given = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))
    return map_rows(given, each, f"`{key}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
