"""Line-first cleaning of web text.

Every line is judged on its own: its punctuation, whether it reads like a
navigation bar, and whether it is known boilerplate. Failing lines are removed;
a document that loses too much of its text that way is rejected. A document is
also rejected for what it is as a whole: too short, or mostly repeated phrases.

Everything is computed within a row, so nothing is shuffled and one long text
costs its own length only.

Defined cases: null and empty texts have no words, all counts are 0 and they
are rejected; lines without a word are neither counted nor removed. In a report
input columns named like a result column are replaced by it; cleaned documents
keep all their columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstpitch.llm.frames import SPACE_RUN, SPACES, apart, text_or_empty, without

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = (*MEASURES, "base_failed", "clean_text", "kept")
SYMBOLS = r"[#*$%&|<>]"

#: Phrases of site furniture, lower case: English, German, French, Spanish.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "alle cookies akzeptieren",
    "alle rechte vorbehalten",
    "allgemeine geschäftsbedingungen",
    "datenschutzerklärung",
    "newsletter abonnieren",
    "zum inhalt springen",
    "abonnez-vous à notre newsletter",
    "accepter tous les cookies",
    "aller au contenu",
    "conditions générales d'utilisation",
    "politique de confidentialité",
    "tous droits réservés",
    "aceptar todas las cookies",
    "política de cookies",
    "política de privacidad",
    "saltar al contenido",
    "suscríbete a nuestro boletín",
    "términos y condiciones",
    "todos los derechos reservados",
)

#: What an ordinary sentence may end with, closing quotes and brackets included.
ENDS = r"""[.!?:;…。！？][\x22\x27)\]»“”’]*$"""
SEPARATORS = r"(?:^|\s)[|»›·•>/](?=\s|$)"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES)) != ""


def words_of(text: Column) -> Column:
    """The runs of non-space characters of a text, in order."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that the list holds more
    than once. Windows are compared by hash; equal ones lie side by side once
    sorted, so the cost is that of a sort."""

    def in_repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, i, other: F.coalesce(F.get(s, i + other)["h"] == x["h"], F.lit(False))
            return F.filter(s, lambda x, i: same(x, i, -1) | same(x, i, 1))

        covered = F.flatten(F.transform(let(placed, starts), lambda x: F.sequence(x["i"], x["i"] + size - 1)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.size(F.array_distinct(covered)))

    def windows(w: Column) -> Column:
        window = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])
        return F.transform(F.sequence(F.lit(0), F.size(w) - size), window)

    return F.when(F.size(words) < size, 0).otherwise(let(let(words, windows), in_repeats)).cast("long")


def line_fails(line: Column, phrases: tuple[str, ...] = BOILERPLATE, short: int = 4, symbols: float = 0.1, shouted: float = 0.5) -> Column:
    """Whether one line is removed: a short fragment without end punctuation;
    more than ``symbols`` of its characters are symbols, or ``shouted`` of its
    words end in an exclamation mark; separators between single entries; or one of
    the boilerplate ``phrases`` (lower case) in a line of under 40 words."""
    n_words = F.regexp_count(line, F.lit(SPACE_RUN)) + 1
    fragment = (n_words < short) & ~line.rlike(ENDS)
    noisy = F.regexp_count(line, F.lit(SYMBOLS)) > symbols * F.length(line)
    shouting = (n_words >= short) & (F.regexp_count(line, F.lit(r"!(?=\s|$)")) > shouted * n_words)
    separators = F.regexp_count(line, F.lit(SEPARATORS))
    navigation = (separators >= 2) & (n_words <= 5 * (separators + 1))
    boilerplate = (n_words < 40) & F.lower(line).rlike("|".join(map(re.escape, phrases)) or "(?!)")
    return fragment | noisy | shouting | navigation | boilerplate


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The whole-document counts, each over all of the text: words, characters
    in words, symbols, lines equal to an earlier line, and words in repeated
    three-word windows."""
    body = text_or_empty(text)
    split = docs.select(*without(docs, *RESULT), words_of(body).alias("_words"), F.split(body, "\n").alias("_lines"))
    repeats = lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    return split.select(
        *without(split, "_words"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(F.filter("_lines", has_word), repeats).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )


def judge(
    docs: DataFrame,
    text: str = "text",
    least_words: int = 50,
    most_repeated: int = 50,
    most_lost: float = 0.5,
    phrases: tuple[str, ...] = BOILERPLATE,
) -> DataFrame:
    """``docs`` with the counts of ``measure``, ``base_failed`` (under
    ``least_words`` words, or over ``most_repeated`` percent of them repeated),
    ``clean_text`` without the failing lines, and ``kept``: false if the base
    rules fail or the lines removed hold over ``most_lost`` of the text. A site's own
    furniture can be added to the boilerplate ``phrases``."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    good = F.filter("_lines", lambda line: ~has_word(line) | ~line_fails(F.btrim(line, F.lit(SPACES)), phrases))
    cleaned = measure(docs, text).withColumn("base_failed", failed).withColumn("clean_text", F.array_join(good, "\n"))
    enough = F.length("clean_text") >= (1 - most_lost) * F.length(text_or_empty(text))
    return cleaned.withColumn("kept", ~F.col("base_failed") & enough).drop("_lines")


def clean(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The documents kept, their text without the removed lines; other columns
    as they were. Rejected documents explode to no row: a filter would be moved
    below the counts, which would then be computed once more for each use."""
    left = F.when(F.col("kept"), F.array("clean_text")).otherwise(F.array().cast("array<string>"))
    judged = judge(apart(docs, text), text, **limits)
    return judged.select(*[F.explode(left).alias(c) if c == text else F.col("_given")[c].alias(c) for c in docs.columns])
