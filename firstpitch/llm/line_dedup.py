"""Delete passages of lines that an earlier document, or an earlier part of the
same one, already has.

A shared passage counts from ``run`` lines, or from ``run_words`` words. Of each
window of ``run`` lines the one with the lowest hash is a fingerprint, and so is
every line long enough to matter alone; any passage that counts therefore has a
fingerprint wherever it occurs. Only fingerprints that occur twice go on: their
surroundings are extended both ways into the passages around them, the first
place of each passage is found by an aggregate, and all later ones are deleted.
Copies are never paired with each other, so a passage that a third of all
documents share costs one row each.

"Earlier" means by document key, then by line. A later passage that overlaps the
first copy stays, or it would take lines from it. Defined cases: null text stays
null, blank lines are never deleted nor counted; rows are told apart by key and
text, and equal rows are one document that keeps or loses the same lines; an empty
table gives an empty result; input columns named like a result column are replaced
by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstpitch.llm.frames import SPACE_RUN, SPACES, durable, small, text_or_empty, without
from firstpitch.llm.quality import let

RESULT = ("clean_text", "n_lines", "n_deleted")
#: Hashes of 8 bytes to send to every executor at most; more are joined by a shuffle.
MOST_HASHES = 500_000


def _row(key: str, text: str) -> Column:
    """What tells documents apart and puts them in order."""
    return F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`").cast("string")).alias("text"))


def _lines(text: str) -> Column:
    """The lines with a word: their index in the text, hash and word count."""
    trimmed = lambda line: F.btrim(line, F.lit(SPACES))
    described = F.transform(
        F.split(text_or_empty(text), "\n"),
        lambda line, i: F.struct(
            i.alias("i"),
            F.when(trimmed(line) != "", F.xxhash64(trimmed(line))).alias("h"),
            (F.regexp_count(trimmed(line), F.lit(SPACE_RUN)) + 1).alias("words"),
        ),
    )
    return F.filter(described, lambda line: line["h"].isNotNull())


def fingerprints(docs: DataFrame, run: int, run_words: int, key: str, text: str) -> DataFrame:
    """(doc, at, h, lead, around): the selected lines, each with the up to
    ``run`` - 1 lines before and after it, ``lead`` being how many are before."""
    # Of fewer than ``run`` lines with ``run_words`` words, one has at least this many.
    alone = -(-run_words // max(run - 1, 1))

    def minima(lines: Column) -> Column:
        lowest = lambda s: s + F.array_position(F.slice(lines["h"], s + 1, run), F.array_min(F.slice(lines["h"], s + 1, run))).cast("int") - 1
        windows = F.when(F.size(lines) >= run, F.sequence(F.lit(0), F.size(lines) - run)).otherwise(F.array().cast("array<int>"))
        long = F.filter(F.transform(lines, lambda x, i: F.when(x["words"] >= alone, i)), lambda i: i.isNotNull())
        return F.array_union(F.transform(windows, lowest), long)

    split = docs.select(_row(key, text).alias("doc"), _lines(text).alias("lines"))
    picked = split.select("doc", "lines", F.explode(let(F.col("lines"), minima)).alias("at"))
    first = F.greatest(F.col("at") - run + 1, F.lit(0))
    return picked.select(
        "doc", "at", F.get("lines", F.col("at"))["h"].alias("h"), (F.col("at") - first).alias("lead"), F.slice("lines", first + 1, F.col("at") - first + run).alias("around")
    )


def repeated_lines(docs: DataFrame, run: int = 3, run_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, lines): the indexes of the lines to delete, for documents with any."""
    marks = fingerprints(docs, run, run_words, key, text)
    twice = durable(marks.groupBy("h").agg(F.count("*").alias("n")).filter("n > 1").select("h"))
    matched = marks.join(small(twice, MOST_HASHES), "h")

    def passages(around: Column) -> Column:
        """Every passage of up to ``run`` lines through the fingerprint that counts."""
        starts = lambda n: F.sequence(F.greatest(F.col("lead") - n + 1, F.lit(0)), F.col("lead"))
        of_length = lambda n: F.transform(starts(n), lambda s: F.slice(around, s + 1, n))
        spans = F.flatten(F.array(*[of_length(n) for n in range(1, run + 1)]))
        words = lambda span: F.aggregate(span["words"], F.lit(0), lambda total, n: total + n)
        return F.filter(spans, lambda span: (F.size(span) == run) | (words(span) >= run_words))

    spans = durable(
        matched.select("doc", F.explode(passages(F.col("around"))).alias("span"))
        .select("doc", F.col("span.i").alias("lines"), F.xxhash64("span.h").alias("passage"))
        .withColumn("place", F.struct("doc", F.element_at("lines", 1).alias("line"), F.element_at("lines", -1).alias("last")))
        .distinct()
    )
    first = spans.groupBy("passage").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    overlaps = (F.col("place.doc") == F.col("first.doc")) & (F.col("place.line") <= F.col("first.last"))
    later = spans.join(first, "passage").filter((F.col("place") > F.col("first")) & ~overlaps)
    return later.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("lines"))


def without_repeats(docs: DataFrame, run: int = 3, run_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``clean_text``, which lacks the later copies of repeated
    passages, ``n_lines`` (lines with a word) and ``n_deleted``."""
    found = durable(repeated_lines(docs, run, run_words, key, text).select(F.col("doc").alias("_doc"), F.col("lines").alias("_delete")))
    lines = F.split(F.col(f"`{text}`").cast("string"), "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_delete", i)), "\n")
    joined = docs.select(*without(docs, *RESULT)).join(small(found), _row(key, text) == F.col("_doc"), "left")
    return joined.select(
        *without(docs, *RESULT),
        F.when(F.col("_delete").isNull(), F.col(f"`{text}`").cast("string")).otherwise(kept).alias("clean_text"),
        F.size(F.filter(F.split(text_or_empty(text), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")).cast("long").alias("n_lines"),
        F.coalesce(F.size("_delete"), F.lit(0)).cast("long").alias("n_deleted"),
    )
