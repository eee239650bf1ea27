"""Find benchmark text in a corpus through a positional inverted index.

Every window of consecutive benchmark words is looked up by its two rarest terms.
The corpus is indexed for just those terms: each posting holds the document, the
position and the words around it. The list of the rarest term is shifted by the
term's offset in the window, which gives the places where the window may start, and
intersected with the list of the second term. As a document lies whole in its row,
the second list is read from the words around the first posting, and nothing is
shuffled. Where both terms are in place, the window is compared word for word (a
phrase match); where the second lies a few words off, it is a proximity match.

Defined cases: null and wordless texts have no words and no matches; benchmark
items without words match nothing, shorter ones than a window are one window;
repeated items and terms repeated in a window are handled; documents repeated
under one key are reported once per row; empty tables give no matches. In a report
input columns named like a result column are replaced by it; documents that are
kept keep all their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.llm.frames import apart, durable, small, text_or_empty, without

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULT = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated", "n_near")


def terms_of(text: Column) -> Column:
    """Lower-cased (A-Z) words of letters, digits and non-ASCII characters. The
    first may be empty, where a text starts with another character."""
    return F.split(F.translate(text, UPPER, LOWER), BETWEEN)


def windows_of(items: DataFrame, size: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """Each distinct window of an item's words, as (window, terms)."""
    words = items.select(
        F.col(f"`{item}`").cast("string").alias("item"), F.filter(terms_of(text_or_empty(text)), lambda w: w != "").alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    cut = words.select("item", F.explode(starts).alias("at"), "words").select("item", F.slice("words", F.col("at"), size).alias("terms"))
    return cut.groupBy("terms").agg(F.collect_set("item").alias("items")).withColumn("window", F.xxhash64("terms"))


def postings(docs: DataFrame, terms: DataFrame, reach: int, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Where the corpus has the given terms: the columns of ``terms`` with (doc,
    position, lead, around), the last being up to ``reach`` words before (``lead`` of
    them), the word, and up to ``reach`` after."""
    words = docs.select(F.col(f"`{doc}`").alias("doc"), terms_of(text_or_empty(text)).alias("words"))
    each = words.select("doc", "words", F.posexplode("words").alias("position", "term"))
    first = F.greatest(F.col("position") - reach, F.lit(0))
    lead, around = (F.col("position") - first).alias("lead"), F.slice("words", first + 1, F.col("position") - first + reach + 1).alias("around")
    sent = small(terms)
    if sent is terms:  # too many to send: the words move, with what is around them only
        return each.select("doc", "position", "term", lead, around).join(terms, "term")
    return each.join(sent, "term").select("doc", "position", *terms.columns, lead, around)


def rarest_terms(docs: DataFrame, windows: DataFrame, text: str = "text", count: int = 2) -> DataFrame:
    """For each window its ``count`` rarest distinct terms by their number in the
    whole corpus: (window, term, offset, order), order 1 being the rarest."""
    inside = windows.select("window", F.posexplode("terms").alias("offset", "term"))
    vocabulary = small(durable(inside.select("term").distinct()))
    each = docs.select(F.explode(terms_of(text_or_empty(text))).alias("term"))
    frequency = each.join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("found"))
    distinct = inside.groupBy("window", "term").agg(F.min("offset").alias("offset"))
    order = F.row_number().over(Window.partitionBy("window").orderBy("found", "term"))
    ranked = distinct.join(frequency, "term", "left").fillna(0, ["found"]).withColumn("order", order)
    # A window with a term the corpus lacks occurs nowhere.
    possible = F.min("found").over(Window.partitionBy("window"))
    return ranked.withColumn("least", possible).filter((F.col("order") <= count) & (F.col("least") > 0)).drop("found", "least")


def matches(
    docs: DataFrame,
    items: DataFrame,
    size: int = 10,
    slack: int = 2,
    doc: str = "doc_id",
    item: str = "item_id",
    text: str = "text",
    item_text: str = "text",
) -> DataFrame:
    """Occurrences of item windows: (doc, start, length, items, exact). Exact
    ones are the same words; the others have the window's two rarest terms up to
    ``slack`` words further apart or closer together than the window has them."""
    windows = durable(windows_of(items, size, item, item_text))
    ranked = rarest_terms(docs, windows, text)
    nth = lambda n, column: F.max(F.when(F.col("order") == n, F.col(column)))
    keys = ranked.groupBy("window").agg(
        nth(1, "term").alias("term"), nth(1, "offset").alias("offset"), nth(2, "term").alias("second"), (nth(2, "offset") - nth(1, "offset")).alias("gap")
    )
    found = postings(docs, durable(keys.join(windows, "window")), size - 1 + slack, doc, text)
    start = F.col("lead") - F.col("offset")
    same = (start >= 0) & (F.slice("around", F.greatest(start + 1, F.lit(1)), F.size("terms")) == F.col("terms"))
    in_place = lambda off: F.coalesce(F.get("around", F.col("lead") + F.col("gap") + off) == F.col("second"), F.lit(False))
    near = F.lit(False)
    for off in range(1, slack + 1):
        near = near | in_place(off) | in_place(-off)
    both = in_place(0)
    return (
        found.filter(F.when(F.col("second").isNull() | both, same).otherwise(near))
        .withColumn("exact", F.col("second").isNull() | both)
        .select("doc", (F.col("position") - F.col("offset")).alias("start"), F.size("terms").alias("length"), "items", "exact")
    )


def contamination(docs: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """Each document with ``n_words``, ``n_hit`` (words inside any exact match),
    ``n_items`` and ``items_sha256`` (the items with such a match),
    ``contaminated`` and ``n_near`` (starts of proximity matches)."""
    found = matches(docs, items, doc=doc, text=text, **settings)
    inside = F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)
    report = found.groupBy(F.col("doc").alias("_doc")).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), inside))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("items")))))).alias("_items"),
        F.count_distinct(F.when(~F.col("exact"), F.col("start"))).alias("n_near"),
    )
    counted = docs.select(*without(docs, *RESULT), F.regexp_count(text_or_empty(text), F.lit(TERM)).cast("long").alias("n_words"))
    joined = counted.join(small(durable(report)), F.col(f"`{doc}`").eqNullSafe(F.col("_doc")), "left")
    names = F.coalesce("_items", F.array().cast("array<string>"))
    return joined.select(
        *without(docs, *RESULT),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )


def without_benchmark(
    docs: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text", size: int = 10, item_text: str = "text", **settings
) -> DataFrame:
    """The documents without any exact match of ``size`` words, unchanged. Shorter
    items are left out: their few words also stand in texts that never saw them."""
    words = F.filter(terms_of(text_or_empty(item_text)), lambda w: w != "")
    rows = apart(docs, doc, text)
    found = contamination(rows, items.filter(F.size(words) >= size), doc=doc, text=text, size=size, item_text=item_text, **settings)
    return found.filter(~F.col("contaminated")).select("_given.*")
