"""Mix the sources of a corpus to target weights.

Words are summed per source before anything moves. Each source gets a target,
from which follows a repetition rate, and each document is emitted
``floor(rate)`` times plus one more copy, drawn by a seeded hash with the
remaining fraction as its chance. A few long documents can carry a small
source far off its target, so the fraction is corrected by the words that the
draws of that source would take. Reruns draw the same copies.

Defined cases: null text has size 0 and takes part with no words; a null source
is a source of its own, ordered last; a source without words has rate 0;
repeated rows with one key share one draw; an empty table gives an empty
result. In a report input columns named like a result column are replaced by
it; mixed documents keep all their columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.llm.frames import apart, durable, small, without, word_count

RESULT = ("size", "source_size", "target", "rate", "copies")

#: Steps in which the chance of one more copy is corrected.
STEPS = 1024


def source_targets(
    totals: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words per source, from one row per source with ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn and split
    ``share`` times all words by them. No target exceeds ``most`` times its
    source's words: what is above is split again among the others by weight.
    The level at which the targets settle is found from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = (
        totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("wanted", F.lit(float(share)) * F.sum("source_size").over(everything))
    )
    # Words given out if every source took ``level`` words per unit of weight.
    capped = F.sum("cap").over(by_level)
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_level)
    full = weighted.withColumn("full", capped + F.col("level") * open_weight <= F.col("wanted"))
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return full.withColumn("share", left / F.nullif(weight, F.lit(0.0))).select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("cap")).otherwise(F.col("share") * F.col("weight")).alias("target"),
    )


def draw(key: str, seed: int) -> Column:
    """A number from 0 to ``STEPS`` - 1 that depends on the key and seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{key}`")), F.lit(STEPS))


def chances(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source its targets, the rate, and ``extra``: documents whose draw is
    below it get one more copy. It is the step at which the words of those
    documents come nearest to what whole copies leave of the target."""
    so_far = Window.partitionBy("source").orderBy("draw")
    words = drawn.withColumn("words", F.sum("words").over(so_far)).select(
        F.col("source").alias("_of"), (F.col("draw") + 1).alias("extra"), "words"
    )
    rated = targets.withColumn("rate", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    steps = rated.join(words, F.col("source").eqNullSafe(F.col("_of"))).groupBy("source", "source_size", "target", "rate")
    nearest = F.min(F.struct(F.abs(F.col("words") - missing).alias("off"), "extra"))
    return steps.agg(nearest.alias("best"), F.any_value(missing).alias("missing")).select(
        F.col("source").alias("_mixed"),
        "source_size",
        "target",
        "rate",
        F.when(F.col("best.off") < F.col("missing"), F.col("best.extra")).otherwise(0).alias("extra"),
    )


def with_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Each document with its size in words, its source's size, target and
    rate, and the number of ``copies`` the mix takes of it."""
    sized = docs.select(*without(docs, *RESULT), word_count(text).alias("size"))
    drawn = sized.groupBy(F.col(f"`{source}`").alias("source"), draw(key, seed).alias("draw")).agg(F.sum("size").alias("words"))
    drawn = durable(drawn)
    totals = drawn.groupBy("source").agg(F.sum("words").alias("source_size"))
    rates = small(durable(chances(drawn, source_targets(totals, weights, share, most))))
    copies = F.floor("rate") + (draw(key, seed) < F.col("extra")).cast("long")
    joined = sized.join(rates, F.col(f"`{source}`").eqNullSafe(F.col("_mixed")))
    return joined.withColumn("copies", copies).drop("_mixed", "extra")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The mixed corpus: every document, unchanged, as often as ``with_copies`` says."""
    counted = with_copies(apart(docs, key, text, source), key, text, source, **settings)
    repeated = counted.filter(F.col("copies") > 0).select("_given", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return repeated.select("_given.*")
