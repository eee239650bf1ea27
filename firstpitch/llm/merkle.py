"""Seal a dataset with hash trees, so that any record can be checked alone.

Every record has a leaf, the hash of its fields. The leaves of a group (such as a
language) lie in order of their key; two neighbours are hashed into a parent, an odd
last node alone, until one is left: the group's subroot. The subroots, in order of
their group, lead to the root in the same way.

Each aligned block of ``SPAN`` leaves is one row, which keeps every level of its part
of the tree as one string of concatenated hashes. Substrings of two hashes' width give
the parents; what flanks a node in its pair is its sibling. The blocks' top hashes are
the leaves of the next storey, built in the same way, so a storey has ``SPAN`` times
fewer rows than the one below, and no task holds more than some blocks. Records are
numbered within their group from range-partitioned runs, so a group of any size is
spread over all tasks.

Defined cases: null fields are hashed as ``-``; records with the same key lie in order
of their leaves; null keys and null groups come first; an empty table gives an empty
result; columns other than those named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.llm.frames import durable, small

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DEPTH = 8
SPAN = 1 << DEPTH
WIDTH = 64  # characters of a hash
STEPS = "array<struct<left: string, right: string>>"


def leaf(fields: list[Column]) -> Column:
    """The hash of a record: each field as its length in bytes, a colon and its text."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(node: Column, steps: Column) -> Column:
    """The hash reached from ``node`` over its siblings, level by level."""
    return F.aggregate(steps, node, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Adds ``at``, the place (from 0) within ``tree`` by ``key`` and node, and
    ``total``, the number of its nodes."""
    runs = durable(nodes.repartitionByRange("tree", "key", "node").withColumn("run", F.spark_partition_id()))
    counts = runs.groupBy("tree", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "tree", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("total")
    )
    place = F.row_number().over(Window.partitionBy("tree", "run").orderBy("key", "node"))
    return runs.withColumn("place", place).join(small(durable(offsets)), ["tree", "run"]).select(
        "tree", (F.col("before") + F.col("place") - 1).alias("at"), "total", "node", "payload"
    )


def _levels(nodes: Column, total: Column) -> Column:
    """The levels of a block's tree, each as the bytes of its concatenated hashes: up
    to one node if the block is its whole tree, else up to the block's top."""
    depth = F.when(total > SPAN, F.lit(DEPTH)).when(total == 1, F.lit(0)).otherwise(F.length(F.bin(total - 1)))
    joined = lambda hashes: F.array_join(hashes, "").cast("binary")
    pairs = lambda level: F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * WIDTH)).cast("int"))
    parents = lambda level: joined(F.transform(pairs(level), lambda i: F.sha2(F.substring(level, i * 2 * WIDTH + 1, F.lit(2 * WIDTH)), 256)))
    steps = F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(joined(nodes)), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, at: Column) -> Column:
    """What flanks node ``at`` of the lowest level, and then each of its parents."""

    def flanks(level: Column, height: Column) -> Column:
        place = F.floor(at / F.pow(F.lit(2), height)).cast("int")
        right = place % 2 == 1
        text = lambda start: F.substring(level, start * WIDTH + 1, F.lit(WIDTH)).cast("string")
        return F.struct(
            F.when(right, text(place - 1)).otherwise(F.lit("")).alias("left"), F.when(right, F.lit("")).otherwise(text(place + 1)).alias("right")
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _blocks(nodes: DataFrame) -> DataFrame:
    """All blocks of all trees, from (tree, at, total, node, payload): each with its
    nodes, its levels, the ``steps`` from its top to its tree's, and that ``top``."""
    block = F.floor(F.col("at") / SPAN)
    rows = nodes.groupBy("tree", "total", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("at", "node", "payload"))).alias("nodes"))
    rows = durable(rows.withColumn("levels", _levels(F.col("nodes.node"), F.col("total"))))
    rows = rows.withColumn("top", F.element_at("levels", -1).cast("string"))
    tall = rows.filter(F.col("total") > SPAN)
    none = F.array().cast(STEPS)
    if tall.isEmpty():
        return rows.withColumn("steps", none)
    upper = tall.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / SPAN).alias("total"), F.col("top").alias("node"), F.struct("block").alias("payload"))
    above = opened(_blocks(upper)).select("tree", "payload.block", "steps", F.col("top").alias("summit"))
    joined = rows.join(small(durable(above)), ["tree", "block"], "left")
    return joined.withColumn("steps", F.coalesce("steps", none)).withColumn("top", F.coalesce("summit", "top")).drop("summit")


def opened(blocks: DataFrame, *also: str) -> DataFrame:
    """Each node of the blocks with all its siblings up to its tree's top, and the
    blocks' columns ``also``."""
    paths = F.transform(
        F.col("nodes"),
        lambda n, i: F.struct(n["node"].alias("node"), n["payload"].alias("payload"), F.concat(_siblings(F.col("levels"), i), F.col("steps")).alias("steps")),
    )
    return blocks.select("tree", "top", *also, F.inline(paths))


def seal(docs: DataFrame, received: str | None = None, key: str = "doc_id", group: str = "lang", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The manifest of ``docs``: per record its key, ``leaf``, ``subroot``, ``root``
    and ``proof_sha256``, the hash of all its siblings up to the root; then
    ``folded_root``, the root that its copy in the struct column ``received`` (by
    default the record itself) leads to over these siblings, and whether it is
    ``verified``, so equal to the root."""
    own = leaf([F.col(f"`{f}`") for f in fields])
    copy = leaf([F.col(f"`{received}`")[f] for f in fields]) if received else own
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = durable(docs.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), own.alias("node"), copy.alias("copy")))
    blocks = _blocks(_numbered(rows.select("tree", "key", "node", F.struct("key", "copy").alias("payload"))))
    subroots = blocks.select("tree", F.col("top").alias("node")).distinct()
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree").alias("payload"))
    roots = opened(_blocks(_numbered(subroots))).select("payload.tree", F.col("steps").alias("last"), F.col("top").alias("root"))
    whole = blocks.join(small(durable(roots)), "tree").withColumn("steps", F.concat("steps", "last"))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    out = opened(whole, "root").select(
        F.col("payload.key").alias(key),
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("payload.copy"), F.col("steps")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
