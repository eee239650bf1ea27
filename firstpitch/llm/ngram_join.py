"""Join texts whose word shingle sets have a Jaccard similarity of at least a
threshold, exactly, and name the groups that the links form.

1. Texts with equal sets become one class.
2. Sets are cut into buckets by hash value, more than can differ between two
   linked sets of a size band. Linked sets therefore share whole buckets, and
   classes that share too few are never compared. Shared buckets connect classes
   into blocks; as linked sets share several, the most common ones, such as those of
   a passage that many texts have, are not needed for that.
3. In a block, classes lie in tiles by size band; only tiles of the same or the
   next band can hold links. A pair of tiles first meets as hashed bitmaps, which are
   16 times smaller than the sets: bits in which two bitmaps differ bound the overlap
   from above. Only classes that pass with another are sent as sorted arrays, to be
   compared exactly.
4. A tile pair reports only links that join groups not yet joined within it. In
   large blocks, one tile per band meets all others first, and the remaining
   tile pairs are compared only where that left more than one group.

A hot group costs its length times one tile, not its square, and no task
holds more than two tiles.

Defined cases: texts are compared by whole content; null, empty and wordless
texts have no shingles and link with nothing; repeated rows link; an empty table
gives an empty result; input columns other than key and text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.llm.components import components
from firstpitch.llm.frames import durable, small
from firstpitch.llm.shingles import mixed, shingle_sets

#: Ratio of a size band's upper to its lower limit when buckets are cut, and in tiles.
BAND = 1.45
TILE = 512
#: The band of a block that fits one tile.
WHOLE = -1
#: Ids to send to every executor at most, 16 bytes each; more are joined by a shuffle.
MOST_IDS = 500_000


def _band(n: int) -> int:
    return int(math.log(n) / math.log(BAND) + 1e-9)


@lru_cache(10_000)
def _cut(band: int, percent: int) -> tuple[int, np.ndarray]:
    """How many shingles linked sets of a band can differ in, and the limits of
    its buckets: enough for more full ones than that in nearly every set."""
    top = math.ceil(BAND ** (band + 1)) + 1
    differ = 2 * top * (100 - percent) // (100 + percent)
    least, count = BAND**band * percent / 100, differ + 2
    while count < 1.3 * differ + 3 and (empty := count * math.exp(-least / count)) + 4 * math.sqrt(empty) >= count - differ:
        count += 1
    return differ, np.arange(1, count, dtype=np.uint64) * np.uint64(2**64 // count)


def bucket_hashes(shingles: np.ndarray, percent: int) -> dict[int, np.ndarray]:
    """Hashes of a set's buckets for each size band that it can have links in. The
    key's upper half is the band, its lower half how many of the buckets any set
    linked there must have as well.

    Of a set's full buckets, all but those that can differ are equal in a linked
    set. Should neither have more full ones than that, the equal ones may all be
    empty: there are at least two, so such sets also report pairs of empty ones.
    """
    n, found = len(shingles), {}
    for band in {_band(n), _band(max(n, n * 100 // percent))} if n else ():
        differ, limits = _cut(band, percent)
        if differ == 0:
            continue  # only equal sets are linked
        cuts = np.concatenate([[0], np.searchsorted(shingles, limits), [n]])
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles))])
        label = np.uint64(band << 32) + np.arange(len(cuts) - 1, dtype=np.uint64)
        full = cuts[1:] > cuts[:-1]
        hashes = [mixed((sums[cuts[1:]] - sums[cuts[:-1]])[full] + mixed(label[full] + np.uint64(1)))]
        least = int(full.sum()) - differ
        if least <= 0:
            empty = label[~full]
            hashes += [mixed(mixed(empty[i + 1 :]) + np.uint64(one * 2 + 1)) for i, one in enumerate(empty.tolist())]
        found[band << 32 | max(least, 1)] = np.concatenate(hashes)
    return found


def _names(s: np.ndarray) -> tuple[int, int]:
    """Two independent hashes of a whole set."""
    return mixed(s).sum(dtype=np.uint64), mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), *_names(s)) for s in shingle_sets(batch.column(1), size)]
            columns = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc", "n", "set1", "set2"])

    return run


def _buckets(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within a task are sent once
        for batch in batches:
            for s in shingle_sets(batch.column(1), size):
                name = _names(s)[0]
                if len(s) and name not in seen:
                    seen.add(name)
                    for level, buckets in bucket_hashes(s, percent).items():
                        same = np.full(len(buckets), name).view(np.int64), np.full(len(buckets), level)
                        yield pa.RecordBatch.from_arrays([pa.array(buckets.view(np.int64)), *map(pa.array, same)], names=["bucket", "set1", "level"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            maps = [_bitmaps([s])[0].tobytes() if len(s) else b"" for s in sets]
            columns = pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(maps, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "shingles", "bits"])

    return run


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits per set, at least twice as many as the largest set has members."""
    words = 1 << max(int(np.ceil(np.log2(max(map(len, sets)) / 32))), 2)
    maps = np.zeros((len(sets), words), np.uint64)
    for row, s in zip(maps, sets, strict=True):
        np.bitwise_or.at(row, ((s >> np.uint64(6)) % np.uint64(words)).astype(np.int64), np.uint64(1) << (s & np.uint64(63)))
    return maps


def _folded(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of several widths as rows of the least width: halves are laid over
    each other, which is how a set's narrower bitmap is made."""
    words = min(map(len, maps))
    return np.stack([np.bitwise_or.reduce(m.reshape(-1, words), axis=0) for m in maps])


def possible_links(sizes: np.ndarray, maps: np.ndarray, sides: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, in order of size, those after it that it may be linked with."""
    for i in range(len(sizes) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        differ = np.bitwise_count(maps[i + 1 : last] ^ maps[i]).sum(axis=1, dtype=np.int64)
        together = sizes[i + 1 : last] + sizes[i]
        # common = (together - differ) / 2 at most, union = together - common
        bound = 100 * (together - differ) >= percent * (together + differ)
        yield i, np.flatnonzero(bound & ((sides[i + 1 : last] | sides[i]) == 3)) + i + 1


def links_between(ids: list[int], sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked texts of one block and tile pair. ``sides``
    has bit 1 for the first tile and bit 2 for the second."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets, sides = [ids[i] for i in order], [sets[i] for i in order], sides[order]
    group, links = np.arange(len(ids)), []
    for i, others in possible_links(np.array([len(s) for s in sets]), _bitmaps(sets), sides, percent):
        for j in others.tolist():
            if group[i] == group[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def _compare(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.groupby("block", sort=False):
            sets = [np.frombuffer(s, np.uint64) for s in part["shingles"]]
            found += links_between(part["id"].tolist(), sets, part["side"].to_numpy(), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _preselect(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n", kind="stable")
        maps = _folded([np.frombuffer(b, np.uint64) for b in rows["bits"]])
        passed = np.zeros(len(rows), bool)
        for i, others in possible_links(rows["n"].to_numpy(), maps, rows["side"].to_numpy(), percent):
            passed[others] = True
            passed[i] |= len(others) > 0
        return rows.loc[passed, ["task", "block", "id", "side"]]

    return run


def _tile_links(members: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Compare the given pairs of tiles. Blocks of one tile share a task's call and
    are compared at once; in others bitmaps choose the sets to send."""
    whole = (F.col("t1.band") == WHOLE) & (F.col("t2.band") == WHOLE)
    task = F.when(whole, F.pmod(F.xxhash64("block"), F.lit(4096))).otherwise(F.xxhash64("block", "t1", "t2"))
    pairs = pairs.withColumn("task", task)
    first = pairs.select("block", F.col("t1").alias("tile"), "task", F.when(F.col("t1") == F.col("t2"), 3).otherwise(1).alias("side"))
    second = pairs.filter("t1 != t2").select("block", F.col("t2").alias("tile"), "task", F.lit(2).alias("side"))
    dealt = small(durable(first.unionByName(second)))
    small_blocks, others = members.filter(F.col("tile.band") == WHOLE), members.filter(F.col("tile.band") != WHOLE)
    at_once = small_blocks.join(dealt, ["block", "tile"]).select("task", "block", "id", "shingles", "side")
    marks = others.select("block", "tile", "id", (F.length("shingles") / 8).cast("long").alias("n"), "bits")
    marks = marks.join(dealt, ["block", "tile"]).select("task", "block", "id", "n", "bits", "side")
    chosen = durable(marks.groupBy("task").applyInPandas(_preselect(percent), "task long, block long, id long, side int"))
    sent = others.select("block", "id", "shingles").join(small(chosen), ["block", "id"]).select("task", "block", "id", "shingles", "side")
    return at_once.unionByName(sent).groupBy("task").applyInPandas(_compare(percent), "a long, b long")


def _tiled(docs: DataFrame, blocks: DataFrame, size: int, percent: int, key: str, text: str) -> DataFrame:
    """The classes of all blocks with their shingles, dealt into tiles."""
    counts = blocks.groupBy("block").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = durable(blocks.join(counts, "block"))
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    texts = texts.join(small(placed.select("id"), MOST_IDS), "id", "left_semi")
    sets = texts.mapInArrow(_sets(size), "id long, shingles binary, bits binary").join(small(placed, MOST_IDS), "id")
    band = F.floor(F.log(F.length("shingles") / 8) / math.log(100 / percent) + 1e-9).cast("int")
    # A block that fits one tile is one; others are cut by band, and each band by hash.
    part = F.when(F.col("tiles") == 1, F.lit(0)).otherwise(F.pmod(F.xxhash64("id"), F.col("tiles")))
    tile = F.struct(F.when(F.col("tiles") == 1, F.lit(WHOLE)).otherwise(band).alias("band"), part.cast("long").alias("part"))
    return sets.filter(F.length("shingles") > 0).withColumn("tile", tile).drop("tiles")


def candidate_blocks(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(set1, block): sets that share a bucket, directly or through others. Sets are
    never paired: each hands the first sets of its buckets to the lowest of them, so
    that a large group of near copies has about one link a set, not one a bucket.

    If a set shares k buckets with any that it is linked with, its k - 1 most common
    ones connect nothing: of the buckets that two linked sets share, the rarest has
    k - 1 others above it in both. Sets that share fewer than k are left out by this,
    and a passage in common does not join texts into one ever larger block."""
    buckets = texts.mapInArrow(_buckets(size, percent), "bucket long, set1 long, level long")
    everyone = Window.partitionBy("bucket")
    before = F.lag("set1").over(everyone.orderBy("set1"))
    marked = buckets.select(
        "*", F.min("set1").over(everyone).alias("low"), F.max("set1").over(everyone).alias("high"), F.count("*").over(everyone).alias("sets"), before.alias("before")
    )
    shared = durable(marked.filter("low < high and (before is null or before < set1)").select("bucket", "set1", "level", "sets"))
    common_first = Window.partitionBy("set1", "level").orderBy(F.desc("sets"), "bucket")
    kept = shared.withColumn("place", F.row_number().over(common_first)).filter("place >= (level & 4294967295)")
    firsts = kept.select("set1", F.min("set1").over(everyone).alias("first"))
    firsts = firsts.withColumn("low", F.min("first").over(Window.partitionBy("set1")))
    links = firsts.select("low", F.explode(F.array("set1", "first")).alias("other"))
    return components(links, "low", "other").select(F.col("id").alias("set1"), F.col("component").alias("block"))


def linked_pairs(docs: DataFrame, blocks: DataFrame, size: int, percent: int, key: str, text: str) -> DataFrame:
    """Links that connect all classes with linked texts, from (id, block)."""
    members = durable(_tiled(docs, blocks, size, percent, key, text))
    tiles = durable(members.select("block", "tile").distinct())
    one, two = tiles.select("block", F.col("tile").alias("t1")), tiles.select("block", F.col("tile").alias("t2"))
    near = (F.col("t2.band") - F.col("t1.band")).isin(0, 1) & (F.col("t1") <= F.col("t2"))
    pivot = tiles.groupBy("block", F.col("tile.band").alias("band")).agg(F.min("tile.part").alias("part"))
    pivot = durable(pivot.select("block", F.struct("band", "part").alias("t1")))
    found = durable(_tile_links(members, pivot.join(two, "block").filter(near), percent))

    rest = durable(one.join(pivot, ["block", "t1"], "left_anti"))
    if rest.isEmpty():
        return found
    # Tiles that a first comparison has joined into one group need no other.
    group = F.coalesce("component", "id")
    groups = members.select("id", "block", "tile").join(components(found), "id", "left").groupBy("block", "tile")
    groups = durable(groups.agg(F.min(group).alias("low"), F.max(group).alias("high")))
    one = groups.select("block", F.col("tile").alias("t1"), F.col("low").alias("a1"), F.col("high").alias("a2"))
    two = groups.select("block", F.col("tile").alias("t2"), F.col("low").alias("b1"), F.col("high").alias("b2"))
    joined = F.expr("a1 = a2 and a1 = b1 and b1 = b2")
    open_pairs = rest.join(one, ["block", "t1"]).join(two, "block").filter(near & ~joined)
    return found.unionByName(_tile_links(members, open_pairs.select("block", "t1", "t2"), percent))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, n_shingles, component_id) for every row: the size of its shingle set
    and the smallest key reachable over links of at least ``percent`` percent."""
    given = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").cast("string").alias("text"))
    described = durable(given.mapInArrow(_describe(size), "doc long, n long, set1 long, set2 long"))
    same = ["n", "set1", "set2"]
    classes = durable(described.filter("n > 0 and doc is not null").groupBy(*same).agg(F.min("doc").alias("class")))
    blocks = durable(classes.select("set1", F.col("class").alias("id")).join(candidate_blocks(given, size, percent), "set1").select("id", "block"))
    links = components(linked_pairs(docs, blocks, size, percent, key, text)).withColumnRenamed("id", "class")
    named = classes.join(links, "class", "left").select(*same, F.coalesce("component", "class").alias("component_id"))
    return described.join(named, same, "left").select("doc", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest key. Rows are
    told apart by key and text, so keys may be shared; of equal rows one stays."""
    marked = docs.withColumn("_row", F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")))
    groups = similar_groups(marked, size, percent, "_row", text).filter("n_shingles > 0")
    rows = durable(groups.groupBy(F.col("doc").alias("_row"), "component_id").agg(F.count("*").alias("copies")))
    keys = marked.select("_row", F.col(f"`{key}`").alias("key")).distinct()
    firsts = rows.join(keys, "_row").groupBy("component_id").agg(F.min(F.struct("key", "_row")).alias("first")).select("first._row")
    dropped = durable(rows.select("_row").join(firsts, "_row", "left_anti"))
    kept = marked.join(small(dropped, MOST_IDS), "_row", "left_anti")
    repeated = durable(rows.filter("copies > 1").select("_row"))
    if not repeated.isEmpty():
        repeated = small(repeated, MOST_IDS)
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
