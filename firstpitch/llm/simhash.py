"""Group texts whose SimHash fingerprints differ in few bits.

A text's fingerprint has a bit set where over half of the hashes of its word shingles
have it. Two fingerprints that differ in at most ``2 * HALF`` bits have one between
them that differs from each in at most ``HALF``. So every distinct fingerprint is sent
to all values within that half radius, and those that meet at a value are linked, each
to the next: all that meet there are within the whole radius of each other, so the
chain joins what all pairs would. At most 65 fingerprints can meet at one value,
however many texts there are; equal fingerprints are sent once.

Defined cases: null and wordless texts have fingerprint 0, texts of fewer words than a
shingle one shingle; both are linked like any other; repeated rows and keys share a
group; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.llm.components import components
from firstpitch.llm.frames import durable

SEED = 42
HALF = 1
#: Hashes whose bits are counted together: 64 bytes each.
SLICE = 100_000


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, lower-cased (A-Z) and joined by spaces."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    joined = memoryview(b" ".join(words))
    parts = map(joined.__getitem__, map(slice, starts.tolist(), ends[size - 1 :].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(starts))


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that over half of the hashes have, as an unsigned number."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SLICE):
        bits = np.unpackbits(hashes[i : i + SLICE].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(shingle_hashes(t.as_py(), size)) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["doc", "mark"])

    return run


def links(marks: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct numbers ``mark`` that join all those within the
    radius of each other."""
    flips = [F.col("mark").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")) for i in range(64)]
    sent = marks.select("mark", F.explode(F.array("mark", *flips)).alias("near"))
    before = F.lag("mark").over(Window.partitionBy("near").orderBy("mark"))
    met = sent.select(F.col("mark").alias("a"), before.alias("b")).filter("b is not null").distinct()
    return met.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * HALF)


def similar_groups(docs: DataFrame, size: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, fingerprint, component_id) for every row: its fingerprint in hexadecimal
    and the smallest key reachable over fingerprints that differ in at most two bits."""
    given = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").cast("string").alias("text"))
    marked = durable(given.mapInArrow(_fingerprints(size), "doc long, mark long"))
    classes = durable(marked.groupBy("mark").agg(F.min("doc").alias("first")))
    joined = components(links(classes.select("mark")))
    classes = classes.join(joined, classes["mark"] == joined["id"], "left").select("mark", "first", F.coalesce("component", "mark").alias("component"))
    lowest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(lowest, "component").select("mark", "component_id")
    return marked.join(named, "mark").select("doc", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
