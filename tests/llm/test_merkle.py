"""Hash trees against plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from firstpitch.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The top of a tree and, for each node, its siblings."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
    top, paths = tree([sha("".join(p)) for p in pairs])
    return top, [["".join(nodes[j] for j in (i ^ 1,) if j < len(nodes)), *paths[i // 2]] for i in range(len(nodes))]


def manifest(rows):
    leaves = {}
    for row in rows:
        h = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
        leaves.setdefault(row[2], []).append((row[0], h))
    groups = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([h for _, h in sorted(leaves[g])]) for g in groups}
    root, above = tree([tops[g][0] for g in groups])
    return sorted(
        (doc, h, tops[g][0], root, sha("".join(path + last)))
        for g, last in zip(groups, above, strict=True)
        for (doc, h), path in zip(sorted(leaves[g]), tops[g][1], strict=True)
    )


@pytest.mark.parametrize("depth", [8, 2])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, depth):
    monkeypatch.setattr(merkle, "DEPTH", depth)  # small blocks: several storeys
    monkeypatch.setattr(merkle, "SPAN", 1 << depth)
    dice = random.Random(depth)
    langs = ["en"] * 5 + ["fr", "", None, "é", "z", "Z"]
    rows = [(i, dice.choice(["a", None]), dice.choice(langs), dice.choice([None, 3]), dice.choice([None, "", "tête\n", "x" * 9999]), "x") for i in range(75)]
    rows += [(7, "again", "en", 1, "t", "x"), (8, "lone", "lone", 1, "t", "x")] + rows[:2]
    sealed = merkle.seal(spark.createDataFrame(rows, SCHEMA))
    got = sealed.collect()
    assert sorted(tuple(r)[:5] for r in got) == manifest(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_records_are_found(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"), F.col("id").alias("n_chars"), F.lit("t").alias("text"))
    copy = F.struct("doc_id", "source", "lang", F.when(F.col("doc_id") % 9 == 0, -1).otherwise(F.col("n_chars")).alias("n_chars"), "text")
    found = merkle.seal(docs.withColumn("received", copy), "received").filter("not verified").collect()
    assert sorted(r.doc_id for r in found) == [0, 9, 18, 27, 36]
    assert merkle.seal(docs.limit(0)).count() == 0
