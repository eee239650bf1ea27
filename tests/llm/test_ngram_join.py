"""Near copies against a comparison of all pairs."""

import random

import numpy as np
import pytest

from firstpitch.llm import ngram_join
from firstpitch.llm.ngram_join import bucket_hashes, candidate_blocks, one_of_each, similar_groups


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*[words[i:] for i in range(size)], strict=False))


def groups(texts, size, percent):
    sets = {k: shingles(t, size) for k, t in texts.items()}
    low = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and low[b] < low[a]:
                    low[a], changed = low[b], True
    return {k: (len(sets[k]), low[k]) for k in sets}


def made_up_texts():
    """Invented words: copies with edits of all sizes, and odd texts."""
    dice = random.Random(7)
    texts = [None, "", " \n", "one", "One", "one two", "one two", "one two three", "a b c d e f g h i j", "a b c d e f g h i k"]
    for n in (8, 12, 25, 60, 200):
        for _ in range(4):
            base = [f"w{dice.randrange(400)}" for _ in range(n)]
            for edits in (0, 0, 1, 1, 2, 3, 5):
                copy = list(base)
                for _ in range(edits):
                    copy[dice.randrange(len(copy))] = f"x{dice.randrange(99)}"
                texts.append(" ".join(copy + ["tail"] * dice.randrange(2)))
    dice.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("size", "percent", "tile"), [(3, 90, 512), (5, 80, 512), (2, 80, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, size, percent, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)  # small tiles: groups are cut into several
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, block string")
    found = {r.doc: (r.n_shingles, r.component_id) for r in similar_groups(docs, size, percent).collect()}
    assert found == groups(texts, size, percent)


def test_linked_sets_share_enough_buckets():
    dice = np.random.default_rng(1)
    for n in (5, 9, 10, 14, 20, 33, 80, 300, 2000):
        for percent in (80, 90):
            for _ in range(60):
                one = dice.integers(0, 2**64, n, dtype=np.uint64)
                gone = dice.integers(0, n * (100 - percent) // 100 + 1)
                new = (n - gone) * 100 // percent - n
                two = np.concatenate([one[gone:], dice.integers(0, 2**64, max(new, 0), dtype=np.uint64)])
                if 100 * (n - gone) >= percent * len(np.union1d(one, two)) and set(one) != set(two):
                    a, b = bucket_hashes(np.sort(one), percent), bucket_hashes(np.sort(two), percent)
                    bands = {k >> 32: (k & 0xFFFFFFFF, set(v)) for k, v in b.items()}
                    shared = [(len(set(v) & bands[k >> 32][1]), k & 0xFFFFFFFF, bands[k >> 32][0]) for k, v in a.items() if k >> 32 in bands]
                    assert any(n >= max(least) for n, *least in shared)


def test_a_common_passage_does_not_join_all_texts_into_one_block(spark):
    """Made-up words: pairs of near copies, all with the same 40 words at the end."""
    dice = random.Random(3)
    words = lambda n: [f"w{dice.randrange(10**6)}" for _ in range(n)]
    end, rows = words(40), []
    for i in range(0, 200, 2):
        text = words(60) + end
        rows += [(i, " ".join(text)), (i + 1, " ".join(text[1:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sizes = [r["count"] for r in candidate_blocks(docs, 5, 80).groupBy("block").count().collect()]
    assert sum(sizes) == 200 and max(sizes) < 50
    assert {(r.doc, r.component_id) for r in similar_groups(docs).collect()} == {(i, i - i % 2) for i in range(200)}


def test_a_large_group_has_few_links(spark, monkeypatch):
    """Made-up words: near copies of one text, each with two words of its own."""
    dice, counts = random.Random(5), []
    base, rows = [f"w{i}" for i in range(300)], []
    for i in range(400):
        text = list(base)
        for at in dice.sample(range(300), 2):
            text[at] = f"x{dice.randrange(3)}"
        rows.append((i, " ".join(text)))
    joined = ngram_join.components

    def counted(links, a="a", b="b"):
        counts.append(links.select(a, b).filter(f"{a} != {b}").distinct().count())
        return joined(links, a, b)

    monkeypatch.setattr(ngram_join, "components", counted)
    blocks = candidate_blocks(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert [r["count"] for r in blocks.groupBy("block").count().collect()] == [len({t for _, t in rows})]
    assert counts[0] < 2 * len(rows)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f g h"), (2, "A b c d e f g h"), (3, None), (4, None), (5, "other words stand here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == [1, 3, 4, 5]
    assert one_of_each(docs.limit(0)).count() == 0


def test_repeated_rows_and_shared_keys(spark):
    copy, near, own = "a b c d e f g h", "A b c d e f g h", "other words stand here now"
    rows = [(2, copy), (2, copy), (3, near), (3, own), (3, own), (1, "x y z u v w"), (1, near), (4, None), (4, None)]
    found = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, near), (1, "x y z u v w"), (3, own), (4, None), (4, None)], key=str)
