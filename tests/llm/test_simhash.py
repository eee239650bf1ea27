"""SimHash groups against a comparison of all pairs."""

import random

import xxhash

from firstpitch.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks):
    low = {k: k for k in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2 and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_groups_match_all_pairs(spark):
    dice = random.Random(3)
    texts = [None, "", " \n", "one", "One", "été\x0btwo", "one two three", "One  two\tthree"]
    for _ in range(12):
        base = [f"w{dice.randrange(300)}" for _ in range(dice.choice([5, 80, 600]))]
        for edits in (0, 0, 1, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[dice.randrange(len(copy))] = f"x{dice.randrange(99)}"
            texts.append(" ".join(copy))
    dice.shuffle(texts)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, mark string")
    marks = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    found = {r.doc: (r.fingerprint, r.component_id) for r in simhash.similar_groups(docs).collect()}
    low = groups(marks)
    assert found == {k: (f"{m:016x}", low[k]) for k, m in marks.items()}
    assert len({m for m in marks.values()}) > len(set(low.values())) < len(texts)
    assert simhash.similar_groups(docs.limit(0)).count() == 0


def test_links_join_all_within_two_bits(spark):
    dice = random.Random(9)
    marks = {0, 2**64 - 1}
    for _ in range(8):
        mark = dice.getrandbits(64)
        for _ in range(15):
            marks.add(mark)
            for _ in range(dice.choice([1, 2, 2, 3])):
                mark ^= 1 << dice.choice([0, 62, 63, dice.randrange(64)])
    signed = lambda m: m - (m >> 63 << 64)
    rows = spark.createDataFrame([(signed(m),) for m in marks], "mark long")
    pairs = [(r.a, r.b) for r in simhash.links(rows).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in pairs)
    low = {signed(m): signed(m) for m in marks}
    for _ in low:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    assert low == groups({signed(m): m for m in marks})
