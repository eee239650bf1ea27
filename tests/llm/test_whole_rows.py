"""Operators against plain Python on small random texts, on texts built to be slow,
and on tables whose columns are named like results. All rows are made up for the tests."""

import os
import random
import time
from collections import Counter

from firstpitch.llm import decontamination, html_text, line_dedup, mixing, quality, secrets, token_counts


def deleted_lines(docs, run, run_words):
    """Line numbers to delete of each text, in order of its key: those of every passage of
    ``run`` lines, or of fewer with ``run_words`` words, that occurred before."""
    first, gone = {}, {key: set() for key in docs}
    for key in sorted(docs):
        lines = [(i, line.strip()) for i, line in enumerate((docs[key] or "").split("\n")) if line.strip()]
        for at in range(len(lines)):
            for n in range(1, run + 1):
                part = lines[at : at + n]
                if len(part) == n and (n == run or sum(len(line.split()) for _, line in part) >= run_words):
                    known = first.setdefault(tuple(line for _, line in part), (key, at + n))
                    if known[0] != key or known[1] <= at:
                        gone[key] |= {i for i, _ in part}
    return gone


def test_repeated_passages_match_plain_python(spark):
    for seed in range(4):
        dice = random.Random(seed)
        lines = ["a", "b", " b ", "c", "", "one two three four", "e f g h i j"]
        docs = {i: "\n".join(dice.choice(lines) for _ in range(dice.randrange(12))) for i in range(40)}
        docs[40], docs[41] = None, "\n".join("ababab") + "\nend"
        found = line_dedup.without_repeats(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), run=3, run_words=8).collect()
        gone = deleted_lines(docs, 3, 8)
        for r in found:
            want = docs[r.doc_id] and "\n".join(line for i, line in enumerate(docs[r.doc_id].split("\n")) if i not in gone[r.doc_id])
            assert (r.clean_text, r.n_deleted) == (want, len(gone[r.doc_id])), docs[r.doc_id]


def test_a_repeat_that_overlaps_its_first_copy_stays(spark):
    rows = [(1, "\n".join("ababab") + "\nend"), (2, "\n".join("xxxxx")), (3, "p\nq\nr\ns"), (3, "own\nlines\nof\nthis")]
    found = line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.clean_text) for r in found) == sorted(rows)


def test_stages_keep_blank_lines_and_columns(spark):
    good = "\n\n".join(" ".join(f"word{i}{chr(97 + j)}" for j in range(12)) + "." for i in range(6))
    rows = [(1, good, "s", "mine", "7", "all", 5), (2, good + "\nHome | News | About us | Contact", "s", "mine", "7", "all", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, n_words string, size string, Copies int")
    want = sorted((r[0], good, *r[2:]) for r in rows)
    assert sorted(map(tuple, quality.clean(docs).collect())) == want and quality.clean(docs).columns == docs.columns
    items = spark.createDataFrame([("i", "ten words that none of the documents here hold at all")], "item_id string, text string")
    clean = decontamination.without_benchmark(docs, items)
    assert sorted(map(tuple, clean.collect())) == sorted(rows) and clean.columns == docs.columns
    mixed = mixing.mix(docs)
    assert set(map(tuple, mixed.collect())) <= set(rows) and mixed.columns == docs.columns


def test_growing_texts_are_encoded_near_their_edits():
    known = token_counts.counts(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tree = token_counts.TokenTree("", known)
    for i in range(2000):
        tree.edit(len(tree.text), len(tree.text), f" some words {i}")
    assert tree.tokens[1] == len(known.encode(tree.text)) and tree.encoded < 8 * len(tree.text)


def test_unclosed_and_unmatched_tags_take_time_in_proportion():
    start = time.process_time()
    for part in ("<font>", "</i>", "<header>", "<b></u>", "<div><p>", "<td><font><div>"):
        assert html_text.main_text(f"<article>{part * 80_000}<p>The text.") in ("The text.", "")
    assert time.process_time() - start < 30


def test_quoted_literals():
    # Made up for the test, not real secrets.
    found = lambda code: ["".join(code[a:b]) for _, a, b in secrets.literal_spans(code)]
    assert found('password = """x8Kd93jf02"""') == ["x8Kd93jf02"]
    assert found("pwd = '''x8Kd\n93jf02'''") == ["x8Kd\n93jf02"]
    assert found(r'pwd = "ab\"x8Kd93jf02"; other = "q"') == [r'ab\"x8Kd93jf02']
    assert found('my_pwd = "x8Kd93" + "jf02aa9"') == ["x8Kd93", "jf02aa9"]
    assert found('k = ("a", b"x8Kd93jf02"); my_pwd = b"x8Kd93jf02"') == ["x8Kd93jf02"]
    assert found('{"my_pwd": "x8Kd93jf02",\n"colour": "q8f3kd93jf02"}') == ["x8Kd93jf02"]
    start = time.process_time()
    secrets.literal_spans('pwd = "a=" + ' * 20_000 + '"' + "pwd = '''" * 20_001)
    assert time.process_time() - start < 20


def test_sources_reach_targets_whatever_the_sizes(spark):
    dice = random.Random(2)
    rows = [(i, "w " * dice.choice([1, 5, 400]), f"s{dice.randrange(4)}") for i in range(300)]
    taken, targets, sizes = Counter(), {}, Counter()
    for r in mixing.with_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[r.source] += r["size"] * r.copies
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    # Weights 3, 1, 2, 3 of one and a half times all words, none above twice its own.
    left, weights, want = 1.5 * sum(sizes.values()), dict(zip(sorted(sizes), (3, 1, 2, 3), strict=True)), {}
    while weights:
        unit = left / sum(weights.values())
        full = [s for s in weights if unit * weights[s] > 2 * sizes[s]]
        for s in full or list(weights):
            want[s] = 2 * sizes[s] if full else unit * weights[s]
            left -= want[s]
            del weights[s]
    for s in sizes:
        assert abs(targets[s] - want[s]) < 1e-6 * want[s] and abs(taken[s] - want[s]) <= 400
