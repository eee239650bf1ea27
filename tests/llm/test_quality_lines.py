"""The line rules against plain Python, on made-up lines of words, marks and site furniture."""

import random
import re

from firstpitch.llm import quality

GAP = r"[ \t\n\x0b\f\r]+"
PIECES = ["word", "Haus", "été", "a#b", "$$", "***", "|", "›", ">", "x|y", "Stop!", "end.", "why?", "…", "said.”", "(so.)", "All rights reserved", "Tous droits réservés", "Our own footer"]


def fails(line, phrases):
    words = re.split(GAP, line)
    ends = re.search(r"""[.!?:;…。！？]["')\]»“”’]*$""", line)
    signs = sum(c in "#*$%&|<>" for c in line)
    shouted = sum(w.endswith("!") for w in words)
    between = sum(w[-1] in "|»›·•>/" and len(w) == 1 for w in words)
    return (
        (len(words) < 4 and not ends)
        or signs > 0.1 * len(line)
        or (len(words) >= 4 and shouted > 0.5 * len(words))
        or (between >= 2 and len(words) <= 5 * (between + 1))
        or (len(words) < 40 and any(p in line.lower() for p in phrases))
    )


def test_line_rules_match_plain_python(spark):
    dice = random.Random(3)
    line = lambda: " ".join(dice.choice(PIECES if dice.random() < 0.3 else ["word", f"n{dice.randrange(999)}"]) for _ in range(dice.randrange(0, 50)))
    texts = [None, "", " \n", *("\n".join(line() for _ in range(dice.randrange(1, 9))) for _ in range(400))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrases = (*quality.BOILERPLATE, "our own footer", "a (b")
    verdicts = set()
    for r in quality.judge(rows, phrases=phrases).collect():
        text = texts[r.doc_id] or ""
        clean = "\n".join(x for x in text.split("\n") if not x.strip() or not fails(x.strip(), phrases))
        assert r.clean_text == clean
        assert r.kept == (not r.base_failed and 2 * len(clean) >= len(text))
        verdicts.add((r.base_failed, r.kept))
    assert verdicts == {(True, False), (False, False), (False, True)}


def test_without_phrases_no_line_is_boilerplate(spark):
    rows = spark.createDataFrame([(1, "All rights reserved by their owners.")], "doc_id long, text string")
    assert quality.judge(rows).first().clean_text == ""
    assert quality.judge(rows, phrases=()).first().clean_text == "All rights reserved by their owners."
