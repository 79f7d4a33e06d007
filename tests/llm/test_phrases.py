"""Phrase mining against counting everything."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cohortlens.llm.phrases import collocations

WORDS = "the of and Über naïve quick brown fox x,y 日本 red\tcar stop. go!no".split(" ")


def mined(docs, least, most):
    """Every phrase of every text counted; then the definition, word for word."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", plain):
            words = re.findall("[^ \t]+", piece)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts[lang or "und"][tuple(words[i:j])] += 1
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        held = defaultdict(int)
        for p, c in f.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        held[p[i:j]] = max(held[p[i:j]], c)
        rows = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and held[p] < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("scores", [(0,), (30_000, 4_000, 0)])
def test_same_phrases_as_counting_everything(spark, scores):
    draw = random.Random(7)
    rare = [f"w{i}" for i in range(60)]
    docs = []
    for i in range(400):
        words = draw.choices(WORDS, k=draw.randint(0, 40)) + draw.choices(rare, k=6)
        words[3:3] = ["once", "upon", "a", "time"] if i % 3 else ["go", "go", "go", "Go", "go", "go"]
        pair = draw.choice(rare)
        words += [pair, pair + "b", draw.choice(["\n", " ", "x"])]
        docs.append((draw.choice(["en", "en", "de", None]), draw.choice([" ", "  ", "\t"]).join(words)))
    docs += [("en", None), ("en", ""), (None, " \n\t"), ("fr", "too few words"), docs[0], docs[0]]
    frame = spark.createDataFrame([(*d, 1, "w") for d in docs], "lang string, text string, f int, word string")
    for least, most in ((4, 25), (9, 10_000)):
        got = sorted(tuple(r) for r in collocations(frame, most, least, scores).collect())
        assert got == mined(docs, least, most)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
