"""Mined phrases against a plain count of all phrases."""

import re
from collections import Counter

import numpy as np
import pytest

from postlens.llm.phrases import mine_phrases

SCHEMA = "lang string, text string, phrase string, size int, n long"


def brute_force(rows, longest, least, keep, inside_percent):
    out = []
    for lang in {r[0] or "und" for r in rows}:
        f = Counter()
        for own, text in rows:
            if (own or "und") == lang:
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split("[.,;:!?\n-\r]", lower):
                    words = re.findall("[^ \t]+", piece)
                    f.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = [n for q, n in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * n >= inside_percent * a for n in inside):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total, -score) for rank, (score, a, p, left, right) in enumerate(sorted(found)[:keep], 1)]
    return sorted(out)


def texts(n, seed):
    rng = np.random.default_rng(seed)
    parts = ["new york", "New York city", "of the", "the", "a", "été", "ÉTÉ", "über", "in", "state of the art", ",", ".", "!\n", "\t", "\r", "  ", "\x85", "rare%d"]
    for i in range(n):
        yield " ".join(rng.choice(parts, int(rng.integers(0, 60)))).replace("%d", str(i))


@pytest.mark.parametrize("options", [{}, {"longest": 4, "shards": 2, "keep": 7}, {"longest": 2, "least": 3, "inside_percent": 80, "shards": 1}])
def test_phrases_equal_a_plain_count(spark, options):
    rows = [(["en", "de", None][i % 3], text) for i, text in enumerate(texts(200, 1))]
    rows += [("en", None), ("en", ""), (None, "x"), ("fr", "only once"), ("de", "many many " * 3000), *[("en", "the same line again")] * 60]
    docs = spark.createDataFrame([(*row, "p", 1, 2) for row in rows], SCHEMA).repartition(5)
    expected = {"longest": 3, "least": 10, "keep": 2000, "inside_percent": 50, **options}
    expected.pop("shards", None)
    assert sorted(tuple(r) for r in mine_phrases(docs, **options).collect()) == brute_force(rows, **expected)


def test_empty_tables(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine_phrases(spark.createDataFrame([(None, None, None, None, None)], SCHEMA)).collect() == []
