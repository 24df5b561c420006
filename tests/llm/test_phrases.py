"""Collocations against counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lodgeline.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain_collocations(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        scored = []
        for p, a in frequent.items():
            cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if inside[p] < a:
                scored.append((-score, -a, b" ".join(p), found[p[:k]], found[p[k:]]))
        out += [(lang, i, text.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, text, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of three languages with set phrases, odd ones among them."""
    rng = random.Random(6)
    words = ["da", "Du", "di", "été", "|", "a b", "你好", *(f"w{i}" for i in range(30))]
    fixed = ["red tape", "as far as I know", "x x x x x x x", "New York City", "once, twice", "one\ttwo\rthree"]
    texts = [" ".join(rng.choice(fixed if rng.random() < 0.2 else words) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(rng.randint(1, 60)))
             for _ in range(150)]
    return [(t, rng.choice(["en", "fr", None])) for t in texts] + [(None, "en"), ("", None), (" \n.,", "xx"), (texts[0], "en"), ("z " * 40_000, "en")]


@pytest.mark.parametrize("most,tile,dense,ranked,held", [(20, 1 << 10, 1 << 17, 1 << 16, 1 << 22), (2000, 4, 3, 16, 200)])
def test_collocations(spark, rows, monkeypatch, most, tile, dense, ranked, held):
    for name, value in {"LEAST": 8, "TILE": tile, "DENSE": dense, "RANKED": ranked, "HELD": held}.items():
        monkeypatch.setattr(phrases, name, value)
    docs = spark.createDataFrame([(i, t, lang, "extra", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, most).collect())) == plain_collocations(rows, 8, most)


def test_scores_pass_64_bits(spark):
    """Counts as in a corpus of 40 trillion words."""
    a, b, both, total = 3_000_000_000_001, 7_000_000_000_003, 2_999_999_999_999, 40_000_000_000_007
    found = spark.createDataFrame([("en", "u", a), ("en", "v", b), ("en", "u v", both)], "lang string, phrase string, n long")
    row = phrases.score_phrases(found, spark.createDataFrame([("en", total)], "lang string, n long")).first()
    assert tuple(row) == ("en", "u v", both, a, b, total, 1000 * both * total // (a * b))


def test_nothing_frequent(spark):
    for rows in ([], [(1, "a b c", "en", None, None)]):
        assert phrases.collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0
