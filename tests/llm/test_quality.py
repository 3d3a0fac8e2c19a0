"""Quality rules against plain Python on invented texts, odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from surtidor.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, gram string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ba", "do", "ki", "lu", "re"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return " ".join(words)


def measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_python(spark):
    texts = [None, "", " \n\v ", "a", "a b c a b c", "é|ü <x>\né|ü <x>\n \n \n é|ü <x>\n", prose(1, 80), "x y z " * 40, "q" * 30000 + " q", "a\r\na\r\n", "\n\na\na"]
    texts += [texts[4], prose(2, 3000)]
    rows = [(i, t, ["en", None, "de"][i % 3], None, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: tuple(r[m] for m in quality.MEASURES) for i, r in got.items()} == {i: measures(t) for i, t in enumerate(texts)}
    for i, row in got.items():
        n, repeated = measures(texts[i])[0], measures(texts[i])[4]
        assert row.base_failed == (n < 50 or 2 * repeated > n)
        assert row.lang == rows[i][2]
        assert (row.perplexity is None) == (n == 0)


def chances_by_hand(grams: Counter) -> dict[bytes, float]:
    """Kneser-Ney probabilities with one occurrence left out, for byte strings that end in the predicted byte."""
    levels = {quality.ORDER: {g: n for g, n in grams.items() if len(g) == quality.ORDER}}
    for size in range(quality.ORDER - 1, 0, -1):
        levels[size] = dict(Counter(g[1:] for g in levels[size + 1])) | {g: n for g, n in grams.items() if len(g) == size}
    cuts, after = {}, defaultdict(list)
    for size, level in levels.items():
        t = Counter(level.values())
        share = t[1] / (t[1] + 2 * t[2]) if t[1] + 2 * t[2] else 0.5
        cuts[size] = [0.0] + [max(0.1, min(k, k - (k + 1) * share * t[k + 1] / t[k])) if t[k] else k * 0.5 for k in (1, 2, 3)]
        for g, n in level.items():
            after[g[:-1], size].append((g, n))

    def chance(g: bytes, without: bool) -> float:
        if not g:
            return 1 / 256
        n = levels[len(g)][g]
        counts = [m - (without and h == g) for h, m in after[g[:-1], len(g)]]
        below = chance(g[1:], without and n == 1)
        if not sum(counts):
            return below
        d = cuts[len(g)]
        n -= without
        return (n - d[min(n, 3)] + sum(d[min(m, 3)] for m in counts) * below) / sum(counts)

    return {g: chance(g, True) for g in grams}


def test_perplexity_follows_kneser_ney_smoothing(spark):
    texts = [prose(k, 60) for k in range(5)]
    grams = Counter()
    for word in " ".join(texts).split():
        marked = f" {word}\n".encode()
        grams.update(marked[max(0, i - quality.ORDER) : i] for i in range(2, len(marked) + 1))
    chances = chances_by_hand(grams)
    got = {r.doc_id: r.perplexity for r in quality.judged(spark.createDataFrame([(i, t, "xx", None, None) for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        bits = []
        for word in text.split():
            marked = f" {word}\n".encode()
            steps = [math.log2(chances[marked[max(0, j - quality.ORDER) : j]]) for j in range(2, len(marked) + 1)]
            bits.append(-sum(steps) / len(steps))
        assert got[i] == pytest.approx(2 ** np.mean(bits), rel=1e-9)


def test_rubbish_goes_and_prose_stays(spark):
    rng = random.Random(5)
    rubbish = [" ".join("".join(chr(rng.randint(33, 126)) for _ in range(8)) for _ in range(80)) for _ in range(4)]
    texts = [prose(k, 200) for k in range(60)] + rubbish + [prose(3, 200)] * 40
    got = quality.judged(spark.createDataFrame([(i, t, "xx", None, None) for i, t in enumerate(texts)], SCHEMA))
    gone = {r.doc_id for r in got.filter("not kept").collect()}
    assert gone == set(range(60, 64))


def test_an_empty_table_gives_no_rows(spark):
    assert quality.judged(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bands_follow_the_language(spark):
    rows = [(i, prose(i, 100), "aa", None, None) for i in range(20)] + [(100 + i, prose(i, 100).upper(), "bb", None, None) for i in range(20)]
    got = quality.judged(spark.createDataFrame(rows, SCHEMA))
    assert got.groupBy("lang").agg(F.count_distinct("low").alias("n")).filter("n = 1").count() == 2
    assert got.filter("kept").count() == 40
