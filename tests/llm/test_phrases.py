"""Collocations against plain Python on invented texts, odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from surtidor.llm import phrases

SCHEMA = "text string, lang string, doc_id long, phrase string, n long"


def by_hand(rows: list[tuple[str | None, str | None]], least: int, covered: int, best: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            inside = (q for q in found if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if any(100 * found[q] >= covered * a for q in inside):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture()
def rows():
    rng = random.Random(3)
    vocabulary = ["The", "of", "é", "new", "york", "city", "a", "(b", "ÉA"]
    texts = []
    for _ in range(150):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))] + ["new", "york", "city", "hall"]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\t", ". ", "\n", ",", "  "]) for w in words))
    rows = [(t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]
    return rows + [(None, "en"), ("", "en"), (" . ", "xx"), ("x " * 5000, "long"), rows[0], rows[0], ("one two", "")]


@pytest.mark.parametrize(("least", "covered", "best"), [(5, 80, 2000), (2, 60, 25)])
def test_collocations_match_plain_python(spark, rows, monkeypatch, least, covered, best):
    monkeypatch.setattr(phrases, "RANGE_WORDS", 300)  # several ranges for each language
    docs = spark.createDataFrame([(t, lang, i, "clash", 1) for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = sorted(tuple(r) for r in phrases.collocations(docs, least, covered, best).collect())
    expected = by_hand([(t, "empty" if lang == "" else lang) for t, lang in rows], least, covered, best)
    assert got == [("" if e[0] == "empty" else e[0], *e[1:]) for e in expected]


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
