"""Token alignment against whole-text encoding and plain Python, odd texts among them."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from surtidor.llm import alignment

SCHEMA = "doc_id long, text string, a string, slice long"
TEXTS = [
    None, "", " ", "a", "The quick brown fox, isn't it?", "Ünïcödé  two  spaces", "end \n\n next\tline ", "日本語 のテキスト。 です", "x" * 3000 + " y" * 3000,
    "<|endoftext|> <s> </s> <unk> <0x41>", "1234567 89 0.5e-3", "é b  c　d", "▁ mark", "\x00 nul \x1f", "👩‍👩‍👧 family 🏳️‍🌈", "The quick brown fox, isn't it?", "ﬁ ½ Å é",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.read_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def by_hand(texts: list[str | None], files) -> list[tuple]:
    """Whole texts encoded at once, groups and links found byte by byte."""
    tools = alignment.Encoders(files)
    rows, held = [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        a, b = tools.a.encode(" " + (text or ""), add_special_tokens=False).ids, tools.b.encode(text or "")
        owners = [[i for i, t in enumerate(ids) for _ in table[t]] for ids, table in ((a, tools.a_bytes), (b, tools.b_bytes))]
        if not text or b"".join(tools.a_bytes[i] for i in a) != raw or b"".join(tools.b_bytes[i] for i in b) != raw:
            rows.append(([], [], [], []))
            continue
        cuts = [k for k in range(1, len(raw)) if owners[0][k] != owners[0][k - 1] and owners[1][k] != owners[1][k - 1]]
        groups = [tuple([ids[i] for i in dict.fromkeys(own[x:y])] for ids, own in zip((a, b), owners, strict=True)) for x, y in zip([0, *cuts], [*cuts, len(raw)], strict=True)]
        links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(*owners, strict=True))]
        held.update(set(links))
        rows.append((a, b, groups, links))
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    out = []
    for k, (a, b, groups, links) in enumerate(rows):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        out.append((k, len(a), len(b), len(groups), len(links), digest, sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links)))
    return out


def test_numbers_match_plain_python(spark, files):
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    assert sorted(map(tuple, alignment.alignment_numbers(docs, files).collect())) == by_hand(TEXTS, files)


def test_numbers_match_plain_python_on_documents(spark, files, tiny_folder):
    docs = spark.read.parquet(os.path.join(tiny_folder, "documents.parquet")).filter(F.length("text") < 20000)
    rows = docs.select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_numbers(docs, files).collect()}
    assert got == {r.doc_id: e[1:] for r, e in zip(rows, by_hand([r.text for r in rows], files), strict=True)}


def test_groups_hold_all_tokens_in_order(spark, files):
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(TEXTS)], SCHEMA)
    tools = alignment.Encoders(files)
    for row in alignment.with_groups(docs, files).collect():
        a = b"".join(tools.a_bytes[i] for g in row.groups for i in g.a)
        assert a == b"".join(tools.b_bytes[i] for g in row.groups for i in g.b)
        assert a in (b"", f" {row.text}".encode())
        assert row.a == "clash"


def test_an_empty_table_gives_no_rows(spark, files):
    assert alignment.alignment_numbers(spark.createDataFrame([], SCHEMA), files).count() == 0
