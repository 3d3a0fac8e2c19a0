"""Text operators against brute force on small invented rows, odd ones among them. All secrets and personal data are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from surtidor.llm import jaccard, licenses, mixing, personal, pieces, secrets, substrings, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, key string"


def invented(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 5))) for _ in range(n)]


def frame(spark, texts, ids=None):
    rows = [(i, t, None, None, "clash") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def test_similar_documents_match_brute_force(spark):
    base = invented(1, 200)
    texts = [" ".join(base), " ".join([*base[:190], "x"]), " ".join(base[:150]), "A b", "a B", None, "", " \n ", "one"]
    for k in range(30):
        changed = list(base)
        changed[(k * 7) % 200] = f"new{k}"
        texts.append(" ".join(changed))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [{j for j, b in enumerate(sets) if j != i and a and b and 100 * len(a & b) >= 80 * len(a | b)} for i, a in enumerate(sets)]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min([least[i], *(least[j] for j in links)]) for i, links in enumerate(linked)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard.similar_documents(frame(spark, texts)).collect()}
    assert got == {i: (len(s), least[i], len(linked[i])) for i, s in enumerate(sets)}


def test_texts_that_share_only_short_passages_do_not_meet(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FREQUENT", 0)  # so few texts would have all their shared shingles put last
    passages = [" ".join(invented(200 + k, 7)) for k in range(10)]
    texts = [f"{passages[i % 10]} {' '.join(f'{w}{i}' for w in invented(300 + i, 150))}" for i in range(60)]
    copy = texts[0] + " more"
    for given, expected in ((texts, 0), ([*texts, copy], 2)):
        described = jaccard.described_texts(frame(spark, given).select("doc_id", "text"), jaccard.WIDTH, jaccard.PERCENT)
        assert jaccard.group_meetings(described, jaccard.PERCENT).count() == expected


def test_similar_documents_of_an_empty_table(spark):
    assert jaccard.similar_documents(frame(spark, []).limit(0)).count() == 0


@pytest.mark.parametrize("length", [20, 33])
def test_repeated_passages_match_brute_force(spark, length):
    shared, period = " ".join(invented(2, 12)), "ab" * 40
    texts = [f"x{i} {' '.join(invented(10 + i, 15))} {shared[i:]} end é{i}" for i in range(8)]
    texts += [period, "q" * 50, "short", None, "", texts[0], texts[0]]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    expected = []
    for t in raw:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        rest = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        expected.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest()))
    rows = substrings.without_repeats(frame(spark, texts), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == dict(enumerate(expected))


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([0, 1, 50, 400, 3000])) for i in range(4000)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, source string, size long")
    mix = mixing.copies_for_mix(docs).toPandas()
    assert mix.n_rows.sum() == len(rows) + 3 and mix.copies.between(0, 2).all()
    total = sum(r[2] for r in rows + rows[:3])
    for _, part in mix.groupby("source", dropna=False):
        assert abs((part.copies * part["size"] * part.n_rows).sum() - part.target.iloc[0]) <= 3000
        assert part.target.iloc[0] <= 2 * part.source_size.iloc[0] + 1e-6
    assert abs(mix.groupby("source", dropna=False).target.first().sum() - 1.5 * total) < 1e-3 * total
    again = mixing.copies_for_mix(docs.repartition(7)).toPandas()
    assert sorted(zip(mix.doc_id, mix.copies, strict=True)) == sorted(zip(again.doc_id, again.copies, strict=True))


def test_secrets_match_plain_patterns(spark):
    texts = ['é token = "0123456789abcdef0123" x', "API_KEY: short", "AKIA" + "Z" * 16 + " AKIAX", "deadbeef" * 3, None, "", "plain words only", 'passwd="abcdefghijkl.mn"']
    docs = frame(spark, texts)
    found = secrets.with_secrets(docs, secrets.fit_random_strings(docs))
    got = {r.doc_id: {(s.kind, s.start, s.end) for s in r.secrets if s.kind != "random"} for r in found.collect()}
    assert {i: spans for i, spans in got.items() if i} == {1: set(), 2: {("access", 0, 20)}, 3: {("hex", 0, 24)}, 4: set(), 5: set(), 6: set(), 7: {("assign", 0, 23)}}
    value = [m.span() for m in secrets.ASSIGN.finditer(texts[0])]
    assert ("assign", *value[0]) in got[0] and any(kind == "hex" for kind, *_ in got[0])
    clean = {r.doc_id: r.t for r in found.select("doc_id", secrets.redacted(found.text, found.secrets).alias("t")).collect()}
    assert clean[6] == texts[6] and clean[3] == "[secret]" and clean[4] is None and "0123456789" not in clean[0]


def test_random_strings_stand_out(spark):
    words = " ".join(invented(4, 3000))
    texts = [words, "see Zk9vQ2xT7bWp4LmN8sRd1HfG now", "anordinarybutverylongwordabcabc"]
    model = secrets.fit_random_strings(frame(spark, [words] * 3))
    kinds = [[s["kind"] for s in found] for found in secrets.found(pa.array(texts[1:2]), model)]
    assert kinds == [["random"]]


def test_made_up_keys_are_found_and_ordinary_strings_left_alone(spark):
    """All keys are invented for this test."""
    prose = "the account of the user in the data base is read by the controller and the information factory for the deployment " * 30
    model = secrets.fit_random_strings(frame(spark, [prose, prose + " and connection factory manager article how to cook", "0123456789abcdef77"]))
    keys = ["x7Gh2kLq9ZpT4vBn8WmR", "zzp_16C7e42F292c6912E7710c838347Ae178B4a", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "QmFzZTY0IGVuY29kZWQgc3RyaW5n", "5xKq0vJw3RtY8uZcB1nM6pLs"]
    ordinary = ["getUserAccountInformationFromDatabase", "https://www.example.com/articles/2024/05/17/how-to-cook", "src/main/data/connection/UserFactory", "deployment-controller-manager-account"]
    assert [len(own) for own in secrets.found(pa.array(keys), model)] == [1] * len(keys)
    assert secrets.found(pa.array(ordinary), model) == [[]] * len(ordinary)


def test_groups_split_by_size_find_the_same_links(spark, monkeypatch):
    texts = [" ".join([*invented(6, 100)[: 100 - k % 7], f"x{k}"]) for k in range(60)]
    whole = sorted(jaccard.similar_documents(frame(spark, texts)).collect())
    monkeypatch.setattr(jaccard, "GROUP_SHINGLES", 500)
    assert sorted(jaccard.similar_documents(frame(spark, texts)).collect()) == whole


def test_personal_data_matches_plain_patterns(spark):
    texts = ["é a.b@c.de%f@g.hi x@y", "10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 and 4111111111111112", "+1 (555) 555-0100 +12", None, "", "+" * 50 + "1" * 5000]
    got = {}
    for row in personal.found_personal_data(frame(spark, texts)).collect():
        got[row.doc_id] = [(s.kind, s.start, s.end) for s in row.spans if s.kind in personal.PATTERNS]
    assert got[0] == [("email", 2, 10), ("email", 10, 17)]
    assert got[1] == [("ip", 0, 8), ("ip", 19, 26), ("ip", 27, 34)]
    assert got[2] == [("card", 0, 19)] and got[3] == [("phone", 0, 17)]
    assert got[4] == got[5] == got[6] == []


@pytest.mark.parametrize("repeats", [1, 40])
def test_invented_people_are_found_and_ordinary_text_left_alone(spark, repeats):
    """All people, numbers and addresses are invented for this test."""
    people = [
        ("phone 555 123 4567 today", "number", "555 123 4567"), ("tel 030/1234567", "number", "030/1234567"),
        ("write to jane.doe [at] example.com", "masked", "jane.doe [at] example.com"), ("as Maria Beispiel said", "name", "Maria Beispiel"),
        ("dear Mr. Quentin Sample", "name", "Quentin Sample"), ("she lives at 12 Example Street, London", "address", "12 Example Street"),
        ("Musterstraße 5, 10115 Berlin", "address", "Musterstraße 5"), ("Calle de la Prueba 7, Madrid", "address", "Calle de la Prueba 7"),
    ]
    ordinary = [
        "on 2024-05-17 10:20", "version 4.1.2.3000", "ISBN 978-3-16-148410", "under the Apache License", "Green Tea is hot", "in 1 200 300 400 parts",
        "300.300.300.300", "see build 20240517123", "the General Public License", "Th Th Th Th Th", "1bac4d15ec8f90433955", "", None,
    ]
    fixed = ["call +1 (555) 555-0100 now", "card 4111 1111 1111 1111", "at 10.0.0.1"]
    texts = [t for t, *_ in people] + (ordinary + fixed) * repeats
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in personal.found_personal_data(frame(spark, texts)).collect()}
    assert [found[i] for i in range(len(people))] == [[(kind, value)] for _, kind, value in people]
    assert all(found[i] == [] for i in range(len(people), len(people) + len(ordinary)))


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(5)
    words = invented(6, 400)
    texts = [" ".join(rng.choices(words, k=40) + (["Wretch!!"] if i % 3 == 0 else [])) for i in range(600)]
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(450)] + [(9999, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(450, 600))
    assert right >= 145 and all(0 <= s <= 1 for s in scores.values()) and scores[600] == scores[601]


def test_toxicity_learns_from_every_labelled_text(spark):
    """The second marking word is only in those toxic texts whose ids have the largest hashes."""
    words = invented(8, 200)
    rng = random.Random(3)
    ids = spark.range(7400).selectExpr("id", "id % 2 as toxic").orderBy(F.xxhash64("id")).collect()
    last = {r.id for r in [r for r in ids if r.toxic][3000:]}
    texts = [" ".join(rng.choices(words, k=6) + (["scoundrel" if i in last else "wretch"] if i % 2 else [])) for i in range(7400)]
    asked = [" ".join([*rng.choices(words, k=6), "scoundrel"]) for _ in range(50)]
    labels = spark.range(7400).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    network = toxicity.fit_toxicity(frame(spark, texts), labels)
    assert all(r.toxicity >= 0.5 for r in toxicity.with_toxicity(frame(spark, asked), network).collect())


def test_sampled_pieces_decode_and_differ(spark):
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello  world\n", "é漢\U0001f701\t▁x", "z" * 100, " ", "", None]
    rows = pieces.with_decoded(pieces.with_samples(frame(spark, texts), vocabulary, k=3), vocabulary).collect()
    assert all(r.decoded == (texts[r.doc_id] or "") for r in rows)
    counts = Counter(r.doc_id for r in rows)
    assert counts[0] == counts[2] == 3 and counts[4] == 1
    assert len({tuple(r.pieces) for r in rows if r.doc_id == 0}) == 3


def test_encoding_stage_draws_different_segmentations(spark):
    import corpus_pipeline

    docs = frame(spark, ["some words to encode"]).selectExpr("*", "cast(20 as long) as n_chars")
    rows = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert [r["sample"] for r in rows] == [1, 2] and rows[0].pieces != rows[1].pieces


def test_all_segmentations_of_a_word_can_be_drawn():
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = {p for p in vocabulary.pieces if p}

    def ways(text: str) -> int:
        return 1 if not text else sum(ways(text[n:]) for n in range(1, len(text) + 1) if n == 1 or text[:n] in known)

    texts = ["Pittsburgh", "of", "the", "a b", "information", "", "\U0001f701"]
    found = pieces.sampled(texts, np.arange(len(texts)), vocabulary, 600)
    for text, samples in zip(texts, found, strict=True):
        first, *more = ("▁" + text).replace(" ", " ▁").split(" ")
        total = ways(first) * (ways(more[0]) if more else 1)
        assert len(samples) == len({tuple(s[0]) for s in samples}) == min(total, 600)
        if total <= 600:
            masses = np.exp([s[1] for s in samples])
            assert masses.sum() == pytest.approx(1)


def test_pieces_cross_any_place_of_a_long_run():
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "information" * 300
    inside = {at for at in range(32, len(text), 32) if at % len("information") != 1}  # the first piece begins with a space
    crossed = set()
    for ids, log_prob, _ in (s for samples in pieces.sampled([text] * 40, np.arange(40), vocabulary, 2) for s in samples):
        assert pieces.decoded(ids, vocabulary) == text and np.isfinite(log_prob)
        ends = set(np.cumsum([len(vocabulary.pieces[i]) for i in ids]).tolist())
        crossed |= inside - ends
    assert crossed == inside


def test_licenses_are_found_and_inherited(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.c", "int x;"), ("a/b/y.c", f"code\n{notice}\nmore words here"), ("c/z.c", None), ("LICENSE2", ""), (None, notice)]
    got = {r.path: (r.license, r.found_in) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.c": ("MIT", "a/LICENSE"), "a/b/y.c": ("Apache-2.0", "a/b/y.c"), "c/z.c": (None, None), "LICENSE2": (None, None), None: (None, None)}


MIT_TEXT = """MIT License

Copyright (c) 2020 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""


def test_wrapped_licenses_and_notices_within_paragraphs_are_found(spark):
    prose = " ".join(invented(3, 40))
    apache = "# Licensed under the Apache License, Version 2.0 (the\n# License); you may not use this file except in\n# compliance with the License.\n"
    texts = {"a/LICENSE": MIT_TEXT, "a/x.c": "int x;", "b.txt": f"{prose} Released under the MIT License. {prose}", "c.py": apache, "d.txt": f"{prose} you need permission {prose}"}
    rows = licenses.file_licenses(spark.createDataFrame(list(texts.items()), "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {"a/LICENSE": "MIT", "a/x.c": "MIT", "b.txt": "MIT", "c.py": "Apache-2.0", "d.txt": None}


def test_related_licenses_are_told_apart(spark):
    gnu = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version.
"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
    clause = """3. Neither the name of Example Inc. nor the names of its contributors may be
used to endorse or promote products derived from this software without
specific prior written permission.
"""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
    texts = [
        ("AGPL-3.0", gnu.format("Affero General", "3")),
        ("LGPL-3.0", gnu.format("Lesser General", "3")),
        ("LGPL-2.1", gnu.format("Lesser General", "2.1")),
        ("GPL-3.0", gnu.format("General", "3")),
        ("GPL-2.0", gnu.format("General", "2")),
        ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
        ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nincorporates version 3 of the GNU General Public License"),
        ("BSD-2-Clause", bsd),
        ("BSD-3-Clause", bsd + clause),
        ("ISC", isc),
        ("MIT", MIT_TEXT),
        ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal\n"),
        ("Unlicense", "This is free and unencumbered software released into the public domain.\n"),
        ("EPL-2.0", "made available under the\nterms of the Eclipse Public License 2.0 which is available at\nhttps://www.eclipse.org/legal/epl-2.0/"),
        (None, "Released under the Example License."),
    ]
    rows = [(f"{i}/x", text) for i, (_, text) in enumerate(texts)]
    got = {r.path: r.license for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {f"{i}/x": name for i, (name, _) in enumerate(texts)}
