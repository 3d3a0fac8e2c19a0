"""Quality rules for documents: simple measures of the text, and how its words are spelt for its language.

A character n-gram model says how predictable the spelling of each word is. Its counts come from
all documents, by language, and its probabilities follow modified Kneser-Ney smoothing, each occurrence
being judged by all others but itself, so that rare rubbish can't vouch for itself. A document's
perplexity is that of its words; each language has its own band of usual perplexities, and documents outside go.

Documents are taken in slices of bounded size. A slice sends the distinct n-grams of its distinct words
with their counts and gets back their probabilities as arrays sorted by n-gram, so no task ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surtidor.llm.packing import packed, unpacked, uses
from surtidor.llm.storage import stored
from surtidor.llm.words import WHITE_SPACE, marked, shingle_codes, slices, spans, text_buffer, word_codes

#: Bytes in an n-gram; a word stands between a space and a line feed.
ORDER = 5
SLICE = 16 << 20
SYMBOLS = b"#*$%&|<>"
#: Least words of a document, and the highest share, in percent, of words in repeated windows of three.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: How far the band of usual perplexities reaches beyond the quartiles, in distances between them.
REACH = 3.0
#: Steps in which perplexities are counted, per bit of the logarithm.
STEPS = 1000

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SLICE_SCHEMA = (
    f"slice long, lang string, docs array<struct<doc_id: long, {', '.join(f'{m}: long' for m in MEASURES)}>>, "
    "words binary, uses binary, grams array<long>, counts array<long>"
)


def row_sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the bytes of each row are marked."""
    sums, filled = np.zeros(len(offsets) - 1, np.int64), np.flatnonzero(np.diff(offsets))
    if len(filled):
        sums[filled] = np.add.reduceat(marks, offsets[:-1][filled], dtype=np.int64)
    return sums


def measures(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of each row, from its bytes and the codes of its words."""
    n, counts = len(offsets) - 1, np.diff(bounds)
    white = marked(WHITE_SPACE)[data]
    out = {"n_words": counts, "word_chars": row_sums(~white & ((data & 0xC0) != 0x80), offsets), "n_symbols": row_sums(marked(SYMBOLS)[data], offsets)}
    lines, line_bounds = word_codes(data, offsets, separators=b"\n", fold_case=False)
    begins, stops = spans(data, offsets, b"\n")
    filled = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    rows = np.repeat(np.arange(n), np.diff(line_bounds))[filled]
    distinct = np.unique(np.stack([rows.astype(np.uint64), lines[filled]]), axis=1)[0].astype(np.int64)
    out["n_dup_lines"] = np.bincount(rows, minlength=n) - np.bincount(distinct, minlength=n)
    windows, rows = shingle_codes(codes, bounds, 3)
    order = np.lexsort((windows, rows))
    same = (windows[order][1:] == windows[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    first = (np.arange(len(rows)) - np.searchsorted(rows, rows) + bounds[:-1][rows])[repeated]
    within = np.zeros(len(codes) + 2, bool)
    for k in range(3):
        within[first + k] = True
    out["n_repeat_words"] = np.diff(np.searchsorted(np.flatnonzero(within), bounds))
    return out


def grams_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the words and their closing line feeds, and the word of each.

    ``words`` holds each word after a space and before a line feed. An n-gram has up to ORDER bytes, from the space
    at the furthest, and its length in the byte above them.
    """
    begin = np.flatnonzero(words == 32)
    word = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(words))))
    place = np.arange(len(words)) - begin[word] if len(begin) else np.zeros(0, np.int64)
    grams = np.minimum(place + 1, ORDER) << (8 * ORDER)
    for k in range(ORDER):
        has = np.flatnonzero(place >= k)
        grams[has] |= words[has - k].astype(np.int64) << (8 * k)
    inner = place > 0
    return grams[inner], word[inner]


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice and language: measures of its documents, their distinct words, and the n-grams of these."""
    number, partition = 0, TaskContext.get().partitionId()
    for part in slices(batches, "text", SLICE):
        langs = part.column("lang").dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            rows = part.filter(pa.array(langs.indices.to_numpy() == k))
            data, offsets = text_buffer(rows.column("text"))
            codes, bounds = word_codes(data, offsets, fold_case=False)
            starts, ends = spans(data, offsets, WHITE_SPACE)
            found = measures(data, offsets, codes, bounds, starts)
            _, first, word, often = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-often)  # common words come first: small numbers compress best
            first, word = first[order], np.argsort(order)[word]
            per_row, used, times = uses(np.repeat(np.arange(rows.num_rows), np.diff(bounds)), word, rows.num_rows)
            lengths = ends[first] - starts[first] + 2
            at = np.cumsum(lengths) - lengths
            words = np.full(int(lengths.sum()), 32, np.uint8)
            owner = np.repeat(np.arange(len(first)), lengths - 2)
            inner = np.arange(len(owner)) - (at - 2 * np.arange(len(first)))[owner]
            words[at[owner] + 1 + inner] = data[starts[first][owner] + inner]
            words[at + lengths - 1] = 10
            grams, gram_word = grams_of(words)
            grams, gram = np.unique(grams, return_inverse=True)
            counts = np.bincount(gram, np.bincount(word, minlength=len(first))[gram_word], len(grams)).astype(np.int64)
            docs = pa.StructArray.from_arrays([rows.column("doc_id"), *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["doc_id", *MEASURES])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(partition << 32) | number], pa.int64()),
                    pa.array([lang], pa.string()),
                    pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                    pa.array([pa.compress(words.tobytes(), "zstd", asbytes=True) + len(words).to_bytes(8, "little")], pa.binary()),
                    pa.array([packed(per_row, np.diff(used, prepend=0) & 0xFFFFFFFF, times)], pa.binary()),
                    pa.array([grams], pa.list_(pa.int64())),
                    pa.array([counts], pa.list_(pa.int64())),
                ],
                ["slice", "lang", "docs", "words", "uses", "grams", "counts"],
            )
            number += 1


def scored(part: pa.Table, model: pa.Table) -> pa.Table:
    """Measures of the documents of a slice and the logarithm, to base 2, of their perplexity.

    Every word weighs the same, so that one long number or key doesn't decide about a document.
    """
    docs = part.column("docs").combine_chunks().flatten()
    per_row, steps, times = unpacked(part.column("uses")[0].as_py())
    text = part.column("words")[0].as_py()
    words = np.frombuffer(pa.decompress(text[:-8], int.from_bytes(text[-8:], "little"), "zstd", asbytes=True), np.uint8)
    grams, word = grams_of(words)
    order = np.argsort(model.column("gram").to_numpy())
    known, chances = model.column("gram").to_numpy()[order], model.column("chance").to_numpy()[order]
    sizes = np.bincount(word)
    bits = np.bincount(word, np.log2(chances[np.searchsorted(known, grams)]))
    used = np.cumsum(steps) & 0xFFFFFFFF
    row = np.repeat(np.arange(len(docs)), per_row)
    total, count = np.bincount(row, (bits / sizes)[used] * times, len(docs)), np.bincount(row, times, len(docs))
    mean = pa.array(-total / np.maximum(count, 1), mask=count == 0)
    lang = pa.array([part.column("lang")[0].as_py()] * len(docs), pa.string())
    return pa.table([*docs.flatten(), lang, mean], [*(f.name for f in docs.type), "lang", "bits"])


def spelling_model(grams: DataFrame) -> DataFrame:
    """Probabilities, as ``lang, gram, chance``, of the last byte of each n-gram after those before it, from ``lang, gram, n``.

    Each is estimated as if one occurrence of the n-gram were missing. An n-gram shorter than ORDER starts a word.
    """
    body = (1 << (8 * ORDER)) - 1
    levels = {ORDER: grams.filter(f"gram >> {8 * ORDER} = {ORDER}").select("lang", F.expr(f"gram & {body}").alias("gram"), "n")}
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the distinct bytes before them, but those that start a word their occurrences
        inner = levels[order + 1].select("lang", F.expr(f"gram & {(1 << (8 * order)) - 1}").alias("gram")).groupBy("lang", "gram").agg(F.count("*").alias("n"))
        levels[order] = inner.unionByName(grams.filter(f"gram >> {8 * ORDER} = {order}").select("lang", F.expr(f"gram & {body}").alias("gram"), "n"))
    counted = stored(_union([level.withColumn("size", F.lit(order)) for order, level in levels.items()]))

    often = counted.groupBy("lang", "size").agg(*(F.count_if(F.col("n") == k).cast("double").alias(f"t{k}") for k in range(1, 5)))
    often = often.withColumn("share", F.expr("coalesce(t1 / nullif(t1 + 2 * t2, 0), 0.5)"))
    cuts = [f"if(t{k} = 0, {k / 2}, greatest(0.1, least({k}, {k} - {k + 1} * share * t{k + 1} / nullif(t{k}, 0)))) as d{k}" for k in (1, 2, 3)]
    often = often.selectExpr("lang", "size", *cuts)

    context = Window.partitionBy("lang", "size", F.expr("gram >> 8"))
    sums = counted.select("*", F.sum("n").over(context).alias("total"), *(F.count_if(m).over(context).alias(f"n{k}") for k, m in _classes()))
    terms = sums.join(often, ["lang", "size"]).selectExpr(
        "lang", "size", "gram", "n",
        f"({_less('n')}) / total as own", "(d1 * n1 + d2 * n2 + d3 * n3) / total as rest",
        f"if(n = 1, 0, ({_less('n - 1')}) / (total - 1)) as own_without",
        "if(total = 1, 1, (d1 * (n1 - int(n = 1) + int(n = 2)) + d2 * (n2 - int(n = 2) + int(n = 3)) + d3 * (n3 - int(n = 3))) / (total - 1)) as rest_without",
    )
    terms = stored(terms)
    lower, whole = None, []
    for order in range(1, ORDER + 1):
        level = terms.filter(f"size = {order}")
        if lower is None:
            level = level.select("*", F.lit(1 / 256).alias("below"), F.lit(1 / 256).alias("below_without"))
        else:
            level = level.withColumn("end", F.expr(f"gram & {(1 << (8 * (order - 1))) - 1}")).join(lower, ["lang", "end"], "left")
            level = level.fillna(1 / 256, ["below", "below_without"])
        chances = level.selectExpr(
            "lang", "gram", "own + rest * below as chance", "own_without + rest_without * if(n = 1, below_without, below) as chance_without"
        )
        chances = stored(chances) if order < ORDER else chances
        lower = chances.select("lang", F.col("gram").alias("end"), F.col("chance").alias("below"), F.col("chance_without").alias("below_without"))
        starts_word = F.lit(order == ORDER) | (F.expr(f"gram >> {8 * (order - 1)}") == 32)
        whole.append(chances.filter(starts_word).select("lang", F.expr(f"gram | ({order}L << {8 * ORDER})").alias("gram"), F.col("chance_without").alias("chance")))
    return _union(whole)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _classes() -> list[tuple[int, Column]]:
    return [(1, F.col("n") == 1), (2, F.col("n") == 2), (3, F.col("n") > 2)]


def _less(n: str) -> str:
    """A count less its discount."""
    return f"{n} - case when {n} = 1 then d1 when {n} = 2 then d2 else d3 end"


def judged(docs: DataFrame, reach: float = REACH) -> DataFrame:
    """Measures and verdict of every row of ``docs(doc_id, text, lang)``.

    Returns ``doc_id, lang``, the measures, ``base_failed`` (fewer than LEAST_WORDS words, or more than half of them in
    repeated windows of three), ``perplexity`` (per byte, as the mean of all words), ``low`` and ``high`` (the band of its language) and ``kept``.
    The band reaches ``reach`` times the distance between the quartiles beyond them, over all documents of the language that
    don't fail otherwise. Null texts count as empty: all measures are 0, they fail, and have no perplexity. A null language is one of its own.
    Repeated rows come as often as they do; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("lang", F.lit("")).alias("lang"))
    parts = stored(docs.mapInArrow(described, SLICE_SCHEMA))
    sent = parts.select("slice", "lang", F.inline(F.arrays_zip("grams", "counts"))).toDF("slice", "lang", "gram", "n")
    model = stored(spelling_model(stored(sent.groupBy("lang", "gram").agg(F.sum("n").alias("n")))))
    answers = sent.drop("n").join(model, ["lang", "gram"]).select("slice", "gram", "chance")
    fields = SLICE_SCHEMA.split("struct<")[1].split(">>")[0].replace(":", "")
    known = parts.select("slice", "lang", "docs", "words", "uses").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(scored, f"{fields}, lang string, bits double")
    failed = F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words")
    known = stored(known.withColumn("base_failed", failed))
    steps = known.filter("not base_failed").groupBy("lang", F.round(F.col("bits") * STEPS).alias("step")).agg(F.count("*").alias("n"))
    bands = steps.groupBy("lang").agg(*(F.expr(f"percentile(step, {q}, n)").alias(f"q{k}") for k, q in ((1, 0.25), (3, 0.75))))
    wide = f"{reach} * greatest(q3 - q1, 1)"
    bands = bands.selectExpr("lang", f"pow(2, (q1 - {wide}) / {STEPS}) as low", f"pow(2, (q3 + {wide}) / {STEPS}) as high")
    found = known.join(bands, "lang", "left").withColumn("perplexity", F.expr("pow(2, bits)"))
    kept = F.coalesce(~F.col("base_failed") & F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return found.select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), *MEASURES, "base_failed", "perplexity", "low", "high", kept.alias("kept"))
